"""Integrated core (Inmon): conform, deduplicate, integrate, compare, keep history.

All operators are declarative DataFrame plans.  Keyed work shuffles once by
the business key; "latest"/"first" choices always use a total order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cs) -> list[str]:
    return [cs] if isinstance(cs, str) else list(cs)


def null_safe_equal(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    """Join condition that matches NULL with NULL on every column."""
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def any_changed(cols: Sequence[str], old_prefix: str = "o_", new_prefix: str = "n_") -> Column:
    """True when any compared column differs, NULL to a value counting as a change."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(old_prefix + c).eqNullSafe(F.col(new_prefix + c))
    return cond


def conform(df: DataFrame, rules: Mapping[str, Callable[[Column], Column] | Column]) -> DataFrame:
    """Apply per-column cleaning rules in one projection.

    ``rules`` maps an output column to either a function of the input column
    of the same name or a complete ``Column`` expression.
    """
    out = []
    names = set(df.columns)
    for c in df.columns:
        r = rules.get(c)
        if r is None:
            out.append(F.col(c))
        elif callable(r) and not isinstance(r, Column):
            out.append(r(F.col(c)).alias(c))
        else:
            out.append(r.alias(c))
    for c, r in rules.items():
        if c not in names:
            out.append((r if isinstance(r, Column) else r(F.col(c))).alias(c))
    return df.select(*out)


def map_codes(df: DataFrame, code: Column, code_map: DataFrame, *, system: Column | str,
              domain: str, out_col: str, name_col: str | None = None) -> DataFrame:
    """Look a conformed source code up in a code map (left join; misses give NULL).

    The map is reduced to one row per (system, domain, code) first, so the
    lookup never repeats a row.  The reduced map is small; Spark broadcasts
    it when its size (from statistics, or measured at run time by adaptive
    execution) is under the broadcast threshold.
    """
    m = (code_map.filter(F.col("code_domain") == domain)
         .groupBy(F.col("source_system").alias("_m_sys"), F.col("source_code").alias("_m_code"))
         .agg(F.min("target_code").alias("_target"), F.min("target_name").alias("_target_name")))
    sys_col = F.lit(system) if isinstance(system, str) else system
    keyed = df.select("*", sys_col.alias("_map_sys"), code.alias("_map_code"))
    joined = keyed.join(m, (F.col("_map_sys") == F.col("_m_sys")) & (F.col("_map_code") == F.col("_m_code")), "left")
    keep = [F.col(c) for c in df.columns if c not in (out_col, name_col)]
    extra = [F.col("_target").alias(out_col)] + ([F.col("_target_name").alias(name_col)] if name_col else [])
    return joined.select(*keep, *extra)


def deduplicate(df: DataFrame, key, order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order_by`` (which must be a total order).

    Written as ``row_number() == 1`` so Spark inserts a partial window group
    limit before the shuffle: each map task sends at most one row per key.
    """
    w = Window.partitionBy(*_cols(key)).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def latest(df: DataFrame, key, by: Sequence[str]) -> DataFrame:
    """Keep the row with the greatest ``by`` tuple per key."""
    return deduplicate(df, key, [F.col(c).desc() for c in by])


def integrate(sources: Sequence[DataFrame], key, attributes: Sequence[str],
              order_by: Sequence[Column] = ()) -> DataFrame:
    """Merge sources, given in priority order, into one row per key.

    Each attribute takes its first non-NULL value by (source priority, then
    ``order_by``); ``records`` counts the merged rows.  One aggregation pass
    with ``min_by`` over a struct order: partial aggregation happens map-side.
    """
    keys = _cols(key)
    tagged = None
    for prio, s in enumerate(sources):
        t = s.withColumn("_prio", F.lit(prio))
        tagged = t if tagged is None else tagged.unionByName(t, allowMissingColumns=True)
    order = F.struct(F.col("_prio"), *order_by)
    aggs = [F.min_by(F.col(a), F.when(F.col(a).isNotNull(), order)).alias(a) for a in attributes]
    return tagged.groupBy(*keys).agg(*aggs, F.count(F.lit(1)).alias("records"))


def find_conflicts(df: DataFrame, key, attribute: str) -> DataFrame:
    """Keys whose attribute takes more than one distinct non-NULL value.

    Returns ``key..., n_values, vals`` (values as sorted text).  Values are
    made distinct per key first, so no key collects more than its own
    distinct values.
    """
    keys = _cols(key)
    text = F.date_format(F.col(attribute), "yyyy-MM-dd") if dict(df.dtypes)[attribute] == "date" else F.col(attribute).cast("string")
    pairs = df.select(*keys, text.alias("_v")).filter(F.col("_v").isNotNull()).distinct()
    return (pairs.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_values"), F.sort_array(F.collect_list("_v")).alias("vals"))
            .filter("n_values > 1"))


def normalize(df: DataFrame, entities: Mapping[str, tuple[Sequence[str], Sequence[str]]]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Split a wide extract into declared entities and report conflicts.

    ``entities`` maps an entity name to ``(key columns, attribute columns)``.
    Each entity table has one row per key with the attributes' values (the
    least non-NULL one where a key is in conflict).  The conflict report has
    one row per (entity, key, attribute) taking several distinct values.
    """
    tables: dict[str, DataFrame] = {}
    conflicts = None
    for name, (keys, attrs) in entities.items():
        keys = list(keys)
        not_null = F.col(keys[0]).isNotNull()
        for k in keys[1:]:
            not_null = not_null & F.col(k).isNotNull()
        base = df.filter(not_null)
        tables[name] = base.groupBy(*keys).agg(*[F.min(a).alias(a) for a in attrs])
        key_text = F.concat_ws(":", *[F.col(k).cast("string") for k in keys])
        for a in attrs:
            c = (find_conflicts(base, keys, a)
                 .select(F.lit(name).alias("entity"), key_text.alias("key_value"), F.lit(a).alias("attribute"),
                         "n_values", "vals"))
            conflicts = c if conflicts is None else conflicts.unionByName(c)
    return tables, conflicts


def diff_snapshots(old: DataFrame, new: DataFrame, key, compare: Sequence[str]) -> DataFrame:
    """Changes between two snapshots keyed by ``key``: op I, U or D.

    Full outer join on the key; a change is null-safe (NULL to a value is a
    change, NULL to NULL is not).  Compared columns carry the new values, or
    the old ones for deletes.  Unchanged keys give no row.
    """
    keys = _cols(key)
    o = old.select(*keys, *[F.col(c).alias("o_" + c) for c in compare]).withColumn("_in_old", F.lit(True))
    n = new.select(*keys, *[F.col(c).alias("n_" + c) for c in compare]).withColumn("_in_new", F.lit(True))
    j = o.join(n, keys, "full_outer")
    op = (F.when(F.col("_in_old").isNull(), F.lit("I"))
          .when(F.col("_in_new").isNull(), F.lit("D"))
          .when(any_changed(compare), F.lit("U")))
    j = j.withColumn("op", op).filter(F.col("op").isNotNull())
    vals = [F.when(F.col("op") == "D", F.col("o_" + c)).otherwise(F.col("n_" + c)).alias(c) for c in compare]
    return j.select(*keys, "op", *vals)


def append_history(history: DataFrame | None, changes: DataFrame, key, load_ts: Column | str,
                   tombstone_cols: Sequence[str] = ()) -> DataFrame:
    """Append a change set to an insert-only history.

    Rows whose (key, load_ts) is already in the history are skipped, so
    replaying a batch adds nothing.  Deletes become tombstones: their
    ``tombstone_cols`` are set to NULL.
    """
    keys = _cols(key)
    ts = F.lit(load_ts) if isinstance(load_ts, str) else load_ts
    batch = changes.withColumn("load_ts", ts.cast("timestamp_ntz"))
    for c in tombstone_cols:
        batch = batch.withColumn(c, F.when(F.col("op") == "D", F.lit(None).cast(batch.schema[c].dataType)).otherwise(F.col(c)))
    if history is None:
        return batch
    batch = batch.join(history.select(*keys, "load_ts"), keys + ["load_ts"], "left_anti")
    return history.unionByName(batch.select(*history.columns))


def state_as_of(changes: DataFrame, key, at, *, time_col: str = "changed_at",
                order_by: Sequence[str] = ("changed_at", "change_id"), op_col: str = "op",
                visible: Column | None = None) -> DataFrame:
    """Rebuild entities as they stood at ``at`` from a change history.

    Keeps changes with ``time_col <= at`` (and ``visible`` if given), takes
    the latest per key by ``order_by``, then drops keys whose latest change
    is a delete (tombstone).
    """
    cut = changes.filter(F.col(time_col) <= F.lit(at).cast("timestamp_ntz"))
    if visible is not None:
        cut = cut.filter(visible)
    cur = latest(cut, key, list(order_by))
    return cur.filter(F.col(op_col) != "D")


def check_constraints(df: DataFrame, checks: Mapping[str, tuple[str, Column]],
                      unique: Mapping[str, Sequence[str]] | None = None,
                      foreign: Mapping[str, tuple[Column | str, DataFrame, str]] | None = None) -> DataFrame:
    """Count violating rows per rule: ``rule, kind, violations``.

    * ``checks``: rule -> (kind, violation predicate); all counted in one
      ``count_if`` pass.  A NULL predicate passes, as in SQL.
    * ``unique``: rule -> key columns; rows whose key occurs more than once
      (all such rows counted), via one grouped count.
    * ``foreign``: rule -> (child key, parent table, parent key); child rows
      with a non-NULL key absent from the parent.  Child rows are counted
      per key before they meet the parent keys in a left-anti join.
    Every rule yields a row, so empty input reports zeros.
    """
    spark = df.sparkSession
    parts = []
    if checks:
        counts = df.agg(*[F.count_if(F.coalesce(p, F.lit(False))).alias(r) for r, (_, p) in checks.items()])
        stack = ", ".join(f"'{r}', '{k}', `{r}`" for r, (k, _) in checks.items())
        parts.append(counts.selectExpr(f"stack({len(checks)}, {stack}) as (rule, kind, violations)"))
    for r, keys in (unique or {}).items():
        dup = (df.groupBy(*keys).count().filter("count > 1")
               .agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("violations")))
        parts.append(dup.select(F.lit(r).alias("rule"), F.lit("unique").alias("kind"), "violations"))
    for r, (child_key, parent, parent_key) in (foreign or {}).items():
        ck = F.col(child_key) if isinstance(child_key, str) else child_key
        child = df.select(ck.alias("_fk")).filter(F.col("_fk").isNotNull()).groupBy("_fk").agg(F.count(F.lit(1)).alias("_rows"))
        pk = parent.select(F.col(parent_key).alias("_fk")).distinct()
        orphans = child.join(pk, "_fk", "left_anti").agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("violations"))
        parts.append(orphans.select(F.lit(r).alias("rule"), F.lit("foreign_key").alias("kind"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("violations", F.col("violations").cast("bigint"))


def reconcile(source: DataFrame, target: DataFrame, by: Sequence[str], tolerance: float = 0.01,
              source_col: str = "source_sum", target_col: str = "target_move") -> DataFrame:
    """Compare control totals of two layers keyed by ``by``.

    Both inputs are already aggregated to one row per key.  A null-safe full
    outer join aligns them; status is ``matched``, ``mismatched``,
    ``missing_target`` or ``missing_source``.
    """
    s = source.select(*[F.col(c).alias("_sk_" + c) for c in by], F.col(source_col), F.lit(True).alias("_s"))
    t = target.select(*[F.col(c).alias("_tk_" + c) for c in by], F.col(target_col), F.lit(True).alias("_t"))
    cond = None
    for c in by:
        e = F.col("_sk_" + c).eqNullSafe(F.col("_tk_" + c))
        cond = e if cond is None else cond & e
    j = s.join(t, cond, "full_outer")
    keyed = [F.coalesce(F.col("_sk_" + c), F.col("_tk_" + c)).alias(c) for c in by]
    diff = F.abs(F.col(source_col) - F.col(target_col))
    status = (F.when(F.col("_t").isNull(), F.lit("missing_target"))
              .when(F.col("_s").isNull(), F.lit("missing_source"))
              .when(diff <= F.lit(tolerance), F.lit("matched"))
              .otherwise(F.lit("mismatched")))
    return j.select(*keyed, F.col(source_col), F.col(target_col), status.alias("status"))


def rolling_summary(df: DataFrame, date_col: str, tiers: Sequence[tuple[str, object]],
                    by: Sequence[str], measures: Mapping[str, Column]) -> DataFrame:
    """Summarize recent rows finely and older rows coarsely.

    ``tiers`` is a list of ``(grain, since)`` from finest to coarsest, e.g.
    ``[("day", "2024-12-01"), ("month", "2024-01-01"), ("year", None)]``:
    a row lands in the first tier whose ``since`` it is on or after, so each
    row is counted in exactly one tier.
    """
    d = F.to_date(F.col(date_col))
    grain = None
    start = None
    for g, since in tiers:
        cond = F.lit(True) if since is None else d >= F.lit(since).cast("date")
        period = d if g == "day" else F.trunc(d, g)
        grain = F.when(cond, F.lit(g)) if grain is None else grain.when(cond, F.lit(g))
        start = F.when(cond, period) if start is None else start.when(cond, period)
    tagged = df.withColumn("grain", grain).withColumn("period_start", start)
    return tagged.groupBy("grain", "period_start", *by).agg(*[m.alias(n) for n, m in measures.items()])
