"""Dimensions (Kimball): calendar, surrogate keys, slowly changing dimensions,
junk and mini dimensions, bridges and inferred members."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.operators.core import any_changed, null_safe_equal

UNKNOWN_KEY = -1


def date_dimension(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per calendar day, both ends included.

    ``date_key`` is yyyyMMdd; ``iso_weekday`` runs 1 (Monday) to 7 (Sunday).
    Generated with ``spark.range`` so no rows pass through the driver.
    """
    n = spark.range(1).select(F.datediff(F.lit(end).cast("date"), F.lit(start).cast("date")).alias("n")).first()["n"]
    d = F.date_add(F.lit(start).cast("date"), F.col("id").cast("int"))
    days = spark.range(0, n + 1).select(d.alias("date"))
    iso = F.weekday("date") + 1
    return days.select(
        (F.year("date") * 10000 + F.month("date") * 100 + F.dayofmonth("date")).cast("int").alias("date_key"),
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        F.trunc("date", "month").alias("month_start"),
        F.weekofyear("date").alias("iso_week"),
        iso.cast("int").alias("iso_weekday"),
        (iso >= 6).alias("is_weekend"),
    )


def dense_keys(df: DataFrame, order_by: Sequence[str], key_col: str, start: int | Column = 1,
               partitions: int | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order_by`` order without a single-task window.

    ``order_by`` must be a total order.  Rows are range-partitioned and
    sorted; the position inside a partition comes from
    ``monotonically_increasing_id`` (partition id in the upper bits, row
    number in the lower 33 bits), and per-partition offsets come from a
    cumulative sum over the (few) partition counts.  The range-partitioned
    data is checkpointed first, since range boundaries are sampled and must
    not change between the count and the numbering.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid = (df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
            .withColumn("_mid", F.monotonically_increasing_id())
            .withColumn("_pid", F.shiftright(F.col("_mid"), 33))
            .withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_pid"), 33)))
    from ledgerloom.session import checkpoint_root
    checkpoint_root(spark)
    laid = laid.checkpoint(eager=True)
    counts = laid.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off", F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_pid", F.coalesce(F.col("_off"), F.lit(0)).alias("_off"))
    base = start if isinstance(start, Column) else F.lit(start)
    # One row per partition: bounded by the partition count, safe to broadcast.
    keyed = laid.join(F.broadcast(offsets), "_pid")
    return keyed.withColumn(key_col, (base + F.col("_off") + F.col("_pos")).cast("bigint")).drop("_mid", "_pid", "_pos", "_off")


def assign_keys(dim: DataFrame | None, incoming: DataFrame, natural_key: Sequence[str] | str,
                key_col: str) -> DataFrame:
    """Keep existing surrogate keys and number new members after the largest key.

    New members (natural keys of ``incoming`` not in ``dim``) are numbered
    from ``max(key) + 1`` (1 for an empty dimension) in natural-key order.
    Returns the dimension's natural keys and keys after the load; replaying
    the same load changes nothing.  The unknown member (-1) is never
    renumbered and does not count towards the largest key.
    """
    nk = [natural_key] if isinstance(natural_key, str) else list(natural_key)
    new = incoming.select(*nk).filter(F.col(nk[0]).isNotNull()).distinct()
    if dim is None:
        top = 0
    else:
        new = new.join(dim.select(*nk), nk, "left_anti")
        top = dim.agg(F.max(key_col)).first()[0] or 0
        top = max(int(top), 0)
    keyed = dense_keys(new, nk, key_col, start=top + 1)
    if dim is None:
        return keyed
    return dim.unionByName(keyed, allowMissingColumns=True)


def lookup_key(facts: DataFrame, dim: DataFrame, natural_key: Sequence[str] | str, key_col: str,
               dim_key: Sequence[str] | str | None = None) -> DataFrame:
    """Replace natural keys by surrogate keys; a miss becomes the unknown member (-1).

    A left join on a dimension with one row per natural key, so no fact row
    is dropped or repeated.
    """
    nk = [natural_key] if isinstance(natural_key, str) else list(natural_key)
    dk = nk if dim_key is None else ([dim_key] if isinstance(dim_key, str) else list(dim_key))
    d = dim.select(*[F.col(a).alias(b) for a, b in zip(dk, nk)], F.col(key_col).alias("_key"))
    out = facts.join(d, nk, "left")
    return out.withColumn(key_col, F.coalesce(F.col("_key"), F.lit(UNKNOWN_KEY)).cast("bigint")).drop("_key")


def flatten_dimension(base: DataFrame, lookups: Sequence[tuple[DataFrame, str, str, Mapping[str, str]]]) -> DataFrame:
    """Collapse a snowflake into one wide dimension with chained left joins.

    Each lookup is ``(table, base column, lookup key column, {lookup column:
    output name})``.  The same table can play several roles with different
    output names.  Each lookup table is reduced to one row per key first,
    so a lookup never drops or repeats a base row.
    """
    out = base
    for i, (table, col, key, names) in enumerate(lookups):
        tmp = f"_lk{i}"
        one = (table.select(F.col(key).alias(tmp), F.struct(*[F.col(c).alias(n) for c, n in names.items()]).alias("_v"))
               .groupBy(tmp).agg(F.min("_v").alias("_v")))
        out = out.join(one, out[col] == one[tmp], "left").select(out["*"], *[F.col("_v." + n).alias(n) for n in names.values()])
    return out


def scd1(dim: DataFrame, updates: DataFrame, key: Sequence[str] | str, flag_col: str | None = None) -> DataFrame:
    """Type 1: updates overwrite their members (NULLs included) or add new ones; absent members stay.

    Implemented as ``left_anti`` plus ``unionByName``, so an update to NULL
    survives (a coalesce-based merge would lose it).
    """
    keys = [key] if isinstance(key, str) else list(key)
    kept = dim.join(updates.select(*keys), keys, "left_anti")
    if flag_col:
        kept = kept.withColumn(flag_col, F.lit(False))
        updates = updates.withColumn(flag_col, F.lit(True))
    return kept.unionByName(updates.select(*kept.columns))


def scd2(changes: DataFrame, key: Sequence[str] | str, tracked: Sequence[str], ts: str, seq: str,
         op_col: str | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """Type 2: one version per run of equal tracked values, half-open validity.

    ``changes`` holds one row per change.  At equal (key, ts) only the
    highest ``seq`` counts.  In ``ts`` order, a change starts a new version
    when its tracked values differ (null-safe) from the previous change's,
    or when the previous change was a delete (``op_col == 'D'``).  A
    version's ``valid_to`` is the time of the next version start or delete;
    NULL while current.  ``carry`` columns are taken from the version's last
    change.  Windows are partitioned by the key: the changes of one member
    are bounded, however large the fact tables grow.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w_tie = Window.partitionBy(*keys, ts).orderBy(F.col(seq).desc())
    is_del = F.coalesce(F.col(op_col) == "D", F.lit(False)) if op_col else F.lit(False)
    ch = changes.select("*", F.row_number().over(w_tie).alias("_r"), is_del.alias("_del")).filter("_r = 1")
    w = Window.partitionBy(*keys).orderBy(ts)
    prev_changed = F.lit(False)
    for c in tracked:
        prev_changed = prev_changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    prev_del = F.lag("_del").over(w)
    ch = ch.select("*", ((~F.col("_del")) & (prev_del.isNull() | prev_del | prev_changed)).alias("_start"))
    # Group every change with the version it belongs to: a running count of starts.
    ch = ch.select("*", F.sum(F.col("_start").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_grp"))
    events = ch.filter(F.col("_start") | F.col("_del"))
    events = events.select("*", F.lead(ts).over(w).alias("valid_to"))
    versions = events.filter("_start").select(*keys, "_grp", *tracked, F.col(ts).alias("valid_from"), "valid_to")
    if carry:
        last = (ch.filter(~F.col("_del")).groupBy(*keys, "_grp")
                .agg(F.max_by(F.struct(*carry), F.struct(F.col(ts), F.col(seq))).alias("_c")))
        versions = versions.join(last, keys + ["_grp"], "left").select(versions["*"], *[F.col("_c." + c).alias(c) for c in carry])
    wv = Window.partitionBy(*keys).orderBy("valid_from")
    return versions.select(*[c for c in versions.columns if c != "_grp"],
                           F.row_number().over(wv).cast("int").alias("version"),
                           F.col("valid_to").isNull().alias("is_current"))


def scd3(changes: DataFrame, key: Sequence[str] | str, tracked: str, order_by: Sequence[str],
         ts: str) -> DataFrame:
    """Type 3: current and previous value of one attribute, shifting only on a real change.

    Per key, in ``order_by`` order, the current run is the longest tail of
    changes equal (null-safe) to the last value; ``previous_*`` is the value
    just before that run and ``*_since`` the time the run started.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order_by)
    ch = (changes.withColumn("_rn", F.row_number().over(w))
          .withColumn("_prev", F.lag(tracked).over(w)))
    runs = ch.filter((F.col("_rn") == 1) | ~F.col(tracked).eqNullSafe(F.col("_prev")))
    last_run = runs.groupBy(*keys).agg(
        F.max_by(F.struct(F.col(tracked).alias("cur"), F.col("_prev").alias("prev"), F.col(ts).alias("since")),
                 F.struct(*order_by)).alias("_r"))
    return last_run.select(*keys, F.col("_r.cur").alias("current_" + tracked),
                           F.col("_r.prev").alias("previous_" + tracked),
                           F.col("_r.since").alias(tracked + "_since"))


def junk_dimension(df: DataFrame, flags: Sequence[str], key_col: str = "junk_key") -> DataFrame:
    """One keyed row per observed combination of low-cardinality flags.

    NULL is a value of its own; keys follow ascending order with NULL first.
    The distinct combinations are few, and they are found with a partial
    (map-side) aggregation before any shuffle.
    """
    combos = df.select(*flags).distinct()
    return dense_keys(combos, list(flags), key_col).select(key_col, *flags)


def band(c: Column, edges: Sequence[tuple[object, object, str]], unknown: str = "unknown") -> Column:
    """Cut a number into half-open bands ``[low, high)``; NULL or out of range gives ``unknown``."""
    out = None
    for low, high, label in edges:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (c >= F.lit(low))
        if high is not None:
            cond = cond & (c < F.lit(high))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.when(c.isNull(), F.lit(unknown)).otherwise(out.otherwise(F.lit(unknown)))


def mini_dimension(df: DataFrame, attrs: Mapping[str, Column], key_col: str = "mini_key") -> DataFrame:
    """Move volatile attributes (already banded) into a small keyed dimension."""
    banded = df.select(*[c.alias(n) for n, c in attrs.items()])
    return junk_dimension(banded, list(attrs), key_col).withColumnRenamed("junk_key", key_col)


def bridge(df: DataFrame, group_key: str, member_key: str, weight: str | None = None) -> DataFrame:
    """Many-to-many bridge whose weights sum to 1 per group.

    With ``weight``: each member's weight divided by the group total, used
    only when every member has a weight and the total is positive; otherwise
    equal weights ``1 / members``.  Input has one row per (group, member).
    """
    w = Window.partitionBy(group_key)
    out = df.withColumn("members", F.count(F.lit(1)).over(w).cast("int"))
    if weight is None:
        return out.withColumn("weight", 1.0 / F.col("members"))
    total = F.sum(weight).over(w)
    all_set = F.count(weight).over(w) == F.col("members")
    use = all_set & (total > 0)
    out = out.withColumn("_num", F.when(use, F.col(weight).cast("decimal(38,10)")).otherwise(F.lit(1).cast("decimal(38,10)")))
    out = out.withColumn("_den", F.when(use, total.cast("decimal(38,10)")).otherwise(F.col("members").cast("decimal(38,10)")))
    return out.withColumn("weight", F.col("_num").cast("double") / F.col("_den").cast("double"))


def infer_members(dim_keys: DataFrame, facts: DataFrame, natural_key: str, key_col: str,
                  next_key: int) -> DataFrame:
    """Placeholder members for natural keys that facts mention before the dimension has them.

    Returns one row per missing natural key with a new key from ``next_key``
    in natural-key order and ``inferred = true``; a later type 1 update fills
    in the attributes and keeps the key.
    """
    missing = facts.select(natural_key).filter(F.col(natural_key).isNotNull()).distinct().join(
        dim_keys.select(natural_key), natural_key, "left_anti")
    return dense_keys(missing, [natural_key], key_col, start=next_key).withColumn("inferred", F.lit(True))


__all__ = [
    "UNKNOWN_KEY", "date_dimension", "dense_keys", "assign_keys", "lookup_key", "flatten_dimension",
    "scd1", "scd2", "scd3", "junk_dimension", "band", "mini_dimension", "bridge", "infer_members",
    "null_safe_equal", "any_changed",
]
