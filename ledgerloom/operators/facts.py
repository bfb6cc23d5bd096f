"""Facts (Kimball): transaction facts, as-of lookups, periodic and accumulating
snapshots, factless coverage and exact allocation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.dimensions import UNKNOWN_KEY, lookup_key


def transaction_fact(df: DataFrame, dims: Sequence[tuple[DataFrame, str, str, str]],
                     measures: Sequence[str], degenerate: Sequence[str] = (),
                     extra: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per source row; natural keys become surrogate keys, misses -1.

    ``dims`` is a list of ``(dimension, natural key in df, natural key in
    dimension, key column)``; each dimension holds one row per natural key.
    """
    out = df
    keys = []
    for dim, nk, dim_nk, key_col in dims:
        out = lookup_key(out, dim, nk, key_col, dim_nk)
        keys.append(key_col)
    cols = [F.col(k) for k in keys] + [c.alias(n) for n, c in (extra or {}).items()]
    return out.select(*cols, *degenerate, *measures)


def lookup_as_of(facts: DataFrame, versions: DataFrame, key: str, ts: str,
                 valid_from: str = "valid_from", valid_to: str = "valid_to",
                 take: Sequence[str] = (), key_col: str | None = None, by_month: bool = True,
                 horizon=None) -> DataFrame:
    """Attach the version in force at each fact's time: ``valid_from <= ts < valid_to``.

    An open ``valid_to`` (NULL) counts as infinite.  Versions of a member
    never overlap, so no fact is repeated, and a fact without a version
    keeps NULL attributes (and key -1 when ``key_col`` is given).

    With ``by_month`` the interval join is bucketed: each version is
    exploded over the calendar months it covers (open versions up to the
    latest month any version starts or ends in, a dimension-sized scalar),
    and facts join on (member, month) - a fact after that month looks in
    the last month.  A member with a huge share of the facts (a settlement
    account) is thereby spread over one join key per month instead of one
    partition, and each fact is compared only with the one or two versions
    covering its month.  Without ``by_month`` the join key is the member
    alone, and adaptive execution splits skewed partitions.  ``horizon``
    (a date no earlier than the month of any version bound) saves the scan
    that otherwise finds it.
    """
    cols = [F.col(key).alias("_vk"), F.col(valid_from).alias("_vf"), F.col(valid_to).alias("_vt"),
            *[F.col(c).alias("_v_" + c) for c in take]]
    if by_month:
        def month(c):
            return F.trunc(F.to_date(c), "month")
        if horizon is None:
            horizon = versions.agg(F.max(month(F.coalesce(F.col(valid_to), F.col(valid_from))))).first()[0]
        if horizon is None:
            out = facts.select("*", *[F.lit(None).cast(versions.schema[c].dataType).alias(c) for c in take])
            return out.withColumn(key_col, F.lit(UNKNOWN_KEY).cast("bigint")) if key_col in take else out
        last = F.lit(horizon).cast("date")
        v = versions.select(*cols, F.explode(F.sequence(
            month(F.col(valid_from)), month(F.coalesce(F.col(valid_to), last)), F.expr("interval 1 month"))).alias("_vb"))
        # Spark's size estimate leaves out the rows that explode adds: a stored dimension looks small
        # enough to broadcast when its version months no longer fit the driver.
        v = v.hint("merge")
        f = facts.select("*", F.least(month(F.col(ts)), last).alias("_fb"))
        cond = (f[key] == v["_vk"]) & (f["_fb"] == v["_vb"])
    else:
        v = versions.select(*cols)
        f = facts
        cond = f[key] == v["_vk"]
    cond = cond & (f[ts] >= v["_vf"]) & (v["_vt"].isNull() | (f[ts] < v["_vt"]))
    out = f.join(v, cond, "left").select(*[f[c] for c in facts.columns], *[F.col("_v_" + c).alias(c) for c in take])
    if key_col and key_col in take:
        out = out.withColumn(key_col, F.coalesce(F.col(key_col), F.lit(UNKNOWN_KEY)).cast("bigint"))
    return out


def periodic_snapshot(df: DataFrame, key: Sequence[str], period_col: str, end: str,
                      flows: Mapping[str, Column], balance: Mapping[str, str], step: str = "1 month") -> DataFrame:
    """Flow and running balance per key for every period from its first to ``end``.

    ``df`` has one row per event with ``period_col`` already truncated.  Flows
    are aggregated per (key, period) first; quiet periods come from exploding
    ``sequence(first, end)`` per key, so the window for the running balance
    sees at most one row per period and key, however many events a key has.
    ``balance`` maps an output column to the flow column it accumulates.
    """
    agg = df.groupBy(*key, period_col).agg(*[c.alias(n) for n, c in flows.items()])
    span = agg.groupBy(*key).agg(F.min(period_col).alias("_first"))
    grid = span.select(*key, F.explode(F.sequence(F.col("_first"), F.lit(end).cast("date"),
                                                  F.expr(f"interval {step}"))).alias(period_col))
    full = grid.join(agg, list(key) + [period_col], "left")
    w = Window.partitionBy(*key).orderBy(period_col).rowsBetween(Window.unboundedPreceding, 0)
    for out_col, flow_col in balance.items():
        full = full.withColumn(out_col, F.sum(flow_col).over(w))
    return full


def accumulating_snapshot(df: DataFrame, key: str, stage_col: str, ts_col: str,
                          milestones: Mapping[str, str], extra: Sequence[Column] = ()) -> DataFrame:
    """One row per process with the earliest time of each milestone (NULL if never reached).

    One grouped aggregation (partial aggregation map-side), so late and
    out-of-order events simply change the aggregate; ``extra`` adds further
    aggregate columns computed in the same pass.
    """
    aggs = [F.min(F.when(F.col(stage_col) == stage, F.col(ts_col))).alias(name) for name, stage in milestones.items()]
    return df.groupBy(key).agg(*aggs, *extra)


def coverage_gaps(coverage: DataFrame, activity: DataFrame, on: Column | Sequence[str]) -> DataFrame:
    """Factless-fact query: coverage rows with no matching activity (left anti join)."""
    return coverage.join(activity, on, "left_anti")


def allocate(lines: DataFrame, group_key: str, amount: str, weight_num: str, weight_den: str,
             order_by: Sequence[Column], out_col: str = "allocated") -> DataFrame:
    """Spread each group's amount over its lines by largest remainder, exact to the cent.

    Each line has the group's ``amount`` and an exact weight
    ``weight_num / weight_den`` (decimals; weights of a group sum to 1).
    Each line first gets ``floor(|cents| * num / den)`` cents in exact
    integer arithmetic; the cents left over go one each to the lines with
    the largest remainders, ties by ``order_by``.  A negative amount mirrors
    the signs, so allocations always sum to the amount.  Windows are per
    group, whose lines are few.
    """
    cents = F.abs(F.col(amount) * 100).cast("decimal(38,0)")
    scale = 10 ** 6
    num = (F.col(weight_num) * scale).cast("decimal(38,0)")
    den = (F.col(weight_den) * scale).cast("decimal(38,0)")
    prod = (cents * num).cast("decimal(38,0)")
    out = lines.withColumn("_cents", cents).withColumn("_prod", prod).withColumn("_den", den)
    out = out.withColumn("_base", F.expr("_prod div _den")).withColumn("_rem", F.expr("_prod - (_prod div _den) * _den"))
    g = Window.partitionBy(group_key)
    out = out.withColumn("_left", F.col("_cents") - F.sum("_base").over(g))
    rank = Window.partitionBy(group_key).orderBy(F.col("_rem").desc(), *order_by)
    out = out.withColumn("_extra", F.when(F.row_number().over(rank) <= F.col("_left"), F.lit(1)).otherwise(F.lit(0)))
    sign = F.when(F.col(amount) < 0, F.lit(-1)).otherwise(F.lit(1))
    out = out.withColumn(out_col, ((F.col("_base") + F.col("_extra")) * sign / 100).cast("decimal(18,2)"))
    return out.drop("_cents", "_prod", "_den", "_base", "_rem", "_left", "_extra")
