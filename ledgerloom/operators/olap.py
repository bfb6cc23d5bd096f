"""Warehouse queries: star joins, subtotals, drill-across, semi-additive
measures, period comparisons, top-n and crosstabs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def star_query(fact: DataFrame, dims: Sequence[tuple[DataFrame, str, Sequence[str]]], by: Sequence[str],
               measures: Mapping[str, Column], where: Column | None = None,
               where_cols: Sequence[str] = ()) -> DataFrame:
    """Slice, dice and drill: join only the dimensions whose attributes are used.

    ``dims`` is ``(dimension, join key, attributes)``; a dimension none of
    whose attributes appear in ``by`` or ``where_cols`` is not joined at all.
    Dimensions have one row per key, so left joins keep every fact row.
    """
    wanted = set(by) | set(where_cols)
    out = fact
    for dim, key, attrs in dims:
        used = [a for a in attrs if a in wanted]
        if used:
            out = out.join(dim.select(key, *used), key, "left")
    if where is not None:
        out = out.filter(where)
    return out.groupBy(*by).agg(*[m.alias(n) for n, m in measures.items()])


def subtotals(df: DataFrame, by: Sequence[str], measures: Mapping[str, Column], kind: str = "rollup",
              sets: Sequence[Sequence[str]] | None = None, level_col: str = "level") -> DataFrame:
    """Rollup, cube or explicit grouping sets with a level column.

    ``level`` is ``grouping_id`` over ``by``: bit i (from the left, highest
    first) is 1 when that column is rolled up.  It tells a subtotal row from
    a group whose member is NULL.
    """
    aggs = [m.alias(n) for n, m in measures.items()] + [F.grouping_id(*by).cast("int").alias(level_col)]
    if kind == "rollup":
        return df.rollup(*by).agg(*aggs)
    if kind == "cube":
        return df.cube(*by).agg(*aggs)
    if kind == "sets":
        return df.groupingSets([[F.col(c) for c in s] for s in sets], *by).agg(*aggs)
    raise ValueError(f"unknown subtotal kind {kind!r}")


def drill_across(facts: Sequence[DataFrame], by: Sequence[str]) -> DataFrame:
    """Align separately aggregated facts on conformed attributes.

    Each input is already aggregated to one row per ``by``; a null-safe full
    outer join chains them, so no side multiplies another.
    """
    out = facts[0]
    for i, f in enumerate(facts[1:]):
        left = out.select(*[F.col(c).alias(f"_l{i}_" + c) for c in by], *[c for c in out.columns if c not in by])
        right = f.select(*[F.col(c).alias(f"_r{i}_" + c) for c in by], *[c for c in f.columns if c not in by])
        cond = None
        for c in by:
            e = F.col(f"_l{i}_" + c).eqNullSafe(F.col(f"_r{i}_" + c))
            cond = e if cond is None else cond & e
        j = left.join(right, cond, "full_outer")
        keyed = [F.coalesce(F.col(f"_l{i}_" + c), F.col(f"_r{i}_" + c)).alias(c) for c in by]
        rest = [c for c in out.columns if c not in by] + [c for c in f.columns if c not in by]
        out = j.select(*keyed, *rest)
    return out


def semi_additive(snapshot: DataFrame, key: Sequence[str], period: Column, by: Sequence[str],
                  measure: str, time_col: str, rule: str = "closing", out_col: str = "balance") -> DataFrame:
    """Balance-type measures: take closing (or average) over time per key, then sum across keys.

    First reduce each (key, period) to one value — ``max_by(measure,
    time)`` for closing, ``avg`` for average — then sum by ``by`` and
    period.  Balances are never summed over days.
    """
    per_key = snapshot.withColumn("_period", period)
    # A key that changes its attributes within a period counts once, under those of its last row.
    value = {"closing": F.max_by(measure, time_col), "average": F.avg(measure)}.get(rule)
    if value is not None:
        last = F.max_by(F.struct(*by), time_col) if by else F.lit(None)
        one = per_key.groupBy(*key, "_period").agg(value.alias("_v"), last.alias("_at")).select("_period", "_v", *[F.col("_at")[c].alias(c) for c in by])
    else:
        raise ValueError(rule)
    return one.groupBy("_period", *by).agg(F.count(F.lit(1)).alias("accounts"), F.sum("_v").alias(out_col))


def month_index(c: Column) -> Column:
    """Months since year 0: consecutive calendar months differ by exactly 1."""
    return F.year(c) * 12 + F.month(c) - 1


def period_compare(df: DataFrame, by: Sequence[str], month: str, measure: str) -> DataFrame:
    """Year-to-date, trailing three months and the same month last year.

    Windows range over a month index (not over rows), so a missing month
    counts as zero in the trailing sum and a missing prior-year month gives
    NULL.  Partitioning uses null-safe grouping keys (a NULL member compares
    with itself).
    """
    idx = month_index(F.col(month))
    out = df.withColumn("_m", idx).withColumn("_y", F.year(month))
    part = [F.col(c) for c in by]
    ytd = Window.partitionBy(*part, "_y").orderBy("_m").rangeBetween(Window.unboundedPreceding, 0)
    trail = Window.partitionBy(*part).orderBy("_m").rangeBetween(-2, 0)
    ly = Window.partitionBy(*part).orderBy("_m").rangeBetween(-12, -12)
    return (out.withColumn("ytd", F.sum(measure).over(ytd))
            .withColumn("trailing_3m", F.sum(measure).over(trail))
            .withColumn("last_year", F.max(measure).over(ly))
            .drop("_m", "_y"))


def top_n(df: DataFrame, by: Sequence[str], order_by: Sequence[Column], n: int, ties: str = "rank",
          rank_col: str = "rnk") -> DataFrame:
    """Best ``n`` rows per group (or overall with ``by=[]``).

    ``ties``: ``row_number`` (exactly n), ``rank`` (ties at the boundary
    kept) or ``dense_rank``.  Filtering on the rank lets Spark push a partial
    group limit before the shuffle, so each task ships only its own top rows
    per group.
    """
    fn = {"row_number": F.row_number, "rank": F.rank, "dense_rank": F.dense_rank}[ties]
    w = Window.partitionBy(*by).orderBy(*order_by) if by else Window.orderBy(*order_by)
    return df.withColumn(rank_col, fn().over(w).cast("int")).filter(F.col(rank_col) <= n)


def crosstab(df: DataFrame, rows: Sequence[str], column: str, values: Sequence[str], measure: Column,
             names: Sequence[str] | None = None, other: str | None = None) -> DataFrame:
    """Turn a declared list of attribute values into columns.

    Uses ``pivot`` with the value list given, so Spark needs no extra pass to
    discover values.  With ``other``, rows whose value is not listed (or
    NULL) go to that extra column.
    """
    bucket = F.when(F.col(column).isin(list(values)), F.col(column))
    if other:
        bucket = bucket.otherwise(F.lit(other))
    vals = list(values) + ([other] if other else [])
    out = df.withColumn("_pivot", bucket).groupBy(*rows).pivot("_pivot", vals).agg(measure)
    if names:
        for v, n in zip(vals, names):
            out = out.withColumnRenamed(v, n)
    return out
