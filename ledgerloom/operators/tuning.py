"""Optimization as data jobs: aggregate tables, their refresh, file layout and profiling."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.olap import subtotals

#: log2 of the registers in a stored distinct count: about 0.8 % standard error, 8 KB at most.
SKETCH_SIZE = 14

# How each kind of measure is first computed, and how stored values merge.
MERGEABLE = {
    "sum": (F.sum, F.sum), "count": (F.count, F.sum), "min": (F.min, F.min), "max": (F.max, F.max),
    "distinct": (lambda c: F.hll_sketch_agg(c, SKETCH_SIZE), F.hll_union_agg),
}


def build_aggregate(fact: DataFrame, grain: Sequence[str], measures: Mapping[str, tuple[str, Column]]) -> DataFrame:
    """Summarize a fact to ``grain`` keeping only mergeable measures.

    ``measures`` maps an output column to ``(kind, expression)`` where kind
    is sum, count, min, max or distinct.  An average must be stored as a sum
    and a count.  Exact distinct counts do not merge; ``distinct`` stores a sketch that
    does, and ``hll_sketch_estimate`` reads the count from it.
    """
    aggs = []
    for name, (kind, expr) in measures.items():
        if kind not in MERGEABLE:
            raise ValueError(f"measure {name!r}: {kind!r} does not merge; store sum and count instead")
        aggs.append(MERGEABLE[kind][0](expr).alias(name))
    return fact.groupBy(*grain).agg(*aggs)


def roll_up(agg: DataFrame, by: Sequence[str], measures: Mapping[str, str]) -> DataFrame:
    """Answer a coarser question from a stored aggregate.

    ``measures`` maps each stored column to its kind; sums and counts add,
    minima and maxima take their extremes, and sketches of distinct values unite.
    """
    return agg.groupBy(*by).agg(*[MERGEABLE[k][1](c).alias(c) for c, k in measures.items()])


def refresh_aggregate(agg: DataFrame, fact: DataFrame, touched: DataFrame, period_col: str,
                      grain: Sequence[str], measures: Mapping[str, tuple[str, Column]]) -> DataFrame:
    """Recompute only the periods a batch touched and keep the rest.

    ``touched`` holds the distinct ``period_col`` values to rebuild.  Those
    periods are recomputed from the fact (``left_semi``), their old rows are
    dropped from the aggregate (``left_anti``), and the two are unioned; a
    period left without facts simply has no rows.
    """
    periods = touched.select(period_col).distinct()
    fresh = build_aggregate(fact.join(periods, period_col, "left_semi"), grain, measures)
    kept = agg.join(periods, period_col, "left_anti")
    return kept.unionByName(fresh.select(*agg.columns))


def grouping_sizes(df: DataFrame, attributes: Sequence[str]) -> dict[tuple[str, ...], int]:
    """Rows of every possible summary: distinct combinations for each subset of the attributes.

    NULL is a value.  Repeated combinations go first, then one cube counts
    all subsets; only their 2^n counts reach the driver.
    """
    cube = subtotals(df.select(*attributes).distinct(), attributes, {"rows": F.count(F.lit(1))}, kind="cube")
    counts = {row["level"]: row["n"] for row in cube.groupBy("level").agg(F.count(F.lit(1)).alias("n")).collect()}
    last = len(attributes) - 1
    return {tuple(a for i, a in enumerate(attributes) if not level >> (last - i) & 1): counts.get(level, 0)
            for level in range(1 << len(attributes))}


def choose_aggregates(sizes: Mapping[tuple[str, ...], int]) -> list[tuple[tuple[str, ...], int | None]]:
    """Summaries worth storing, best first, each with the rows that it saves.

    A stored summary answers every question about a subset of its
    attributes, at the cost of its rows; a question goes to the smallest one that
    can answer it.  The full summary comes first, then always the one that lowers the
    cost of asking every question once by most (ties: the first by name), until none does.
    """
    full = max(sizes, key=len)
    cost = dict.fromkeys(sizes, sizes[full])
    chosen: list[tuple[tuple[str, ...], int | None]] = [(full, None)]
    while True:
        saved = {s: sum(max(cost[q] - n, 0) for q in sizes if set(q) <= set(s)) for s, n in sizes.items()}
        best = min(saved, key=lambda s: (-saved[s], ",".join(s)))
        if saved[best] <= 0:
            return chosen
        chosen.append((best, saved[best]))
        cost = {q: min(c, sizes[best]) if set(q) <= set(best) else c for q, c in cost.items()}


def optimize_layout(df: DataFrame, target: str, partition_by: Sequence[str] = (), sort_by: Sequence[str] = ()) -> None:
    """Rewrite a table compacted, partitioned and sorted; rows are unchanged.

    Rows are clustered by the partition columns and range-partitioned by the
    sort columns (one shuffle), so that a large partition becomes several
    files with separate ranges, then sorted within files by ``sort_by`` so Parquet min/max statistics let scans skip
    row groups.  ``target`` must be a new location, never the path being read.
    """
    out = df
    if partition_by:
        clustered = [F.col(c) for c in partition_by]
        out = out.repartitionByRange(*clustered, *sort_by) if sort_by else out.hint("rebalance", *clustered)
    if sort_by or partition_by:
        out = out.sortWithinPartitions(*partition_by, *sort_by)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)


def store_divided(fact: DataFrame, dim: DataFrame, key: str, spread_by: str, buckets: int, target: str) -> tuple[DataFrame, DataFrame]:
    """Store a fact and its dimension in buckets by the same key, so that joining them moves neither.

    A key with more than one bucket's share of the fact would make one bucket, and
    the task that reads it, too large.  Its fact rows are spread over ``buckets``
    parts by ``spread_by``, and its dimension row is stored once for each part.  Both
    tables therefore have a column ``part`` (0 for all other keys): join and group
    by ``(key, part)``, then add up the few parts.  Returns the stored tables.
    """
    spark = fact.sparkSession
    sizes = fact.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    total = sizes.agg(F.sum("_rows")).first()[0] or 0
    # At most as many keys as buckets can have more than one bucket's share.
    large = F.broadcast(sizes.filter(F.col("_rows") * buckets > total).select(key, F.lit(True).alias("_large")))
    part = F.when(F.col("_large"), F.pmod(F.xxhash64(spread_by), F.lit(buckets))).otherwise(0).cast("int")
    parts = F.when(F.col("_large"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    divided = {"fact": fact.join(large, key, "left").withColumn("part", part).drop("_large"),
               "dim": dim.join(large, key, "left").withColumn("part", F.explode(parts)).drop("_large")}
    stored = []
    for name, table in divided.items():
        known_as = f"{name}_{uuid.uuid4().hex}"
        (table.repartition(buckets, key, "part").write.bucketBy(buckets, key, "part").sortBy(key, "part")
         .option("path", f"{target}/{name}").saveAsTable(known_as))
        stored.append(spark.table(known_as))
    return stored[0], stored[1]


def _text(df: DataFrame, c: str) -> Column:
    t = dict(df.dtypes)[c]
    if t == "date":
        return F.date_format(F.col(c), "yyyy-MM-dd")
    return F.col(c).cast("string")


def profile_table(df: DataFrame, cols: Sequence[str] | None = None, exact: bool = True, rsd: float = 0.01) -> DataFrame:
    """Rows, NULLs, distinct values, minimum and maximum per column.

    One aggregation pass computes counts, NULLs and typed minima/maxima for
    every column.  Exact distinct counts come from stacking (column, value)
    pairs and counting distinct pairs per column — one shuffle whose map-side
    partial aggregation removes repeats early — instead of one distinct
    aggregate per column.  Approximate counts use HyperLogLog++ (mergeable,
    deterministic) with relative standard deviation ``rsd``.
    """
    cols = list(cols or df.columns)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs += [F.count(F.col(c)).alias(f"_nn{i}"), F.min(c).alias(f"_min{i}"), F.max(c).alias(f"_max{i}")]
        if not exact:
            aggs.append(F.approx_count_distinct(c, rsd).alias(f"_d{i}"))
    one = df.agg(*aggs)
    rows = []
    for i, c in enumerate(cols):
        mn = _text(one, f"_min{i}")
        mx = _text(one, f"_max{i}")
        fields = [F.lit(i).alias("_i"), F.lit(c).alias("column_name"), F.col("_rows").alias("row_count"),
                  (F.col("_rows") - F.col(f"_nn{i}")).alias("nulls"), mn.alias("min_value"), mx.alias("max_value")]
        if not exact:
            fields.append(F.col(f"_d{i}").cast("double").alias("distinct_approx"))
        rows.append(F.struct(*fields))
    stats = one.select(F.explode(F.array(*rows)).alias("s")).select("s.*")
    if not exact:
        return stats
    pairs = df.select(F.explode(F.array(*[F.struct(F.lit(i).alias("_i"), _text(df, c).alias("_v")) for i, c in enumerate(cols)])).alias("p"))
    distinct = (pairs.select("p._i", "p._v").filter(F.col("_v").isNotNull()).distinct()
                .groupBy("_i").agg(F.count(F.lit(1)).alias("distinct_values")))
    return (stats.join(distinct, "_i", "left")
            .withColumn("distinct_values", F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint")))
