"""Running totals that stay parallel when one key holds a large share of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, key: Sequence[str], order_by: Sequence[str], value: str,
                  chunk: Column, total_col: str = "running_total", seq_col: str = "seq") -> DataFrame:
    """Running sum and position of ``value`` per key in ``order_by`` order.

    A plain window partitioned by the key puts all rows of a hot key (a
    settlement account with a third of all postings) into one task.  Here
    rows are split into chunks (``chunk``: a coarse, order-compatible part of
    the ordering, such as the hour of the booking time), and the windows run
    per (key, chunk).  Chunk totals — far fewer rows — get their own running
    sum per key, giving each chunk's offset, which is joined back.  ``chunk``
    must be non-decreasing along ``order_by`` within a key.
    """
    keyed = df.withColumn("_chunk", chunk)
    inner = Window.partitionBy(*key, "_chunk").orderBy(*order_by)
    keyed = (keyed.withColumn("_in_sum", F.sum(value).over(inner.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("_in_seq", F.row_number().over(inner)))
    totals = df.withColumn("_chunk", chunk).groupBy(*key, "_chunk").agg(
        F.sum(value).alias("_c_sum"), F.count(F.lit(1)).alias("_c_n"))
    before = Window.partitionBy(*key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*key, "_chunk",
                            F.coalesce(F.sum("_c_sum").over(before), F.lit(0)).alias("_off_sum"),
                            F.coalesce(F.sum("_c_n").over(before), F.lit(0)).alias("_off_n"))
    out = keyed.join(offsets, list(key) + ["_chunk"])
    return (out.withColumn(total_col, F.col("_off_sum") + F.col("_in_sum"))
            .withColumn(seq_col, (F.col("_off_n") + F.col("_in_seq")).cast("bigint"))
            .drop("_chunk", "_in_sum", "_in_seq", "_off_sum", "_off_n"))
