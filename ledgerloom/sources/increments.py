"""Incremental extraction by watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def extract_increment(df: DataFrame, col: str, low=None, high=None, day_col: str | None = None) -> DataFrame:
    """Rows with ``low < col <= high``; no ``low`` means a first load, no ``high`` no upper bound.

    The bounds are literals on a bare column, so the filter reaches the
    Parquet scan (row-group skipping by min/max statistics).  Windows of
    consecutive watermarks are disjoint and together cover every row.
    ``day_col`` names the column with the day of ``col`` by which a table is
    partitioned; then only the folders of the window's days are read.
    """
    t = dict(df.dtypes)[col]
    cond = F.lit(True)
    if low is not None:
        cond = cond & (F.col(col) > F.lit(low).cast(t))
        if day_col:
            cond = cond & (F.col(day_col) >= F.to_date(F.lit(low).cast(t)))
    if high is not None:
        cond = cond & (F.col(col) <= F.lit(high).cast(t))
        if day_col:
            cond = cond & (F.col(day_col) <= F.to_date(F.lit(high).cast(t)))
    return df.filter(cond)
