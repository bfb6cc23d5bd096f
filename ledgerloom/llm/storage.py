"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerloom.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to a fresh shared folder and read it back.

    Later steps then restart from the written files when an executor is
    lost, and a table used twice is computed once.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
