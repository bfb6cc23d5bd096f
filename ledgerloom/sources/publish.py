"""Publishing tables: append, full replacement, partition replacement and
versioned (atomically switched) tables."""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

MODES = {"append", "overwrite", "replace_partitions", "errorifexists"}


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists",
            clustered: bool = False) -> None:
    """Write a Parquet table.

    ``mode``: ``append``; ``overwrite`` (full replacement);
    ``replace_partitions`` (dynamic partition overwrite: only the partitions
    present in the batch are replaced, others are untouched, and writing the
    same batch again changes nothing); ``errorifexists`` for a new location.
    With partition columns, rows are clustered by them first so each folder
    receives few large files instead of one small file per task; adaptive
    execution splits a large partition over several tasks and files.
    Rows read from a table with the same partitions are ``clustered`` already
    and are not moved again.
    """
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}")
    out = df
    if partition_by and not clustered:
        out = out.hint("rebalance", *[F.col(c) for c in partition_by])
    writer = out.write
    if mode == "replace_partitions":
        if not partition_by:
            raise ValueError("replace_partitions needs partition columns")
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_published(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def new_stamp() -> str:
    """A name for a new version; later ones sort after earlier ones."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _newest(spark: SparkSession, log: str) -> Row | None:
    """The newest entry of a version log, or None before the first one."""
    try:
        return spark.read.parquet(log).orderBy(F.col("stamp").desc()).first()
    except AnalysisException as missing:
        if missing.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def publish_version(df: DataFrame, table_root: str, partition_by: Sequence[str] = ()) -> str:
    """Write a new version of a table to a fresh folder, then switch readers to it.

    Data goes to ``<root>/v=<stamp>``; only after that write commits is a
    one-row entry appended to ``<root>/_versions``.  Readers resolve the
    newest entry (:func:`current_version`), so they see either the old or
    the new table, never a half-written one, and the folder being read is
    never overwritten.
    """
    spark = df.sparkSession
    stamp = new_stamp()
    target = f"{table_root.rstrip('/')}/v={stamp}"
    publish(df, target, partition_by, mode="errorifexists")
    entry = spark.range(1).select(F.lit(stamp).alias("stamp"), F.lit(target).alias("path"))
    entry.coalesce(1).write.mode("append").parquet(f"{table_root.rstrip('/')}/_versions")
    return target


def current_version(spark: SparkSession, table_root: str) -> str | None:
    """Path of the newest committed version of a versioned table, or None."""
    row = _newest(spark, f"{table_root.rstrip('/')}/_versions")
    return row["path"] if row else None


def release(spark: SparkSession, root: str, stamp: str, tables: Mapping[str, str]) -> None:
    """Make a set of finished tables current in one step.

    One entry names the folder of every table, so readers that resolve the
    newest entry (:func:`released`) see all tables of one load or all of
    another, never a mixture.  Until it is written the last release stays in use.
    """
    folders = F.create_map(*[F.lit(x) for pair in tables.items() for x in pair])
    entry = spark.range(1).select(F.lit(stamp).alias("stamp"), folders.alias("tables"))
    entry.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/_releases")


def released(spark: SparkSession, root: str) -> dict[str, str]:
    """Folders of the current release by table name; empty before the first release."""
    row = _newest(spark, f"{root.rstrip('/')}/_releases")
    return dict(row["tables"]) if row else {}
