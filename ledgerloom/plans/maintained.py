"""Tables maintained by merging batches: latest delivery per key, partitioned
by month, with aggregates restated only for the months a batch touches.

Used by the nightly load and by the streaming loaders.  A merge never
overwrites a folder while reading it: merged months are staged to a fresh
folder first and then replace their partitions.  Months a merge empties get
a tombstone row, so their partition is rewritten (emptied) instead of
keeping stale rows; readers filter tombstones out.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.core import latest
from ledgerloom.sources.publish import publish


def _located(spark: SparkSession, path: str) -> tuple:
    """The file system of a path, and the path as that system takes it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _located(spark, path)
    return fs.exists(p)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder; only for folders that the calling job wrote itself in the same run."""
    fs, p = _located(spark, path)
    fs.delete(p, True)


def create_marker(spark: SparkSession, folder: str, name: str) -> None:
    """Create an empty file whose name says what is done."""
    fs, p = _located(spark, f"{folder}/{name}")
    fs.createNewFile(p)


def marker_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of all markers in a folder; none if there is no such folder."""
    fs, p = _located(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []


def with_tombstones(rows: DataFrame, touched: DataFrame, part_col: str, stored: DataFrame | None = None) -> DataFrame:
    """Add one tombstone row for every touched partition value that has no rows.

    ``stored`` is a table with the partition values of ``rows`` that is read
    faster than ``rows`` are computed a second time.
    """
    rows = rows.withColumn("is_tombstone", F.lit(False))
    empty = touched.join((rows if stored is None else stored).select(part_col).distinct(), part_col, "left_anti")
    tomb = empty.select(*[(F.col(c) if c == part_col else F.lit(None).cast(rows.schema[c].dataType)).alias(c)
                          for c in rows.columns if c != "is_tombstone"], F.lit(True).alias("is_tombstone"))
    return rows.unionByName(tomb)


class LatestTable:
    """Latest row per key (by ``order_col``), partitioned by ``part_col``."""

    def __init__(self, spark: SparkSession, path: str, key: str, order_col: str, part_col: str,
                 part_expr: Column):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.order_col = order_col
        self.part_col = part_col
        self.part_expr = part_expr

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def read(self) -> DataFrame:
        t = self.spark.read.parquet(self.path)
        return t.filter(~F.col("is_tombstone")).drop("is_tombstone")

    def merge(self, batch: DataFrame, stage_root: str) -> DataFrame:
        """Merge a batch; returns the staged rows (tombstones included) of the touched partitions.

        Touched partitions are those of the batch rows and of earlier rows
        with the same keys.  Merging the same batch again yields the same
        partitions.
        """
        batch = batch.withColumn(self.part_col, self.part_expr)
        stage = f"{stage_root.rstrip('/')}/{uuid.uuid4().hex}"
        have = self.exists()
        touched = batch.select(self.part_col)
        if have:
            current = self.read()
            earlier = current.join(batch.select(self.key).distinct(), self.key, "left_semi").select(self.part_col)
            touched = touched.unionByName(earlier)
        # Both tables are used more than once, so each is computed once and stored.
        publish(touched.distinct(), f"{stage}-touched")
        touched = self.spark.read.parquet(f"{stage}-touched")
        rows = batch
        if have:
            old = current.join(touched, self.part_col, "left_semi")
            rows = old.unionByName(batch.select(*old.columns))
        merged = latest(rows, self.key, [self.order_col])
        publish(merged, stage, [self.part_col], mode="errorifexists")
        staged = with_tombstones(self.spark.read.schema(merged.schema).parquet(stage), touched, self.part_col)
        publish(staged, self.path, [self.part_col], mode="replace_partitions" if have else "errorifexists", clustered=True)
        return staged


def restate(spark: SparkSession, path: str, staged: DataFrame, part_col: str, by: Sequence[str],
            measures: Mapping[str, Column]) -> None:
    """Recompute an aggregate for the partitions in ``staged`` and replace those partitions."""
    live = staged.filter(~F.col("is_tombstone"))
    agg = live.groupBy(*by, part_col).agg(*[m.alias(n) for n, m in measures.items()])
    touched = staged.select(part_col).distinct()
    publish(with_tombstones(agg, touched, part_col, live), path, [part_col],
            mode="replace_partitions" if path_exists(spark, path) else "errorifexists")


def read_aggregate(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).filter(~F.col("is_tombstone")).drop("is_tombstone")
