"""Loads and reports that must not lose, cut or double-count rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from ledgerloom.operators.graph import connected_components, linked_components
from ledgerloom.operators.olap import semi_additive
from ledgerloom.plans.loans import loan_application_milestones, update_milestones
from ledgerloom.session import scratch_path
from ledgerloom.sources.publish import publish
from ledgerloom.sources.schemas import SCHEMAS
from ledgerloom.streaming.loaders import read_party_core, stream_party_changes


def test_old_changes_reach_the_core_at_any_batch_size(spark, data_root):
    base = f"{data_root}/sf0.001"
    feed = spark.read.parquet(f"{base}/party_feed.parquet").dropDuplicates(["change_id"]).limit(4).coalesce(1)
    times = [dt.datetime(2024, 6, 1), dt.datetime(2024, 6, 2), dt.datetime(2024, 6, 3), dt.datetime(2024, 3, 1)]
    rows = feed.collect()
    for files in (1, 4):
        root = scratch_path(spark, "late-party")
        for row, time in zip(rows, times):
            spark.createDataFrame([row], feed.schema).withColumn("extracted_at", F.lit(time).cast("timestamp_ntz")).write.mode("append").parquet(f"{root}/feed")
        for _ in range(2):
            stream_party_changes(spark, f"{root}/feed", spark.read.parquet(f"{base}/code_map.parquet"), spark.read.parquet(f"{base}/branches.parquet"),
                                 f"{root}/core", f"{root}/quarantine", f"{root}/checkpoint", files_per_batch=files)
        assert read_party_core(spark, f"{root}/core").count() == 4


def test_an_account_that_moves_counts_once(spark):
    rows = spark.createDataFrame([(1, 1, "north", 100), (1, 2, "south", 70), (2, 1, "north", 5)], "account long, day int, branch string, balance long")
    found = semi_additive(rows, ["account"], F.lit(1), ["branch"], "balance", "day").collect()
    assert {(r.branch, r.accounts, r.balance) for r in found} == {("south", 1, 70), ("north", 1, 5)}


def test_a_large_partition_becomes_several_files(spark):
    path = scratch_path(spark, "large-partition")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        publish(spark.range(200_000).withColumn("month", F.lit(1)).withColumn("noise", F.rand(1)).repartition(8), path, ["month"])
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    table = spark.read.parquet(path)
    assert len(table.inputFiles()) > 1 and table.count() == 200_000


def test_long_chains_are_one_component(spark):
    order = list(range(2000))
    random.Random(0).shuffle(order)
    links = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    assert {r.component for r in linked_components(links).collect()} == {0}
    members = links.select(F.col("a").alias("node"), F.col("a").alias("group")).union(links.select("b", "a"))
    assert {r.component for r in connected_components(members).collect()} == {0}


def test_late_loan_events_update_only_their_application(spark):
    def event(n, application, stage, day):
        values = {"event_id": n, "application_id": application, "stage": stage, "event_ts": dt.datetime(2024, 1, day), "party_ref": "C-1", "product_code": "P"}
        return tuple(values.get(f.name) for f in SCHEMAS["loan_events"].fields)

    first = [event(1, 1, "SUBMITTED", 1), event(2, 2, "SUBMITTED", 2)]
    late = [event(3, 2, "SCORED", 1), event(4, 3, "SUBMITTED", 3), event(4, 3, "SUBMITTED", 3)]
    events = spark.createDataFrame(first + late, SCHEMAS["loan_events"])
    stored = loan_application_milestones(spark.createDataFrame(first, SCHEMAS["loan_events"]))
    # A mark on the stored row shows that an application without new events is not rebuilt.
    marked = stored.withColumn("product_code", F.lit("stored"))
    batch = spark.createDataFrame(late, SCHEMAS["loan_events"])
    once = update_milestones(marked, events, batch)
    got = {r.application_id: (r.status, r.product_code) for r in once.collect()}
    assert got == {1: ("SUBMITTED", "stored"), 2: ("SCORED", "P"), 3: ("SUBMITTED", "P")}
    assert {r.application_id: (r.status, r.product_code) for r in update_milestones(once, events, batch).collect()} == got
