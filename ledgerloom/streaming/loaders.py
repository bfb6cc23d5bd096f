"""Streaming versions of the posting, party and loan loads.

Sources are folders that receive feed files over time (read with the
declared schema, oldest files first).  Progress lives in the checkpoint
folder of each query:

* Postings and loan events are merged per micro-batch (``foreachBatch``)
  into tables that keep the latest delivery per key; a merge is idempotent,
  so a micro-batch replayed after a failure changes nothing.
* Party changes are appended per micro-batch, those that the core history
  does not hold yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans.loans import MILESTONE_COLUMNS, loan_application_milestones
from ledgerloom.plans.maintained import LatestTable, path_exists, read_aggregate, restate, with_tombstones
from ledgerloom.plans.nightly import latest_postings
from ledgerloom.plans.parties import PARTY_CORE_COLUMNS, conform_party, quarantine_party_rows
from ledgerloom.plans.postings import POSTING_COLUMNS
from ledgerloom.sources.publish import publish
from ledgerloom.sources.schemas import LOAN_EVENTS, PARTY_FEED, POSTINGS


def feed_stream(spark: SparkSession, source: str, schema, files_per_batch: int) -> DataFrame:
    """A file stream over a feed folder, oldest files first, ``files_per_batch`` files per micro-batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false").parquet(source))


def _run(query_builder, available_now: bool = True):
    q = query_builder.trigger(availableNow=True).start() if available_now else query_builder.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


# ------------------------------------------------------------------ postings

def daily_measures() -> dict:
    return {"postings": F.count(F.lit(1)), "net_amount": F.sum("amount").cast("decimal(38,2)")}
DAILY_COLUMNS = ["account_id", "currency", "booked_date", "postings", "net_amount"]


def stream_postings(spark: SparkSession, source: str, root: str, checkpoint: str, files_per_batch: int = 1,
                    daily_turnover: bool = False) -> None:
    """Consume the posting feed: keep the latest delivery of each posting, optionally daily turnover.

    Each micro-batch is merged into the posting table (partitioned by
    booking month), however late or re-sent its rows are; with
    ``daily_turnover`` the per-day turnover of the touched months is
    restated in a table keyed by account, currency and day.
    """
    table = latest_postings(spark, root)

    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        staged = table.merge(batch.select(*POSTING_COLUMNS), f"{root}/_stage")
        if daily_turnover:
            staged = staged.withColumn("booked_date", F.to_date("booked_at"))
            restate(spark, f"{root}/daily_turnover", staged, "month", ["account_id", "currency", "booked_date"],
                    daily_measures())

    stream = feed_stream(spark, source, POSTINGS, files_per_batch)
    _run(stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint))


def read_postings_table(spark: SparkSession, root: str) -> DataFrame:
    return latest_postings(spark, root).read().select(*POSTING_COLUMNS)


def read_daily_turnover(spark: SparkSession, root: str) -> DataFrame:
    return read_aggregate(spark, f"{root}/daily_turnover").select(*DAILY_COLUMNS)


# ------------------------------------------------------------------ loans


def loan_events_table(spark: SparkSession, root: str, buckets: int) -> LatestTable:
    """Distinct loan events, partitioned by a hash bucket of the application id."""
    return LatestTable(spark, f"{root}/events", "event_id", "loaded_at", "bucket",
                       F.pmod(F.xxhash64("application_id"), F.lit(buckets)).cast("int"))


def stream_loan_milestones(spark: SparkSession, source: str, root: str, checkpoint: str, files_per_batch: int = 1,
                           buckets: int = 64) -> None:
    """Consume loan workflow events and upsert the accumulating snapshot by application.

    Events are kept per application bucket; each micro-batch rewrites the
    snapshot rows of the buckets it touches from all their events, so
    repeated, out-of-order and weeks-late events give the batch result.
    """
    events = loan_events_table(spark, root, buckets)
    snap_path = f"{root}/snapshot"

    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        staged = events.merge(batch, f"{root}/_stage")
        live = staged.filter(~F.col("is_tombstone")).drop("is_tombstone", "bucket")
        snap = loan_application_milestones(live).withColumn(
            "bucket", F.pmod(F.xxhash64("application_id"), F.lit(buckets)).cast("int"))
        touched = staged.select("bucket").distinct()
        publish(with_tombstones(snap, touched, "bucket"), snap_path, ["bucket"],
                mode="replace_partitions" if path_exists(spark, snap_path) else "errorifexists")

    stream = feed_stream(spark, source, LOAN_EVENTS, files_per_batch)
    _run(stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint))


def read_loan_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return read_aggregate(spark, f"{root}/snapshot").select(*MILESTONE_COLUMNS)


# ------------------------------------------------------------------ parties


def stream_party_changes(spark: SparkSession, source: str, code_map: DataFrame, branches: DataFrame, core_path: str,
                         quarantine_path: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Append conformed, deduplicated party changes to the core history as they arrive.

    Repeated deliveries of a change are identical and share their extraction
    time.  Each batch appends only what its table does not hold yet, so late
    and repeated deliveries, other batch sizes and restarts all lead to the
    same history, however old a change is.  The core is partitioned by
    extraction month, and only the batch's months are looked up in it.  Rows
    that break the core's rules also go to the quarantine, with reasons.
    """
    def add_new(rows: DataFrame, path: str) -> None:
        rows = rows.withColumn("extract_month", F.trunc("extracted_at", "month"))
        if path_exists(spark, path):
            held = spark.read.schema(rows.schema).parquet(path).select("extract_month", "extracted_at", "change_id")
            rows = rows.join(held, ["extract_month", "extracted_at", "change_id"], "left_anti").select(*rows.columns)
        publish(rows, path, ["extract_month"], mode="append")

    def merge(batch: DataFrame, _: int) -> None:
        unique = batch.dropDuplicates(["change_id", "extracted_at"])
        add_new(conform_party(unique, code_map), core_path)
        add_new(quarantine_party_rows(unique, code_map, branches)[1], quarantine_path)

    stream = feed_stream(spark, source, PARTY_FEED, files_per_batch)
    _run(stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint))


def read_party_core(spark: SparkSession, core_path: str) -> DataFrame:
    return spark.read.parquet(core_path).select(*PARTY_CORE_COLUMNS)


