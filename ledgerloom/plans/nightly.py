"""The nightly, watermark-driven posting load.

Each run stores the postings loaded after the last committed watermark and up
to the run time as one increment, and only then commits the run time as the
new watermark.  A run that stops before committing leaves an increment nobody
reads, and is simply repeated from the last committed watermark.

Committed increments wait until turnover is read, or until enough of them wait:
then they are merged into the maintained table of latest deliveries
(partitioned by booking month) and the account-month turnover of every month
they touch is restated.  What readers see always includes the last committed run.

A load over many nights first stores the feed by day of loading, so that each
night reads its own rows and not the whole feed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.functions.conform import month_start
from ledgerloom.plans.maintained import LatestTable, create_marker, marker_names, path_exists, read_aggregate, restate
from ledgerloom.plans.postings import POSTING_COLUMNS
from ledgerloom.sources.increments import extract_increment
from ledgerloom.sources.publish import publish
from ledgerloom.sources.schemas import SCHEMAS

TURNOVER_SCHEMA = "account_id bigint, currency string, month date, postings bigint, net_amount decimal(38,2)"
STAMP = "%Y%m%dT%H%M%S%f"
LOAD_DAY = "load_day"


def turnover_measures() -> dict:
    return {"postings": F.count(F.lit(1)), "net_amount": F.sum("amount").cast("decimal(38,2)")}


def latest_postings(spark: SparkSession, root: str) -> LatestTable:
    """The maintained table of latest posting deliveries, partitioned by booking month."""
    return LatestTable(spark, f"{root}/postings", "posting_id", "loaded_at", "month", month_start("booked_at"))


def by_load_day(postings: DataFrame, path: str) -> DataFrame:
    """Store a postings feed in one folder per day of loading and return it with its ``load_day``."""
    feed = postings.select(*POSTING_COLUMNS).withColumn(LOAD_DAY, F.to_date("loaded_at"))
    publish(feed, path, [LOAD_DAY])
    return postings.sparkSession.read.schema(feed.schema).parquet(path)


class NightlyLoad:
    """One maintained load: increments, postings, turnover and the marks of what is committed and merged.

    A mark is an empty file whose name begins with its run time, so creating
    it is one atomic step.  A new instance continues where the marks end.
    """

    def __init__(self, spark: SparkSession, root: str, merge_after: int = 90):
        self.spark = spark
        self.root = root.rstrip("/")
        self.merge_after = merge_after
        self.postings = latest_postings(spark, self.root)
        self.turnover_path = f"{self.root}/turnover"
        merged = max(marker_names(spark, f"{self.root}/_merged"), default="")
        committed = sorted(marker_names(spark, f"{self.root}/_committed"))
        self.last = committed[-1] if committed else None
        self.waiting = [name for name in committed if name > merged]

    def committed_watermark(self) -> dt.datetime | None:
        """The run time of the last committed run, or None before the first."""
        return dt.datetime.strptime(self.last.split("-")[0], STAMP) if self.last else None

    def run(self, source: DataFrame, run_time: dt.datetime, commit: bool = True) -> None:
        """One run: store the rows of (watermark, run_time], then commit.

        A ``source`` from :func:`by_load_day` is read only for the days of that window.
        A run up to a time that is already committed does nothing.  With
        ``commit=False`` the run stops just before committing (as a crash would).
        """
        low = self.committed_watermark()
        if low is not None and run_time <= low:
            return
        name = f"{run_time.strftime(STAMP)}-{uuid.uuid4().hex}"
        # Times without a zone are passed as text, so that no time zone of the machine shifts them.
        day_col = LOAD_DAY if LOAD_DAY in source.columns else None
        rows = extract_increment(source, "loaded_at", low and str(low), str(run_time), day_col).select(*POSTING_COLUMNS)
        rows.write.parquet(f"{self.root}/increments/{name}")
        if not commit:
            return
        create_marker(self.spark, f"{self.root}/_committed", name)
        self.last = name
        self.waiting.append(name)
        if len(self.waiting) >= self.merge_after:
            self.restate_touched_months()

    def restate_touched_months(self) -> None:
        """Merge the waiting increments and restate the months they touch; repeating it after a stop is harmless."""
        if not self.waiting:
            return
        schema = StructType([SCHEMAS["postings"][c] for c in POSTING_COLUMNS])
        batch = self.spark.read.schema(schema).parquet(*[f"{self.root}/increments/{name}" for name in self.waiting])
        if not batch.isEmpty():
            staged = self.postings.merge(batch, f"{self.root}/_stage")
            restate(self.spark, self.turnover_path, staged, "month", ["account_id", "currency"], turnover_measures())
        create_marker(self.spark, f"{self.root}/_merged", self.waiting[-1])
        self.waiting = []

    def turnover(self) -> DataFrame:
        """The account-month turnover as of the last committed run."""
        self.restate_touched_months()
        if not path_exists(self.spark, self.turnover_path):
            return self.spark.createDataFrame([], TURNOVER_SCHEMA)
        return read_aggregate(self.spark, self.turnover_path).select("account_id", "currency", "month", "postings", "net_amount")


def nightly_incremental_load(spark: SparkSession, postings: DataFrame, root: str, run_times: Iterable[dt.datetime],
                             interrupt_at: dt.datetime | None = None) -> DataFrame:
    """Run the load at each of ``run_times`` in order and return the maintained turnover.

    The run at ``interrupt_at`` stops before committing; the load is then
    opened anew and the run repeated, which must change nothing.
    """
    load = NightlyLoad(spark, root)
    feed = by_load_day(postings, f"{load.root}/feeds/{uuid.uuid4().hex}")
    for run_time in run_times:
        if run_time == interrupt_at:
            load.run(feed, run_time, commit=False)
            load = NightlyLoad(spark, root)
        load.run(feed, run_time)
    return load.turnover()
