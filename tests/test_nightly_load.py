"""The nightly load against a plain recount; all postings here are made up for the test."""

import datetime as dt
from decimal import Decimal

from ledgerloom.plans import maintained
from ledgerloom.plans.nightly import LOAD_DAY, NightlyLoad, by_load_day, latest_postings, nightly_incremental_load
from ledgerloom.session import scratch_path
from ledgerloom.sources.increments import extract_increment
from ledgerloom.sources.publish import publish
from ledgerloom.sources.schemas import SCHEMAS

NIGHTS = [dt.datetime(2024, 3, 1) + dt.timedelta(days=k) for k in range(6)]


def _postings(spark, deliveries):
    """Rows from (posting, account, booking month, amount, night that loads it)."""
    def row(posting, account, month, amount, night):
        values = {"posting_id": posting, "account_id": account, "booked_at": dt.datetime(2024, month, 5), "amount": Decimal(amount),
                  "currency": "RUB", "txn_code": "T", "batch_id": night, "loaded_at": NIGHTS[night]}
        return tuple(values.get(f.name) for f in SCHEMAS["postings"].fields)
    return spark.createDataFrame([row(*d) for d in deliveries], SCHEMAS["postings"])


DELIVERIES = [(1, 1, 2, 10, 0), (2, 1, 2, 5, 1), (2, 1, 2, 5, 1), (3, 2, 1, 7, 3), (1, 1, 2, 12, 4), (4, 1, 2, 1, 5)]


def _figures(turnover):
    return {(r.account_id, r.month.month): (r.postings, int(r.net_amount)) for r in turnover.collect()}


def test_every_night_shows_what_has_arrived_by_then(spark):
    source = _postings(spark, DELIVERIES)
    load = NightlyLoad(spark, scratch_path(spark, "nights"), merge_after=2)
    seen = []
    for night in NIGHTS:
        load.run(source, night)
        seen.append(_figures(load.turnover()))
    assert seen == [{(1, 2): (1, 10)}, {(1, 2): (2, 15)}, {(1, 2): (2, 15)}, {(1, 2): (2, 15), (2, 1): (1, 7)},
                    {(1, 2): (2, 17), (2, 1): (1, 7)}, {(1, 2): (3, 18), (2, 1): (1, 7)}]


def test_stopped_and_repeated_runs_change_nothing(spark):
    source = _postings(spark, DELIVERIES)
    root = scratch_path(spark, "stopped")
    final = {(1, 2): (3, 18), (2, 1): (1, 7)}
    assert _figures(nightly_incremental_load(spark, source, root, NIGHTS, interrupt_at=NIGHTS[3])) == final
    reopened = NightlyLoad(spark, root)
    assert reopened.committed_watermark() == NIGHTS[-1] and not reopened.waiting
    reopened.run(source, NIGHTS[2])
    assert _figures(reopened.turnover()) == final


def test_a_load_without_postings_is_empty(spark):
    load = NightlyLoad(spark, scratch_path(spark, "no-postings"))
    load.run(_postings(spark, []), NIGHTS[0])
    assert load.turnover().count() == 0 and load.committed_watermark() == NIGHTS[0]


def test_a_night_reads_only_the_days_it_loads(spark):
    feed = by_load_day(_postings(spark, DELIVERIES), scratch_path(spark, "feed"))
    rows = extract_increment(feed, "loaded_at", str(NIGHTS[2]), str(NIGHTS[3]), LOAD_DAY)
    assert [r.posting_id for r in rows.collect()] == [3]
    assert len(feed.inputFiles()) > 1
    scan = rows._jdf.queryExecution().executedPlan().toString()
    assert "load_day" in scan.split("PartitionFilters: [")[1].split("]")[0]


def test_merging_reads_the_batch_three_times_at_most(spark):
    root = scratch_path(spark, "merged")
    table = latest_postings(spark, root)
    table.merge(_postings(spark, DELIVERIES[:2]), f"{root}/stage")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    batch = _postings(spark, DELIVERIES[3:])
    table.merge(batch.mapInArrow(counted, batch.schema), f"{root}/stage")
    assert {(r.posting_id, int(r.amount)) for r in table.read().collect()} == {(1, 12), (2, 5), (3, 7), (4, 1)}
    assert read.value <= 3 * len(DELIVERIES[3:])


def test_merged_months_are_moved_to_their_folders_once(spark, monkeypatch):
    moved = []

    def watched(df, path, partition_by=(), mode="errorifexists", clustered=False):
        if partition_by and not clustered:
            moved.append(path)
        publish(df, path, partition_by, mode, clustered)

    monkeypatch.setattr(maintained, "publish", watched)
    root = scratch_path(spark, "moved-once")
    table = latest_postings(spark, root)
    for batch in (DELIVERIES[:4], DELIVERIES[4:]):
        table.merge(_postings(spark, batch), f"{root}/stage")
    assert len(moved) == 2 and all(path.startswith(f"{root}/stage/") for path in moved)
    assert {(r.posting_id, int(r.amount)) for r in table.read().collect()} == {(1, 12), (2, 5), (3, 7), (4, 1)}


def test_clustered_rows_are_written_where_they_are(spark):
    rows = spark.range(0, 8, 1, 8).selectExpr("id", "1 AS month")
    files = {}
    for clustered in (False, True):
        path = scratch_path(spark, "clustered")
        publish(rows, path, ["month"], clustered=clustered)
        files[clustered] = len(spark.read.parquet(path).inputFiles())
    assert files == {False: 1, True: 8}
