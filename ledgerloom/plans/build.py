"""One build of the whole warehouse: core, dimensions, facts and aggregate.

Every build writes its tables to folders of its own.  Only when all of them are
finished and their control totals agree does one entry make them current
together, so a failed build leaves readers on the tables of the last good one.
A table is named for the job that also builds it alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.conform import month_start
from ledgerloom.plans.accounts import account_core, account_dimension
from ledgerloom.plans.balances import daily_balance_snapshot
from ledgerloom.plans.calendar import PERIOD_START, YEAR_END
from ledgerloom.plans.holders import account_holder_bridge
from ledgerloom.plans.loans import loan_application_milestones
from ledgerloom.plans.parties import party_core, party_dimension, party_key_map, quarantine_party_rows
from ledgerloom.plans.postings import fx_daily_rate_series
from ledgerloom.plans.warehouse import keyed_posting_fact, turnover_aggregate_from_star
from ledgerloom.sources.publish import new_stamp, publish, release, released
from ledgerloom.sources.readers import Tables
from ledgerloom.util import log

#: Layer of each table that a build reports, in the order of publication.
LAYERS = {
    "load_party_core": "core", "load_account_core": "core",
    "build_party_dimension": "dimension", "build_account_dimension": "dimension", "account_holder_bridge": "dimension",
    "build_posting_fact": "fact", "daily_balance_snapshot": "fact", "loan_application_milestones": "fact",
    "build_turnover_aggregate": "aggregate",
}


class Warehouse:
    """The tables of one release: ``Warehouse(spark, root).build_posting_fact``.

    The release is chosen when the object is made; later releases don't
    change what it reads.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folders = released(spark, root)
        if not self.folders:
            raise FileNotFoundError(f"no warehouse has been released in {root}")

    def __getattr__(self, name: str) -> DataFrame:
        if name not in self.__dict__.get("folders", {}):
            raise AttributeError(name)
        return self.spark.read.parquet(self.folders[name])


def _control(table: DataFrame, name: str, total: Column | None = None) -> DataFrame:
    amount = F.lit(None) if total is None else F.coalesce(F.sum(total), F.lit(0))
    return table.agg(F.lit(name).alias("table_name"), F.lit(LAYERS[name]).alias("layer"), F.count(F.lit(1)).alias("row_count"),
                     amount.cast("decimal(38,2)").alias("control_total"))


def check_totals(controls: DataFrame, t: Tables) -> None:
    """Raise unless the aggregate has the fact's total and the fact one row per posting."""
    found = {row["table_name"]: row for row in controls.collect()}
    fact, aggregate = found["build_posting_fact"], found["build_turnover_aggregate"]
    postings = t.postings.agg(F.count_distinct("posting_id")).first()[0]
    if fact["row_count"] != postings:
        raise ValueError(f"the posting fact has {fact['row_count']} rows for {postings} postings")
    if fact["control_total"] != aggregate["control_total"]:
        raise ValueError(f"the aggregate sums to {aggregate['control_total']}, the posting fact to {fact['control_total']}")


def build_warehouse(t: Tables, root: str, day: str = YEAR_END) -> DataFrame:
    """Build and release all tables below ``root``; return their row counts and control totals.

    Dimensions are built from the published core, the aggregate from the
    published fact.  Party changes that break a rule are listed in
    ``party_quarantine`` and stay in the core.  ``day`` closes the balance
    snapshot and dates the holder bridge.  Besides the reported tables a release
    has ``party_key_map`` (party key of each source record) and
    ``fx_daily_rate_series``.
    """
    spark = t.spark
    stamp = new_stamp()
    folders: dict[str, str] = {}

    def put(name: str, table: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        path = f"{root.rstrip('/')}/{name}/{stamp}"
        publish(table, path, partition_by)
        folders[name] = path
        log.info("%s written to %s", name, path)
        return spark.read.parquet(path)

    extracted = F.trunc("extracted_at", "month")
    parties = put("load_party_core", party_core(t.party_feed, t.code_map).withColumn("extract_month", extracted), ("extract_month",))
    accounts = put("load_account_core", account_core(t.account_feed, t.code_map).withColumn("extract_month", extracted), ("extract_month",))
    put("party_quarantine", quarantine_party_rows(t.party_feed, t.code_map, t.branches)[1])

    party_dim = put("build_party_dimension", party_dimension(parties))
    put("party_key_map", party_key_map(parties, party_dim))
    account_dim = put("build_account_dimension", account_dimension(accounts, t.code_map, t.branches, core=accounts))
    bridge = put("account_holder_bridge", account_holder_bridge(t.account_holders, day))
    put("fx_daily_rate_series", fx_daily_rate_series(t.fx_rates, PERIOD_START, day))

    fact = put("build_posting_fact", keyed_posting_fact(t, account_dim), ("month",))
    snapshot = put("daily_balance_snapshot", daily_balance_snapshot(t.balances, day).withColumn("month", month_start("balance_date")), ("month",))
    loans = put("loan_application_milestones", loan_application_milestones(t.loan_events))
    aggregate = put("build_turnover_aggregate", turnover_aggregate_from_star(fact, account_dim), ("month",))

    last_day = F.when(F.col("balance_date") == F.lit(day).cast("date"), F.col("ledger_balance"))
    controls = put("control_totals", reduce(DataFrame.unionAll, [
        _control(parties, "load_party_core"), _control(accounts, "load_account_core"),
        _control(party_dim, "build_party_dimension"), _control(account_dim, "build_account_dimension"), _control(bridge, "account_holder_bridge"),
        _control(fact, "build_posting_fact", F.col("amount_rub")), _control(snapshot, "daily_balance_snapshot", last_day),
        _control(loans, "loan_application_milestones", F.col("approved_amount")),
        _control(aggregate, "build_turnover_aggregate", F.col("rub_sum"))]))
    check_totals(controls, t)
    release(spark, root, stamp, folders)
    return controls
