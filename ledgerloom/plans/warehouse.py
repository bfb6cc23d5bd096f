"""Publishing jobs: the account and party dimensions, the posting fact, the
daily balance snapshot, the turnover aggregate (build, roll-up, refresh) and
the optimized posting layout.

Tables are written to a warehouse folder given by the caller.  Dimensions
are versioned (written to a new folder, then switched), and a fact is only
published after the dimension it points at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.conform import month_start
from ledgerloom.operators.dimensions import UNKNOWN_KEY
from ledgerloom.operators.tuning import build_aggregate, choose_aggregates, grouping_sizes, optimize_layout, roll_up
from ledgerloom.plans.accounts import (
    ACCOUNT_DIM_COLUMNS, FACT_COLUMNS, account_core, account_dimension, change_horizon, fact_with_regions, posting_fact,
    versions_from_core,
)
from ledgerloom.plans.balances import SNAPSHOT_COLUMNS, daily_balance_snapshot
from ledgerloom.plans.parties import (
    PARTY_DIM_COLUMNS, party_core, party_dimension, party_key_map, quarantine_party_rows,
)
from ledgerloom.plans.postings import latest_in_months
from ledgerloom.session import scratch_path
from ledgerloom.sources.publish import current_version, publish, publish_version
from ledgerloom.sources.readers import Tables
from ledgerloom.util import log


def publish_account_dimension(t: Tables, warehouse: str) -> str:
    """Build the keyed type 2 account dimension from the conformed core and publish a new version."""
    core = account_core(t.account_feed, t.code_map)
    dim = account_dimension(t.account_feed, t.code_map, t.branches, core=core)
    return publish_version(dim, f"{warehouse}/account_dim")


def read_account_dimension(spark: SparkSession, warehouse: str) -> DataFrame:
    return spark.read.parquet(current_version(spark, f"{warehouse}/account_dim")).select(*ACCOUNT_DIM_COLUMNS)


def keyed_posting_fact(t: Tables, account_dim: DataFrame) -> DataFrame:
    """The posting fact against a published account dimension, with its booking ``month``."""
    versions = account_dim.filter(F.col("account_key") != UNKNOWN_KEY).select("account_key", "account_id", "valid_from", "valid_to")
    return posting_fact(t.postings, t.code_map, t.fx_rates, versions, ["account_key"]).select(*FACT_COLUMNS, "month")


def publish_posting_fact(t: Tables, warehouse: str) -> str:
    """Build the posting fact against the published account dimension and publish it by booking month.

    Raises if the account dimension has not been published yet.  Logs the
    number of postings that fell to the unknown account member.
    """
    spark = t.spark
    if current_version(spark, f"{warehouse}/account_dim") is None:
        raise RuntimeError("publish the account dimension before the posting fact")
    fact = keyed_posting_fact(t, read_account_dimension(spark, warehouse))
    path = publish_version(fact, f"{warehouse}/posting_fact", ["month"])
    unknown = spark.read.parquet(path).filter(F.col("account_key") == UNKNOWN_KEY).count()
    log.info("posting fact published to %s; %d postings with unknown account", path, unknown)
    return path


def build_account_dimension(spark: SparkSession, base_dir: str, warehouse: str) -> DataFrame:
    """Publish the account dimension and return it as readers see it."""
    publish_account_dimension(Tables(spark, base_dir), warehouse)
    return read_account_dimension(spark, warehouse)


def build_posting_fact(spark: SparkSession, base_dir: str, warehouse: str) -> DataFrame:
    """Publish the account dimension, then the posting fact; return the fact."""
    t = Tables(spark, base_dir)
    publish_account_dimension(t, warehouse)
    path = publish_posting_fact(t, warehouse)
    return spark.read.parquet(path).select(*FACT_COLUMNS)


def build_party_dimension(spark: SparkSession, base_dir: str, warehouse: str) -> DataFrame:
    """Publish the integrated party dimension and the ref-to-key map.

    Changes without a tax number are written to the quarantine first; the
    dimension is keyed in tax_id order, so rebuilding gives the same keys.
    """
    t = Tables(spark, base_dir)
    _, quarantined = quarantine_party_rows(t.party_feed, t.code_map, t.branches)
    publish(quarantined.filter(F.array_contains("reasons", "missing_tax_id")), f"{warehouse}/party_quarantine", mode="overwrite")
    core = party_core(t.party_feed, t.code_map)
    dim_path = publish_version(party_dimension(core), f"{warehouse}/party_dim")
    dim = spark.read.parquet(dim_path)
    publish_version(party_key_map(core, dim), f"{warehouse}/party_key_map")
    return dim.select(*PARTY_DIM_COLUMNS)


def build_daily_balance_snapshot(spark: SparkSession, base_dir: str, warehouse: str, end: str) -> DataFrame:
    """Publish the daily balance snapshot partitioned by month of balance date."""
    snap = daily_balance_snapshot(Tables(spark, base_dir).balances, end).withColumn("month", month_start("balance_date"))
    path = publish_version(snap, f"{warehouse}/daily_balance_snapshot", ["month"])
    return spark.read.parquet(path).select(*SNAPSHOT_COLUMNS)


AGG_GRAIN = ["region_name", "product_family", "channel", "month"]
AGG_COLUMNS = AGG_GRAIN + ["postings", "rub_count", "rub_sum", "rub_min", "rub_max"]
def agg_measures() -> dict:
    """The stored, mergeable measures of the turnover aggregate."""
    return {
        "postings": ("count", F.lit(1)),
        "rub_count": ("count", F.col("amount_rub")),
        "rub_sum": ("sum", F.col("amount_rub")),
        "rub_min": ("min", F.col("amount_rub")),
        "rub_max": ("max", F.col("amount_rub")),
    }


def _finish_agg(agg: DataFrame) -> DataFrame:
    return agg.select(*AGG_GRAIN, F.col("postings").cast("bigint"), F.col("rub_count").cast("bigint"),
                      F.coalesce(F.col("rub_sum"), F.lit(0)).cast("decimal(38,2)").alias("rub_sum"),
                      F.col("rub_min").cast("decimal(38,2)"), F.col("rub_max").cast("decimal(38,2)"))


def turnover_aggregate(fact: DataFrame) -> DataFrame:
    """Mergeable summary of the posting fact at region, family, channel and month grain."""
    return _finish_agg(build_aggregate(fact, AGG_GRAIN, agg_measures()))


def turnover_aggregate_from_star(fact: DataFrame, account_dim: DataFrame) -> DataFrame:
    """The same summary from the published posting fact and account dimension.

    Postings are summed per account version before the dimension is joined,
    so an account with very many postings is one row per channel and month by then.
    """
    per_account = build_aggregate(fact, ["account_key", "channel", "month"], agg_measures())
    # A stored dimension is far smaller than its rows: without the hint Spark would broadcast all account versions.
    named = per_account.join(account_dim.select("account_key", "region_name", "product_family").hint("merge"), "account_key", "left")
    return _finish_agg(roll_up(named, AGG_GRAIN, {name: kind for name, (kind, _) in agg_measures().items()}))


def build_turnover_aggregate(spark: SparkSession, base_dir: str, warehouse: str) -> DataFrame:
    """Store the turnover aggregate partitioned by month and return it."""
    agg = turnover_aggregate(fact_with_regions_t(spark, base_dir))
    path = f"{warehouse}/turnover_agg"
    publish(agg.withColumn("is_tombstone", F.lit(False)), path, ["month"], mode="errorifexists")
    return read_turnover_aggregate(spark, path)


def fact_with_regions_t(spark: SparkSession, base_dir: str, postings: DataFrame | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    return fact_with_regions(postings if postings is not None else t.postings, t.account_feed, t.code_map, t.branches,
                             t.fx_rates, ("region_name", "product_family"))


def read_turnover_aggregate(spark: SparkSession, path: str) -> DataFrame:
    """The stored aggregate without tombstones of emptied months."""
    return spark.read.parquet(path).filter(~F.col("is_tombstone")).select(*AGG_COLUMNS)


def roll_up_turnover_aggregate(agg: DataFrame) -> DataFrame:
    """Turnover by region and quarter answered from the stored aggregate alone."""
    a = agg.withColumn("year", F.year("month")).withColumn("quarter", F.quarter("month"))
    out = roll_up(a, ["region_name", "year", "quarter"],
                  {"postings": "count", "rub_count": "count", "rub_sum": "sum", "rub_min": "min", "rub_max": "max"})
    return out.select("region_name", F.col("year").cast("int"), F.col("quarter").cast("int"),
                      F.col("postings").cast("bigint"), F.col("rub_count").cast("bigint"),
                      F.col("rub_sum").cast("decimal(38,2)"), "rub_min", "rub_max",
                      F.when(F.col("rub_count") > 0, F.col("rub_sum").cast("double") / F.col("rub_count")).alias("avg_rub"))


def touched_months(postings: DataFrame, batch: DataFrame) -> DataFrame:
    """Booking months of a batch's postings and of earlier deliveries of the same posting_ids."""
    ids = batch.select("posting_id").distinct()
    earlier = postings.join(ids, "posting_id", "left_semi")
    return (batch.select(month_start("booked_at").alias("month"))
            .unionByName(earlier.select(month_start("booked_at").alias("month"))).distinct())


def refresh_turnover_aggregate_at(spark: SparkSession, base_dir: str, agg_path: str, batch: DataFrame,
                                  postings: DataFrame) -> None:
    """Replace only the month partitions a batch touches, recomputed from all postings.

    A touched month left without facts is replaced by a tombstone row, so
    its old figures disappear even though partition overwrite never deletes
    a partition that receives no rows.  Applying the same batch again
    rewrites the same partitions with the same rows.
    """
    months = touched_months(postings, batch)
    # Only postings that now belong to a touched month are converted and looked up again.
    current = latest_in_months(postings, months)
    staged = scratch_path(spark, "turnover_refresh")
    publish(turnover_aggregate(fact_with_regions_t(spark, base_dir, current)).withColumn("is_tombstone", F.lit(False)), staged)
    fresh = spark.read.parquet(staged)
    empty = months.join(fresh.select("month").distinct(), "month", "left_anti")
    tomb = empty.select(*[F.lit(None).cast(fresh.schema[c].dataType).alias(c) for c in AGG_GRAIN[:-1]], "month",
                        *[F.lit(None).cast(fresh.schema[c].dataType).alias(c) for c in AGG_COLUMNS[4:]],
                        F.lit(True).alias("is_tombstone"))
    publish(fresh.unionByName(tomb), agg_path, ["month"], mode="replace_partitions")


def refresh_turnover_aggregate(spark: SparkSession, base_dir: str, warehouse: str, cutoff: str) -> DataFrame:
    """Store the aggregate of postings loaded before ``cutoff``, then refresh it with the rest."""
    t = Tables(spark, base_dir)
    before = t.postings.filter(F.col("loaded_at") < F.lit(cutoff).cast("timestamp_ntz"))
    batch = t.postings.filter(F.col("loaded_at") >= F.lit(cutoff).cast("timestamp_ntz"))
    path = f"{warehouse}/turnover_agg"
    publish(turnover_aggregate(fact_with_regions_t(spark, base_dir, before)).withColumn("is_tombstone", F.lit(False)),
            path, ["month"], mode="errorifexists")
    refresh_turnover_aggregate_at(spark, base_dir, path, batch, t.postings)
    return read_turnover_aggregate(spark, path)


SUMMARY_ATTRIBUTES = ["date_key", "branch_code", "product_family", "channel", "txn_category"]


def choose_stored_aggregates(t: Tables) -> DataFrame:
    """Every possible summary of the posting fact with its size, and the order in which storing them pays.

    One row per subset of date, branch, product family, channel and
    transaction category.  ``step`` is 0 for the full summary and NULL for those never stored.
    """
    versions = versions_from_core(account_core(t.account_feed, t.code_map), carry=True)
    fact = posting_fact(t.postings, t.code_map, t.fx_rates, versions, ["branch_code", "product_family"], change_horizon(t.account_feed))
    sizes = grouping_sizes(fact, SUMMARY_ATTRIBUTES)
    steps = {subset: (step, saved) for step, (subset, saved) in enumerate(choose_aggregates(sizes))}
    rows = [(",".join(subset), n, *steps.get(subset, (None, None))) for subset, n in sizes.items()]
    return t.spark.createDataFrame(rows, "attributes string, row_count bigint, step int, saved_rows bigint")


def optimize_posting_layout(spark: SparkSession, base_dir: str, warehouse: str, month_from: str, month_to: str) -> DataFrame:
    """Rewrite the posting fact by month, sorted by account and time, and read one month back.

    The rewritten table goes to a new folder (never the one being read);
    reading back filters on the partition column (pruning whole folders)
    and on booked_at (row-group skipping inside the sorted files).
    """
    fact_path = current_version(spark, f"{warehouse}/posting_fact")
    if fact_path is None:
        build_posting_fact(spark, base_dir, warehouse)
        fact_path = current_version(spark, f"{warehouse}/posting_fact")
    fact = spark.read.parquet(fact_path)
    target = f"{warehouse}/posting_fact_layout"
    optimize_layout(fact, target, partition_by=["month"], sort_by=["account_key", "booked_at"])
    lo = F.lit(month_from).cast("timestamp_ntz")
    hi = F.lit(month_to).cast("timestamp_ntz")
    months = (F.col("month") >= F.lit(month_from).cast("date")) & (F.col("month") < F.lit(month_to).cast("date"))
    out = spark.read.parquet(target).filter(months & (F.col("booked_at") >= lo) & (F.col("booked_at") < hi))
    return out.select(*FACT_COLUMNS)
