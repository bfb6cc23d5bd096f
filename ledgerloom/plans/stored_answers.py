"""Questions answered from tables that were stored for them: active accounts from
mergeable counts, turnover per account version from tables divided alike, and
what such tables save."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.olap import subtotals
from ledgerloom.operators.tuning import build_aggregate, store_divided
from ledgerloom.plans import warehouse
from ledgerloom.plans.accounts import FACT_COLUMNS
from ledgerloom.plans.oracle import FACT, FACT_KEYED
from ledgerloom.sources.publish import current_version, publish
from ledgerloom.sources.readers import Tables


def store_monthly_activity(fact: DataFrame, path: str) -> None:
    """Store postings and mergeable counts of active accounts per region and month.

    ``fact`` has ``region_name, month, dim_account_id``.
    """
    monthly = build_aggregate(fact, ["region_name", "month"], {
        "postings": ("count", F.lit(1)), "active_accounts": ("distinct", F.col("dim_account_id"))})
    publish(monthly, path)


def active_accounts_by_period(monthly: DataFrame) -> DataFrame:
    """Active accounts per month, quarter and year, by region and over all regions, from the stored counts alone.

    An account counts once however many months or regions of the period it was active in.
    """
    kinds = F.array(*[F.struct(F.lit(kind).alias("period_kind"), F.trunc("month", kind).alias("period_start")) for kind in ("month", "quarter", "year")])
    rows = monthly.select("region_name", "postings", "active_accounts", F.inline(kinds))
    period = ["period_kind", "period_start"]
    both = subtotals(rows, [*period, "region_name"], {
        "postings": F.sum("postings"), "active_accounts": F.hll_sketch_estimate(F.hll_union_agg("active_accounts")).cast("double")},
        kind="sets", sets=[[*period, "region_name"], period])
    return both.select(*period, (F.col("level") > 0).alias("all_regions"), "region_name", "postings", "active_accounts")


def turnover_by_account_version(fact: DataFrame, account_dim: DataFrame, target: str, buckets: int = 64) -> DataFrame:
    """Postings, turnover and first and last booking of every account version, from tables stored by account key.

    Versions without postings are kept, and so is the unknown account.
    """
    facts, accounts = store_divided(fact, account_dim, "account_key", "posting_id", buckets, target)
    keys = ["account_key", "part"]
    sums = facts.groupBy(*keys).agg(F.count(F.lit(1)).alias("postings"), F.sum("amount_rub").alias("net_rub"),
                                    F.min("booked_at").alias("first_booked_at"), F.max("booked_at").alias("last_booked_at"))
    joined = accounts.select(*keys, "account_id", "owner_ref", "status").join(sums, keys, "left")
    return joined.groupBy("account_key").agg(
        F.first("account_id").alias("account_id"), F.first("owner_ref").alias("owner_ref"), F.first("status").alias("status"),
        F.coalesce(F.sum("postings"), F.lit(0)).cast("bigint").alias("postings"),
        F.coalesce(F.sum("net_rub"), F.lit(0)).cast("decimal(38,2)").alias("net_rub"),
        F.min("first_booked_at").alias("first_booked_at"), F.max("last_booked_at").alias("last_booked_at"))


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two tables hold the same rows equally often, in any order."""
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _seconds(work) -> float:
    began = time.monotonic()
    work()
    return time.monotonic() - began


def _computed(df: DataFrame):
    return lambda: df.write.format("noop").mode("overwrite").save()


def measure_optimizations(spark: SparkSession, base_dir: str, root: str, cutoff: str) -> DataFrame:
    """Answer three questions with and without an optimization, compare the answers and take the times.

    ``aggregate``: turnover by region and quarter from the posting fact, and from the stored
    summary.  ``layout``: the postings of one month from the fact as first
    published, and from its rewritten copy.  ``refresh``: the summary after a
    batch of postings loaded from ``cutoff`` on, by a full rebuild, and by renewing the months it touches.
    """
    t = Tables(spark, base_dir)
    warehouse.build_posting_fact(spark, base_dir, root)
    fact = spark.read.parquet(current_version(spark, f"{root}/posting_fact"))
    accounts = warehouse.read_account_dimension(spark, root)
    warehouse.optimize_posting_layout(spark, base_dir, root, "2024-03-01", "2024-04-01")
    summary = warehouse.build_turnover_aggregate(spark, base_dir, root)

    loaded_later = F.col("loaded_at") >= F.lit(cutoff).cast("timestamp_ntz")
    renewed = f"{root}/renewed_summary"
    earlier = warehouse.fact_with_regions_t(spark, base_dir, t.postings.filter(~loaded_later))
    publish(warehouse.turnover_aggregate(earlier).withColumn("is_tombstone", F.lit(False)), renewed, ["month"])

    booked = F.col("booked_at")
    in_month = (booked >= F.lit("2024-03-01").cast("timestamp_ntz")) & (booked < F.lit("2024-04-01").cast("timestamp_ntz"))
    rewritten = spark.read.parquet(f"{root}/posting_fact_layout").filter(F.col("month") == F.lit("2024-03-01").cast("date"))
    pairs = {
        "aggregate": (warehouse.roll_up_turnover_aggregate(warehouse.turnover_aggregate_from_star(fact, accounts)),
                      warehouse.roll_up_turnover_aggregate(summary)),
        "layout": (fact.select(*FACT_COLUMNS).filter(in_month), rewritten.filter(in_month).select(*FACT_COLUMNS)),
    }
    rows = [(name, plain.count(), same_rows(plain, fast), _seconds(_computed(plain)), _seconds(_computed(fast)))
            for name, (plain, fast) in pairs.items()]

    rebuilt = f"{root}/rebuilt_summary"
    whole = warehouse.turnover_aggregate(warehouse.fact_with_regions_t(spark, base_dir)).withColumn("is_tombstone", F.lit(False))
    plain_seconds = _seconds(lambda: publish(whole, rebuilt, ["month"]))
    fast_seconds = _seconds(lambda: warehouse.refresh_turnover_aggregate_at(spark, base_dir, renewed, t.postings.filter(loaded_later), t.postings))
    plain, fast = (warehouse.read_turnover_aggregate(spark, path) for path in (rebuilt, renewed))
    rows.append(("refresh", plain.count(), same_rows(plain, fast), plain_seconds, fast_seconds))
    return spark.createDataFrame(rows, "optimization string, answer_rows bigint, same_answer boolean, plain_seconds double, optimized_seconds double")


#: Turnover per account version as plain SQL over the landed tables.
TURNOVER_BY_VERSION_SQL = "WITH " + FACT_KEYED + "," + """
keyed AS (
  SELECT CAST(row_number() OVER (ORDER BY account_id, valid_from) AS BIGINT) AS account_key, account_id, owner_ref, status FROM v
  UNION ALL SELECT -1, NULL, NULL, NULL)
SELECT k.account_key, k.account_id, k.owner_ref, k.status, count(fk.posting_id) AS postings,
       CAST(coalesce(sum(fk.amount_rub), 0) AS DECIMAL(38,2)) AS net_rub, min(fk.booked_at) AS first_booked_at, max(fk.booked_at) AS last_booked_at
FROM keyed k LEFT JOIN fk ON fk.account_key = k.account_key GROUP BY ALL"""


#: Exact counts of active accounts as plain SQL over the landed tables.
ACTIVE_ACCOUNTS_SQL = "WITH " + FACT + """,
periods AS (
  SELECT kind, CAST(date_trunc(kind, booked_at) AS DATE) AS start, region_name, dim_account_id
  FROM fact, (SELECT unnest(['month', 'quarter', 'year']) AS kind))
SELECT kind AS period_kind, start AS period_start, grouping(region_name) = 1 AS all_regions, region_name, count(*) AS postings,
       CAST(count(DISTINCT dim_account_id) AS DOUBLE) AS active_accounts
FROM periods GROUP BY GROUPING SETS ((kind, start, region_name), (kind, start))"""
