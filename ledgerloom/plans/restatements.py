"""Why turnover differs today from what was reported when its month was closed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.conform import clean_code, month_start
from ledgerloom.operators.facts import lookup_as_of
from ledgerloom.plans.accounts import account_versions, branch_lookup, change_horizon, distinct_changes
from ledgerloom.plans.oracle import FACT
from ledgerloom.plans.postings import attach_rates, to_rub
from ledgerloom.sources.readers import Tables

CLOSING_DAY = 5


def closing_time(month: Column) -> Column:
    """When a month is closed: the start of the fifth day of the next one."""
    return F.date_add(F.add_months(month, 1), CLOSING_DAY - 1).cast("timestamp_ntz")


def account_branches_at_close(account_feed: DataFrame, last_month) -> DataFrame:
    """The branch of every account during each month, as known when that month was closed.

    Returns ``account_id, month, valid_from, valid_to, branch_code``.  A change
    counts for a month if it was extracted before the close.  It is listed
    only for months that a later change, known by then, does not cover
    from their first moment; so there are about as many rows as months in which the versions are valid,
    not all changes again for every month.
    """
    changed_in = month_start("changed_at")
    known_from = F.trunc(F.date_sub(F.to_date("extracted_at"), CLOSING_DAY - 1), "month")
    covers_from = F.when(F.col("changed_at") == changed_in.cast("timestamp_ntz"), changed_in).otherwise(F.add_months(changed_in, 1))
    in_order = Window.partitionBy("account_id").orderBy("changed_at", "change_id")
    changes = distinct_changes(account_feed).select(
        "account_id", "changed_at", "change_id", "op", clean_code("branch_code").alias("branch_code"),
        F.greatest(changed_in, known_from).alias("first_month"), F.greatest(covers_from, known_from).alias("covers_from"))
    changes = changes.withColumn("covered_from", F.min("covers_from").over(in_order.rowsBetween(1, Window.unboundedFollowing)))
    end = F.least(F.add_months("covered_from", -1), F.lit(last_month).cast("date"))
    monthly = (changes.filter(F.col("first_month") <= end)
               .withColumn("month", F.explode(F.sequence("first_month", end, F.expr("interval 1 month")))))
    within = Window.partitionBy("account_id", "month").orderBy("changed_at", "change_id")
    return (monthly.withColumn("valid_to", F.lead("changed_at").over(within)).filter(F.col("op") != "D")
            .select("account_id", "month", F.col("changed_at").alias("valid_from"), "valid_to", "branch_code"))


def turnover_restatement_audit(t: Tables) -> DataFrame:
    """Regional turnover as reported at month close and as it is today, with the causes of the difference.

    ``late_rub`` comes from postings first delivered after the close,
    ``corrected_rub`` from amounts delivered anew since then; the rest,
    ``moved_rub``, from accounts or postings that count elsewhere today.  Rates,
    codes and branches are today's in both figures.  All months are
    rebuilt in one pass: each posting is compared with its own latest delivery before
    the close of its month.
    """
    deliveries = t.postings.dropDuplicates(["posting_id", "loaded_at"]).select(
        "posting_id", "account_id", "booked_at", "loaded_at", "amount", F.upper(F.trim("currency")).alias("currency"),
        F.to_date("booked_at").alias("booked_date"), month_start("booked_at").alias("booked_month"))
    deliveries = attach_rates(deliveries, "currency", "booked_date", t.fx_rates).withColumn("amount_rub", F.coalesce(to_rub(), F.lit(0)))
    months = F.collect_set("booked_month").over(Window.partitionBy("posting_id"))
    state = F.struct("account_id", "booked_at", "booked_month", "amount_rub")
    before_close = F.when(F.col("loaded_at") < closing_time(F.col("month")), F.col("loaded_at"))
    states = (deliveries.select("*", months.alias("months")).select("*", F.explode("months").alias("month"))
              .groupBy("posting_id", "month").agg(F.max_by(state, "loaded_at").alias("now"), F.max_by(state, before_close).alias("then")))

    regions = branch_lookup(t.branches).select("branch_code", "region_name")
    now = states.filter(F.col("now.booked_month") == F.col("month")).select("month", "now.account_id", "now.booked_at", "now.amount_rub", "then")
    now = lookup_as_of(now, account_versions(t.account_feed), "account_id", "booked_at", take=["branch_code"], horizon=change_horizon(t.account_feed))
    nothing = F.lit(0).cast("decimal(38,2)")
    current = now.join(regions, "branch_code", "left").select(
        "region_name", "month", nothing.alias("reported_rub"), F.when(F.col("then").isNull(), F.col("amount_rub")).alias("late_rub"),
        (F.col("amount_rub") - F.col("then.amount_rub")).alias("corrected_rub"), F.col("amount_rub").alias("current_rub"))

    then = states.filter(F.col("then.booked_month") == F.col("month")).select("month", "then.account_id", "then.booked_at", "then.amount_rub")
    last_month = t.postings.agg(F.max(month_start("booked_at"))).first()[0]
    known = account_branches_at_close(t.account_feed, last_month).withColumnsRenamed({"account_id": "of", "month": "of_month"})
    in_force = ((F.col("account_id") == F.col("of")) & (F.col("month") == F.col("of_month")) & (F.col("booked_at") >= F.col("valid_from"))
                & (F.col("valid_to").isNull() | (F.col("booked_at") < F.col("valid_to"))))
    reported = then.join(known, in_force, "left").join(regions, "branch_code", "left").select(
        "region_name", "month", F.col("amount_rub").alias("reported_rub"), nothing.alias("late_rub"), nothing.alias("corrected_rub"),
        nothing.alias("current_rub"))

    parts = ["reported_rub", "late_rub", "corrected_rub", "current_rub"]
    sums = current.unionByName(reported).groupBy("region_name", "month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,2)").alias(c) for c in parts])
    moved = F.col("current_rub") - F.col("reported_rub") - F.col("late_rub") - F.col("corrected_rub")
    return sums.select("region_name", "month", "reported_rub", "late_rub", "corrected_rub", moved.cast("decimal(38,2)").alias("moved_rub"), "current_rub")


#: The audit as plain SQL over the landed tables, each month rebuilt by itself.
RESTATEMENT_SQL = "WITH " + FACT + """,
months AS (SELECT DISTINCT CAST(date_trunc('month', booked_at) AS DATE) AS m FROM postings),
closes AS (SELECT m, CAST(m + INTERVAL 1 MONTH + INTERVAL 4 DAY AS TIMESTAMP) AS closed_at FROM months),
seen AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT c.m, c.closed_at, p.*, CAST(p.booked_at AS DATE) AS booked_date,
           row_number() OVER (PARTITION BY c.m, p.posting_id ORDER BY p.loaded_at DESC) AS rn
    FROM closes c JOIN postings p ON p.loaded_at < c.closed_at)
  WHERE rn = 1),
seen_rub AS (
  SELECT seen.*, coalesce(CAST(round(amount * CASE WHEN seen.currency = 'RUB' THEN CAST(1 AS DECIMAL(18,6)) ELSE r.rate END, 2) AS DECIMAL(38,2)), 0) AS rub
  FROM seen ASOF LEFT JOIN r ON r.currency = seen.currency AND seen.booked_date >= r.rate_date),
states AS (
  SELECT * FROM (
    SELECT s.m, s.posting_id, s.rub, a.op, NULLIF(upper(trim(a.branch_code)), '') AS branch_code,
           row_number() OVER (PARTITION BY s.m, s.posting_id ORDER BY a.changed_at DESC, a.change_id DESC) AS rn
    FROM seen_rub s LEFT JOIN (SELECT DISTINCT * FROM account_feed) a
      ON a.account_id = s.account_id AND a.changed_at <= s.booked_at AND a.extracted_at < s.closed_at
    WHERE CAST(date_trunc('month', s.booked_at) AS DATE) = s.m)
  WHERE rn = 1),
reported AS (
  SELECT b.region_name, s.m AS month, sum(s.rub) AS reported_rub
  FROM states s LEFT JOIN blook b ON s.op <> 'D' AND b.branch_code = s.branch_code GROUP BY ALL),
today AS (
  SELECT f.region_name, f.month, sum(coalesce(f.amount_rub, 0)) AS current_rub,
         sum(CASE WHEN s.posting_id IS NULL THEN coalesce(f.amount_rub, 0) ELSE 0 END) AS late_rub,
         sum(CASE WHEN s.posting_id IS NOT NULL THEN coalesce(f.amount_rub, 0) - s.rub ELSE 0 END) AS corrected_rub
  FROM fact f LEFT JOIN seen_rub s ON s.m = f.month AND s.posting_id = f.posting_id GROUP BY ALL),
j AS (
  SELECT coalesce(t.region_name, r.region_name) AS region_name, coalesce(t.month, r.month) AS month, coalesce(reported_rub, 0) AS reported_rub,
         coalesce(late_rub, 0) AS late_rub, coalesce(corrected_rub, 0) AS corrected_rub, coalesce(current_rub, 0) AS current_rub
  FROM today t FULL JOIN reported r ON r.region_name IS NOT DISTINCT FROM t.region_name AND r.month = t.month)
SELECT region_name, month, reported_rub, late_rub, corrected_rub, current_rub - reported_rub - late_rub - corrected_rub AS moved_rub, current_rub FROM j"""
