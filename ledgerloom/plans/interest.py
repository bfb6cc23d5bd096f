"""Monthly interest on account balances at the rate in force each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.conform import month_start, round_money
from ledgerloom.operators.core import latest
from ledgerloom.plans.balances import balance_reports
from ledgerloom.plans.oracle import SNAPSHOT


def daily_rates(account_feed: DataFrame) -> DataFrame:
    """``account_id, day, terms``: the yearly rate in percent from that day on, one row per day with a change.

    A rate counts from the day of its change, however late it was delivered.
    ``terms`` is a struct, so that "no rate any more" differs from "no change".
    """
    changes = account_feed.withColumn("day", F.to_date("changed_at"))
    last = latest(changes, ["account_id", "day"], ["changed_at", "change_id"])
    return last.select("account_id", "day", F.struct(F.when(F.col("op") != "D", F.col("rate_pct")).alias("rate")).alias("terms"))


def monthly_interest_accrual(balances: DataFrame, account_feed: DataFrame, end: str) -> DataFrame:
    """Interest per account, currency and month, from each account's first balance report through ``end``.

    Balances and rates change on few days.  Both kinds of change form one
    timeline per account, whose stretches of equal balance and rate are cut at
    month ends and weighted by their days, so single days are never built.
    A timeline has at most two rows per calendar day.  Days without a rate
    earn nothing; negative balances give negative interest.
    """
    last_day = F.lit(end).cast("date")
    held = balance_reports(balances).select("account_id", F.col("balance_date").alias("day"), F.struct("ledger_balance", "currency").alias("held"))
    changes = held.unionByName(daily_rates(account_feed), allowMissingColumns=True).filter(F.col("day") <= last_day)
    # Rows of the same day see each other's values; all but one of them last no day.
    by_day = Window.partitionBy("account_id").orderBy("day")
    stretches = changes.select("account_id", F.col("day").alias("since"), F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), last_day).alias("until"),
                               F.last("held", ignorenulls=True).over(by_day).alias("held"), F.last("terms", ignorenulls=True).over(by_day).alias("terms"))
    stretches = stretches.filter(F.col("held").isNotNull() & (F.col("until") >= F.col("since")))
    months = F.sequence(month_start("since"), month_start("until"), F.expr("interval 1 month"))
    parts = stretches.select("account_id", "held.*", "terms.rate", "since", "until", F.explode(months).alias("month"))
    days = F.datediff(F.least("until", F.last_day("month")), F.greatest("since", "month")) + 1
    parts = parts.withColumn("days", days)
    totals = parts.groupBy("account_id", "currency", "month").agg(
        F.sum("days").cast("int").alias("days"),
        F.coalesce(F.sum(F.when(F.col("rate").isNotNull(), F.col("days"))), F.lit(0)).cast("int").alias("rated_days"),
        F.coalesce(F.sum(F.col("ledger_balance") * F.col("rate") * F.col("days")), F.lit(0)).alias("total"))
    # A month's total stays below 10^22, so 28 digits hold it and leave the quotient 11 decimals: enough to round it only once.
    year_days = F.dayofyear(F.make_date(F.year("month"), F.lit(12), F.lit(31)))
    interest = F.col("total").cast("decimal(28,5)") / (year_days * 100).cast("decimal(5,0)")
    return totals.select("account_id", "currency", "month", "days", "rated_days", round_money(interest).alias("interest"))


#: The accrual as plain SQL over the landed tables, day by day and in whole numbers.
MONTHLY_INTEREST_SQL = "WITH " + SNAPSHOT + """,
rates AS (SELECT account_id, CAST(changed_at AS DATE) AS day, CASE WHEN op <> 'D' THEN rate_pct END AS rate FROM account_feed
          QUALIFY row_number() OVER (PARTITION BY account_id, CAST(changed_at AS DATE) ORDER BY changed_at DESC, change_id DESC) = 1),
rated AS (SELECT s.account_id, s.currency, s.balance_date, s.ledger_balance, r.rate
          FROM snap s ASOF LEFT JOIN rates r ON r.account_id = s.account_id AND s.balance_date >= r.day),
sums AS (SELECT account_id, currency, CAST(date_trunc('month', balance_date) AS DATE) AS month, CAST(count(*) AS INTEGER) AS days,
                CAST(count(rate) AS INTEGER) AS rated_days,
                CAST(coalesce(sum(CAST(ledger_balance * 100 AS HUGEINT) * CAST(rate * 1000 AS HUGEINT)), 0) AS HUGEINT) AS total,
                CAST(100000 * dayofyear(make_date(year(any_value(balance_date)), 12, 31)) AS HUGEINT) AS per_cent
         FROM rated GROUP BY 1, 2, 3)
SELECT account_id, currency, month, days, rated_days,
       CAST(CAST(sign(total) * ((2 * abs(total) + per_cent) // (2 * per_cent)) AS DECIMAL(36,0)) * 0.01 AS DECIMAL(38,2)) AS interest
FROM sums"""
