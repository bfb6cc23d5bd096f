"""Daily revaluation of foreign-currency balances in roubles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.conform import round_money
from ledgerloom.plans.balances import balance_reports
from ledgerloom.plans.oracle import RATE_POINTS, SNAPSHOT
from ledgerloom.plans.postings import fx_daily_rate_series


def rates_with_yesterday(fx_rates: DataFrame, start: str, end: str) -> DataFrame:
    """``currency, day, rate, rate_before``: each day's rate and that of the day before.

    One row per currency and calendar day, however many balances there are.
    """
    series = fx_daily_rate_series(fx_rates, start, end).select("currency", "day", "rate")
    return series.withColumn("rate_before", F.lag("rate").over(Window.partitionBy("currency").orderBy("day")))


def fx_revaluation_daily(balances: DataFrame, fx_rates: DataFrame, end: str) -> DataFrame:
    """Foreign balances in roubles for every day through ``end``, with the day's gain from the change of rate.

    The gain is earned on the balance carried over from the day before.  It is
    0 where the account had none in this currency, and NULL without
    a rate on either day.  Yesterday's balance differs from today's only on
    the day of a report, so it is taken from the report before; the days
    in between need no window.
    """
    by_day = Window.partitionBy("account_id").orderBy("balance_date")
    reports = (balance_reports(balances).filter(F.col("balance_date") <= F.lit(end).cast("date"))
               .select("account_id", "balance_date", "currency", "ledger_balance", F.lead("balance_date").over(by_day).alias("next_date"),
                       F.when(F.lag("currency").over(by_day) == F.col("currency"), F.lag("ledger_balance").over(by_day)).alias("balance_before"))
               .filter(F.col("currency") != "RUB"))
    last = F.coalesce(F.date_sub("next_date", 1), F.lit(end).cast("date"))
    days = reports.select("account_id", "currency", "ledger_balance", F.explode(F.sequence("balance_date", last)).alias("day"),
                          "balance_date", "balance_before")
    carried = F.when(F.col("day") == F.col("balance_date"), F.col("balance_before")).otherwise(F.col("ledger_balance"))

    first = balances.agg(F.date_sub(F.min("balance_date"), 1).cast("string")).first()[0] or end
    valued = days.withColumn("carried", carried).join(rates_with_yesterday(fx_rates, min(first, end), end), ["currency", "day"], "left")

    def roubles(balance: str, rate: str) -> Column:
        return round_money(F.col(balance) * F.col(rate)).cast("decimal(38,2)")

    gain = F.when(F.col("carried").isNull(), F.lit(0)).otherwise(roubles("carried", "rate") - roubles("carried", "rate_before"))
    return valued.select("account_id", F.col("day").alias("balance_date"), "currency", "ledger_balance", "rate",
                         roubles("ledger_balance", "rate").alias("balance_rub"), gain.cast("decimal(38,2)").alias("fx_gain_rub"))


#: The revaluation as plain SQL over the landed tables.
FX_REVALUATION_SQL = "WITH " + SNAPSHOT + "," + RATE_POINTS + """,
s AS (SELECT *, CAST(balance_date - INTERVAL 1 DAY AS DATE) AS day_before FROM snap),
x AS (SELECT s.*, r.rate FROM s ASOF LEFT JOIN r ON r.currency = s.currency AND s.balance_date >= r.rate_date),
y AS (SELECT x.*, r.rate AS rate_before FROM x ASOF LEFT JOIN r ON r.currency = x.currency AND x.day_before >= r.rate_date)
SELECT y.account_id, y.balance_date, y.currency, y.ledger_balance, y.rate,
       CAST(round(y.ledger_balance * y.rate, 2) AS DECIMAL(38,2)) AS balance_rub,
       CASE WHEN o.account_id IS NULL THEN 0
            ELSE CAST(round(o.ledger_balance * y.rate, 2) - round(o.ledger_balance * y.rate_before, 2) AS DECIMAL(38,2)) END AS fx_gain_rub
FROM y LEFT JOIN snap o ON o.account_id = y.account_id AND o.balance_date = y.day_before AND o.currency = y.currency
WHERE y.currency <> 'RUB'"""
