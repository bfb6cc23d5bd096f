"""Balance snapshots: the daily snapshot fact, semi-additive balance queries,
drill-across with turnover and reconciliation with postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.conform import month_start
from ledgerloom.operators.core import latest, reconcile
from ledgerloom.operators.olap import drill_across, semi_additive
from ledgerloom.plans.postings import dedupe_postings

SNAPSHOT_COLUMNS = ["account_id", "balance_date", "ledger_balance", "available_balance", "currency", "is_reported"]


def balance_reports(balances: DataFrame) -> DataFrame:
    """One report per (account, day): the latest restatement; repeated rows count once."""
    return latest(balances, ["account_id", "balance_date"], ["reported_at"])


def daily_balance_snapshot(balances: DataFrame, end: str) -> DataFrame:
    """One row per account and day from its first report through ``end``.

    Each report is carried over the days until the next report: the report
    rows get the next report date with ``lead`` (a window per account, whose
    rows are bounded by the calendar), and each is exploded over its own
    days.  No join between reports and a calendar is needed.
    """
    rep = balance_reports(balances).filter(F.col("balance_date") <= F.lit(end).cast("date"))
    w = Window.partitionBy("account_id").orderBy("balance_date")
    rep = rep.withColumn("_next", F.lead("balance_date").over(w))
    last = F.coalesce(F.date_sub("_next", 1), F.lit(end).cast("date"))
    days = rep.select("account_id", "balance_date", "ledger_balance", "available_balance", "currency",
                      F.explode(F.sequence("balance_date", last)).alias("_day"))
    return days.select("account_id", F.col("_day").alias("balance_date"), "ledger_balance", "available_balance", "currency",
                       (F.col("_day") == F.col("balance_date")).alias("is_reported"))


def balance_on(balances: DataFrame, day: str) -> DataFrame:
    """The snapshot row of every account on one day (its latest report on or before it).

    Equal to filtering the daily snapshot to that day, without building it.
    """
    rep = balance_reports(balances).filter(F.col("balance_date") <= F.lit(day).cast("date"))
    return latest(rep, "account_id", ["balance_date"]).select("account_id", "ledger_balance", "available_balance", "currency")


def month_end_balances(balances: DataFrame, end: str) -> DataFrame:
    """The rows of the daily snapshot that fall on the last day of a month.

    Each report is spread over the month ends it stands for, not over all its days.
    """
    by_day = Window.partitionBy("account_id").orderBy("balance_date")
    rep = balance_reports(balances).filter(F.col("balance_date") <= F.lit(end).cast("date"))
    until = F.coalesce(F.date_sub(F.lead("balance_date").over(by_day), 1), F.lit(end).cast("date"))
    rep = rep.select("account_id", "currency", "ledger_balance", F.col("balance_date").alias("since"), until.alias("until"))
    months = F.sequence(F.trunc("since", "month"), F.trunc("until", "month"), F.expr("interval 1 month"))
    ends = rep.select("account_id", "currency", "ledger_balance", "until", F.explode(months).alias("month"))
    return ends.withColumn("balance_date", F.last_day("month")).filter(F.col("balance_date") <= F.col("until")).drop("until", "month")


def average_daily_balance(snapshot: DataFrame) -> DataFrame:
    """Average, minimum and maximum daily balance per account, currency and month."""
    return (snapshot.groupBy("account_id", "currency", month_start("balance_date").alias("month"))
            .agg(F.count(F.lit(1)).cast("int").alias("days"),
                 (F.sum("ledger_balance").cast("double") / F.count(F.lit(1))).alias("avg_balance"),
                 F.min("ledger_balance").alias("min_balance"), F.max("ledger_balance").alias("max_balance")))


def closing_balance_by_product(month_ends: DataFrame, accounts: DataFrame) -> DataFrame:
    """Year-end balances: the closing day per account and year, then summed by product family and currency.

    ``month_ends`` comes from :func:`month_end_balances`; ``accounts`` has one
    row per account with ``product_family``.
    """
    named = month_ends.join(accounts.select("account_id", "product_family"), "account_id", "left")
    closing = semi_additive(named, ["account_id"], F.year("balance_date"), ["product_family", "currency"], "ledger_balance", "balance_date")
    return closing.select(F.col("_period").cast("int").alias("year"), "product_family", "currency", "accounts",
                          F.col("balance").cast("decimal(38,2)").alias("closing_balance"))


def drill_across_turnover_balances(postings: DataFrame, month_ends: DataFrame) -> DataFrame:
    """Monthly posting turnover and month-end balances, aggregated apart and aligned on (month, currency)."""
    turnover = (dedupe_postings(postings).groupBy(month_start("booked_at").alias("month"), "currency")
                .agg(F.count(F.lit(1)).alias("postings"), F.sum("amount").cast("decimal(38,2)").alias("net_amount")))
    month_end = (month_ends.groupBy(month_start("balance_date").alias("month"), "currency")
                 .agg(F.count(F.lit(1)).alias("balance_accounts"),
                      F.sum("ledger_balance").cast("decimal(38,2)").alias("closing_balance")))
    return drill_across([turnover, month_end], ["month", "currency"]).select(
        "month", "currency", "postings", "net_amount", "balance_accounts", "closing_balance")


def reconcile_balances_to_postings(balances: DataFrame, postings: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per account and month: balance movement against the sum of postings.

    The movement is the month's closing (last reported day) minus the
    closing of the account's previous reported month.  Postings count when
    their currency is the account's balance currency, by the month of
    value date (booking date when missing).
    """
    rep = balance_reports(balances)
    closing = (rep.groupBy("account_id", month_start("balance_date").alias("month"))
               .agg(F.max_by("ledger_balance", "balance_date").alias("closing")))
    w = Window.partitionBy("account_id").orderBy("month")
    target = (closing.withColumn("_prev", F.lag("closing").over(w))
              .filter(F.col("_prev").isNotNull())
              .select("account_id", "month", (F.col("closing") - F.col("_prev")).cast("decimal(38,2)").alias("target_move")))
    currencies = rep.select("account_id", "currency").distinct()
    # Postings are summed per account, currency and month before they meet the balance currencies.
    sums = (dedupe_postings(postings)
            .groupBy("account_id", "currency", month_start(F.coalesce(F.col("value_date"), F.to_date("booked_at"))).alias("month"))
            .agg(F.sum("amount").alias("amount")))
    source = (sums.join(currencies, ["account_id", "currency"], "left_semi").groupBy("account_id", "month")
              .agg(F.sum("amount").cast("decimal(38,2)").alias("source_sum")))
    return reconcile(source, target, ["account_id", "month"], tolerance).select(
        "account_id", "month", "source_sum", "target_move", "status")
