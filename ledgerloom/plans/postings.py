"""Posting-level building blocks: deduplication, code conforming and FX conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.conform import clean_code, month_start, round_money
from ledgerloom.operators.core import latest, map_codes

POSTING_COLUMNS = ["posting_id", "account_id", "booked_at", "value_date", "amount", "currency", "txn_code",
                   "channel", "counterparty", "narrative", "reversal_of", "batch_id", "loaded_at"]


def dedupe_postings(postings: DataFrame) -> DataFrame:
    """One row per posting_id: the delivery with the greatest loaded_at.

    Rows equal in (posting_id, loaded_at) are identical copies, so the
    choice is total; a re-sent posting keeps its later (corrected) values.
    """
    return latest(postings, "posting_id", ["loaded_at"]).select(*POSTING_COLUMNS)


def latest_in_months(postings: DataFrame, months: DataFrame) -> DataFrame:
    """The rows of :func:`dedupe_postings` that are booked in one of ``months`` (a few distinct month starts).

    A later delivery may have moved a posting to another month, so all deliveries are
    compared, but those of other months by their posting_id and loaded_at alone.
    """
    wanted = F.broadcast(months.select(F.col("month").alias("_month"), F.lit(True).alias("_wanted")))
    rest = [c for c in POSTING_COLUMNS if c not in ("posting_id", "loaded_at")]
    marked = postings.join(wanted, month_start("booked_at") == F.col("_month"), "left")
    deliveries = marked.select("posting_id", "loaded_at", F.when(F.col("_wanted"), F.struct(*rest)).alias("_rest"))
    return latest(deliveries, "posting_id", ["loaded_at"]).filter("_rest IS NOT NULL").select("posting_id", "loaded_at", "_rest.*").select(*POSTING_COLUMNS)


def conform_posting_codes(postings: DataFrame, code_map: DataFrame) -> DataFrame:
    """Raw postings with warehouse channel and transaction category codes.

    One row per input row.  Codes are trimmed and upper-cased before they
    are looked up in the code map (CBS system); blanks and unmapped codes
    give NULL.
    """
    out = postings.withColumns({"booked_date": F.to_date("booked_at"), "currency": F.upper(F.trim("currency"))})
    out = map_codes(out, clean_code(F.col("channel")), code_map, system="CBS", domain="channel", out_col="channel")
    return map_codes(out, clean_code(F.col("txn_code")), code_map, system="CBS", domain="txn", out_col="txn_category")


def rate_points(fx_rates: DataFrame) -> DataFrame:
    """One official rate per (currency, rate_date): the latest publication of the day."""
    return latest(fx_rates, ["currency", "rate_date"], ["published_at"]).select("currency", "rate_date", "rate")


def rate_intervals(fx_rates: DataFrame) -> DataFrame:
    """Each published rate with the day the next one takes over (NULL for the newest)."""
    w = Window.partitionBy("currency").orderBy("rate_date")
    return rate_points(fx_rates).withColumn("next_date", F.lead("rate_date").over(w))


def rate_by_day(fx_rates: DataFrame) -> DataFrame:
    """``currency, day, rate_date, rate`` for every day from a currency's first to its last rate date.

    The size is bounded by currencies x calendar days of the reference
    table, independent of fact volume.
    """
    iv = rate_intervals(fx_rates)
    last_day = F.coalesce(F.date_sub("next_date", 1), F.col("rate_date"))
    return iv.select("currency", F.explode(F.sequence("rate_date", last_day)).alias("day"), "rate_date", "rate")


def attach_rates(df: DataFrame, currency: str, day: str, fx_rates: DataFrame) -> DataFrame:
    """Add ``rate_date`` and ``rate`` in force on ``day`` (an as-of lookup).

    RUB has rate 1 and NULL rate_date.  A day after a currency's newest rate
    uses that rate; a day before its first rate gets NULL.  The as-of join
    becomes an equi-join on (currency, clamped day) against the daily rate
    table, whose size is bounded by currencies x calendar days; adaptive
    execution broadcasts it after measuring it, and falls back to a
    sort-merge join beyond the threshold.
    """
    daily = rate_by_day(fx_rates)
    newest = rate_points(fx_rates).groupBy("currency").agg(F.max("rate_date").alias("_newest"))
    daily = daily.select(F.col("currency").alias("_fx_cur"), F.col("day").alias("_fx_day"),
                         F.col("rate_date").alias("_fx_rate_date"), F.col("rate").alias("_fx_rate"))
    newest = newest.select(F.col("currency").alias("_n_cur"), F.col("_newest").alias("_n_newest"))
    keyed = df.join(newest, df[currency] == F.col("_n_cur"), "left")
    lookup_day = F.least(F.col(day), F.col("_n_newest"))
    joined = keyed.join(daily, (F.col(currency) == F.col("_fx_cur")) & (lookup_day == F.col("_fx_day")), "left")
    is_rub = F.col(currency) == "RUB"
    return joined.select(*[F.col(c) for c in df.columns if c not in ("rate_date", "rate")],
                         F.when(is_rub, F.lit(None).cast("date")).otherwise(F.col("_fx_rate_date")).alias("rate_date"),
                         F.when(is_rub, F.lit(1).cast("decimal(18,6)")).otherwise(F.col("_fx_rate")).alias("rate"))


def to_rub(amount: str = "amount", rate: str = "rate"):
    """amount x rate, rounded half-up to kopecks (decimal(38,2)); NULL without a rate."""
    return round_money(F.col(amount) * F.col(rate))


def fx_convert_postings(postings: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Each deduplicated posting converted to roubles at the rate in force on its booking date."""
    p = dedupe_postings(postings).withColumn("booked_date", F.to_date("booked_at"))
    out = attach_rates(p, "currency", "booked_date", fx_rates)
    return out.select("posting_id", "currency", "booked_date", "amount", "rate_date", "rate",
                      to_rub().alias("amount_rub"))


def fx_daily_rate_series(fx_rates: DataFrame, start: str, end: str) -> DataFrame:
    """Rates filled to every calendar day, carrying the last rate over gaps.

    One row per currency and day in [start, end].  The day grid is exploded
    per currency (no cross join); days before a currency's first rate keep
    NULL rate fields.
    """
    currencies = fx_rates.select("currency").distinct()
    grid = currencies.select("currency", F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("day"))
    iv = rate_intervals(fx_rates)
    last_day = F.coalesce(F.date_sub("next_date", 1), F.greatest(F.col("rate_date"), F.lit(end).cast("date")))
    first_day = F.greatest(F.col("rate_date"), F.lit(start).cast("date"))
    filled = (iv.filter(last_day >= first_day)
              .select("currency", F.explode(F.sequence(first_day, last_day)).alias("day"), "rate_date", "rate"))
    out = grid.join(filled, ["currency", "day"], "left")
    return out.select("currency", "day", "rate_date", "rate",
                      F.datediff("day", "rate_date").cast("int").alias("days_stale"))
