"""Data-quality reports and account analytics over postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.conform import month_start, round_money
from ledgerloom.operators.core import check_constraints, rolling_summary
from ledgerloom.operators.facts import periodic_snapshot
from ledgerloom.operators.tuning import profile_table
from ledgerloom.operators.windows import running_total
from ledgerloom.plans.postings import POSTING_COLUMNS, conform_posting_codes, dedupe_postings

def zero() -> F.Column:
    """A decimal(38,2) zero, the value of a sum over nothing."""
    return F.lit(0).cast("decimal(38,2)")


def check_posting_constraints(postings: DataFrame, account_feed: DataFrame) -> DataFrame:
    """Violations of the warehouse rules over raw postings, one row per rule (always seven)."""
    booked = F.to_date("booked_at")
    is_rev = F.col("txn_code") == "REV"
    checks = {
        "value_date_not_null": ("not_null", F.col("value_date").isNull()),
        "amount_not_zero": ("check", F.col("amount") == 0),
        "value_not_before_booking": ("check", F.col("value_date") < booked),
        "reversal_code": ("check", (is_rev & F.col("reversal_of").isNull()) | (F.col("reversal_of").isNotNull() & ~is_rev)),
    }
    return check_constraints(
        postings, checks,
        unique={"posting_id_unique": ["posting_id"]},
        foreign={"account_exists": ("account_id", account_feed, "account_id"),
                 "reversal_exists": ("reversal_of", postings, "posting_id")})


def late_arrival_report(postings: DataFrame) -> DataFrame:
    """Per load day: rows, late rows (lag over one day), greatest lag and booking months reopened."""
    p = postings.select(F.to_date("loaded_at").alias("load_date"), F.to_date("booked_at").alias("_bd"))
    p = p.withColumn("lag_days", F.datediff("load_date", "_bd"))
    late = F.col("lag_days") > 1
    return p.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(late).alias("late_rows"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
        F.array_sort(F.collect_set(F.when(late, F.trunc("_bd", "month")))).alias("reopened_months"))


def duplicate_delivery_report(postings: DataFrame) -> DataFrame:
    """Per load batch: rows, distinct postings, repeats of earlier deliveries and corrected repeats.

    Windows run per posting_id, whose deliveries are few.  The amount a
    repeat is compared with comes from the posting's previous distinct
    delivery time (identical copies share a delivery time).
    """
    w = Window.partitionBy("posting_id").orderBy("loaded_at")
    rows = postings.select("posting_id", "loaded_at", "amount", "batch_id").withColumn("_rn", F.row_number().over(w))
    deliveries = postings.select("posting_id", "loaded_at", "amount").dropDuplicates(["posting_id", "loaded_at"])
    deliveries = deliveries.withColumn("_prev_amount", F.lag("amount").over(w)).drop("amount")
    j = rows.join(deliveries, ["posting_id", "loaded_at"], "left")
    repeat = F.col("_rn") > 1
    corrected = repeat & F.col("_prev_amount").isNotNull() & (F.col("amount") != F.col("_prev_amount"))
    return j.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("posting_id").alias("distinct_postings"),
        F.count_if(repeat).alias("repeats"), F.count_if(corrected).alias("corrected"))


def referential_orphans_report(t) -> DataFrame:
    """Orphan references across the source feeds, one row per relationship (always nine).

    Child rows are counted per key, then joined to the distinct parent keys;
    branch codes are trimmed and upper-cased on both sides.
    """
    cbs = t.party_feed.filter(F.col("source_system") == "CBS").select("party_ref")
    crm = t.party_feed.filter(F.col("source_system") == "CRM").select("party_ref")
    br = F.upper(F.trim(F.col("branch_code")))
    rels = [
        ("postings.account_id -> account_feed.account_id", t.postings.select(F.col("account_id").alias("k")),
         t.account_feed.select(F.col("account_id").alias("k"))),
        ("postings.reversal_of -> postings.posting_id", t.postings.select(F.col("reversal_of").alias("k")),
         t.postings.select(F.col("posting_id").alias("k"))),
        ("account_holders.account_id -> account_feed.account_id", t.account_holders.select(F.col("account_id").alias("k")),
         t.account_feed.select(F.col("account_id").alias("k"))),
        ("account_holders.party_ref -> party_feed.party_ref", t.account_holders.select(F.col("party_ref").alias("k")),
         cbs.select(F.col("party_ref").alias("k"))),
        ("account_feed.party_ref -> party_feed.party_ref", t.account_feed.select(F.col("party_ref").alias("k")),
         cbs.select(F.col("party_ref").alias("k"))),
        ("account_feed.branch_code -> branches.branch_code", t.account_feed.select(br.alias("k")),
         t.branches.select(br.alias("k"))),
        ("party_feed.branch_code -> branches.branch_code", t.party_feed.select(br.alias("k")),
         t.branches.select(br.alias("k"))),
        ("loan_events.party_ref -> party_feed.party_ref", t.loan_events.select(F.col("party_ref").alias("k")),
         crm.select(F.col("party_ref").alias("k"))),
        ("offers.party_ref -> party_feed.party_ref", t.offers.select(F.col("party_ref").alias("k")),
         crm.select(F.col("party_ref").alias("k"))),
    ]
    out = None
    for name, child, parent in rels:
        p = parent.filter(F.col("k").isNotNull()).distinct().withColumn("_found", F.lit(True))
        c = child.filter(F.col("k").isNotNull()).groupBy("k").agg(F.count(F.lit(1)).alias("_rows")).join(p, "k", "left")
        orphan = F.col("_found").isNull()
        r = c.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("child_rows"), F.coalesce(F.sum(F.when(orphan, F.col("_rows"))), F.lit(0)).alias("orphan_rows"),
                  F.count_if(orphan).alias("orphan_keys")).select(
            F.lit(name).alias("relationship"), "child_rows", "orphan_rows", "orphan_keys")
        out = r if out is None else out.unionByName(r)
    return out


def profile_postings_exact(postings: DataFrame) -> DataFrame:
    """Rows, NULLs, exact distinct values, minimum and maximum of every posting column."""
    return profile_table(postings.select(*POSTING_COLUMNS), exact=True).select(
        "column_name", "row_count", "nulls", "distinct_values", "min_value", "max_value")


def profile_postings_approx(postings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and NULLs exactly, distinct values by HyperLogLog++ (relative error ``rsd``)."""
    return profile_table(postings.select(*POSTING_COLUMNS), exact=False, rsd=rsd).select(
        "column_name", "row_count", "nulls", "distinct_approx")


def approx_active_accounts_daily(postings: DataFrame, code_map: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Postings and approximate distinct active accounts per booking day and conformed channel."""
    p = conform_posting_codes(dedupe_postings(postings), code_map)
    return p.groupBy("booked_date", "channel").agg(
        F.count(F.lit(1)).alias("postings"),
        F.approx_count_distinct("account_id", rsd).cast("double").alias("active_accounts"))


def approx_amount_quantiles(postings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per currency and transaction code.

    ``percentile_approx`` keeps a mergeable sketch per group (partial
    aggregation), with rank error at most n / accuracy.
    """
    p = dedupe_postings(postings)
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    out = p.groupBy("currency", "txn_code").agg(F.count(F.lit(1)).alias("postings"), q.alias("q"))
    return out.select("currency", "txn_code", "postings", *[F.col("q")[i].cast("decimal(18,2)").alias(n)
                                                           for i, n in enumerate(["p50", "p90", "p99"])])


def tiered_turnover_summary(postings: DataFrame) -> DataFrame:
    """Recent postings by day, this year's by month, older ones by year: each in exactly one tier."""
    p = dedupe_postings(postings)
    out = rolling_summary(p, "booked_at", [("day", "2024-12-01"), ("month", "2024-01-01"), ("year", None)],
                          ["currency", "txn_code"],
                          {"postings": F.count(F.lit(1)), "amount_sum": F.sum("amount").cast("decimal(38,2)")})
    return out.select("grain", "period_start", "currency", "txn_code", "postings", "amount_sum")


def reversal_matching(postings: DataFrame) -> DataFrame:
    """Each reversal paired with its original; orphans and wrong amounts flagged."""
    p = dedupe_postings(postings)
    rev = p.filter((F.col("txn_code") == "REV") | F.col("reversal_of").isNotNull())
    orig = p.select(F.col("posting_id").alias("_oid"), F.col("account_id").alias("_oacct"),
                    F.col("currency").alias("_ocur"), F.col("amount").alias("original_amount"))
    j = rev.join(orig, rev["reversal_of"] == orig["_oid"], "left")
    status = (F.when(F.col("_oid").isNull(), F.lit("orphan"))
              .when((F.col("account_id") == F.col("_oacct")) & (F.col("currency") == F.col("_ocur"))
                    & (F.col("amount") == -F.col("original_amount")), F.lit("matched"))
              .otherwise(F.lit("mismatch")))
    return j.select("posting_id", F.col("reversal_of").alias("original_id"), "account_id", "amount",
                    "original_amount", status.alias("status"))


def dormant_accounts(current_accounts: DataFrame, postings: DataFrame, as_of: str, idle_days: int = 180) -> DataFrame:
    """Open accounts without postings in the last ``idle_days`` days before ``as_of``."""
    last = dedupe_postings(postings).groupBy("account_id").agg(F.max("booked_at").alias("last_booked_at"))
    acc = current_accounts.filter(F.col("status") == "OPEN").select("account_id")
    j = acc.join(last, "account_id", "left")
    idle = F.datediff(F.lit(as_of).cast("date"), F.to_date("last_booked_at"))
    return (j.withColumn("days_idle", idle.cast("int"))
            .filter(F.col("last_booked_at").isNull() | (F.col("days_idle") > idle_days))
            .select("account_id", "last_booked_at", "days_idle"))


def running_account_balance(postings: DataFrame) -> DataFrame:
    """Running position of every account and currency after each posting.

    Uses the chunked running total: windows run per (account, currency,
    booking hour), and hour totals supply the offsets, so the settlement
    account's postings are spread over many tasks.
    """
    p = dedupe_postings(postings).select("posting_id", "account_id", "currency", "booked_at", "amount")
    out = running_total(p, ["account_id", "currency"], ["booked_at", "posting_id"], "amount",
                        F.date_trunc("hour", F.col("booked_at")), total_col="running_amount", seq_col="seq")
    return out.select("posting_id", "account_id", "currency", "booked_at", "amount", "seq",
                      F.col("running_amount").cast("decimal(38,2)").alias("running_amount"))


def monthly_account_snapshot(postings: DataFrame, last_month: str) -> DataFrame:
    """Monthly flow and closing position per account and currency, quiet months included."""
    p = dedupe_postings(postings).withColumn("month", month_start("booked_at")).filter(
        F.col("month") <= F.lit(last_month).cast("date"))
    snap = periodic_snapshot(p, ["account_id", "currency"], "month", last_month,
                             {"postings": F.count(F.lit(1)), "flow": F.sum("amount")}, {"closing": "flow"})
    return snap.select("account_id", "currency", "month",
                       F.coalesce("postings", F.lit(0)).cast("bigint").alias("postings"),
                       F.coalesce(F.col("flow").cast("decimal(38,2)"), zero()).alias("flow"),
                       F.coalesce(F.col("closing").cast("decimal(38,2)"), zero()).alias("closing"))


def account_open_cohorts(current_accounts: DataFrame, postings: DataFrame, first_day: str, last_month: str) -> DataFrame:
    """Share of each opening-month cohort with postings in each later month."""
    acc = (current_accounts.filter(F.col("opened_on").isNotNull() & (F.col("opened_on") >= F.lit(first_day).cast("date")))
           .select("account_id", F.trunc("opened_on", "month").alias("cohort")))
    sizes = acc.groupBy("cohort").agg(F.count(F.lit(1)).alias("accounts"))
    active_months = dedupe_postings(postings).select("account_id", month_start("booked_at").alias("month")).distinct()
    active = (active_months.join(acc, "account_id")
              .filter((F.col("month") >= F.col("cohort")) & (F.col("month") <= F.lit(last_month).cast("date")))
              .groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active")))
    grid = sizes.filter(F.col("cohort") <= F.lit(last_month).cast("date")).select(
        "cohort", "accounts", F.explode(F.sequence("cohort", F.lit(last_month).cast("date"), F.expr("interval 1 month"))).alias("month"))
    out = grid.join(active, ["cohort", "month"], "left")
    return out.select("cohort", "month", "accounts", F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
                      (F.coalesce("active", F.lit(0)) / F.col("accounts")).cast("double").alias("share"))


def party_portfolio_summary(current_accounts: DataFrame, year_end_balances: DataFrame, year_end_rates: DataFrame,
                            owner_tax_ids: DataFrame) -> DataFrame:
    """Per owner: accounts not closed, product families held and year-end balance in roubles.

    ``year_end_balances``: account_id, ledger_balance on the year-end day;
    ``year_end_rates``: currency, rate on that day; ``owner_tax_ids``:
    party_ref, tax_id of current CBS records.
    """
    acc = current_accounts.filter(F.col("status") != "CLOSED")
    bal = year_end_balances.select("account_id", "ledger_balance")
    rates = year_end_rates.select(F.col("currency").alias("_rc"), F.col("rate").alias("_rate"))
    j = acc.join(bal, "account_id", "left").join(rates, F.col("currency") == F.col("_rc"), "left")
    rate = F.when(F.col("currency") == "RUB", F.lit(1).cast("decimal(18,6)")).otherwise(F.col("_rate"))
    j = j.withColumn("_rub", round_money(F.col("ledger_balance") * rate))
    per = j.groupBy("owner_ref").agg(
        F.count(F.lit(1)).alias("accounts"), F.array_sort(F.collect_set("product_family")).alias("families"),
        F.coalesce(F.sum("_rub"), zero()).cast("decimal(38,2)").alias("balance_rub"))
    tax = owner_tax_ids.select(F.col("party_ref").alias("owner_ref"), "tax_id")
    return per.join(tax, "owner_ref", "left").select("owner_ref", "tax_id", "accounts", "families", "balance_rub")


