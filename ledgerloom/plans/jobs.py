"""Runnable warehouse jobs: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` is the landing folder holding the source feeds as
``<table>.parquet``.  Jobs that publish tables write them under a fresh
folder below the session's checkpoint folder and return what readers see.
Business parameters (cut-off times, the reporting year) are keyword
arguments with the warehouse's standard values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.conform import month_start
from ledgerloom.plans import (
    account_history, accounts, balances, build, customers, erasure, exchange, holders, interest, loans, marts, nightly, parties, postings, reports,
    restatements, revaluation, stored_answers, successions, warehouse, withdrawals,
)
from ledgerloom.plans.calendar import LAST_MONTH, PERIOD_END, PERIOD_START, YEAR_END
from ledgerloom.session import scratch_path
from ledgerloom.sources.increments import extract_increment
from ledgerloom.sources.jdbc import embedded_url
from ledgerloom.sources.publish import current_version, publish, publish_version
from ledgerloom.sources.readers import Tables

# ---------------------------------------------------------------- postings


def dedupe_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per posting: the latest delivery."""
    return postings.dedupe_postings(Tables(spark, base_dir).postings)


def conform_posting_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw postings with conformed currency, channel and transaction category."""
    t = Tables(spark, base_dir)
    out = postings.conform_posting_codes(t.postings, t.code_map)
    return out.select("posting_id", "account_id", "booked_at", "booked_date", "amount", "currency", "channel",
                      "txn_category", "loaded_at")


def fx_convert_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings converted to roubles at the official rate of their booking date."""
    t = Tables(spark, base_dir)
    return postings.fx_convert_postings(t.postings, t.fx_rates)


def fx_daily_rate_series(spark: SparkSession, base_dir: str, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Official rates filled to every calendar day of the business period."""
    return postings.fx_daily_rate_series(Tables(spark, base_dir).fx_rates, start, end)


def extract_posting_increment(spark: SparkSession, base_dir: str, low: str | None = "2024-03-01 00:00:00",
                              high: str | None = "2024-04-01 00:00:00") -> DataFrame:
    """Postings loaded after one watermark and up to the next."""
    return extract_increment(Tables(spark, base_dir).postings, "loaded_at", low, high)


def publish_postings_by_month(spark: SparkSession, base_dir: str, month: str = "2024-06-01") -> DataFrame:
    """Publish deduplicated postings by booking month, then replace one month in place."""
    p = postings.dedupe_postings(Tables(spark, base_dir).postings).withColumn("booked_month", month_start("booked_at"))
    path = scratch_path(spark, "postings_by_month")
    publish(p, path, ["booked_month"], mode="errorifexists")
    one = p.filter(F.col("booked_month") == F.lit(month).cast("date"))
    publish(one, path, ["booked_month"], mode="replace_partitions")
    publish(one, path, ["booked_month"], mode="replace_partitions")
    return spark.read.parquet(path).select(*postings.POSTING_COLUMNS, "booked_month")


def check_posting_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations of the not-null, check, unique and foreign-key rules over raw postings."""
    t = Tables(spark, base_dir)
    return reports.check_posting_constraints(t.postings, t.account_feed)


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late postings per load day and the booking months they reopen."""
    return reports.late_arrival_report(Tables(spark, base_dir).postings)


def duplicate_delivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated and corrected deliveries per load batch."""
    return reports.duplicate_delivery_report(Tables(spark, base_dir).postings)


def referential_orphans_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orphan references across the feeds, one row per relationship."""
    return reports.referential_orphans_report(Tables(spark, base_dir))


def profile_postings_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact profile of every postings column."""
    return reports.profile_postings_exact(Tables(spark, base_dir).postings)


def profile_postings_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cheap profile of every postings column with approximate distinct counts."""
    return reports.profile_postings_approx(Tables(spark, base_dir).postings)


def approx_active_accounts_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct active accounts per booking day and channel."""
    t = Tables(spark, base_dir)
    return reports.approx_active_accounts_daily(t.postings, t.code_map)


def approx_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate amount percentiles per currency and transaction code."""
    return reports.approx_amount_quantiles(Tables(spark, base_dir).postings)


def tiered_turnover_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings summarized by day, month or year depending on age."""
    return reports.tiered_turnover_summary(Tables(spark, base_dir).postings)


def reversal_matching(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reversals paired with the postings they cancel."""
    return reports.reversal_matching(Tables(spark, base_dir).postings)


def running_account_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running position per account and currency after each posting."""
    return reports.running_account_balance(Tables(spark, base_dir).postings)


def monthly_account_snapshot(spark: SparkSession, base_dir: str, last_month: str = LAST_MONTH) -> DataFrame:
    """Monthly flow and closing position per account and currency."""
    return reports.monthly_account_snapshot(Tables(spark, base_dir).postings, last_month)


def nightly_incremental_load(spark: SparkSession, base_dir: str, first: str = "2023-01-01",
                             last: str = "2025-04-01") -> DataFrame:
    """The watermark-driven load, run at every midnight from ``first`` through ``last``.

    The run in the middle is stopped before it commits and then repeated.
    """
    start, days = dt.datetime.fromisoformat(first), (dt.date.fromisoformat(last) - dt.date.fromisoformat(first)).days
    midnights = [start + dt.timedelta(days=k) for k in range(days + 1)]
    return nightly.nightly_incremental_load(spark, Tables(spark, base_dir).postings, scratch_path(spark, "nightly_load"),
                                            midnights, interrupt_at=midnights[days // 2])


# ---------------------------------------------------------------- accounts


def load_account_core(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conformed insert-only account history, loaded twice (the replay adds nothing)."""
    t = Tables(spark, base_dir)
    path = scratch_path(spark, "account_core")
    for attempt in range(2):
        core = accounts.account_core(t.account_feed, t.code_map).withColumn("extract_month", F.trunc("extracted_at", "month"))
        if attempt:
            core = core.join(spark.read.parquet(path).select("extract_month", "change_id"), ["extract_month", "change_id"], "left_anti")
        publish(core, path, ["extract_month"], mode="append")
    return spark.read.parquet(path).drop("extract_month")


def flatten_account_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current account dimension flattened with product and branch attributes."""
    t = Tables(spark, base_dir)
    return accounts.flatten_account_dimension(t.account_feed, t.code_map, t.branches).drop("opened_on")


def scd2_account_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type 2 account versions over status, credit limit and branch."""
    return accounts.account_versions(Tables(spark, base_dir).account_feed)


def diff_account_states(spark: SparkSession, base_dir: str, t1: str = "2024-01-01 00:00:00",
                        t2: str = "2024-07-01 00:00:00") -> DataFrame:
    """Accounts inserted, updated or deleted between two times."""
    return account_history.diff_account_states(Tables(spark, base_dir).account_feed, t1, t2)


def monthly_account_history(spark: SparkSession, base_dir: str, first: str = "2023-01-01",
                            last: str = "2025-01-01") -> DataFrame:
    """Insert-only monthly history of the account master, written by load date; a rerun skips loaded months."""
    feed = Tables(spark, base_dir).account_feed
    path = scratch_path(spark, "account_history")
    for attempt in range(2):
        hist = account_history.monthly_account_history(feed, first, last).withColumn("load_date", F.to_date("load_ts"))
        if attempt:
            done = spark.read.parquet(path).select("load_date").distinct()
            hist = hist.join(done, "load_date", "left_anti")
        publish(hist, path, ["load_date"], mode="append")
    return spark.read.parquet(path).select(*account_history.HISTORY_COLUMNS)


def assign_account_keys(spark: SparkSession, base_dir: str, cutoff: str = "2024-01-01 00:00:00") -> DataFrame:
    """Stable surrogate keys across two loads."""
    return account_history.account_keys_two_loads(Tables(spark, base_dir).account_feed, cutoff)


def infer_missing_accounts(spark: SparkSession, base_dir: str, cutoff: str = "2024-01-01 00:00:00") -> DataFrame:
    """Placeholder members for accounts known only from postings."""
    t = Tables(spark, base_dir)
    keys = account_history.account_keys_two_loads(t.account_feed, cutoff)
    return account_history.infer_missing_accounts(t.postings, t.account_feed, keys)


def account_flag_junk_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed combinations of the account flags and status."""
    from ledgerloom.operators.dimensions import junk_dimension
    feed = Tables(spark, base_dir).account_feed
    return junk_dimension(feed, ["overdraft_flag", "paperless_flag", "sms_flag", "status"])


def posting_account_version_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each posting with the account version in force when booked."""
    t = Tables(spark, base_dir)
    return account_history.posting_account_version_lookup(t.postings, accounts.account_versions(t.account_feed),
                                                          accounts.change_horizon(t.account_feed))


def posting_transaction_fact(spark: SparkSession, base_dir: str, cutoff: str = "2024-01-01 00:00:00") -> DataFrame:
    """Postings with surrogate account keys (unknown -1)."""
    t = Tables(spark, base_dir)
    keys = account_history.account_keys_two_loads(t.account_feed, cutoff)
    return account_history.posting_transaction_fact(t.postings, keys)


def scd2_late_change_merge(spark: SparkSession, base_dir: str, cutoff: str = "2024-07-01 00:00:00") -> DataFrame:
    """Merge changes extracted after ``cutoff`` into the dimension built before it; replace atomically."""
    feed = Tables(spark, base_dir).account_feed
    cut = F.lit(cutoff).cast("timestamp_ntz")
    root = scratch_path(spark, "account_scd2")
    publish_version(accounts.account_versions(feed.filter(F.col("extracted_at") < cut)), root)
    batch = feed.filter(F.col("extracted_at") >= cut)
    for _ in range(2):  # the second merge of the same batch changes nothing
        dim = spark.read.parquet(current_version(spark, root))
        publish_version(account_history.merge_late_changes(dim, feed, batch), root)
    return spark.read.parquet(current_version(spark, root))


def relink_facts_after_late_changes(spark: SparkSession, base_dir: str, cutoff: str = "2024-07-01 00:00:00") -> DataFrame:
    """Re-point postings of accounts with late changes to the version in force; rewrite only their partitions."""
    t = Tables(spark, base_dir)
    cut = F.lit(cutoff).cast("timestamp_ntz")
    old_versions = accounts.account_versions(t.account_feed.filter(F.col("extracted_at") < cut))
    batch = t.account_feed.filter(F.col("extracted_at") >= cut)
    root = scratch_path(spark, "version_lookup")
    fact_path = f"{root}/fact"
    old = account_history.posting_account_version_lookup(t.postings, old_versions).withColumn("month", month_start("booked_at"))
    publish(old, fact_path, ["month"], mode="errorifexists")
    merged = account_history.merge_late_changes(old_versions, t.account_feed, batch)
    affected = batch.select("account_id").distinct()
    current = spark.read.parquet(fact_path)
    months = current.join(affected, "account_id", "left_semi").select("month").distinct()
    keep = current.join(months, "month", "left_semi").join(affected, "account_id", "left_anti")
    redo = account_history.posting_account_version_lookup(t.postings.join(affected, "account_id", "left_semi"), merged)
    redo = redo.withColumn("month", month_start("booked_at"))
    stage = f"{root}/stage"
    publish(keep.unionByName(redo.select(*keep.columns)), stage, ["month"], mode="errorifexists")
    publish(spark.read.parquet(stage), fact_path, ["month"], mode="replace_partitions")
    return spark.read.parquet(fact_path).select(*account_history.LOOKUP_COLUMNS)


def build_account_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the keyed, flattened type 2 account dimension."""
    return warehouse.build_account_dimension(spark, base_dir, scratch_path(spark, "warehouse"))


def build_posting_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the account dimension and then the posting fact."""
    return warehouse.build_posting_fact(spark, base_dir, scratch_path(spark, "warehouse"))


def dormant_accounts(spark: SparkSession, base_dir: str, as_of: str = YEAR_END) -> DataFrame:
    """Open accounts idle for more than 180 days at the period end."""
    t = Tables(spark, base_dir)
    cur = accounts.flatten_account_dimension(t.account_feed, t.code_map, t.branches)
    return reports.dormant_accounts(cur, t.postings, as_of)


def account_open_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly activity of accounts by opening-month cohort."""
    t = Tables(spark, base_dir)
    cur = accounts.flatten_account_dimension(t.account_feed, t.code_map, t.branches)
    return reports.account_open_cohorts(cur, t.postings, PERIOD_START, LAST_MONTH)


# ---------------------------------------------------------------- holders


def account_holder_bridge(spark: SparkSession, base_dir: str, day: str = YEAR_END) -> DataFrame:
    """Account-to-party bridge with weights summing to one."""
    return holders.account_holder_bridge(Tables(spark, base_dir).account_holders, day).select(
        "account_id", "party_ref", "weight", "members")


def allocate_balance_to_holders(spark: SparkSession, base_dir: str, day: str = YEAR_END) -> DataFrame:
    """Year-end balances allocated to holders, exact to the cent."""
    t = Tables(spark, base_dir)
    return holders.allocate_balance_to_holders(t.balances, t.account_holders, day)


def holder_turnover_allocation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly rouble turnover of each account allocated to its holders at month end."""
    t = Tables(spark, base_dir)
    return holders.holder_turnover_allocation(t.postings, t.fx_rates, t.account_holders)


def household_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Households of parties holding accounts together."""
    return holders.household_groups(Tables(spark, base_dir).account_holders)


# ---------------------------------------------------------------- parties


def _party_core(t: Tables) -> DataFrame:
    return parties.party_core(t.party_feed, t.code_map)


def load_party_core(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conformed insert-only party history, loaded twice (the replay adds nothing)."""
    t = Tables(spark, base_dir)
    path = scratch_path(spark, "party_core")
    parties.load_party_core_into(t.party_feed, t.code_map, path, exists=False)
    parties.load_party_core_into(t.party_feed, t.code_map, path, exists=True)
    return spark.read.parquet(path).select(*parties.PARTY_CORE_COLUMNS)


def quarantine_party_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Party changes that break the core's rules, with reasons; accepted rows go on to the core load."""
    t = Tables(spark, base_dir)
    accepted, quarantined = parties.quarantine_party_rows(t.party_feed, t.code_map, t.branches)
    root = scratch_path(spark, "party_quarantine")
    parties.load_party_core_into(accepted, t.code_map, f"{root}/core", exists=False)
    publish(quarantined, f"{root}/quarantined", mode="errorifexists")
    q = spark.read.parquet(f"{root}/quarantined")
    parties.log.info("quarantine reasons: %s", {r["reason"]: r["count"] for r in parties.quarantine_report(q).collect()})
    return q.select("change_id", "source_system", "party_ref", "reasons")


def erase_deleted_parties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Party history without personal data of deleted parties, loaded twice (the replay brings nothing back)."""
    t = Tables(spark, base_dir)
    archive = erasure.PartyArchive(spark, scratch_path(spark, "party_archive"))
    for _ in range(2):
        archive.load(t.party_feed, t.code_map, t.branches)
    return archive.read("history").select(*parties.PARTY_CORE_COLUMNS, "erased")


def integrate_parties(spark: SparkSession, base_dir: str) -> DataFrame:
    """One integrated party per taxpayer number."""
    return parties.integrate_parties(_party_core(Tables(spark, base_dir)))


def normalize_party_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Person and record entities written out; conflicts returned."""
    tables, conflicts = parties.normalize_party_entities(_party_core(Tables(spark, base_dir)))
    root = scratch_path(spark, "party_entities")
    for name, df in tables.items():
        publish(df, f"{root}/{name}", mode="errorifexists")
    return conflicts


def party_history_as_of(spark: SparkSession, base_dir: str, at: str = "2024-06-30 23:59:59") -> DataFrame:
    """Party records as they stood at a business time."""
    return parties.party_history_as_of(Tables(spark, base_dir).party_feed, at)


def party_state_as_known(spark: SparkSession, base_dir: str, known: str = "2024-06-30 23:59:59") -> DataFrame:
    """Party records as the warehouse knew them at a load time."""
    return parties.party_state_as_known(Tables(spark, base_dir).party_feed, known)


def scd1_party_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type 1 party contacts updated from later states."""
    return parties.scd1_party_contacts(Tables(spark, base_dir).party_feed, "2024-01-01 00:00:00", "2025-01-01 00:00:00")


def party_segment_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type 2 history of each party record's segment."""
    return parties.party_segment_history(_party_core(Tables(spark, base_dir)))


def scd3_party_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current and previous segment of each party record."""
    return parties.scd3_party_segment(_party_core(Tables(spark, base_dir)))


def party_income_mini_dimension(spark: SparkSession, base_dir: str, age_on: str = "2025-01-01") -> DataFrame:
    """Mini-dimension of segment, income band and age band."""
    return parties.party_income_mini_dimension(_party_core(Tables(spark, base_dir)), age_on)


def party_entity_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Party records resolved into persons through shared identifiers."""
    return parties.party_entity_resolution(_party_core(Tables(spark, base_dir)))


def cross_system_party_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attributes on which a person's CRM and CBS records disagree."""
    return parties.cross_system_party_mismatch(_party_core(Tables(spark, base_dir)))


def build_party_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the keyed party dimension and the ref-to-key map."""
    return warehouse.build_party_dimension(spark, base_dir, scratch_path(spark, "warehouse"))


def party_portfolio_summary(spark: SparkSession, base_dir: str, day: str = YEAR_END) -> DataFrame:
    """Per owner: accounts, product families and year-end balance in roubles."""
    t = Tables(spark, base_dir)
    cur = accounts.flatten_account_dimension(t.account_feed, t.code_map, t.branches)
    bal = balances.balance_on(t.balances, day)
    rates = postings.fx_daily_rate_series(t.fx_rates, day, day).select("currency", "rate")
    owners = (parties.current_records(_party_core(t)).filter(F.col("source_system") == "CBS")
              .select("party_ref", "tax_id"))
    return reports.party_portfolio_summary(cur, bal, rates, owners)


# ---------------------------------------------------------------- balances


def daily_balance_snapshot(spark: SparkSession, base_dir: str, end: str = YEAR_END) -> DataFrame:
    """Publish the daily balance snapshot by month."""
    return warehouse.build_daily_balance_snapshot(spark, base_dir, scratch_path(spark, "warehouse"), end)


def average_daily_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average daily balance per account and month."""
    return balances.average_daily_balance(balances.daily_balance_snapshot(Tables(spark, base_dir).balances, YEAR_END))


def closing_balance_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Year-end closing balances by product family and currency."""
    t = Tables(spark, base_dir)
    acc = accounts.flatten_account_dimension(t.account_feed, t.code_map, t.branches)
    return balances.closing_balance_by_product(balances.month_end_balances(t.balances, YEAR_END), acc)


def drill_across_turnover_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly turnover and month-end balances aligned on month and currency."""
    t = Tables(spark, base_dir)
    return balances.drill_across_turnover_balances(t.postings, balances.month_end_balances(t.balances, YEAR_END))


def reconcile_balances_to_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balance movements reconciled with postings per account and month."""
    t = Tables(spark, base_dir)
    return balances.reconcile_balances_to_postings(t.balances, t.postings)


# ---------------------------------------------------------------- loans


def loan_application_milestones(spark: SparkSession, base_dir: str, cutoff: str = "2024-07-01 00:00:00") -> DataFrame:
    """Publish the loan application snapshot, then update the applications with events loaded from ``cutoff`` on."""
    events = Tables(spark, base_dir).loan_events
    later = F.col("loaded_at") >= F.lit(cutoff).cast("timestamp_ntz")
    root = scratch_path(spark, "loan_milestones")
    publish_version(loans.loan_application_milestones(events.filter(~later)), root)
    stored = spark.read.parquet(current_version(spark, root))
    publish_version(loans.update_milestones(stored, events, events.filter(later)), root)
    return spark.read.parquet(current_version(spark, root)).select(*loans.MILESTONE_COLUMNS)


def loan_funnel_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loan funnel per submission month and product."""
    return loans.loan_funnel_by_month(loans.loan_application_milestones(Tables(spark, base_dir).loan_events))


def loan_stage_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average hours between loan workflow stages per product."""
    return loans.loan_stage_durations(loans.loan_application_milestones(Tables(spark, base_dir).loan_events))


def offers_without_application(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offers not followed by an application in time."""
    t = Tables(spark, base_dir)
    return loans.offers_without_application(t.offers, t.loan_events)


def offer_response_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campaign response and conversion per campaign and channel."""
    t = Tables(spark, base_dir)
    return loans.offer_response_rates(t.offers, t.loan_events)


# ---------------------------------------------------------------- marts


turnover_by_region_month = marts.turnover_by_region_month
turnover_star_query = marts.turnover_star_query
turnover_rollup = marts.turnover_rollup
turnover_cube = marts.turnover_cube
turnover_crosstab_by_channel = marts.turnover_crosstab_by_channel
turnover_period_compare = marts.turnover_period_compare
top_accounts_per_region = marts.top_accounts_per_region
turnover_by_weekday = marts.turnover_by_weekday


def build_turnover_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the mergeable turnover aggregate by month."""
    return warehouse.build_turnover_aggregate(spark, base_dir, scratch_path(spark, "warehouse"))


def roll_up_turnover_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Turnover by region and quarter from the stored aggregate only."""
    agg = build_turnover_aggregate(spark, base_dir)
    return warehouse.roll_up_turnover_aggregate(agg)


def refresh_turnover_aggregate(spark: SparkSession, base_dir: str, cutoff: str = "2024-07-01 00:00:00") -> DataFrame:
    """Refresh the stored aggregate with a later batch, replacing only touched months."""
    return warehouse.refresh_turnover_aggregate(spark, base_dir, scratch_path(spark, "warehouse"), cutoff)


def optimize_posting_layout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewrite the posting fact partitioned and sorted, and read March 2024 back."""
    return warehouse.optimize_posting_layout(spark, base_dir, scratch_path(spark, "warehouse"), "2024-03-01", "2024-04-01")


def branch_hierarchy_closure(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ancestor/descendant pairs of the branch tree with distances."""
    b = Tables(spark, base_dir).branches
    closure = accounts.branch_closure(b)
    kinds = b.select(F.col("branch_id").alias("ancestor_id"), F.col("branch_kind").alias("ancestor_kind")).dropDuplicates(["ancestor_id"])
    return closure.join(kinds, "ancestor_id").select("ancestor_id", "descendant_id", "depth", "ancestor_kind")


def branch_turnover_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Turnover of every branch including all branches below it."""
    return marts.branch_turnover_rollup(spark, base_dir)


def choose_stored_aggregates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Possible summaries of the posting fact, ranked by the rows that storing them saves."""
    return warehouse.choose_stored_aggregates(Tables(spark, base_dir))


def active_accounts_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store mergeable monthly counts of active accounts and answer longer periods from them."""
    path = scratch_path(spark, "monthly_activity")
    stored_answers.store_monthly_activity(warehouse.fact_with_regions_t(spark, base_dir), path)
    return stored_answers.active_accounts_by_period(spark.read.parquet(path))


def turnover_by_account_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store posting fact and account dimension divided alike and sum up every account version."""
    root = scratch_path(spark, "warehouse")
    fact = warehouse.build_posting_fact(spark, base_dir, root)
    return stored_answers.turnover_by_account_version(fact, warehouse.read_account_dimension(spark, root), f"{root}/divided")


def measure_optimizations(spark: SparkSession, base_dir: str, cutoff: str = "2024-07-01 00:00:00") -> DataFrame:
    """What the stored summary, the file layout and the partial refresh save."""
    return stored_answers.measure_optimizations(spark, base_dir, scratch_path(spark, "warehouse"), cutoff)


def turnover_restatement_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reported against current regional turnover, with the causes of the difference."""
    return restatements.turnover_restatement_audit(Tables(spark, base_dir))


def closed_branch_reassignment(spark: SparkSession, base_dir: str, day: str = YEAR_END) -> DataFrame:
    """Publish the account dimension with today's reporting branches and re-point all postings by it."""
    t = Tables(spark, base_dir)
    root = scratch_path(spark, "warehouse")
    dim = warehouse.build_account_dimension(spark, base_dir, root)
    path = publish_version(successions.reassign_accounts(dim, t.branch_successors, t.branches, day), f"{root}/reporting_account_dim")
    return successions.reassign_postings(t.postings, spark.read.parquet(path))


def fx_revaluation_daily(spark: SparkSession, base_dir: str, end: str = YEAR_END) -> DataFrame:
    """Foreign balances in roubles per day, with the gain or loss from the change of rate."""
    t = Tables(spark, base_dir)
    return revaluation.fx_revaluation_daily(t.balances, t.fx_rates, end)


def monthly_interest_accrual(spark: SparkSession, base_dir: str, end: str = YEAR_END) -> DataFrame:
    """Interest per account and month from each day's balance and rate."""
    t = Tables(spark, base_dir)
    return interest.monthly_interest_accrual(t.balances, t.account_feed, end)


def withdraw_faulty_load(spark: SparkSession, base_dir: str, low: str = "2024-06-03", high: str = "2024-06-10") -> DataFrame:
    """Turnover figures that change when a faulty load is withdrawn (twice: the second time changes nothing)."""
    published = withdrawals.TurnoverTables(Tables(spark, base_dir), scratch_path(spark, "withdrawal"))
    published.build()
    before = published.read("aggregate")
    for _ in range(2):
        published.withdraw(low, high)
    return withdrawals.changed_turnover(before, published.read("aggregate"))


def turnover_by_customer_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Turnover by the customer's segment, income band and age band at booking time."""
    return customers.turnover_by_customer_profile(Tables(spark, base_dir))


# ---------------------------------------------------------------- whole warehouse


def build_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and release the whole warehouse; row counts and control totals of its tables."""
    return build.build_warehouse(Tables(spark, base_dir), scratch_path(spark, "warehouse"))


def customer_360_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the warehouse, then answer from its released tables: accounts, balance, turnover and loans per person."""
    root = scratch_path(spark, "warehouse")
    build.build_warehouse(Tables(spark, base_dir), root)
    return customers.customer_360(build.Warehouse(spark, root))


# ---------------------------------------------------------------- exchange


def jdbc_branch_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Branches written to an embedded database and read back in parallel ranges."""
    url = embedded_url(exchange.unique_table_name("LEDGER"))
    return exchange.branch_roundtrip(Tables(spark, base_dir).branches, url, "BRANCHES")


def publish_mart_to_database(spark: SparkSession, base_dir: str, split: str = "2024-07-01") -> DataFrame:
    """Regional turnover upserted into an embedded database twice (earlier months, then all)."""
    url = embedded_url(exchange.unique_table_name("MART"))
    mart = marts.turnover_by_region_month(spark, base_dir).cache()
    exchange.upsert_mart(mart.filter(F.col("month") < F.lit(split).cast("date")), url, "TURNOVER_REGION_MONTH")
    exchange.upsert_mart(mart, url, "TURNOVER_REGION_MONTH")
    out = exchange.read_mart(spark, url, "TURNOVER_REGION_MONTH", mart.schema)
    return out


