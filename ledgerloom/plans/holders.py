"""Account holders: the account-to-party bridge, exact allocation of balances
to holders, and households of parties holding accounts together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.dimensions import bridge
from ledgerloom.operators.facts import allocate
from ledgerloom.operators.graph import connected_components
from ledgerloom.plans.balances import balance_reports

MEMBER_ROLES = ["OWNER", "JOINT"]


def holders_in_force(holders: DataFrame, day: str) -> DataFrame:
    """Owners and joint holders in force on ``day``, one row per (account, party) with its largest share."""
    d = F.lit(day).cast("date")
    h = holders.filter(F.col("holder_role").isin(MEMBER_ROLES) & (F.col("valid_from") <= d)
                       & (F.col("valid_to").isNull() | (F.col("valid_to") > d)))
    return h.groupBy("account_id", "party_ref").agg(F.max("share_pct").alias("share_pct"))


def account_holder_bridge(holders: DataFrame, day: str) -> DataFrame:
    """Bridge weights per account summing to 1: shares when all are known and positive in total, else equal.

    Also returns the exact weight as ``weight_num / weight_den`` for exact
    allocation.
    """
    b = bridge(holders_in_force(holders, day), "account_id", "party_ref", "share_pct")
    return b.select("account_id", "party_ref", "weight", "members",
                    F.col("_num").alias("weight_num"), F.col("_den").alias("weight_den"))


def year_end_balance(balances: DataFrame, day: str) -> DataFrame:
    """Per account, the ledger balance of its latest report on or before ``day``."""
    rep = balance_reports(balances).filter(F.col("balance_date") <= F.lit(day).cast("date"))
    w = Window.partitionBy("account_id").orderBy(F.col("balance_date").desc())
    return rep.withColumn("_r", F.row_number().over(w)).filter("_r = 1").select("account_id", "ledger_balance")


def allocate_balance_to_holders(balances: DataFrame, holders: DataFrame, day: str) -> DataFrame:
    """Each account's year-end balance spread over its holders by bridge weight, exact to the cent."""
    header = year_end_balance(balances, day)
    lines = account_holder_bridge(holders, day).join(header, "account_id")
    out = allocate(lines, "account_id", "ledger_balance", "weight_num", "weight_den", [F.col("party_ref")])
    return out.select("account_id", "party_ref", "weight", "allocated")


def household_groups(holders: DataFrame) -> DataFrame:
    """Parties linked through accounts they hold together (transitively), with household sizes.

    Accounts act as groups in the membership graph, so an account with
    very many holders does not expand into holder pairs.
    """
    h = holders.filter(F.col("holder_role").isin(MEMBER_ROLES)).select("party_ref", "account_id").distinct()
    comp = connected_components(h.select(F.col("party_ref").alias("node"), F.col("account_id").cast("string").alias("group")),
                                "node", "group")
    comp = comp.select(F.col("node").alias("party_ref"), F.col("component").alias("household_id"))
    members = comp.groupBy("household_id").agg(F.count(F.lit(1)).alias("members"))
    # The size of the compressed file says little about the size of its rows, so they are not left to be broadcast.
    accounts = (h.hint("merge").join(comp, "party_ref").select("household_id", "account_id").distinct()
                .groupBy("household_id").agg(F.count(F.lit(1)).alias("accounts")))
    return comp.join(members, "household_id").join(accounts, "household_id").select(
        "party_ref", "household_id", "members", "accounts")


def holder_turnover_allocation(postings: DataFrame, fx_rates: DataFrame, holders: DataFrame) -> DataFrame:
    """Monthly net turnover in roubles of each account, spread over its holders at month end.

    The holders are the owners and joint holders in force on the month's
    last day, weighted as in the account holder bridge (shares when all
    are known and their total is positive, else equal).  Each account-month
    is allocated exactly to the kopeck by largest remainder, so customer
    figures add up to account figures.  Months without holders in force
    give no rows.
    """
    from ledgerloom.functions.conform import month_start
    from ledgerloom.plans.postings import attach_rates, dedupe_postings, to_rub
    p = dedupe_postings(postings).withColumn("booked_date", F.to_date("booked_at"))
    p = attach_rates(p, "currency", "booked_date", fx_rates).withColumn("amount_rub", to_rub())
    turnover = (p.groupBy("account_id", month_start("booked_at").alias("month"))
                .agg(F.sum("amount_rub").cast("decimal(18,2)").alias("net_rub"))
                .filter(F.col("net_rub").isNotNull()))
    h = holders.filter(F.col("holder_role").isin(MEMBER_ROLES))
    month_end = F.last_day("month")
    live = (turnover.select("account_id", "month").join(h, "account_id")
            .filter((F.col("valid_from") <= month_end) & (F.col("valid_to").isNull() | (F.col("valid_to") > month_end)))
            .groupBy("account_id", "month", "party_ref").agg(F.max("share_pct").alias("share_pct"))
            .withColumn("acct_month", F.struct("account_id", "month")))
    b = bridge(live, "acct_month", "party_ref", "share_pct")
    lines = b.join(turnover, ["account_id", "month"])
    out = allocate(lines, "acct_month", "net_rub", "_num", "_den", [F.col("party_ref")], out_col="allocated_rub")
    return out.select("account_id", "month", "party_ref", "weight", "net_rub", "allocated_rub")
