"""Customer marts: one row per person across all facts, and turnover by the
customer's profile when a posting was booked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.conform import round_money
from ledgerloom.operators.dimensions import UNKNOWN_KEY, band, scd2
from ledgerloom.operators.facts import lookup_as_of
from ledgerloom.operators.olap import drill_across
from ledgerloom.plans.accounts import account_core, change_horizon, posting_fact, versions_from_core
from ledgerloom.plans.build import Warehouse
from ledgerloom.plans.calendar import YEAR_END
from ledgerloom.plans.oracle import FACT, MILESTONES, PARTY_CORE, PARTY_CURRENT, SNAPSHOT
from ledgerloom.plans.parties import AGE_BANDS, INCOME_BANDS, party_core, party_income_mini_dimension, whole_years
from ledgerloom.sources.readers import Tables


def _total(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,2)")


def customer_360(warehouse: Warehouse, day: str = YEAR_END) -> DataFrame:
    """One row per party: open accounts, balance on ``day``, turnover of its year, loan applications.

    Reads released tables only.  Every fact is first summed to the party's key
    alone; the sums are then put side by side, so no fact multiplies another
    and each column adds up to its own source.  What belongs to no known
    party goes to the unknown member (-1).
    """
    # Compressed files are far smaller than their rows: without the hints Spark would broadcast
    # the keys of all parties and accounts, several times over.
    keys = warehouse.party_key_map

    def by_party(df: DataFrame, system: str, ref: str, **measures: Column) -> DataFrame:
        of_system = keys.filter(F.col("source_system") == system).select(F.col("party_ref").alias(ref), "party_key")
        keyed = df.join(of_system.hint("merge"), ref, "left").withColumn("party_key", F.coalesce("party_key", F.lit(UNKNOWN_KEY)))
        return keyed.groupBy("party_key").agg(*[m.alias(n) for n, m in measures.items()])

    versions = warehouse.build_account_dimension.filter(F.col("account_key") != UNKNOWN_KEY)
    current = versions.filter("is_current")
    accounts = by_party(current.filter(F.col("status") != "CLOSED"), "CBS", "owner_ref", accounts=F.count(F.lit(1)))

    on_day = F.lit(day).cast("date")
    rates = warehouse.fx_daily_rate_series.filter(F.col("day") == on_day).select("currency", "rate")
    held = (warehouse.daily_balance_snapshot.filter((F.col("month") == F.trunc(on_day, "month")) & (F.col("balance_date") == on_day))
            .join(rates, "currency", "left").join(current.select("account_id", "owner_ref").hint("merge"), "account_id", "left"))
    rate = F.when(F.col("currency") == "RUB", F.lit(1).cast("decimal(18,6)")).otherwise(F.col("rate"))
    balances = by_party(held, "CBS", "owner_ref", balance_rub=_total(round_money(F.col("ledger_balance") * rate)))

    in_year = F.col("month").between(F.trunc(on_day, "year"), on_day)
    per_account = warehouse.build_posting_fact.filter(in_year).groupBy("account_key").agg(F.sum("amount_rub").alias("amount_rub"))
    owned = per_account.join(versions.select("account_key", "owner_ref").hint("merge"), "account_key", "left")
    turnover = by_party(owned, "CBS", "owner_ref", turnover_rub=_total(F.col("amount_rub")))

    loans = by_party(warehouse.loan_application_milestones, "CRM", "party_ref", applications=F.count(F.lit(1)), disbursed=F.count("disbursed_at"))

    persons = warehouse.build_party_dimension.select("party_key", "tax_id")
    both = drill_across([persons, accounts, balances, turnover, loans], ["party_key"])
    return both.select("party_key", "tax_id", *[F.coalesce(c, F.lit(0)).cast(kind).alias(c) for c, kind in [
        ("accounts", "bigint"), ("balance_rub", "decimal(38,2)"), ("turnover_rub", "decimal(38,2)"), ("applications", "bigint"), ("disbursed", "bigint")]])


def profile_versions(core: DataFrame, age_on: str) -> DataFrame:
    """Type 2 history of the segment, income band and age band of each core banking customer.

    A deleted customer has no version until a later change.
    """
    banded = core.filter(F.col("source_system") == "CBS").select(
        F.col("party_ref").alias("owner_ref"), "changed_at", "change_id", "op", "segment",
        band(F.col("monthly_income"), INCOME_BANDS).alias("income_band"),
        band(whole_years(F.col("birth_date"), age_on), AGE_BANDS).alias("age_band"))
    return scd2(banded, "owner_ref", ["segment", "income_band", "age_band"], "changed_at", "change_id", op_col="op")


def turnover_by_customer_profile(t: Tables, age_on: str = "2025-01-01") -> DataFrame:
    """Turnover by the profile that the account's owner had when each posting was booked.

    Two lookups in a row: the account version in force gives the owner, the
    owner's profile in force gives segment, income band and age band.  A
    later change of profile moves no earlier posting.  Postings without a
    known profile have key -1.  ``age_on`` is the day on which ages are taken.
    """
    versions = versions_from_core(account_core(t.account_feed, t.code_map), carry=True).withColumn("dim_account_id", F.col("account_id"))
    fact = posting_fact(t.postings, t.code_map, t.fx_rates, versions, ["dim_account_id", "owner_ref"], change_horizon(t.account_feed))
    core = party_core(t.party_feed, t.code_map)
    profile = ["segment", "income_band", "age_band"]
    profiles = profile_versions(core, age_on).select("owner_ref", "valid_from", "valid_to", *profile)
    known = lookup_as_of(fact.select("owner_ref", "dim_account_id", "booked_at", "amount_rub"), profiles, "owner_ref", "booked_at",
                         take=profile, horizon=change_horizon(t.party_feed))
    summed = (known.groupBy(F.trunc("booked_at", "quarter").alias("quarter"), *profile)
              .agg(F.count(F.lit(1)).alias("postings"), F.count_distinct("dim_account_id").alias("accounts"), _total(F.col("amount_rub")).alias("net_rub")))
    keys = party_income_mini_dimension(core, age_on).select("mini_key", *[F.col(c).alias("_" + c) for c in profile])
    same = F.lit(True)
    for c in profile:
        same = same & F.col(c).eqNullSafe(F.col("_" + c))
    return (summed.join(keys, same, "left")
            .select(F.coalesce("mini_key", F.lit(UNKNOWN_KEY)).cast("bigint").alias("mini_key"), "quarter", *profile, "postings", "accounts", "net_rub"))


#: The customer mart as plain SQL over the landed tables.
CUSTOMER_360_SQL = "WITH " + ",".join([PARTY_CURRENT, SNAPSHOT, MILESTONES, FACT]) + """,
persons AS (
  SELECT CAST(row_number() OVER (ORDER BY tax_id) AS BIGINT) AS party_key, tax_id
  FROM (SELECT DISTINCT tax_id FROM pcur WHERE tax_id IS NOT NULL)),
refs AS (SELECT pcur.source_system, pcur.party_ref, persons.party_key FROM pcur JOIN persons USING (tax_id)),
a AS (SELECT coalesce(k.party_key, -1) AS party_key, count(*) AS accounts
      FROM v LEFT JOIN refs k ON k.source_system = 'CBS' AND k.party_ref = v.owner_ref
      WHERE v.is_current AND v.status <> 'CLOSED' GROUP BY 1),
b AS (SELECT coalesce(k.party_key, -1) AS party_key,
             sum(CAST(round(s.ledger_balance * CASE WHEN s.currency = 'RUB' THEN CAST(1 AS DECIMAL(18,6)) ELSE r.rate END, 2) AS DECIMAL(38,2))) AS balance_rub
      FROM (SELECT *, balance_date AS d FROM snap WHERE balance_date = DATE '2024-12-31') s
      ASOF LEFT JOIN r ON r.currency = s.currency AND s.d >= r.rate_date
      LEFT JOIN v ON v.account_id = s.account_id AND v.is_current
      LEFT JOIN refs k ON k.source_system = 'CBS' AND k.party_ref = v.owner_ref GROUP BY 1),
tr AS (SELECT coalesce(k.party_key, -1) AS party_key, sum(f.amount_rub) AS turnover_rub
      FROM fact f LEFT JOIN v ON v.account_id = f.dim_account_id AND v.version = f.version
      LEFT JOIN refs k ON k.source_system = 'CBS' AND k.party_ref = v.owner_ref
      WHERE year(f.booked_at) = 2024 GROUP BY 1),
l AS (SELECT coalesce(k.party_key, -1) AS party_key, count(*) AS applications, count(disbursed_at) AS disbursed
      FROM ms LEFT JOIN refs k ON k.source_system = 'CRM' AND k.party_ref = ms.party_ref GROUP BY 1)
SELECT party_key, tax_id, CAST(coalesce(accounts, 0) AS BIGINT) AS accounts, CAST(coalesce(balance_rub, 0) AS DECIMAL(38,2)) AS balance_rub,
       CAST(coalesce(turnover_rub, 0) AS DECIMAL(38,2)) AS turnover_rub, CAST(coalesce(applications, 0) AS BIGINT) AS applications,
       CAST(coalesce(disbursed, 0) AS BIGINT) AS disbursed
FROM (SELECT * FROM persons UNION ALL SELECT -1, NULL) LEFT JOIN a USING (party_key) LEFT JOIN b USING (party_key)
LEFT JOIN tr USING (party_key) LEFT JOIN l USING (party_key)"""

#: Turnover by customer profile as plain SQL over the landed tables.
TURNOVER_BY_PROFILE_SQL = "WITH " + ",".join([PARTY_CORE, FACT]) + """,
banded AS (
  SELECT *, CASE WHEN monthly_income IS NULL OR monthly_income < 0 THEN 'unknown' WHEN monthly_income < 50000 THEN '0-50000'
                 WHEN monthly_income < 150000 THEN '50000-150000' ELSE '150000+' END AS income_band,
            CASE WHEN birth_date IS NULL THEN 'unknown' WHEN date_sub('year', birth_date, DATE '2025-01-01') < 30 THEN 'under 30'
                 WHEN date_sub('year', birth_date, DATE '2025-01-01') < 50 THEN '30-49' ELSE '50+' END AS age_band
  FROM pcore),
mini AS (SELECT row_number() OVER (ORDER BY segment NULLS FIRST, income_band, age_band) AS mini_key, *
         FROM (SELECT DISTINCT segment, income_band, age_band FROM banded)),
seen AS (
  SELECT f.posting_id, f.booked_at, f.dim_account_id, f.amount_rub, b.op, b.segment, b.income_band, b.age_band,
         row_number() OVER (PARTITION BY f.posting_id ORDER BY b.changed_at DESC, b.change_id DESC) AS rn
  FROM fact f LEFT JOIN v ON v.account_id = f.dim_account_id AND v.version = f.version
  LEFT JOIN banded b ON b.source_system = 'CBS' AND b.party_ref = v.owner_ref AND b.changed_at <= f.booked_at),
x AS (SELECT seen.*, mini.mini_key FROM seen LEFT JOIN mini ON seen.op <> 'D' AND mini.segment IS NOT DISTINCT FROM seen.segment
      AND mini.income_band = seen.income_band AND mini.age_band = seen.age_band WHERE rn = 1)
SELECT CAST(coalesce(mini_key, -1) AS BIGINT) AS mini_key, CAST(date_trunc('quarter', booked_at) AS DATE) AS quarter,
       CASE WHEN mini_key IS NOT NULL THEN segment END AS segment, CASE WHEN mini_key IS NOT NULL THEN income_band END AS income_band,
       CASE WHEN mini_key IS NOT NULL THEN age_band END AS age_band, count(*) AS postings, count(DISTINCT dim_account_id) AS accounts,
       CAST(coalesce(sum(amount_rub), 0) AS DECIMAL(38,2)) AS net_rub
FROM x GROUP BY ALL"""
