"""Account side of the warehouse: core history, current state, type 2 versions,
the flattened and keyed account dimension, and the posting fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.conform import clean_code, clean_currency, date_key, month_start
from ledgerloom.operators.core import conform, latest, map_codes
from ledgerloom.operators.dimensions import UNKNOWN_KEY, dense_keys, scd2
from ledgerloom.operators.facts import lookup_as_of
from ledgerloom.operators.graph import hierarchy_closure
from ledgerloom.plans.postings import attach_rates, conform_posting_codes, dedupe_postings, to_rub

ACCOUNT_COMPARED = ["party_ref", "product_code", "currency", "branch_code", "status", "credit_limit", "rate_pct"]
SCD2_TRACKED = ["status", "credit_limit", "branch_code"]


def distinct_changes(feed: DataFrame) -> DataFrame:
    """Collapse repeated deliveries: rows equal in change_id are copies."""
    return feed.dropDuplicates(["change_id"])


def account_core(account_feed: DataFrame, code_map: DataFrame) -> DataFrame:
    """Conformed account change history, one row per distinct change_id."""
    ch = conform(distinct_changes(account_feed), {"product_code": clean_code, "branch_code": clean_code, "currency": clean_currency})
    ch = map_codes(ch, F.col("product_code"), code_map, system="CBS", domain="product", out_col="product_family")
    return ch.select("change_id", "account_id", "op", "changed_at", "extracted_at", "party_ref", "product_code",
                     "product_family", "currency", "branch_code", "status", "opened_on", "closed_on", "credit_limit",
                     "rate_pct", "overdraft_flag", "paperless_flag", "sms_flag")


def current_rows(changes: DataFrame) -> DataFrame:
    """Each account's latest change by (changed_at, change_id), deleted accounts dropped."""
    return latest(changes, "account_id", ["changed_at", "change_id"]).filter(F.col("op") != "D")


def branch_closure(branches: DataFrame) -> DataFrame:
    """Ancestor/descendant pairs of the branch tree."""
    return hierarchy_closure(branches, "branch_id", "parent_id")


def branch_lookup(branches: DataFrame) -> DataFrame:
    """``branch_code, branch_name, branch_city, region_name`` with one row per branch code.

    The region is the nearest MACRO ancestor of the branch (itself
    included), found on the tree closure.  Branches are reference data, so
    the result is small.
    """
    closure = branch_closure(branches)
    kinds = branches.select(F.col("branch_id").alias("ancestor_id"), F.col("branch_kind").alias("_kind"),
                            F.col("branch_name").alias("_aname"))
    region = (closure.join(kinds, "ancestor_id").filter(F.col("_kind") == "MACRO")
              .groupBy(F.col("descendant_id").alias("branch_id"))
              .agg(F.min_by("_aname", F.struct("depth", "ancestor_id")).alias("region_name")))
    b = branches.join(region, "branch_id", "left")
    one = b.groupBy("branch_code").agg(F.min_by(F.struct(
        F.col("branch_name"), F.col("city").alias("branch_city"), F.col("region_name")), F.col("branch_id")).alias("_b"))
    return one.select("branch_code", "_b.branch_name", "_b.branch_city", "_b.region_name")


def product_lookup(code_map: DataFrame) -> DataFrame:
    m = code_map.filter((F.col("source_system") == "CBS") & (F.col("code_domain") == "product"))
    return m.groupBy(F.col("source_code").alias("product_code")).agg(
        F.min("target_code").alias("product_family"), F.min("target_name").alias("product_name"))


def flatten_account_dimension(account_feed: DataFrame, code_map: DataFrame, branches: DataFrame) -> DataFrame:
    """Current account dimension, flattened with product and branch attributes.

    Lookups are left joins on tables reduced to one row per code, so no
    account is dropped or repeated.  Spark broadcasts the small lookup
    sides when their size, checked from statistics or at run time by
    adaptive execution, is under the broadcast threshold, and sort-merge
    joins them otherwise.
    """
    cur = current_rows(distinct_changes(account_feed))
    cur = cur.select("account_id", F.col("party_ref").alias("owner_ref"), clean_code("product_code").alias("product_code"),
                     clean_currency("currency").alias("currency"), "status", clean_code("branch_code").alias("branch_code"),
                     "opened_on")
    out = cur.join(product_lookup(code_map), "product_code", "left")
    out = out.join(branch_lookup(branches), "branch_code", "left")
    return out.select("account_id", "owner_ref", "product_code", "product_family", "product_name", "currency", "status",
                      "branch_code", "branch_name", "branch_city", "region_name", "opened_on")


def versions_from_core(core: DataFrame, carry: bool = False) -> DataFrame:
    """Type 2 account versions over status, credit limit and branch from the conformed core.

    ``carry`` adds the untracked attributes of each version's last change
    (owner, product, family, currency).
    """
    extra = ["owner_ref", "product_code", "product_family", "currency"] if carry else []
    ch = core.withColumnRenamed("party_ref", "owner_ref") if carry else core
    v = scd2(ch, "account_id", SCD2_TRACKED, "changed_at", "change_id", op_col="op", carry=extra)
    return v.select("account_id", "version", *SCD2_TRACKED, "valid_from", "valid_to", "is_current", *extra)


def account_versions(account_feed: DataFrame, code_map: DataFrame | None = None, carry: bool = False) -> DataFrame:
    """Type 2 account versions straight from the raw feed (tracked values conformed)."""
    if carry:
        return versions_from_core(account_core(account_feed, code_map), carry=True)
    ch = distinct_changes(account_feed).withColumn("branch_code", clean_code("branch_code"))
    return versions_from_core(ch)


ACCOUNT_DIM_COLUMNS = ["account_key", "account_id", "version", "owner_ref", "product_code", "product_family",
                       "currency", "status", "credit_limit", "branch_code", "branch_name", "region_name",
                       "valid_from", "valid_to", "is_current"]


def account_version_attributes(account_feed: DataFrame, code_map: DataFrame, branches: DataFrame,
                               core: DataFrame | None = None) -> DataFrame:
    """All account versions with product and branch attributes (no surrogate keys yet).

    Branch attributes come from the small branch lookup, which adaptive
    execution broadcasts once its measured size is under the threshold.
    """
    if core is None:
        core = account_core(account_feed, code_map)
    v = versions_from_core(core, carry=True)
    b = branch_lookup(branches).select("branch_code", "branch_name", "region_name")
    return v.join(b, "branch_code", "left")


def account_dimension(account_feed: DataFrame, code_map: DataFrame, branches: DataFrame,
                      core: DataFrame | None = None) -> DataFrame:
    """The keyed type 2 account dimension with its unknown member (-1).

    Keys number all versions from 1 in (account_id, valid_from) order,
    computed in parallel (range partitions plus offsets), not in one task.
    """
    v = account_version_attributes(account_feed, code_map, branches, core)
    keyed = dense_keys(v, ["account_id", "valid_from"], "account_key")
    spark = account_feed.sparkSession
    unknown = spark.range(1).select(F.lit(UNKNOWN_KEY).cast("bigint").alias("account_key"), F.lit(True).alias("is_current"))
    dim = keyed.select(*ACCOUNT_DIM_COLUMNS)
    return dim.unionByName(unknown, allowMissingColumns=True).select(*ACCOUNT_DIM_COLUMNS)


def change_horizon(account_feed: DataFrame):
    """The latest month in which any account change happened: every version starts or ends by then.

    A single-column maximum over the feed, far cheaper than building the versions.
    """
    return account_feed.agg(F.max(F.trunc(F.to_date("changed_at"), "month"))).first()[0]


def version_in_force(postings: DataFrame, versions: DataFrame, take: list[str], horizon=None) -> DataFrame:
    """Attach to each posting the attributes of the account version in force at booking time."""
    return lookup_as_of(postings, versions, "account_id", "booked_at", take=take, horizon=horizon)


FACT_COLUMNS = ["posting_id", "account_key", "date_key", "booked_at", "currency", "amount", "amount_rub", "channel",
                "txn_category", "reversal_of"]


def posting_fact(postings: DataFrame, code_map: DataFrame, fx_rates: DataFrame, versions: DataFrame,
                 take: list[str], horizon=None) -> DataFrame:
    """The posting transaction fact with the requested version attributes.

    One row per distinct posting_id; ``take`` lists version columns to carry
    (``account_key`` becomes -1 when no version covers the booking time).
    """
    # The lookup moves every posting, so what can be derived from a posting is added after it.
    p = version_in_force(dedupe_postings(postings), versions, take, horizon)
    p = conform_posting_codes(p, code_map)
    p = attach_rates(p, "currency", "booked_date", fx_rates)
    out = p.withColumns({"amount_rub": to_rub(), "date_key": date_key("booked_at"), "month": month_start("booked_at")})
    if "account_key" in take:
        out = out.withColumn("account_key", F.coalesce(F.col("account_key"), F.lit(UNKNOWN_KEY)).cast("bigint"))
    return out.select(*[c for c in out.columns if c not in take], *take)


def fact_with_regions(postings: DataFrame, account_feed: DataFrame, code_map: DataFrame, branches: DataFrame,
                      fx_rates: DataFrame, take: tuple[str, ...] = ("region_name", "product_family")) -> DataFrame:
    """Posting fact rows carrying attributes of their account version.

    Marts that only need version attributes (region, product family, the
    account) join the versions directly instead of numbering keys first;
    a posting without a version (key -1) gets NULL attributes.
    """
    v = account_version_attributes(account_feed, code_map, branches).withColumn("dim_account_id", F.col("account_id"))
    return posting_fact(postings, code_map, fx_rates, v, list(take) + ["dim_account_id"], change_horizon(account_feed))
