"""Branches that were closed, and the branches that report for them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.conform import clean_code
from ledgerloom.operators.core import latest
from ledgerloom.operators.dimensions import UNKNOWN_KEY, flatten_dimension
from ledgerloom.operators.graph import chain_ends
from ledgerloom.plans.accounts import branch_lookup, version_in_force
from ledgerloom.plans.oracle import FACT_KEYED
from ledgerloom.plans.postings import dedupe_postings


def branches_in_charge(successors: DataFrame, day: str) -> DataFrame:
    """``branch_code, reporting_branch`` for every closed branch that another one reports for on ``day``.

    Per branch only its latest decision counts, and only once it is in
    effect, so a closure that was put off has none.  Successors that were
    closed themselves are followed to the last one; a circle of successors
    leaves its branches where they are.
    """
    decisions = successors.select("decision_id", "decided_at", "effective_on", clean_code("branch_code").alias("branch_code"),
                                  clean_code("successor_code").alias("successor_code"))
    latest_one = latest(decisions, "branch_code", ["decided_at", "decision_id"])
    valid = latest_one.filter((F.col("effective_on") <= F.lit(day).cast("date")) & F.col("branch_code").isNotNull() & F.col("successor_code").isNotNull())
    ends = chain_ends(valid, "branch_code", "successor_code")
    return ends.select(F.col("node").alias("branch_code"), F.col("end").alias("reporting_branch"))


def reassign_accounts(account_dim: DataFrame, successors: DataFrame, branches: DataFrame, day: str) -> DataFrame:
    """The account dimension with ``reporting_branch``; its ``region_name`` is that branch's."""
    dim = account_dim.drop("region_name", "branch_name")
    dim = dim.join(branches_in_charge(successors, day), "branch_code", "left").withColumn(
        "reporting_branch", F.coalesce("reporting_branch", "branch_code"))
    names = {"region_name": "region_name", "branch_name": "reporting_branch_name"}
    return flatten_dimension(dim, [(branch_lookup(branches), "reporting_branch", "branch_code", names)])


def reassign_postings(postings: DataFrame, account_dim: DataFrame) -> DataFrame:
    """Every posting with the branch that reports for it, by a dimension from :func:`reassign_accounts`.

    Postings booked before a closure move too; those without an account
    version keep NULL branches.
    """
    versions = account_dim.filter(F.col("account_key") != UNKNOWN_KEY)
    rows = version_in_force(dedupe_postings(postings).select("posting_id", "account_id", "booked_at"), versions,
                            ["account_key", "branch_code", "reporting_branch", "region_name"])
    return rows.select("posting_id", F.coalesce("account_key", F.lit(UNKNOWN_KEY)).cast("bigint").alias("account_key"), "branch_code",
                       "reporting_branch", "region_name", (~F.col("reporting_branch").eqNullSafe(F.col("branch_code"))).alias("moved"))


#: Reassigned postings as plain SQL over the landed tables.
REASSIGNED_POSTINGS_SQL = "WITH RECURSIVE " + FACT_KEYED + """,
dec AS (
  SELECT branch_code, successor_code FROM (
    SELECT upper(trim(branch_code)) AS branch_code, upper(trim(successor_code)) AS successor_code, effective_on,
           row_number() OVER (PARTITION BY upper(trim(branch_code)) ORDER BY decided_at DESC, decision_id DESC) AS rn
    FROM branch_successors)
  WHERE rn = 1 AND effective_on <= DATE '2024-12-31'),
walk(start, reached, steps) AS (
  SELECT branch_code, successor_code, 1 FROM dec
  UNION ALL SELECT walk.start, dec.successor_code, steps + 1 FROM walk JOIN dec ON dec.branch_code = walk.reached WHERE steps < 100),
ends AS (SELECT start, arg_max(reached, steps) AS last FROM walk GROUP BY start HAVING max(steps) < 100)
SELECT fk.posting_id, fk.account_key, fact.v_branch_code AS branch_code, coalesce(ends.last, fact.v_branch_code) AS reporting_branch,
       b.region_name, coalesce(ends.last, fact.v_branch_code) IS DISTINCT FROM fact.v_branch_code AS moved
FROM fk JOIN fact USING (posting_id) LEFT JOIN ends ON ends.start = fact.v_branch_code
LEFT JOIN blook b ON b.branch_code = coalesce(ends.last, fact.v_branch_code)"""
