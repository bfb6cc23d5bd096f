"""Answers from stored tables against plain SQL, and the plans that make them cheap."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.tuning import store_divided
from ledgerloom.plans import jobs
from ledgerloom.plans.stored_answers import ACTIVE_ACCOUNTS_SQL, TURNOVER_BY_VERSION_SQL, same_rows
from ledgerloom.session import scratch_path
from tests.compare import check_against_sql, duckdb_rows


def test_turnover_by_account_version(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    check_against_sql(jobs.turnover_by_account_version(spark, base), base, TURNOVER_BY_VERSION_SQL)


def test_active_accounts_come_near_the_exact_counts(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    columns, rows = duckdb_rows(base, ACTIVE_ACCOUNTS_SQL)
    exact = {r[:4]: r[4:] for r in rows}
    got = jobs.active_accounts_by_period(spark, base)
    assert got.columns == columns
    found = {tuple(r)[:4]: tuple(r)[4:] for r in got.collect()}
    assert found.keys() == exact.keys()
    for key, (postings, accounts) in exact.items():
        assert found[key][0] == postings and found[key][1] == pytest.approx(accounts, rel=0.05)


def test_optimizations_give_the_same_answers(spark, data_root):
    rows = jobs.measure_optimizations(spark, os.path.join(data_root, "sf0.001")).collect()
    assert [r.optimization for r in rows] == ["aggregate", "layout", "refresh"]
    assert all(r.same_answer and r.answer_rows and r.plain_seconds > 0 and r.optimized_seconds > 0 for r in rows)


def test_tables_divided_alike_join_without_an_exchange(spark):
    fact = spark.range(3000).select("id", F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 50).alias("k"))
    dim = spark.range(60).select(F.col("id").alias("k"), (F.col("id") * 2).alias("twice"))
    facts, dims = store_divided(fact, dim, "k", "id", 16, scratch_path(spark, "divided"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = dims.join(facts.groupBy("k", "part").agg(F.count("*").alias("n")), ["k", "part"], "left")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and "SortMergeJoin" in plan
        assert facts.filter("k = 7").select("part").distinct().count() == 16  # a third of all rows, in no single task
        sums = joined.groupBy("k", "twice").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
        wanted = dim.join(fact.groupBy("k").count(), "k", "left").select("k", "twice", F.coalesce("count", F.lit(0)).alias("n"))
        assert same_rows(sums, wanted)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
