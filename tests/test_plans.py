"""Physical plans: filters reach the scan, scans read only needed columns,
keyed choices limit rows before the shuffle, and no Python UDF or cartesian
product sits in the mart queries."""

import os

from ledgerloom.operators import graph
from ledgerloom.operators.facts import lookup_as_of
from ledgerloom.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_increment_filter_is_pushed_into_the_scan(spark, data_root):
    plan = _plan(jobs.extract_posting_increment(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(loaded_at), GreaterThan(loaded_at" in plan


def test_flagship_plan_has_no_python_or_cartesian_product_and_prunes_columns(spark, data_root):
    plan = _plan(jobs.turnover_by_region_month(spark, os.path.join(data_root, "sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan
    scans = [line for line in plan.splitlines() if "postings.parquet" in line]
    assert scans and all("narrative" not in s and "counterparty" not in s for s in scans)


def test_dedupe_limits_rows_per_key_before_the_shuffle(spark, data_root):
    df = jobs.dedupe_postings(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    df.count()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan or "WindowGroupLimit" in final


def test_fx_lookup_is_an_equi_join(spark, data_root):
    plan = _plan(jobs.fx_convert_postings(spark, os.path.join(data_root, "sf0.001")))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_long_valid_versions_of_a_stored_dimension_are_not_broadcast(spark, tmp_path):
    # The stored file is tiny, but each version covers 600 months and becomes as many rows in the lookup.
    path = str(tmp_path / "versions")
    spark.sql("""SELECT id AS member, id * 10 AS version_key, TIMESTAMP_NTZ'1975-01-01 00:00:00' AS valid_from,
                 TIMESTAMP_NTZ'2025-01-01 00:00:00' AS valid_to FROM range(100)""").write.parquet(path)
    facts = spark.sql("SELECT id AS member, TIMESTAMP_NTZ'2024-05-06 07:08:09' AS ts FROM range(101)")
    found = lookup_as_of(facts, spark.read.parquet(path), "member", "ts", take=["version_key"])
    assert "BroadcastHashJoin" not in _plan(found)
    assert sorted(map(tuple, found.select("member", "version_key").collect())) == [(i, i * 10 if i < 100 else None) for i in range(101)]
    assert "BroadcastHashJoin" not in _plan(found)


def test_components_do_not_broadcast_the_edges(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "memberships")
    spark.sql("SELECT id AS node, id div 2 AS group FROM range(20)").write.parquet(path)
    plans, cut = [], graph._cut
    monkeypatch.setattr(graph, "_cut", lambda df: plans.append(_plan(df)) or cut(df))
    found = graph.connected_components(spark.read.parquet(path)).collect()
    assert sorted(map(tuple, found)) == [(i, i - i % 2) for i in range(20)]
    rounds = [p for p in plans if "Join [g#" in p]
    assert rounds and not any("BroadcastHashJoin [g#" in p for p in rounds)
