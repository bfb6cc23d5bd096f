"""The whole warehouse built in one run, and the customer marts on top of it."""

import os

import pytest

from ledgerloom.plans import build
from ledgerloom.plans.build import Warehouse, build_warehouse
from ledgerloom.plans.customers import CUSTOMER_360_SQL, TURNOVER_BY_PROFILE_SQL, customer_360, turnover_by_customer_profile
from ledgerloom.plans.oracle import ORACLE_SQL
from ledgerloom.plans.parties import party_key_map
from ledgerloom.plans.warehouse import turnover_aggregate_from_star
from ledgerloom.session import scratch_path
from ledgerloom.sources.readers import Tables
from tests.compare import diff_rows, duckdb_rows


def _same(df, base, sql):
    columns, expected = duckdb_rows(base, sql)
    problem = diff_rows([tuple(r) for r in df.select(*columns).collect()], expected)
    assert not problem, problem


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def built(spark, data_root, request):
    base = os.path.join(data_root, request.param)
    if not os.path.exists(base):
        pytest.skip(f"no {request.param} tables")
    root = scratch_path(spark, "warehouse")
    return base, root, build_warehouse(Tables(spark, base), root).collect()


def test_every_table_has_the_rows_of_its_own_job(spark, built):
    base, root, controls = built
    tables = Warehouse(spark, root)
    assert [r.table_name for r in sorted(controls, key=lambda r: list(build.LAYERS).index(r.table_name))] == list(build.LAYERS)
    for row in controls:
        table = getattr(tables, row.table_name)
        assert table.count() == row.row_count
        _same(table, base, ORACLE_SQL[row.table_name])
    assert tables.party_quarantine.count() == len(duckdb_rows(base, ORACLE_SQL["quarantine_party_rows"])[1])


def test_customer_360(spark, built):
    base, root, controls = built
    mart = customer_360(Warehouse(spark, root)).cache()
    _same(mart, base, CUSTOMER_360_SQL)
    total = mart.selectExpr("sum(applications)", "sum(disbursed)").first()
    loans = Warehouse(spark, root).loan_application_milestones
    assert tuple(total) == (loans.count(), loans.filter("disbursed_at is not null").count())
    mart.unpersist()


def _broadcasts(df) -> str:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "\n".join(line for line in plan.splitlines() if "BroadcastHashJoin" in line)


def test_customer_360_does_not_broadcast_customers_or_accounts(spark, built):
    found = _broadcasts(customer_360(Warehouse(spark, built[1])))
    assert not any(f"Join [{key}" in found for key in ("owner_ref", "party_ref", "account_id", "account_key"))


def test_building_does_not_broadcast_stored_dimensions(spark, built):
    w = Warehouse(spark, built[1])
    assert "Join [tax_id" not in _broadcasts(party_key_map(w.load_party_core, w.build_party_dimension))
    assert "Join [account_key" not in _broadcasts(turnover_aggregate_from_star(w.build_posting_fact, w.build_account_dimension))


def test_turnover_by_customer_profile(spark, built):
    base, _, controls = built
    got = turnover_by_customer_profile(Tables(spark, base)).cache()
    _same(got, base, TURNOVER_BY_PROFILE_SQL)
    fact = next(r for r in controls if r.table_name == "build_posting_fact")
    assert tuple(got.selectExpr("sum(postings)", "sum(net_rub)").first()) == (fact.row_count, fact.control_total)
    got.unpersist()


def test_readers_stay_on_the_last_good_build(spark, data_root, monkeypatch):
    base = os.path.join(data_root, "sf0.001")
    root = scratch_path(spark, "warehouse")
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, root)
    first = build_warehouse(Tables(spark, base), root).collect()
    folders = Warehouse(spark, root).folders

    class WithoutLoans(Tables):
        def __getattr__(self, name):
            if name == "loan_events":
                raise OSError("the feed is missing")
            return super().__getattr__(name)

    with pytest.raises(OSError):
        build_warehouse(WithoutLoans(spark, base), root)
    assert Warehouse(spark, root).folders == folders

    whole = build.turnover_aggregate_from_star
    monkeypatch.setattr(build, "turnover_aggregate_from_star", lambda *a: whole(*a).filter("month < '2024-06-01'"))
    with pytest.raises(ValueError, match="aggregate sums to"):
        build_warehouse(Tables(spark, base), root)
    assert Warehouse(spark, root).folders == folders

    monkeypatch.undo()
    old = Warehouse(spark, root)
    assert sorted(map(tuple, build_warehouse(Tables(spark, base), root).collect())) == sorted(map(tuple, first))
    assert not set(Warehouse(spark, root).folders.values()) & set(folders.values())
    assert old.build_posting_fact.count() == next(r.row_count for r in first if r.table_name == "build_posting_fact")
