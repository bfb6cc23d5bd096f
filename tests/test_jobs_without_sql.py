"""Jobs whose result SQL cannot state exactly: graph components are checked
against a brute-force union-find, approximate ones against exact counts."""

import os

import pytest

from ledgerloom.plans import jobs
from ledgerloom.plans.oracle import PARTY_CURRENT, POSTINGS_LATEST, _with
from tests.compare import duckdb_rows

DATASETS = ["sf0.001", "odd"]


def _components(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def _link_through_groups(node_groups):
    by_group = {}
    for n, g in node_groups:
        if g is not None:
            by_group.setdefault(g, []).append(n)
    pairs = []
    for members in by_group.values():
        pairs += [(members[0], m) for m in members[1:]]
    return pairs


@pytest.mark.parametrize("dataset", DATASETS)
def test_household_groups_match_union_find(spark, data_root, dataset):
    base = os.path.join(data_root, dataset)
    _, holders = duckdb_rows(base, "SELECT DISTINCT party_ref, account_id FROM account_holders "
                                   "WHERE holder_role IN ('OWNER', 'JOINT')")
    nodes = {p for p, _ in holders}
    comp = _components(_link_through_groups(holders), nodes)
    size = {}
    accts = {}
    for p, a in holders:
        accts.setdefault(comp[p], set()).add(a)
    for p in nodes:
        size[comp[p]] = size.get(comp[p], 0) + 1
    expected = {p: (comp[p], size[comp[p]], len(accts[comp[p]])) for p in nodes}
    got = {r["party_ref"]: (r["household_id"], r["members"], r["accounts"])
           for r in jobs.household_groups(spark, base).collect()}
    assert got == expected


@pytest.mark.parametrize("dataset", DATASETS)
def test_party_entity_resolution_matches_union_find(spark, data_root, dataset):
    base = os.path.join(data_root, dataset)
    _, recs = duckdb_rows(base, _with(PARTY_CURRENT) + " SELECT source_system || ':' || party_ref, tax_id, email, phone FROM pcur")
    nodes = {r[0] for r in recs}
    groups = [(r[0], f"{k}:{v}") for r in recs for k, v in zip("TEP", r[1:]) if v is not None]
    comp = _components(_link_through_groups(groups), nodes)
    size = {}
    for n in nodes:
        size[comp[n]] = size.get(comp[n], 0) + 1
    got = {f"{r['source_system']}:{r['party_ref']}": (r["entity_id"], r["entity_size"])
           for r in jobs.party_entity_resolution(spark, base).collect()}
    assert got == {n: (comp[n], size[comp[n]]) for n in nodes}


def _within(est, exact, rel=0.05):
    return est == exact if exact == 0 else abs(est - exact) <= rel * exact


@pytest.mark.parametrize("dataset", DATASETS)
def test_profile_postings_approx_within_five_percent(spark, data_root, dataset):
    base = os.path.join(data_root, dataset)
    exact = {r["column_name"]: r for r in jobs.profile_postings_exact(spark, base).collect()}
    approx = jobs.profile_postings_approx(spark, base).collect()
    assert len(approx) == 13
    for r in approx:
        e = exact[r["column_name"]]
        assert (r["row_count"], r["nulls"]) == (e["row_count"], e["nulls"])
        assert _within(r["distinct_approx"], e["distinct_values"]), r


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_active_accounts_within_five_percent(spark, data_root, dataset):
    base = os.path.join(data_root, dataset)
    sql = _with(POSTINGS_LATEST) + """
SELECT CAST(p.booked_at AS DATE), ch.target_code, count(*), count(DISTINCT account_id) FROM p
LEFT JOIN (SELECT DISTINCT source_code, target_code FROM code_map WHERE source_system = 'CBS' AND code_domain = 'channel') ch
  ON ch.source_code = NULLIF(upper(trim(p.channel)), '') GROUP BY ALL"""
    _, exact = duckdb_rows(base, sql)
    expected = {(d, c): (n, k) for d, c, n, k in exact}
    got = {(r["booked_date"], r["channel"]): (r["postings"], r["active_accounts"])
           for r in jobs.approx_active_accounts_daily(spark, base).collect()}
    assert set(got) == set(expected)
    for key, (n, est) in got.items():
        assert n == expected[key][0]
        assert _within(est, expected[key][1])


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_quantiles_rank_error_within_one_percent(spark, data_root, dataset):
    base = os.path.join(data_root, dataset)
    _, amounts = duckdb_rows(base, _with(POSTINGS_LATEST) + " SELECT currency, txn_code, amount FROM p")
    groups = {}
    for c, t, a in amounts:
        groups.setdefault((c, t), []).append(a)
    got = jobs.approx_amount_quantiles(spark, base).collect()
    assert {(r["currency"], r["txn_code"]) for r in got} == set(groups)
    for r in got:
        vals = sorted(groups[(r["currency"], r["txn_code"])])
        n = len(vals)
        assert r["postings"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[col]
            assert v in vals
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1, (r, col)
