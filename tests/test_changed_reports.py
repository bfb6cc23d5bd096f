"""Reports after branches close, rates move, months are restated, and the choice of summaries to store."""

import datetime as dt
import os
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.graph import chain_ends
from ledgerloom.operators.tuning import choose_aggregates, grouping_sizes
from ledgerloom.plans import jobs
from ledgerloom.plans.erasure import ERASED_HISTORY_SQL, PartyArchive
from ledgerloom.plans.interest import MONTHLY_INTEREST_SQL, monthly_interest_accrual
from ledgerloom.plans.postings import dedupe_postings, latest_in_months
from ledgerloom.plans.restatements import RESTATEMENT_SQL, turnover_restatement_audit
from ledgerloom.plans.revaluation import FX_REVALUATION_SQL, fx_revaluation_daily
from ledgerloom.plans.successions import REASSIGNED_POSTINGS_SQL, branches_in_charge
from ledgerloom.plans.withdrawals import WITHDRAWN_LOAD_SQL, TurnoverTables
from ledgerloom.session import scratch_path
from ledgerloom.sources.publish import released
from ledgerloom.sources.readers import Tables
from ledgerloom.sources.schemas import POSTINGS, SCHEMAS
from tests.compare import check_against_sql

SQL = {"fx_revaluation_daily": FX_REVALUATION_SQL, "closed_branch_reassignment": REASSIGNED_POSTINGS_SQL,
       "erase_deleted_parties": ERASED_HISTORY_SQL,
       "monthly_interest_accrual": MONTHLY_INTEREST_SQL,
       "turnover_restatement_audit": RESTATEMENT_SQL, "withdraw_faulty_load": WITHDRAWN_LOAD_SQL}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_plain_sql(spark, data_root, name, dataset):
    base = os.path.join(data_root, dataset)
    if not os.path.exists(base):
        pytest.skip(f"no {dataset} tables")
    check_against_sql(getattr(jobs, name)(spark, base), base, SQL[name])


def _table(spark, name, *rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in SCHEMAS[name].fields) for r in rows], SCHEMAS[name])


def _time(text):
    return dt.datetime.fromisoformat(text)


def test_chains_end_and_circles_have_no_end(spark):
    links = [(f"a{i}", f"a{i + 1}") for i in range(100)] + [("x", "y"), ("y", "z"), ("z", "x"), ("into", "x"), ("self", "self")]
    got = {r.node: r.end for r in chain_ends(spark.createDataFrame(links, "n string, s string"), "n", "s").collect()}
    assert got == {f"a{i}": "a100" for i in range(100)} | dict.fromkeys(["x", "y", "z", "into", "self"])
    assert chain_ends(spark.createDataFrame([], "n string, s string"), "n", "s").count() == 0


def test_only_the_latest_decision_in_effect_moves_a_branch(spark):
    def decision(n, branch, successor, effective):
        return {"decision_id": n, "branch_code": branch, "successor_code": successor, "effective_on": dt.date.fromisoformat(effective),
                "decided_at": _time("2024-01-01") + dt.timedelta(days=n)}

    decisions = _table(spark, "branch_successors", decision(1, " b1", "B2", "2024-02-01"), decision(2, "b2 ", "b3", "2024-03-01"),
                       decision(3, "B4", "B5", "2024-02-01"), decision(4, "B4", "B5", "2025-02-01"),  # put off
                       decision(5, "B6", "B7", "2024-02-01"), decision(6, "B7", "B6", "2024-02-01"),  # a circle
                       decision(7, "B8", "B4", "2024-02-01"))
    got = {r.branch_code: r.reporting_branch for r in branches_in_charge(decisions, "2024-12-31").collect()}
    assert got == {"B1": "B3", "B2": "B3", "B6": None, "B7": None, "B8": "B4"}


def test_gains_of_an_unchanged_balance_add_up(spark):
    def report(day, amount, currency="USD"):
        return {"account_id": 1, "balance_date": dt.date.fromisoformat(day), "ledger_balance": amount, "currency": currency, "reported_at": _time(day)}

    def rate(day, value):
        return {"currency": "USD", "rate_date": dt.date.fromisoformat(day), "rate": value, "published_at": _time(day)}

    balances = _table(spark, "balances", report("2024-01-01", Decimal("-10.55")), report("2024-01-06", Decimal("7.00")), report("2024-01-08", Decimal("1.00"), "EUR"))
    rates = _table(spark, "fx_rates", rate("2024-01-02", Decimal("90.123456")), rate("2024-01-03", Decimal("91.5")), rate("2024-01-05", Decimal("89.777777")), rate("2024-01-06", Decimal("95")))
    got = sorted(fx_revaluation_daily(balances, rates, "2024-01-09").collect(), key=lambda r: r.balance_date)
    still = got[1:5]
    assert sum(r.fx_gain_rub for r in still[1:]) == still[-1].balance_rub - still[0].balance_rub
    assert (got[0].balance_rub, got[0].fx_gain_rub, got[1].fx_gain_rub) == (None, 0, None)
    assert still[1].fx_gain_rub < 0  # a debt grows when the rate rises
    assert got[5].fx_gain_rub == Decimal("-1002.25") - Decimal("-947.16")  # earned on the balance of the day before
    assert (got[7].currency, got[7].balance_rub, got[7].fx_gain_rub) == ("EUR", None, 0) and got[8].fx_gain_rub is None


def test_each_cause_of_a_restatement(spark):
    def posting(n, account, amount, loaded, booked="2024-01-20"):
        return {"posting_id": n, "account_id": account, "amount": Decimal(amount), "currency": "RUB", "txn_code": "T", "batch_id": 1,
                "booked_at": _time(booked), "loaded_at": _time(loaded)}

    def change(n, account, branch, changed, extracted, op="U"):
        return {"change_id": n, "account_id": account, "branch_code": branch, "op": op, "changed_at": _time(changed), "extracted_at": _time(extracted),
                "status": "OPEN", "currency": "RUB", "product_code": "P"}

    def branch(n, code, kind, parent=None):
        return {"branch_id": n, "branch_code": code, "parent_id": parent, "branch_name": code, "branch_kind": kind, "opened_on": dt.date(2020, 1, 1)}

    tables = SimpleNamespace(
        postings=_table(spark, "postings", posting(1, 1, 100, "2024-01-21"), posting(2, 1, 20, "2024-02-05"),  # late by a moment
                        posting(3, 1, 7, "2024-02-04 23:59:59"), posting(3, 1, 9, "2024-03-01"),  # corrected
                        posting(4, 2, 1000, "2024-01-21"),  # its account had moved, which came out later
                        posting(5, 1, 50, "2024-01-21"), posting(5, 1, 50, "2024-04-01", "2024-02-02")),  # booked in another month
        account_feed=_table(spark, "account_feed", change(1, 1, "N", "2023-01-01", "2023-01-01", "I"), change(2, 2, "N", "2023-01-01", "2023-01-01", "I"),
                            change(3, 2, "S", "2024-01-10", "2024-02-05")),
        branches=_table(spark, "branches", branch(1, "N", "MACRO"), branch(2, "S", "MACRO")),
        fx_rates=_table(spark, "fx_rates"), code_map=_table(spark, "code_map"))
    got = {(r.region_name, r.month.month): tuple(int(x) for x in r[2:]) for r in turnover_restatement_audit(tables).collect()}
    assert got == {("N", 1): (1157, 20, 2, -1050, 129), ("S", 1): (0, 0, 0, 1000, 1000), ("N", 2): (0, 0, 0, 50, 50)}


def _cheapest_steps(sizes):
    """The greedy choice by trying every summary and adding up all costs anew."""
    def cost(stored):
        return sum(min(sizes[s] for s in stored if set(q) <= set(s)) for q in sizes)

    stored = [max(sizes, key=len)]
    steps = [(stored[0], None)]
    while True:
        best = min(sizes, key=lambda s: (cost([*stored, s]), ",".join(s)))
        saved = cost(stored) - cost([*stored, best])
        if saved <= 0:
            return steps
        stored.append(best)
        steps.append((best, saved))


def test_summaries_are_chosen_like_a_plain_search(spark, data_root):
    rows = [(i % 7, i % 3 or None, str(i % 5), i % 2) for i in range(150)] + [(1, 1, "1", 1)] * 50
    sizes = grouping_sizes(spark.createDataFrame(rows, "a int, b int, c string, d int"), ["a", "b", "c", "d"])
    names = "abcd"
    assert sizes == {s: len({tuple(r[names.index(c)] for c in s) for r in rows}) for s in sizes} and len(sizes) == 16
    assert choose_aggregates(sizes) == _cheapest_steps(sizes)

    got = jobs.choose_stored_aggregates(spark, os.path.join(data_root, "sf0.001")).collect()
    sizes = {tuple(r.attributes.split(",")) if r.attributes else (): r.row_count for r in got}
    assert len(got) == 32 and sizes[()] == 1
    wanted = {s: (i, saved) for i, (s, saved) in enumerate(_cheapest_steps(sizes))}
    assert {s: (r.step, r.saved_rows) for s, r in zip(sizes, got) if r.step is not None} == wanted


def test_interest_follows_balance_and_rate_day_by_day(spark):
    # Made-up balances and rates: 10 days at 36.5 %, 10 on a negative balance, then a deleted account without a rate.
    balances = _table(spark, "balances", *[{"account_id": 1, "balance_date": dt.date(2023, 1, day), "ledger_balance": Decimal(amount), "currency": "RUB",
                                            "reported_at": _time("2023-02-01")} for day, amount in ((1, 1000), (11, -500), (11, -500))])
    feed = _table(spark, "account_feed", *[{"account_id": 1, "change_id": n, "op": op, "changed_at": _time(at), "rate_pct": Decimal("36.5")}
                                           for n, op, at in ((1, "I", "2022-12-31 23:00"), (2, "D", "2023-01-21 12:00"))])
    rows = monthly_interest_accrual(balances, feed, "2023-02-03").orderBy("month").collect()
    assert [(r.month.month, r.days, r.rated_days, r.interest) for r in rows] == [(1, 31, 20, Decimal("5.00")), (2, 3, 0, Decimal("0.00"))]
    assert monthly_interest_accrual(balances.limit(0), feed, "2023-02-03").count() == 0


def test_a_later_deletion_erases_what_is_stored(spark, data_root):
    # Made-up persons: 1 is deleted after the first load, 2 is deleted and inserted again.
    def change(n, ref, op, day):
        return {"change_id": n, "source_system": "CRM", "party_ref": ref, "op": op, "changed_at": _time(f"2024-01-{day:02}"),
                "extracted_at": _time(f"2024-01-{day:02}"), "full_name": f"Name {ref}", "email": f"{ref}@example.org", "birth_date": "no date"}
    first = [change(1, "1", "I", 1), change(2, "2", "I", 1), change(3, "2", "D", 2), change(4, "2", "I", 3)]
    later = [change(5, "1", "D", 9), change(6, "1", "U", 5), first[0]]
    lookups = [spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet") for name in ("code_map", "branches")]
    archive = PartyArchive(spark, scratch_path(spark, "archive"))
    assert archive.load(_table(spark, "party_feed", *first), *lookups) == {"records": 0, "changes": 0}
    before = dict(archive.folders)
    assert archive.load(_table(spark, "party_feed", *later), *lookups) == {"records": 1, "changes": 3}
    for table in ("history", "quarantined"):
        assert not os.path.exists(before[table])
        assert {r.change_id: r.email is None for r in archive.read(table).collect()} == {1: True, 2: False, 3: False, 4: False, 5: True, 6: True}


def test_later_loads_keep_withdrawn_postings_out(spark, data_root):
    tables = Tables(spark, os.path.join(data_root, "sf0.001"))
    published = TurnoverTables(tables, scratch_path(spark, "withdrawn"))
    published.build()
    published.withdraw("2024-06-03", "2024-06-10")
    after = sorted(published.read("aggregate").select("month", "postings", "rub_sum").collect())
    faulty = tables.postings.filter("loaded_at >= '2024-06-03' AND loaded_at < '2024-06-10'")
    assert 0 < faulty.count() == tables.postings.count() - published.accepted(tables.postings).count()
    published.build()
    assert sorted(published.read("aggregate").select("month", "postings", "rub_sum").collect()) == after


def test_a_load_is_withdrawn_only_once(spark, data_root):
    published = TurnoverTables(Tables(spark, os.path.join(data_root, "sf0.001")), scratch_path(spark, "withdrawn"))
    published.build()
    published.withdraw("2024-06-03", "2024-06-10")
    after = released(spark, published.root)
    published.withdraw("2024-06-03", "2024-06-10")
    assert released(spark, published.root) == after


def test_a_posting_counts_in_the_month_of_its_latest_delivery(spark):
    # Made-up deliveries: posting 1 moves to April, 2 moves to March, 3 stays.
    rows = [(1, "2024-03-31", "2024-04-01"), (1, "2024-04-01", "2024-04-02"), (2, "2024-04-01", "2024-04-02"), (2, "2024-03-31", "2024-04-03"),
            (3, "2024-03-05", "2024-03-06"), (3, "2024-03-05", "2024-03-06"), (4, None, "2024-03-06")]
    deliveries = spark.createDataFrame(rows, "posting_id long, booked_at string, loaded_at string")
    deliveries = deliveries.withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("booked_at", "loaded_at")})
    postings = deliveries.select(*[F.col(f.name) if f.name in deliveries.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in POSTINGS.fields])
    months = spark.sql("SELECT DATE'2024-03-01' AS month")
    found = latest_in_months(postings, months)
    assert found.schema.names == dedupe_postings(postings).schema.names
    assert sorted((r.posting_id, str(r.booked_at.date())) for r in found.collect()) == [(2, "2024-03-31"), (3, "2024-03-05")]
