"""Properties on generated inputs: type 2 versions follow the run rules and
never overlap, allocations add up exactly, keys are dense in any
partitioning, deduplication is idempotent, refreshing an aggregate equals
rebuilding it, and chunked running totals equal a plain window."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerloom.operators import dimensions, facts, tuning, windows
from ledgerloom.plans.postings import dedupe_postings

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
BASE = dt.datetime(2024, 1, 1)

changes_st = st.lists(
    st.tuples(st.integers(1, 3), st.integers(0, 20), st.sampled_from(["I", "U", "U", "D"]),
              st.sampled_from(["A", "B", None])),
    min_size=1, max_size=25)


def brute_scd2(rows):
    """Versions per the rules, computed row by row in plain Python."""
    out = []
    by_key = {}
    for seq, (k, t, op, v) in enumerate(rows):
        by_key.setdefault(k, {})
        cur = by_key[k].get(t)
        if cur is None or seq > cur[0]:
            by_key[k][t] = (seq, op, v)
    for k, changes in by_key.items():
        prev = None
        open_v = None
        for t in sorted(changes):
            _, op, v = changes[t]
            if op == "D":
                if open_v is not None:
                    open_v[3] = t
                    out.append(tuple(open_v))
                    open_v = None
            elif prev is None or prev[0] == "D" or prev[1] != v:
                if open_v is not None:
                    open_v[3] = t
                    out.append(tuple(open_v))
                open_v = [k, v, t, None]
            prev = (op, v)
        if open_v is not None:
            out.append(tuple(open_v))
    return sorted(out, key=lambda r: (r[0], r[2]))


@SETTINGS
@given(changes_st)
def test_scd2_matches_row_by_row_rules(spark, rows):
    data = [(k, BASE + dt.timedelta(days=t), seq, op, v) for seq, (k, t, op, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k int, ts timestamp_ntz, seq int, op string, v string")
    out = dimensions.scd2(df, "k", ["v"], "ts", "seq", op_col="op")
    got = sorted(((r["k"], r["v"], (r["valid_from"] - BASE).days,
                   None if r["valid_to"] is None else (r["valid_to"] - BASE).days) for r in out.collect()),
                 key=lambda r: (r[0], r[2]))
    assert got == brute_scd2(rows)
    for k in {r[0] for r in got}:
        spans = [r for r in got if r[0] == k]
        for a, b in zip(spans, spans[1:]):
            assert a[3] is not None and a[3] <= b[2]


@SETTINGS
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.lists(st.integers(0, 10000), min_size=1, max_size=5)),
                min_size=1, max_size=6))
def test_allocation_sums_exactly_and_stays_within_a_cent(spark, groups):
    rows = []
    for g, (cents, weights) in enumerate(groups):
        total = sum(weights)
        for i, w in enumerate(weights):
            num, den = (w, total) if total > 0 else (1, len(weights))
            rows.append((g, f"p{i}", Decimal(cents) / 100, Decimal(num), Decimal(den)))
    df = spark.createDataFrame(rows, "g int, p string, amount decimal(18,2), num decimal(20,2), den decimal(20,2)")
    out = facts.allocate(df, "g", "amount", "num", "den", [F.col("p")]).collect()
    for g, (cents, weights) in enumerate(groups):
        mine = [r for r in out if r["g"] == g]
        assert sum(r["allocated"] for r in mine) == Decimal(cents) / 100
        total = sum(weights)
        for r in mine:
            i = int(r["p"][1:])
            exact = Decimal(cents) / 100 * (Decimal(weights[i]) / total if total > 0 else Decimal(1) / len(weights))
            assert abs(r["allocated"] - exact) < Decimal("0.01")


@SETTINGS
@given(st.sets(st.integers(-10**6, 10**6), min_size=1, max_size=60), st.integers(1, 9), st.integers(1, 9))
def test_dense_keys_do_not_depend_on_partitioning(spark, keys, parts_in, parts_out):
    df = spark.createDataFrame([(k,) for k in keys], "nk int").repartition(parts_in)
    got = [(r["nk"], r["key"]) for r in dimensions.dense_keys(df, ["nk"], "key", 1, parts_out).orderBy("nk").collect()]
    assert got == [(k, i + 1) for i, k in enumerate(sorted(keys))]


posting_st = st.lists(st.tuples(st.integers(1, 15), st.integers(0, 5), st.integers(-500, 500)), min_size=1, max_size=40)


def _postings(spark, rows):
    data = [(pid, 7, BASE + dt.timedelta(hours=pid), None, Decimal(a), "RUB", "POS", None, None, None, None, 1,
             BASE + dt.timedelta(days=d)) for pid, d, a in rows]
    return spark.createDataFrame(data, "posting_id long, account_id long, booked_at timestamp_ntz, value_date date, "
                                       "amount decimal(18,2), currency string, txn_code string, channel string, "
                                       "counterparty string, narrative string, reversal_of long, batch_id long, "
                                       "loaded_at timestamp_ntz")


@SETTINGS
@given(posting_st)
def test_dedupe_is_idempotent_and_keeps_one_row_per_posting(spark, rows):
    # Same (posting_id, loaded_at) must be a copy, as in the feeds.
    seen = {}
    rows = [r for r in rows if seen.setdefault((r[0], r[1]), r) == r]
    once = dedupe_postings(_postings(spark, rows))
    twice = dedupe_postings(once)
    a = sorted(tuple(r) for r in once.collect())
    assert a == sorted(tuple(r) for r in twice.collect())
    assert len(a) == len({r[0] for r in rows})


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(-100, 100)), min_size=1, max_size=40),
       st.sets(st.integers(0, 5)))
def test_refreshing_touched_periods_equals_full_rebuild(spark, rows, touched):
    measures = {"n": ("count", F.lit(1)), "s": ("sum", F.col("v")), "lo": ("min", F.col("v")), "hi": ("max", F.col("v"))}
    old = spark.createDataFrame(rows, "p int, v int")
    # The batch rewrites the touched periods (some rows change, some vanish, a period may empty); others stay.
    new_rows = [(p, v) for p, v in rows if p not in touched] + [(p, -v) for p, v in rows if p in touched and v % 2 == 0]
    new = spark.createDataFrame(new_rows, "p int, v int")
    agg = tuning.build_aggregate(old, ["p"], measures)
    periods = spark.createDataFrame([(p,) for p in touched], "p int")
    refreshed = tuning.refresh_aggregate(agg, new, periods, "p", ["p"], measures)
    full = tuning.build_aggregate(new, ["p"], measures)
    assert sorted(tuple(r) for r in refreshed.collect()) == sorted(tuple(r) for r in full.collect())


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 300), st.integers(-50, 50)), min_size=1, max_size=60))
def test_chunked_running_total_equals_plain_window(spark, rows):
    data = [(k, BASE + dt.timedelta(minutes=17 * m), i, Decimal(a)) for i, (k, m, a) in enumerate(rows)]
    df = spark.createDataFrame(data, "k int, ts timestamp_ntz, id int, amount decimal(18,2)")
    out = windows.running_total(df, ["k"], ["ts", "id"], "amount", F.date_trunc("hour", "ts"), "run", "seq")
    w = Window.partitionBy("k").orderBy("ts", "id")
    ref = df.select("id", F.sum("amount").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
                    F.row_number().over(w).alias("seq"))
    assert sorted(tuple(r) for r in out.select("id", "run", "seq").collect()) == sorted(tuple(r) for r in ref.collect())
