"""Generic operators on small hand-made rows, including the edge cases the
landed tables do not contain (NULL changes, ties, cycles, empty input)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerloom.operators import core, dimensions, facts, graph, olap, tuning, windows

D = dt.date


def rows(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


def test_scd2_runs_ties_nulls_and_returning_values(spark):
    # k, ts, seq, v: a repeated value, a tied time, a change to NULL, a returning value, a first NULL.
    data = [(1, D(2024, 1, 1), 1, "A"), (1, D(2024, 1, 2), 2, "A"), (1, D(2024, 1, 3), 3, "B"),
            (1, D(2024, 1, 3), 4, None), (1, D(2024, 1, 5), 5, "A"), (2, D(2024, 1, 1), 6, None)]
    df = spark.createDataFrame(data, "k int, ts date, seq int, v string")
    out = dimensions.scd2(df, "k", ["v"], "ts", "seq")
    assert rows(out.select("k", "v", "valid_from", "valid_to"), "k", "valid_from") == [
        (1, "A", D(2024, 1, 1), D(2024, 1, 3)),
        (1, None, D(2024, 1, 3), D(2024, 1, 5)),
        (1, "A", D(2024, 1, 5), None),
        (2, None, D(2024, 1, 1), None),
    ]
    assert rows(out.select("k", "version", "is_current"), "k", "version") == [
        (1, 1, False), (1, 2, False), (1, 3, True), (2, 1, True)]


def test_scd2_delete_closes_version_and_reinsert_opens_new(spark):
    data = [(1, D(2024, 1, 1), 1, "I", "A"), (1, D(2024, 1, 4), 2, "D", "A"), (1, D(2024, 1, 9), 3, "I", "A")]
    df = spark.createDataFrame(data, "k int, ts date, seq int, op string, v string")
    out = dimensions.scd2(df, "k", ["v"], "ts", "seq", op_col="op")
    assert rows(out.select("version", "valid_from", "valid_to"), "version") == [
        (1, D(2024, 1, 1), D(2024, 1, 4)), (2, D(2024, 1, 9), None)]


def test_lookup_as_of_misses_become_unknown_and_null_version_matches(spark):
    versions = spark.createDataFrame(
        [(1, 1, "A", D(2024, 1, 1), D(2024, 1, 3)), (1, 2, None, D(2024, 1, 3), D(2024, 1, 5)),
         (1, 3, "A", D(2024, 1, 5), None)], "k int, key int, v string, valid_from date, valid_to date")
    fx = spark.createDataFrame([(10, 1, D(2023, 12, 31)), (11, 1, D(2024, 1, 3)), (12, 2, D(2024, 1, 3))],
                               "id int, k int, ts date")
    out = facts.lookup_as_of(fx, versions, "k", "ts", take=["key", "v"], key_col="key")
    assert rows(out.select("id", "key", "v"), "id") == [(10, -1, None), (11, 2, None), (12, -1, None)]


def test_allocate_largest_remainder_and_mirrored_sign(spark):
    lines = spark.createDataFrame(
        [(g, p, Decimal(a), Decimal(1), Decimal(3)) for g, a in ((1, "1.00"), (2, "-1.00")) for p in ("a", "b", "c")],
        "g int, p string, amount decimal(18,2), num decimal(10,2), den decimal(10,2)")
    out = facts.allocate(lines, "g", "amount", "num", "den", [F.col("p")])
    got = rows(out.select("g", "p", "allocated"), "g", "p")
    assert got == [(1, "a", Decimal("0.34")), (1, "b", Decimal("0.33")), (1, "c", Decimal("0.33")),
                   (2, "a", Decimal("-0.34")), (2, "b", Decimal("-0.33")), (2, "c", Decimal("-0.33"))]


def test_allocate_sums_exactly_for_uneven_weights(spark):
    lines = spark.createDataFrame(
        [(1, "a", Decimal("1000.01"), Decimal("33.33"), Decimal("100")),
         (1, "b", Decimal("1000.01"), Decimal("33.33"), Decimal("100")),
         (1, "c", Decimal("1000.01"), Decimal("33.34"), Decimal("100"))],
        "g int, p string, amount decimal(18,2), num decimal(10,2), den decimal(10,2)")
    out = facts.allocate(lines, "g", "amount", "num", "den", [F.col("p")])
    assert out.agg(F.sum("allocated")).first()[0] == Decimal("1000.01")


def test_rollup_keeps_null_member_apart_from_subtotal(spark):
    df = spark.createDataFrame([("x", 1), (None, 2), (None, 3)], "m string, n int")
    out = olap.subtotals(df, ["m"], {"s": F.sum("n")}, kind="rollup")
    assert rows(out.select("m", "level", "s"), "level", "m") == [(None, 0, 5), ("x", 0, 1), (None, 1, 6)]


def test_period_compare_handles_missing_months(spark):
    months = [D(2023, 1, 1), D(2023, 2, 1), D(2023, 4, 1), D(2024, 2, 1), D(2024, 4, 1)]
    df = spark.createDataFrame([("r", m, i + 1) for i, m in enumerate(months)], "r string, month date, v int")
    out = olap.period_compare(df, ["r"], "month", "v")
    got = {r["month"]: (r["ytd"], r["trailing_3m"], r["last_year"]) for r in out.collect()}
    assert got[D(2023, 4, 1)] == (1 + 2 + 3, 2 + 3, None)
    assert got[D(2024, 2, 1)] == (4, 4, 2)
    assert got[D(2024, 4, 1)] == (4 + 5, 4 + 5, 3)


def test_diff_snapshots_is_null_safe(spark):
    old = spark.createDataFrame([(1, "A"), (2, None), (3, "C")], "k int, v string")
    new = spark.createDataFrame([(1, None), (2, None), (4, "D")], "k int, v string")
    out = core.diff_snapshots(old, new, "k", ["v"])
    assert rows(out, "k") == [(1, "U", None), (3, "D", "C"), (4, "I", "D")]


def test_state_as_of_insert_delete_insert(spark):
    ch = spark.createDataFrame(
        [(1, 1, "I", dt.datetime(2024, 1, 1)), (1, 2, "D", dt.datetime(2024, 2, 1)), (1, 3, "I", dt.datetime(2024, 3, 1))],
        "k int, change_id int, op string, changed_at timestamp_ntz")
    assert core.state_as_of(ch, "k", "2024-01-15").count() == 1
    assert core.state_as_of(ch, "k", "2024-02-15").count() == 0
    assert core.state_as_of(ch, "k", "2024-03-15").count() == 1


def test_append_history_replay_adds_nothing(spark):
    changes = spark.createDataFrame([(1, "I", "A"), (2, "D", "B")], "k int, op string, v string")
    hist = core.append_history(None, changes, "k", "2024-01-01 00:00:00", tombstone_cols=["v"])
    again = core.append_history(hist, changes, "k", "2024-01-01 00:00:00", tombstone_cols=["v"])
    assert again.count() == 2
    assert rows(hist.select("k", "op", "v"), "k") == [(1, "I", "A"), (2, "D", None)]


def test_check_constraints_on_empty_input_reports_zero(spark):
    empty = spark.createDataFrame([], "id long, parent long, x int")
    parent = spark.createDataFrame([], "id long")
    out = core.check_constraints(empty, {"x_positive": ("check", F.col("x") <= 0)}, unique={"id_unique": ["id"]},
                                 foreign={"parent_exists": ("parent", parent, "id")})
    assert rows(out.select("rule", "violations"), "rule") == [("id_unique", 0), ("parent_exists", 0), ("x_positive", 0)]


def test_normalize_reports_key_with_two_names(spark):
    df = spark.createDataFrame([(1, "ALGERIA"), (1, "ALGERIE"), (2, "BRAZIL"), (2, None)], "nk int, name string")
    _, conflicts = core.normalize(df, {"nation": (["nk"], ["name"])})
    assert rows(conflicts) == [("nation", "1", "name", 2, ["ALGERIA", "ALGERIE"])]


def test_read_source_sets_malformed_csv_rows_aside(spark, tmp_path):
    from pyspark.sql import types as T
    from ledgerloom.sources.readers import read_source
    p = tmp_path / "in.csv"
    p.write_text("id,name\n1,a\nabc,b\n3,c\n")
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType())])
    good, bad = read_source(spark, str(p), "csv", schema)
    assert rows(good, "id") == [(1, "a"), (3, "c")]
    assert [r["_corrupt_record"] for r in bad.collect()] == ["abc,b"]


def test_read_source_takes_json_values_as_text_or_numbers(spark, tmp_path):
    from pyspark.sql import types as T
    from ledgerloom.sources.readers import read_source
    p = tmp_path / "in.json"
    lines = ['{"id": "1", "price": "2.50", "day": "2024-02-29", "tags": ["a"]}', '{"id": 2, "price": 3.5, "day": null}', "",
             '{"id": "3", "price": "n/a"}', '{"id": 4, "day": "2024-02-30"}', '{"id": 5, ']
    p.write_text("\n".join(lines))
    schema = T.StructType.fromDDL("id int, price decimal(9,2), day date, tags array<string>")
    good, bad = read_source(spark, str(p), "json", schema)
    assert [(r[0], str(r[1]), str(r[2]), r[3]) for r in rows(good, "id")] == [(1, "2.50", "2024-02-29", ["a"]), (2, "3.50", "None", None)]
    assert sorted(r["_corrupt_record"] for r in bad.collect()) == sorted(lines[3:])


def test_dense_keys_are_consecutive_and_independent_of_partitioning(spark):
    df = spark.range(0, 997).select((F.col("id") * 7919 % 997).alias("nk")).repartition(13)
    keyed = dimensions.dense_keys(df, ["nk"], "key", start=5, partitions=7)
    got = rows(keyed.select("nk", "key"), "nk")
    assert got == [(i, i + 5) for i in range(997)]


def test_assign_keys_keeps_old_keys_and_replay_is_noop(spark):
    first = spark.createDataFrame([(30,), (10,), (20,)], "nk int")
    dim = dimensions.assign_keys(None, first, "nk", "key")
    second = spark.createDataFrame([(25,), (10,), (5,)], "nk int")
    dim2 = dimensions.assign_keys(dim, second, "nk", "key")
    assert rows(dim2, "nk") == [(5, 4), (10, 1), (20, 2), (25, 5), (30, 3)]
    assert rows(dimensions.assign_keys(dim2, second, "nk", "key"), "nk") == rows(dim2, "nk")


def test_refresh_aggregate_drops_emptied_period(spark):
    fact = spark.createDataFrame([("2024-01", 1), ("2024-02", 2)], "p string, v int")
    measures = {"n": ("count", F.lit(1)), "s": ("sum", F.col("v"))}
    agg = tuning.build_aggregate(fact, ["p"], measures)
    later = fact.filter("p = '2024-01'")
    touched = spark.createDataFrame([("2024-02",)], "p string")
    out = tuning.refresh_aggregate(agg, later, touched, "p", ["p"], measures)
    assert rows(out, "p") == [("2024-01", 1, 1)]


def test_build_aggregate_refuses_distinct_counts(spark):
    df = spark.createDataFrame([(1,)], "x int")
    with pytest.raises(ValueError):
        tuning.build_aggregate(df, [], {"d": ("count_distinct", F.col("x"))})


def test_profile_table_empty_input(spark):
    empty = spark.createDataFrame([], "a long, b string")
    out = tuning.profile_table(empty)
    assert rows(out.select("column_name", "row_count", "nulls", "distinct_values"), "column_name") == [
        ("a", 0, 0, 0), ("b", 0, 0, 0)]


def test_running_total_matches_plain_window_with_a_hot_key(spark):
    base = dt.datetime(2024, 1, 1)
    data = [(0 if i % 3 else i % 7, base + dt.timedelta(minutes=37 * i), i, Decimal(i % 11) - 5) for i in range(600)]
    df = spark.createDataFrame(data, "k int, ts timestamp_ntz, id int, amount decimal(18,2)")
    out = windows.running_total(df, ["k"], ["ts", "id"], "amount", F.date_trunc("hour", "ts"), "run", "seq")
    w = Window.partitionBy("k").orderBy("ts", "id")
    ref = df.withColumn("run", F.sum("amount").over(w.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "seq", F.row_number().over(w))
    assert rows(out.select("id", "run", "seq"), "id") == rows(ref.select("id", "run", "seq"), "id")


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return find


def test_connected_components_long_chain_and_hot_group(spark):
    # A chain n0-n1-...-n19 through groups g0..g18, plus a hot group shared by n30..n79, and a loner.
    members = [(f"n{i:02d}", f"g{i}") for i in range(19)] + [(f"n{i + 1:02d}", f"g{i}") for i in range(19)]
    members += [(f"n{i:02d}", "hot") for i in range(30, 80)] + [("n99", None)]
    df = spark.createDataFrame(members, "node string, group string")
    got = {r["node"]: r["component"] for r in graph.connected_components(df).collect()}
    assert got["n19"] == "n00" and got["n79"] == "n30" and got["n99"] == "n99"
    assert len(set(got.values())) == 3


def test_hierarchy_closure_with_cycle_terminates(spark):
    tree = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, 5), (5, 4), (6, 42)], "id int, parent int")
    out = graph.hierarchy_closure(tree, "id", "parent")
    got = {(r["ancestor_id"], r["descendant_id"]): r["depth"] for r in out.collect()}
    assert got[(1, 3)] == 2 and got[(3, 3)] == 0
    assert got[(4, 5)] == 1 and got[(5, 4)] == 1 and got[(4, 4)] == 0
    assert (42, 6) not in got
    assert len(got) == 6 + 3 + 2


def test_crosstab_puts_unlisted_and_null_values_in_other(spark):
    df = spark.createDataFrame([("r", "A", 1), ("r", "B", 2), ("r", None, 4), ("s", "A", 8)], "r string, c string, v int")
    out = olap.crosstab(df, ["r"], "c", ["A"], F.sum("v"), names=["a", "other"], other="OTHER")
    assert rows(out.select("r", "a", "other"), "r") == [("r", 1, 6), ("s", 8, None)]


def test_top_n_keeps_ties_at_the_boundary(spark):
    df = spark.createDataFrame([("g", i, v) for i, v in enumerate([9, 8, 8, 8, 1])], "g string, id int, v int")
    out = olap.top_n(df, ["g"], [F.col("v").desc()], 2, ties="rank")
    assert sorted(r["id"] for r in out.collect()) == [0, 1, 2, 3]


def test_bridge_equal_weights_when_a_share_is_missing(spark):
    df = spark.createDataFrame([(1, "a", Decimal(60)), (1, "b", None), (2, "a", Decimal(30)), (2, "c", Decimal(10))],
                               "acc int, p string, share decimal(5,2)")
    out = dimensions.bridge(df, "acc", "p", "share")
    got = {(r["acc"], r["p"]): r["weight"] for r in out.collect()}
    assert got == {(1, "a"): 0.5, (1, "b"): 0.5, (2, "a"): 0.75, (2, "c"): 0.25}


def test_band_is_half_open(spark):
    df = spark.createDataFrame([(Decimal(v),) if v is not None else (None,) for v in [-1, 0, 49999.99, 50000, 150000, None]],
                               "x decimal(18,2)")
    edges = [(0, 50000, "low"), (50000, 150000, "mid"), (150000, None, "high")]
    got = [r[0] for r in df.select(dimensions.band(F.col("x"), edges)).collect()]
    assert got == ["unknown", "low", "low", "mid", "high", "unknown"]


def test_date_dimension_iso_fields(spark):
    dd = dimensions.date_dimension(spark, "1995-01-01", "2001-12-31")
    assert dd.count() == 2557
    r = dd.filter(F.col("date") == F.lit("2000-01-01").cast("date")).first()
    assert (r["date_key"], r["iso_weekday"], r["iso_week"], r["is_weekend"]) == (20000101, 6, 52, True)
