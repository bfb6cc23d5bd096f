"""The source mix against shares worked out step by step, on small rows the tests build."""

import random
from collections import defaultdict

import pytest

from ledgerloom.llm.mixing import mix_sources

SCHEMA = "doc_id long, text string, source string, size string, target string, place long"


def _targets(sizes, weights, share, most):
    """Share out by weight; whoever has too much gives it back to the others, until nobody has."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, target = set(), {}
    while True:
        left = share * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        rest = [s for s in names if s not in full]
        target = {s: most * sizes[s] for s in full} | {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = {s for s in rest if target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    made = [(i, " ".join(["w"] * rng.choice([1, 5, 40, 300])), rng.choice(["big"] * 6 + ["a", "b", "c", "é", None]), "x", "y", 1) for i in range(600)]
    return made + [(1000, None, "a", None, None, None), (1001, " \t\n", "only blank", "", "", 0), (1002, "a\x0bb c", "one", "", "", 0), (None, "no id", "b", "", "", 0)]


def test_sources_come_near_their_targets(spark, rows):
    got = mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    size = defaultdict(int)
    taken = defaultdict(int)
    for r in got:
        size[r.source] += r.size
        taken[r.source] += r.taken
        assert r.taken == r.size * r.copies and 0 <= r.copies <= 2
    wanted = _targets(size, (5, 2, 1), 1.5, 2)
    for r in got:
        assert r.source_size == size[r.source] and r.target == pytest.approx(wanted[r.source])
    for source, words in taken.items():
        assert abs(words - wanted[source]) <= 150  # half of the longest document
    by_id = {r.doc_id: r for r in got}
    assert (by_id[1000].size, by_id[1001].size, by_id[1002].size) == (0, 0, 2)


def test_the_mix_does_not_depend_on_partitions(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    first = {tuple(r) for r in mix_sources(docs.repartition(1)).collect()}
    assert first == {tuple(r) for r in mix_sources(docs.repartition(7)).collect()}
    assert first != {tuple(r) for r in mix_sources(docs, seed=1).collect()}


def test_documents_of_a_source_are_equally_likely(spark):
    docs = spark.createDataFrame([(i, "one two", "s", "", "", 0) for i in range(40)], SCHEMA)
    times = defaultdict(int)
    for seed in range(12):
        for r in mix_sources(docs, share=0.5, seed=seed).collect():
            times[r.doc_id] += r.copies
    assert sum(times.values()) == 12 * 20
    assert max(times.values()) < 12 and min(times.values()) > 0


def test_empty_and_repeated_rows(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    blank = mix_sources(spark.createDataFrame([(1, None, None, None, None, None), (2, "", "s", "", "", 0)], SCHEMA)).collect()
    assert [(r.size, r.target, r.taken) for r in blank] == [(0, 0.0, 0)] * 2
    same = mix_sources(spark.createDataFrame([(1, "a b", "s", "", "", 0)] * 5 + [(2, "c", "s", "", "", 0)], SCHEMA)).collect()
    assert len({r.copies for r in same if r.doc_id == 1}) == 1
