"""Whitening against numpy on small vectors the tests build."""

import numpy as np
import pytest

from ledgerloom.llm.whitening import whiten, whitened_components

SCHEMA = "vec_id long, embedding array<float>, n long, index string, x string"


def _rows(n=400, size=12):
    rng = np.random.default_rng(2)
    made = (rng.standard_normal((n, size)) @ rng.standard_normal((size, size)) + 3).astype(np.float32)
    made[:40] = made[0]
    return made


def test_components_match_numpy(spark):
    vectors = _rows()
    odd = [(9000, None), (9001, [None] * 12), (9002, [float("nan")] * 12), (9003, [float("inf")] * 12), (9004, []), (9005, [1.0, 2.0])]
    rows = [(i * 7 - 50, v.tolist(), 1, "a", "b") for i, v in enumerate(vectors)] + [(i, v, None, None, None) for i, v in odd]
    got = whitened_components(spark.createDataFrame(rows, SCHEMA).repartition(4), components=5).collect()
    x = np.floor(vectors.astype(np.float64) * 64).astype(np.int64) + 1000000
    n = len(x)
    off = n * x - x.sum(0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    order = np.argsort(-values)
    wanted = off / n @ directions[:, order] / np.sqrt(values[order])
    assert len(got) == 5 * n
    for r in got:
        i = (r.vec_id + 50) // 7
        assert r.n == n and r.deviation == (off[i] ** 2).sum()
        assert abs(r.whitened) == pytest.approx(abs(wanted[i, r.component - 1]), abs=1e-7)
        assert r.explained == pytest.approx(values[order][r.component - 1] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9


def test_directions_without_variance_have_no_component(spark):
    flat = [(i, [float(i), 1.0, 2.0 * i], 0, "", "") for i in range(50)]
    assert {r.component for r in whitened_components(spark.createDataFrame(flat, SCHEMA)).collect()} == {1}
    same = whiten(spark.createDataFrame([(1, [1.0, 2.0], 0, "", "")] * 3, SCHEMA))
    assert [(r.deviation, r.whitened) for r in same.rows.collect()] == [(0, [])] * 3


def test_no_vectors(spark):
    assert whitened_components(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whitened_components(spark.createDataFrame([(1, None, 0, "", "")], SCHEMA)).count() == 0
