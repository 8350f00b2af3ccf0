"""Whitened vectors against a dense computation."""

from __future__ import annotations

import numpy as np

from shiftcast.llm.whitening import whiten


def test_projections_equal_dense_computation(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 2).astype(np.float32).tolist()
    vectors += [vectors[0]] * 200 + [[float("nan")] * 6, [float("inf")] * 6, [1.0, None] * 3, None]
    rows = [(i, v, "clash") for i, v in enumerate(vectors)]
    got = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>, x string").repartition(5)).toPandas()
    steps = np.floor(np.array(vectors[:500], np.float32).astype(float) * 256).astype(np.int64)
    distinct = np.unique(steps, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    assert sorted(set(got.vec_id)) == list(range(500)) and len(got) == 2000 and set(got.n) == {n}
    for c in range(4):
        part = got[got.component == c + 1].set_index("vec_id").loc[range(500)]
        want = (steps - sums / n) @ axes[:, -1 - c] / np.sqrt(values[-1 - c])
        assert min(abs(part.whitened - want).max(), abs(part.whitened + want).max()) < 1e-9
        assert abs(part.explained - values[-1 - c] / values.sum()).max() < 1e-12
        assert [int(d) for d in part.deviation] == ((n * steps - sums) ** 2).sum(axis=1).tolist()
    assert got.identity_error.max() < 1e-9


def test_odd_tables(spark):
    table = lambda rows: spark.createDataFrame(rows, "vec_id int, embedding array<double>")
    assert whiten(table([])).collect() == [] and whiten(table([(1, None), (2, [])])).collect() == []
    # One vector, and vectors of another length that vary in one dimension alone.
    got = whiten(table([(1, [1.0, 2.0]), (None, [1.0, 2.0]), (3, [0.0, 0.0, 1.0]), (4, [0.0, 0.0, 2.0])])).collect()
    assert len(got) == 2 * 2 + 2 * 3
    assert all(r.whitened is None and r.deviation == 0 for r in got if r.n == 1)
    assert sorted((r.vec_id, abs(r.whitened)) for r in got if r.vec_id in (3, 4) and r.component == 1) == [(3, 1.0), (4, 1.0)]
    assert all(r.whitened is None for r in got if r.vec_id in (3, 4) and r.component > 1)


def test_entries_beyond_whole_numbers(spark):
    got = whiten(spark.createDataFrame([(1, [1e300, 0.0]), (2, [0.0, 1.0]), (3, [-1e300, 5.0])], "vec_id long, embedding array<double>"))
    assert {r.vec_id for r in got.collect()} == {1, 2, 3}
