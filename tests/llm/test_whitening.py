"""Whitened vectors against numpy's eigenvectors, and the solver on hard matrices."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from faultlens.llm import whitening
from faultlens.llm.bidiagonal import right_singular

SCHEMA = "vec_id long, embedding array<double>, component int, n int"


def matrices():
    rng = np.random.default_rng(1)
    left, right = (np.linalg.qr(rng.normal(size=(40, 40)))[0] for _ in range(2))
    data = rng.normal(size=(40, 40))
    data[:, 7], data[:, 9] = 0, data[:, 3]
    yield from (np.triu(rng.normal(size=(n, n))) for n in (1, 2, 3, 40))
    yield from (np.eye(9), np.zeros((4, 4)), data, np.outer(data[0], data[1]))
    yield left @ np.diag([5.0] * 10 + [1.0] * 30) @ right
    yield left @ np.diag(1 + 1e-9 * np.arange(40)) @ right
    yield np.diag(10.0 ** -np.arange(40)) @ rng.normal(size=(40, 40))


@pytest.mark.parametrize("matrix", list(matrices()))
def test_solver(matrix):
    squares, vectors = right_singular(matrix)
    expected = np.linalg.svd(matrix, compute_uv=False) ** 2
    most = max(expected[0], 1e-300)
    assert np.abs(squares - expected).max() <= 1e-13 * most
    assert np.abs(vectors.T @ vectors - np.eye(len(matrix))).max() < 1e-11
    assert np.abs(matrix.T @ (matrix @ vectors) - vectors * squares).max() <= 1e-13 * most


def whole(embedding):
    return [float(math.floor(1024 * x) + 100_000) for x in embedding]


def test_given_embeddings(spark, odd):
    given = [r for r in spark.read.parquet(os.path.join(odd, "embeddings.parquet")).collect() if r.embedding]
    rows = [(r.vec_id, whole(r.embedding), 1, 1) for r in given]
    got = whitening.whitened_components(spark.createDataFrame(rows, SCHEMA).repartition(6)).collect()
    x = np.array([r[1] for r in rows])
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    expected = np.abs(centred @ directions[:, ::-1][:, :8] / np.sqrt(variances[::-1][:8]))
    deviation = ((n * x - sums) ** 2).sum(axis=1)
    assert len(got) == 8 * n and {r.n for r in got} == {n}
    by_key = {}
    for r in got:
        by_key.setdefault((r.vec_id, r.component), []).append(r)
    for (vec_id, *_), values, distance in zip(rows, expected, deviation):
        for c, value in enumerate(values, 1):
            near = [r for r in by_key[vec_id, c] if r.deviation == int(distance)]
            assert any(abs(r.whitened) == pytest.approx(value, abs=1e-9) for r in near)
            assert near[0].explained == pytest.approx(variances[-c] / variances.sum(), rel=1e-9)
    assert max(r.identity_error for r in got) < 1e-9


def test_unusable_vectors_and_flat_directions(spark):
    rows = [(i, [float(i), 5.0, 2.0 * i, float(i * i)], 1, 1) for i in range(30)]
    rows += [(None, [1.0, 5.0, 2.0, 1.0], 1, 1), (90, None, 1, 1), (91, [1.0, None, 1.0, 1.0], 1, 1)]
    rows += [(92, [math.nan] * 4, 1, 1), (93, [-math.inf] * 4, 1, 1), (94, [1.0], 1, 1), (95, [], 1, 1)]
    got = whitening.whitened_components(spark.createDataFrame(rows, SCHEMA)).collect()
    # Of four dimensions one is constant and one twice another: two components remain.
    assert sorted({r.component for r in got}) == [1, 2]
    assert {r.vec_id for r in got} == {None, *range(30)} and got[0].n == 31
    assert sum({r.component: r.explained for r in got}.values()) == pytest.approx(1)


@pytest.mark.parametrize("rows", [[], [(1, None, 1, 1)], [(1, [], 1, 1)], [(1, [2.0, 3.0], 1, 1)], [(1, [2.0], 1, 1), (2, [2.0], 1, 1)]])
def test_nothing_to_whiten(spark, rows):
    assert whitening.whitened_components(spark.createDataFrame(rows, SCHEMA)).collect() == []
