"""Whitening against a covariance matrix in exact fractions."""

import math
from fractions import Fraction

import numpy as np
import pytest

from edgeforge.llm.whitening import fit_whitening, grid_vectors, whitened_components

SCHEMA = "vec_id long, embedding array<float>, component string"


def exact_covariance(rows):
    n, size = len(rows), len(rows[0])
    mean = [Fraction(sum(r[i] for r in rows), n) for i in range(size)]
    centred = [[x - m for x, m in zip(r, mean)] for r in rows]
    return np.array([[float(sum(r[i] * r[j] for r in centred) / n) for j in range(size)] for i in range(size)])


@pytest.mark.parametrize("scale", [0.3, 5000.0, 1e12, 1e15])
def test_components_deviation_and_shares(spark, scale):
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((300, 6)) * [5, 4, 3, 2, 1, 0.5] * scale + scale).astype(np.float32)
    vectors[100:150] = vectors[7]  # equal vectors count once
    df = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], SCHEMA)
    got = {(r.id, r.component): r for r in whitened_components(df).collect()}
    assert set(got) == {(i, c) for i in range(300) for c in range(1, 5)}
    grid = [tuple(math.floor(256 * float(c)) for c in v) for v in vectors]
    fit = sorted(set(grid))
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    cov = exact_covariance(fit)
    values, basis = np.linalg.eigh(cov)
    for c in range(4):
        value, axis = values[-1 - c], basis[:, -1 - c]
        want = np.array([[x - s / n for x, s in zip(row, sums)] for row in grid]) @ axis / math.sqrt(value)
        found = np.array([got[i, c + 1].whitened for i in range(300)])
        assert min(np.abs(found - want).max(), np.abs(found + want).max()) < 1e-6
        assert got[0, c + 1].explained == pytest.approx(value / np.trace(cov), rel=1e-9)
    for i, row in enumerate(grid):
        deviation = sum((n * x - s) ** 2 for x, s in zip(row, sums))
        assert got[i, 1].n == n and got[i, 1].deviation == (deviation if deviation < 1 << 63 else None)
    assert got[0, 1].identity_error < 1e-9


def test_unusable_vectors_take_no_part(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (6, []),
            (7, [1.0]), (None, [3.0, 1.0]), (8, [1.0, 2.0]), (8, [0.0, 0.0]), (9, [3e38, 0.0])]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)
    got = whitened_components(df).collect()
    assert sorted((r.id or 0, r.component) for r in got) == [(0, 1), (0, 2), (1, 1), (1, 2), (8, 1), (8, 1), (8, 2), (8, 2)]
    assert {r.n for r in got} == {3} and all(r.identity_error < 1e-9 for r in got)


def test_equal_vectors_have_no_spread(spark):
    df = spark.createDataFrame([(i, [0.5, 0.25], "x") for i in range(3)], SCHEMA)
    assert [(r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in whitened_components(df).collect()] == [(1, 0, 0.0, 0.0, 0.0)] * 6


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert whitened_components(df).count() == 0
    assert fit_whitening(grid_vectors(df)) is None
