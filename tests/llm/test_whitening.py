"""Whitening against exact sums in Python integers, on made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np

from tickstream.llm import whitening

ROWS = "vec_id long, embedding array<float>, n int, x string"


def made_up_vectors():
    rng = random.Random(4)
    good = [[float(np.float32(rng.gauss(m, s))) for m, s in ((0, 1), (3, 0.5), (-2, 2), (0, 0.01))] for _ in range(300)]
    good += [good[0], good[0], [5000.0, 0.0, -5000.0, 1.0]]
    bad = [None, [], [1.0, None, 2.0, 3.0], [math.nan] * 4, [math.inf, 0.0, 0.0, 0.0], [1e30, 0.0, 0.0, 0.0], [1.0, 2.0, 3.0]]
    return good, bad


def test_whitening_is_exact(spark):
    good, bad = made_up_vectors()
    table = spark.createDataFrame([(i, v, 1, "y") for i, v in enumerate(good + bad)], ROWS).repartition(3)
    found = whitening.whiten(table, components=3).collect()
    x = [[math.floor(1024 * c) + 100_000 for c in v] for v in good]
    n, sums = len(x), [sum(column) for column in zip(*x, strict=True)]
    deviation = {i: sum((n * c - s) ** 2 for c, s in zip(v, sums, strict=True)) for i, v in enumerate(x)}
    assert {(r.vec_id, r.component) for r in found} == {(i, c) for i in deviation for c in (1, 2, 3)}
    assert all(r.n == n and r.deviation == deviation[r.vec_id] and r.identity_error < 1e-8 for r in found)
    values, axes = np.linalg.eigh(np.cov(np.array(x).T, bias=True))
    for c in (1, 2, 3):
        rows = {r.vec_id: r for r in found if r.component == c}
        white = (np.array(x) - np.mean(x, axis=0)) @ axes[:, -c] / math.sqrt(values[-c])
        got = np.array([rows[i].whitened for i in range(n)])
        assert min(np.abs(got - white).max(), np.abs(got + white).max()) < 1e-6
        assert math.isclose(rows[0].explained, values[-c] / values.sum(), rel_tol=1e-9)


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], 1, "y") for i in range(3)], ROWS)
    assert {(r.component, r.deviation, r.whitened, r.explained) for r in whitening.whiten(same).collect()} == {(1, 0, None, 0.0), (2, 0, None, 0.0)}
    assert whitening.whiten(same.where("false")).count() == 0


def test_bit_sliced_products_equal_plain_ones():
    x = np.random.default_rng(1).integers(-(1 << 38), 1 << 38, (130, 5))
    ones = np.column_stack((x, np.ones(len(x), np.int64))).astype(object)
    assert (whitening.bit_sliced_products(x) == ones.T @ ones).all()
