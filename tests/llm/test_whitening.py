"""Whitening against exact covariances worked out with fractions, on made-up vectors."""

from fractions import Fraction

import numpy as np

from martlet.llm import whitening

FIELDS = "vec_id BIGINT, embedding ARRAY<DOUBLE>, n STRING, Whitened STRING"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "old", "old") for i, v in enumerate(vectors)], FIELDS).repartition(3)


def test_whitened_vectors_have_the_identity_as_covariance(spark):
    rng = np.random.default_rng(1)
    good = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).tolist()
    good[7] = good[8]
    odd = [None, [], [None] * 6, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0], [1e300] * 6]
    found = {r.vec_id: r for r in whitening.whiten(table(spark, good + odd), components=4).collect()}
    assert sorted(found) == list(range(300))
    x = np.floor(64 * np.array(good)).astype(int) + 1_000_000
    sums = x.sum(axis=0)
    exact = [sum((300 * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for row in x]
    assert [int(found[i].deviation) for i in range(300)] == exact and {r.n for r in found.values()} == {300}
    white = np.array([found[i].whitened for i in range(300)])
    np.testing.assert_allclose(np.cov(white.T, bias=True), np.eye(4), atol=1e-9)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    slow = (x - x.mean(axis=0)) @ axes[:, :-5:-1] / np.sqrt(values[:-5:-1])
    np.testing.assert_allclose(np.abs(white), np.abs(slow), atol=1e-7)
    np.testing.assert_allclose(found[0].explained, values[:-5:-1] / values.sum(), rtol=1e-9)
    assert found[0].identity_error < 1e-9


def test_covariances_of_far_and_close_values_are_exact(spark):
    wide = [[3e12 + k, -2.0 * k, 5e15 * (k % 2)] for k in range(7)]
    vectors = table(spark, wide).select("embedding")
    size, n, sums = whitening.fit_sums(vectors)
    x = [[int(np.floor(64 * v)) for v in row] for row in wide]
    assert (size, n, sums) == (3, 7, [sum(c) for c in zip(*x)])
    mean = [Fraction(s, 7) for s in sums]
    slow = [[float(sum((r[i] - mean[i]) * (r[j] - mean[j]) for r in x) / 7) for j in range(3)] for i in range(3)]
    assert whitening.covariance(vectors, size, n, sums).tolist() == slow


def test_tables_without_spread_give_no_components(spark):
    assert whitening.whiten(table(spark, [])).count() == 0
    assert whitening.whiten(table(spark, [None, []])).count() == 0
    assert [r.whitened for r in whitening.whiten(table(spark, [[1.0, 2.0]] * 3)).collect()] == [[], [], []]
