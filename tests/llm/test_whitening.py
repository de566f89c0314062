"""Whitening against numpy's own eigenvalue solver."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundscope.llm import jobs
from fundscope.llm.whitening import eigenvalues_above, leading_components, steps_of, whiten


def symmetric(values, seed):
    q, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))
    return (q * np.array(values)) @ q.T


@pytest.mark.parametrize("values", [[3.0], [5, 5, 5, 1], [9, 4, 0, 0, 0], np.linspace(80, 1, 40), np.logspace(3, -6, 30),
                                    [7 + 1e-12, 7, 7 - 1e-12, 2], [1, 1 + 1e-9, 0.5]])
def test_leading_components(values):
    matrix = symmetric(values, len(values))
    exact = np.sort(np.linalg.eigvalsh(matrix))[::-1]
    for shift in np.random.default_rng(1).uniform(-1, max(values) + 1, 30):
        assert eigenvalues_above(matrix, shift) == (exact > shift).sum()
    found, vectors = leading_components(matrix, 16)
    assert len(found) == min(16, (exact > 1e-9 * exact[0]).sum())
    assert np.allclose(found, exact[:len(found)], rtol=0, atol=1e-12 * exact[0])
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-11 * exact[0])


def test_no_variance():
    assert len(leading_components(np.zeros((3, 3)), 4)[0]) == len(leading_components(np.zeros((0, 0)), 4)[0]) == 0


def slow_whitening(rows, count):
    """``{key: (deviation, whitened up to sign, explained)}`` of vectors given as {key: list of int}."""
    fit = np.array(sorted({tuple(v) for v in rows.values()}), float)
    mean = fit.mean(axis=0)
    values, axes = np.linalg.eigh((fit - mean).T @ (fit - mean) / len(fit))
    order = np.argsort(-values)[:count]
    n, total = len(fit), fit.astype(int).sum(axis=0).tolist()
    return {k: (sum((n * x - s) ** 2 for x, s in zip(v, total, strict=True)), np.abs((np.array(v) - mean) @ axes[:, order]) / np.sqrt(values[order]),
                values[order] / values.sum()) for k, v in rows.items()}


def test_whiten(spark):
    random = np.random.default_rng(0)
    # Made-up vectors: repeated, missing, empty, too short, and a column named like one of the result's.
    good = {i: (random.integers(-50, 50, 6) * [9, 7, 5, 3, 2, 1]).tolist() for i in range(60)}
    good |= {i: good[3] for i in range(100, 200)}
    odd = [(900, None, 1), (901, [], 1), (902, [1, 2], 1), (None, good[5], 1)]
    rows = spark.createDataFrame([*[(i, v, 1) for i, v in good.items()], *odd], "id int, x array<int>, n int").repartition(5)
    found = whiten(rows, components=4).where("id is not null").collect()
    expected = slow_whitening(good, 4)
    assert sorted((r.id, r.component) for r in found) == [(i, c) for i in sorted(good) for c in range(1, 5)]
    for r in found:
        deviation, places, explained = expected[r.id]
        assert (r.n, r.deviation) == (60, deviation) and r.identity_error < 1e-12
        assert np.isclose(abs(r.whitened), places[r.component - 1]) and np.isclose(r.explained, explained[r.component - 1])
    axis = [r.whitened for r in sorted(found, key=lambda r: r.id) if r.component == 2][:60]
    assert abs(np.mean(axis)) < 1e-12 and np.isclose(np.var(axis), 1)  # the sign is the same for all rows


def test_few_directions(spark):
    line = spark.createDataFrame([(i, [i, 2 * i, 7]) for i in range(5)], "id int, x array<long>")
    assert {r.component for r in whiten(line).collect()} == {1}
    assert whiten(line.where("id = 1")).count() == whiten(line.limit(0)).count() == 0


def test_large_deviations_are_exact(spark):
    far = spark.createDataFrame([(0, [0, 1]), (1, [3 * 10 ** 9, 0]), (2, [0, 0])], "id int, x array<long>")
    found = {r.id: int(r.deviation) for r in whiten(far, 1).collect()}
    assert found[1] == (9 * 10 ** 9 - 3 * 10 ** 9) ** 2 + 1


def test_steps(spark):
    vectors = spark.createDataFrame([([0.5, -0.01],), ([float("nan"), 1.0],), ([None, 1.0],), (None,), ([],)], "v array<double>")
    assert [r[0] for r in vectors.select(steps_of("v")).collect()] == [[1000032, 999999], None, None, None, []]


def test_whitened_table(spark, sf0001):
    found = jobs.whitened_vectors(spark, sf0001).agg(F.count("*").alias("rows"), F.count_distinct("vec_id").alias("ids"), F.max("identity_error").alias("error")).first()
    assert found.rows == 16 * found.ids > 0 and found.error < 1e-4
