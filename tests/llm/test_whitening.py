"""Whitening against a plain eigendecomposition."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlens.llm.whitening import fixed_point, solve_triangular, whiten


def plain(vectors, components):
    """Covariance axes of the distinct vectors, by falling variance."""
    rows = np.array(sorted(set(map(tuple, vectors))), float)
    centred = rows - rows.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(rows))
    return rows.mean(0), axes.T[::-1][:components], values[::-1][:components], values.sum()


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "kept apart") for i, v in enumerate(vectors)], "vec_id int, vector array<bigint>, whitened string")


def test_agrees_with_a_plain_decomposition(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(400, 12)) @ (rng.normal(size=(12, 12)) * 1.5 ** -np.arange(12)) * 500 + 1_000_000).astype(int).tolist()
    vectors += [vectors[7]] * 50
    rows, model = whiten(table(spark, vectors), components=5)
    mean, axes, values, total = plain(vectors, 5)
    assert model.n == 400 and model.total == pytest.approx(total, rel=1e-10) and model.error < 1e-9
    assert model.variances == pytest.approx(values, rel=1e-10)
    got = np.array([r.whitened for r in rows.orderBy("vec_id").collect()])
    want = (np.array(vectors) - mean) @ axes.T / np.sqrt(values)
    assert got.shape == want.shape
    assert np.abs(got * np.sign(got[0] * want[0]) - want).max() < 1e-8


def test_dependent_and_constant_dimensions_have_no_component(spark):
    rng = np.random.default_rng(4)
    base = rng.integers(0, 1000, (200, 3))
    vectors = np.column_stack([base, base[:, 0] + base[:, 1], np.full(200, 5), base[:, 2]]).tolist()
    rows, model = whiten(table(spark, vectors), components=16)
    assert len(model.variances) == 3 and model.error < 1e-8
    assert model.variances == pytest.approx(plain(vectors, 3)[2], rel=1e-9)
    assert {len(r.whitened) for r in rows.collect()} == {3}


def test_very_unequal_variances(spark):
    rng = np.random.default_rng(5)
    vectors = np.floor(rng.normal(size=(500, 4)) * [1e9, 1e6, 1e3, 10]).astype(int).tolist()
    model = whiten(table(spark, vectors), components=4)[1]
    assert model.error < 1e-4
    assert np.sqrt(model.variances[-1]) == pytest.approx(10, rel=0.2)


def test_odd_rows(spark):
    vectors = [[1, 2], [3, 1], [3, 1], [2, 9], None, [], [1, 2, 3]]
    rows, model = whiten(table(spark, vectors))
    assert sorted(r.vec_id for r in rows.collect()) == [0, 1, 2, 3] and model.n == 3
    for few in ([], [None], [[4, 4]], [[4, 4], [4, 4]]):
        rows, model = whiten(table(spark, few))
        assert len(model.variances) == 0 and all(r.whitened == [] for r in rows.collect())


def test_fixed_point_refuses_what_is_no_number(spark):
    nan, inf = float("nan"), float("inf")
    table = spark.createDataFrame(
        [([0.5, -0.26],), ([nan, 1.0],), ([1.0, -inf],), ([None, 1.0],), (None,), ([],)], "v array<float>"
    )
    got = [r[0] for r in table.select(fixed_point(F.col("v"), 4, 10)).collect()]
    assert got == [[12, 8], None, None, None, None, []]


def test_triangular_solve():
    rng = np.random.default_rng(6)
    upper, rows = np.triu(rng.normal(size=(6, 6))) + 3 * np.eye(6), rng.normal(size=(6, 9))
    assert np.allclose(upper.T @ solve_triangular(upper, rows), rows)
