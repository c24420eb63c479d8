"""Whitening against numpy's eigendecomposition of the exact covariance matrix."""

from __future__ import annotations

import numpy as np

from cohortkit.llm.whitening import fit_whitening, fixed_point

SCHEMA = "vec_id long, embedding array<float>, deviation string"


def fitted(spark, data):
    given = spark.createDataFrame([(k, v, "kept") for k, v in enumerate(data)], SCHEMA).repartition(3).select(
        "vec_id", "deviation", fixed_point("embedding", 64, 1_000_000).alias("vector"))
    return given, fit_whitening(given, components=5)


def test_components_equal_an_eigendecomposition(spark):
    rnd = np.random.default_rng(4)
    x = rnd.standard_normal((200, 6)) @ rnd.standard_normal((6, 6)) * [9, 5, 1, 1, 0.5, 3]
    data = [*x.tolist(), x[0].tolist(), x[0].tolist(), None, [1.0] * 5 + [None], [1.0] * 5 + [float("nan")],
            [float("inf")] * 6, [1e30] * 6, [], [1.0, 2.0]]
    given, model = fitted(spark, data)
    fixed = np.floor(64 * np.float32([*x, x[0], x[0]]).astype(float)).astype(int) + 1_000_000
    n, sums = len(fixed), fixed.sum(axis=0)
    centred = fixed - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1][:5], directions[:, ::-1][:, :5]
    assert model.n == n and (model.sums == sums).all()
    assert np.allclose(model.variances, values, rtol=1e-9)
    assert np.isclose(model.total_variance, centred.var(axis=0).sum(), rtol=1e-9)
    assert np.allclose(np.abs((model.directions * directions).sum(axis=0)), 1, atol=1e-12)
    assert model.identity_error(given) < 1e-9
    rows = {r["vec_id"]: r for r in model.apply(given).collect()}
    assert sorted(rows) == list(range(n))
    for k in range(n):
        assert rows[k]["deviation"] == sum((n * int(a) - int(s)) ** 2 for a, s in zip(fixed[k], sums))
        assert np.allclose(np.abs(rows[k]["whitened"]), np.abs(centred[k] @ directions / np.sqrt(values)), atol=1e-9)


def test_constant_and_repeated_dimensions_give_no_component(spark):
    rnd = np.random.default_rng(5)
    x = rnd.standard_normal((100, 2))
    given, model = fitted(spark, np.column_stack([x, x[:, 0], np.full(100, 7.0), x[:, 1]]).tolist())
    assert len(model.variances) == 2 and model.identity_error(given) < 1e-9


def test_nothing_to_fit(spark):
    for data in ([], [None], [[]], [[1.0, 2.0]], [[1.0, 2.0]] * 3):
        assert fitted(spark, data)[1] is None


def test_deviations_beyond_a_long_are_null(spark):
    given, model = fitted(spark, [[2.0**40, 0.0], [-(2.0**40), 1.0], [0.0, 3.0]])
    assert {r["vec_id"]: r["deviation"] is None for r in model.apply(given).collect()} == {0: True, 1: True, 2: False}
