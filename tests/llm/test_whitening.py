"""Whitening against plain integer and floating-point algebra."""

from __future__ import annotations

import numpy as np
import pytest

from shoptrail.llm import whitening


@pytest.mark.parametrize("largest", [1, 1000, 2**40])
def test_moments_are_exact(largest):
    points = np.random.default_rng(1).integers(-largest, largest, (777, 5))
    points[:, 2], points[3, 1] = 7, 3 * largest
    ones = np.column_stack([points, np.ones(len(points), np.int64)]).astype(object)
    assert (whitening.moments(points) == ones.T @ ones).all()


def test_whitened_vectors_are_uncorrelated(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 5).astype(np.float32)
    vectors[:, 5] = 1  # never varies, so it is no component
    rows = [(k, v.tolist(), "old") for k, v in enumerate(vectors)]
    odd = [(1000, None), (1001, []), (1002, [1.0]), (1003, [None] * 6), (1004, [float("nan")] * 6), (1005, [float("inf")] * 6), (1006, [3e38] * 6)]
    frame = spark.createDataFrame([*rows, (None, *rows[0][1:]), *[(*row, "odd") for row in odd]], "vec_id long, embedding array<float>, whitened string").repartition(3)
    model = whitening.fit(frame, components=9)
    got = whitening.whitened(frame, model).toPandas()

    fitted = np.vstack([vectors, vectors[:1]]).astype(np.float64)
    points = np.floor(64 * fitted).astype(np.int64)
    centred = len(points) * points - points.sum(axis=0)
    covariance = np.cov(points.T, bias=True)
    values = np.linalg.eigvalsh(covariance)[::-1][:5]
    assert model.count == 301 and len(got) == 301 * 5
    assert np.allclose(got.groupby("component")["explained"].first(), values / np.trace(covariance), rtol=1e-9)
    of_known = got[got["vec_id"].notna()].sort_values(["vec_id", "component"])
    assert [int(d) for d in of_known["deviation"][::5]] == (centred[:300] ** 2).sum(axis=1).tolist()
    table = got.sort_values(["vec_id", "component"], na_position="last")["whitened"].to_numpy().reshape(-1, 5)
    assert np.abs(np.cov(table.T, bias=True) - np.eye(5)).max() < 1e-9
    assert whitening.identity_error(frame, model) < 1e-9


def test_nothing_to_whiten(spark):
    frame = spark.createDataFrame([(1, None), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whitening.fit(frame.limit(0)) is None
    assert whitening.whitened(frame.limit(0), None).count() == 0
    assert whitening.whitened(frame, whitening.fit(frame)).count() == 0  # one vector doesn't vary
