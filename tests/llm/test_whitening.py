"""Whitening against numpy on small vectors.  All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ledgerline.llm.whitening import whiten, whole_vectors


def rows(seed: int, n: int, width: int, scale: float = 40.0) -> list[list[int]]:
    draw = np.random.default_rng(seed)
    mixed = draw.normal(0, scale, (n, width)) @ draw.normal(0, 1, (width, width))
    return np.floor(mixed + 1_000_000).astype(int).tolist()


def table(spark, vectors, first_id=0):
    return spark.createDataFrame(list(enumerate(vectors, first_id)), "vec_id long, vector array<long>")


@pytest.mark.parametrize("scale", [40.0, 1e9])
def test_result_equals_a_plain_whitening(spark, scale):
    vectors = rows(1, 80, 6, scale)
    found = whiten(table(spark, vectors + vectors[:30]), 4).toPandas()
    fit = np.array(vectors, object)
    n, total = len(fit), fit.sum(0)
    centred = (fit * n - total).astype(float) / n
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    assert len(found) == 110 * 4 and set(found.n) == {n}
    assert found.identity_error.max() < 1e-9
    for component in range(1, 5):
        own = found[found.component == component].set_index("vec_id").sort_index()
        axis, variance = axes[:, -component], variances[-component]
        wanted = centred @ axis / math.sqrt(variance)
        sign = np.sign(wanted @ own.whitened[:n].to_numpy())
        assert np.allclose(own.whitened[:n], sign * wanted, atol=1e-6)
        assert np.allclose(own.explained, variance / variances.sum(), rtol=1e-9)
        exact = [int(d) for d in ((fit * n - total) ** 2).sum(1)]
        kept = [None if math.isnan(d) else int(d) for d in own.deviation[:n]]
        assert scale > 100 or kept == exact
        assert all(k is None or abs(k - e) <= e * 1e-15 for k, e in zip(kept, exact))


def test_odd_vectors_take_no_part(spark):
    vectors = rows(2, 20, 3)
    odd = [None, [], [1, None, 2], [1, 2], [1 << 41, 0, 0]]
    plain = whiten(table(spark, vectors), 3).toPandas()
    extra = table(spark, vectors + odd).selectExpr("*", "1 AS n", "'x' AS component")
    found = whiten(extra, 3).toPandas()
    assert len(found) == len(plain) == 60
    assert np.allclose(np.sort(found.whitened.abs()), np.sort(plain.whitened.abs()))


def test_directions_without_variance_give_no_component(spark):
    flat = [[i, 2 * i, 7] for i in range(10)]
    assert {r.component for r in whiten(table(spark, flat), 3).collect()} == {1}
    assert whiten(table(spark, [[5, 5]] * 4), 2).isEmpty()
    assert whiten(table(spark, []), 2).isEmpty()


def test_entries_are_scaled_down_to_whole_numbers(spark):
    given = [(1, [0.5, -0.01]), (2, None), (3, [math.nan, 0.0]), (4, [math.inf, 0.0]), (5, [None, 0.0]), (6, [1e30, 0.0])]
    made = whole_vectors(spark.createDataFrame(given, "vec_id long, embedding array<float>"))
    assert {r.vec_id: r.vector for r in made.collect()} == {1: [1_000_032, 999_999]} | dict.fromkeys(range(2, 7))
