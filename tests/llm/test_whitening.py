"""Whitening against plain numpy, and its exact sums against Python integers."""

import numpy as np
import pytest

from shelfwise.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n int, whitened string"


def _whitened(spark, vectors):
    rows = spark.createDataFrame([(k, v, 1, "x") for k, v in enumerate(vectors)], SCHEMA).repartition(3)
    return whitening.whitened_components(rows).collect()


def test_cross_products_are_exact():
    x = np.random.default_rng(1).integers(-(2**41), 2**41, (130, 3))
    x[:, 2] = 7
    whole = x.astype(object)
    assert (whitening.cross_products(x) == whole.T @ whole).all()


def test_whitened_vectors(spark):
    random = np.random.default_rng(2)
    vectors = (random.normal(size=(400, 12)) * np.linspace(0.1, 1, 12)).astype(np.float32)
    damaged = [None, [], [float("nan")] * 12, [None] * 12, [float("inf")] + [0.0] * 11, [1e30] * 12]
    sound = np.concatenate((vectors, vectors[:2], np.zeros((1, 12))))
    found = _whitened(spark, [[float(c) for c in v] for v in sound[:402]] + damaged)
    x = np.floor(1024 * sound.astype(float)).astype(int) + 100_000
    centred = x - x.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / len(x))
    assert len(found) == 403 * 8 and {r.n for r in found} == {403}
    by_place = {(r.vec_id if r.vec_id < 402 else 402, r.component): r for r in found}
    for k in range(8):
        place = centred @ axes[:, -1 - k] / np.sqrt(variances[-1 - k])
        got = np.array([by_place[v, k + 1].whitened for v in range(403)])
        assert np.allclose(got * np.sign(got @ place), place, atol=1e-9)
        assert by_place[0, k + 1].explained == pytest.approx(variances[-1 - k] / variances.sum())
    whole, sums = x.astype(object), x.astype(object).sum(axis=0)
    assert all(int(by_place[v, 1].deviation) == ((403 * whole[v] - sums) ** 2).sum() for v in range(403))
    assert found[0].identity_error < 1e-9


def test_vectors_without_spread(spark):
    assert _whitened(spark, [None]) == []
    same = _whitened(spark, [[1.0, 2.0]] * 3)
    assert len(same) == 6 and {(r.whitened, r.deviation, r.identity_error) for r in same} == {(0.0, 0, 0.0)}
