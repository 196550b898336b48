"""Whitened embeddings against a full eigendecomposition."""

import numpy as np
import pytest

from retailfold.llm import whitening


@pytest.mark.parametrize("spectrum", ["falling", "flat", "equal", "few"])
def test_leading_axes_reach_double_precision(spectrum):
    width, k = 150, 8
    rng = np.random.default_rng(1)
    values = {
        "falling": 1 / np.arange(1, width + 1) ** 2,
        "flat": np.sort(1 + rng.random(width) / 5)[::-1],
        "equal": np.repeat([3.0, 2.0, 1.0], [2, 5, width - 7]),
        "few": np.append([3.0, 2.0, 1.0], np.zeros(width - 3)),
    }[spectrum]
    axes = np.linalg.qr(rng.normal(size=(width, width)))[0]
    whole = axes * values @ axes.T
    found, vectors = whitening.leading_axes(lambda v: whole @ v, width, k, values.sum())
    assert len(found) == k or spectrum == "few"
    np.testing.assert_allclose(found, values[: len(found)], atol=1e-13)
    assert np.abs(whole @ vectors - vectors * found).max() < 1e-13
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-13


def test_whitened_rows_match_numpy(spark):
    rng = np.random.default_rng(2)
    good = (rng.normal(size=(300, 12)) * np.linspace(3, 0.5, 12) + 5).tolist()
    odd = [None, [], [None] * 12, [float("nan")] * 12, [1.0] * 11 + [float("inf")], [1.0, 2.0], [1e300] * 12]
    rows = [(i, v, "clash") for i, v in enumerate([*good, good[0], *odd])]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string").repartition(4), 5).toPandas()
    x = np.floor(1024 * np.array([*good, good[0]])).astype(np.int64) + 100_000
    n = len(x)
    centred = x - x.sum(0) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    table = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    want = centred @ axes[:, :5] / np.sqrt(values[:5])
    np.testing.assert_allclose(table * np.sign((table * want).sum(0)), want, atol=1e-9)
    first = found[found.component == 1].sort_values("vec_id")
    assert first.deviation.tolist() == np.square(n * x - x.sum(0)).sum(1).tolist()
    assert set(found.n) == {n}
    np.testing.assert_allclose(found.groupby("component").explained.first(), values[:5] / values.sum())
    assert 0 <= found.identity_error.max() < 1e-10


def test_without_variance_there_are_no_components(spark):
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0])] * 3):
        assert whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).count() == 0


def test_deviations_beyond_a_long_are_null():
    x = np.array([[0], [3 * 10**9], [1]])
    n = 3
    total = int(x.sum())
    far = whitening.deviations(x * 1, np.array([total // n]), np.array([total % n]), n)
    assert far.to_pylist() == [v if v < 2**63 else None for v in [(n * int(a) - total) ** 2 for a in x[:, 0]]]
