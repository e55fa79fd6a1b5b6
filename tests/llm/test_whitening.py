"""Whitening against numpy's eigenvectors, with repeated, null and short vectors."""

import numpy as np
import pytest

from foldwise.llm import whitening
from foldwise.llm.top_matches import quantize


@pytest.mark.parametrize("matrix", [
    np.eye(6), np.diag([3.0, 3, 3, 1, 1]), np.zeros((4, 4)), np.array([[2.5]]), np.diag([1, 1 + 1e-12, 1 - 1e-9, 0.5, 2]),
    *(np.cov(np.random.default_rng(n).standard_normal((n, 3 * n)) * np.logspace(0, 5, n)[:, None]) for n in (2, 3, 17, 64)),
])
def test_leading_components_are_eigenvectors(matrix):
    values, vectors = whitening.leading_components(matrix, 4)
    k = min(4, len(matrix))
    scale = max(np.abs(matrix).max(), 1e-300)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:k], rtol=0, atol=1e-14 * scale * len(matrix))
    assert np.abs(vectors @ matrix - values[:, None] * vectors).max() <= 1e-13 * scale
    assert np.abs(vectors @ vectors.T - np.eye(k)).max() < 1e-13


def test_whitening_equals_numpy(spark):
    random = np.random.default_rng(3)
    vectors = [list(map(int, x)) for x in random.integers(-300, 300, (80, 6)) * [9, 7, 5, 3, 2, 1]]
    vectors += [vectors[0]] * 5 + [vectors[1][:4], None]
    rows = spark.createDataFrame([(i, x, 1) for i, x in enumerate(vectors)], "id long, vector array<long>, component int")
    found = whitening.whiten(rows, whitening.fit_whitening(rows, k=4)).orderBy("id", "component").toPandas()
    x = np.array([v + [0] * (6 - len(v)) for v in vectors[:-1]])
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    covariance = np.cov(fit.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    assert found.id.tolist() == np.repeat(np.arange(len(x)), 4).tolist() and set(found.n) == {n}
    assert found.deviation.tolist() == np.repeat(((n * x - sums) ** 2).sum(1), 4).tolist()
    got, want = found.whitened.to_numpy().reshape(-1, 4), (x - sums / n) @ axes / np.sqrt(values)
    assert np.abs(got * np.sign(got[0] * want[0]) - want).max() < 1e-10
    assert np.allclose(found.explained.to_numpy().reshape(-1, 4), values / np.trace(covariance), rtol=1e-12)
    assert found.identity_error.max() < 1e-12


def test_vectors_without_variance_or_rows_have_no_components(spark):
    same = spark.createDataFrame([(1, [4, 5]), (2, [4, 5])], "id long, vector array<long>")
    assert whitening.whiten(same, whitening.fit_whitening(same)).count() == 0
    line = spark.createDataFrame([(1, [4, 5]), (2, [4, 7])], "id long, vector array<long>")
    assert [abs(row.whitened) for row in whitening.whiten(line, whitening.fit_whitening(line)).collect()] == [1.0, 1.0]
    none = same.where("id > 2")
    assert whitening.whiten(none, whitening.fit_whitening(none)).count() == 0


def test_a_deviation_beyond_64_bits_is_null(spark):
    rows = spark.createDataFrame([(1, [2**33]), (2, [-(2**33)]), (3, [1])], "id long, vector array<long>")
    found = {row.id: row.deviation for row in whitening.whiten(rows, whitening.fit_whitening(rows)).collect()}
    assert found == {1: None, 2: None, 3: 4}


def test_quantized_vectors_are_whole_or_null(spark):
    rows = [([0.5, -0.001, -0.0],), ([float("nan")],), ([float("inf")],), ([None, 1.0],), (None,), ([],)]
    found = spark.createDataFrame(rows, "x array<float>").select(quantize("x")).collect()
    assert [row[0] for row in found] == [[128, -1, 0], None, None, None, None, []]
