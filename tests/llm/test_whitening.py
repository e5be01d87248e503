"""Whitening against exact sums and known eigenvectors. All vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm import whitening


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    entries = rng.normal(0, 0.2, (500, 12)) * np.linspace(1, 2, 12) + 0.3
    entries[40:60] = entries[40]
    good = [(k, v.tolist()) for k, v in enumerate(entries)] + [(7, entries[3].tolist()), (None, entries[4].tolist())]
    odd = [(900, None), (901, []), (902, [None, *[0.1] * 11]), (903, [float("nan")] * 12), (904, [float("inf")] * 12), (905, [0.5] * 3)]
    return good, odd


def table(spark, rows):
    return spark.createDataFrame([(k, v, "clash") for k, v in rows], "vec_id long, embedding array<double>, whitened string").repartition(4)


def test_whitened_vectors(spark, rows):
    good, odd = rows
    vectors = table(spark, good + odd)
    model = whitening.fit_whitening(vectors, 5)
    got = whitening.whiten(vectors, model)
    x = np.floor(1024 * np.array([v for _, v in good])).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    exact = sorted(sum(int(d) ** 2 for d in n * row - sums) for row in x)
    found = got.collect()
    assert model.n == n and sorted(r.deviation for r in found) == exact
    assert sorted(str(r.vec_id) for r in found) == sorted(str(k) for k, _ in good)
    centred = x - sums / n
    covariance = centred.T @ centred / n
    values = np.linalg.eigvalsh(covariance)[::-1]
    assert np.allclose(model.values, values[:5], rtol=1e-12) and model.total == pytest.approx(np.trace(covariance), rel=1e-13)
    assert np.abs(covariance @ model.vectors - model.vectors * model.values).max() < 1e-10 * values[0]
    white = np.array([r.whitened for r in found])
    assert np.abs(np.cov(white.T, bias=True) - np.eye(5)).max() < 1e-10
    assert whitening.identity_error(got, 5) < 1e-10


def test_tables_without_variance_or_rows(spark):
    same = table(spark, [(1, [0.5, 0.5])] * 3)
    assert [(r.deviation, r.whitened) for r in whitening.whiten(same, whitening.fit_whitening(same)).collect()] == [(0, [])] * 3
    nothing = table(spark, [(1, None)])
    assert whitening.fit_whitening(nothing) is None and whitening.whiten(nothing, None).count() == 0


def test_query_columns(spark, rows, tmp_path):
    table(spark, rows[0]).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitening.whitened_components(spark, str(tmp_path))
    assert got.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    shares = got.groupBy("component").agg(F.count("*").alias("rows"), F.max("explained").alias("share")).orderBy("component").collect()
    assert [(r.component, r.rows) for r in shares] == [(k, 502) for k in range(1, 9)]
    assert all(a.share > b.share for a, b in zip(shares, shares[1:], strict=False))


@pytest.mark.parametrize("gap", [1e-3, 1e-7, 1e-10, 0.0])
def test_close_eigenvalues(gap):
    rng = np.random.default_rng(5)
    axes = np.linalg.qr(rng.normal(size=(20, 20)))[0].astype(np.longdouble)
    for _ in range(4):  # orthogonal to extended precision
        axes = axes @ (3 * np.eye(20, dtype=np.longdouble) - axes.T @ axes) / 2
    values = np.array([9, 5 + gap, 5, 5 - gap, *np.linspace(3, 1, 16)], np.longdouble)
    matrix = (axes * values) @ axes.T
    got, vectors = whitening.refine(matrix, np.linalg.eigh(matrix.astype(np.float32))[1])
    assert np.abs(got - values).max() < 1e-14
    assert np.abs(vectors.T @ vectors - np.eye(20)).max() < 1e-15
    alone = range(20) if gap else [0, *range(4, 20)]
    assert min(abs(float(vectors[:, k] @ axes[:, k])) for k in alone) > 1 - 1e-12
    assert np.abs(vectors[:, 1:4] @ vectors[:, 1:4].T - axes[:, 1:4] @ axes[:, 1:4].T).max() < 1e-14
