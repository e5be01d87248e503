"""Whitening of embedding vectors on their leading principal components.

Entries become integers, so sums and centred products over all vectors are exact and do not depend
on how the rows are spread.  The covariance has one entry per pair of dimensions; its eigenvectors are
found in single precision and then refined by matrix products in extended precision (Ogita and
Aishima), with a small eigenproblem of its own for eigenvalues that lie too close together.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.storage import settle

COMPONENTS = 8
SCALE = 1024
OFFSET = 100_000
LARGEST = 2.0**16
EXACT = 1 << 63

Matrix = np.ndarray


def refine(matrix: Matrix, vectors: Matrix, most: int = 12) -> tuple[Matrix, Matrix]:
    """Eigenvalues and eigenvectors of a symmetric matrix from approximate ``vectors``.

    Each turn corrects all vectors at once with four matrix products.  Where eigenvalues lie closer than the
    present error, the vectors first turn within their common space, by the eigenvectors of the
    matrix restricted to it.
    """
    a, x = matrix.astype(np.longdouble), vectors.astype(np.longdouble)
    unit = np.eye(len(a), dtype=np.longdouble)
    size = np.linalg.norm(matrix)
    for _ in range(most):
        off = unit - x.T @ x
        near = x.T @ a @ x
        off, near = (off + off.T) / 2, (near + near.T) / 2
        values = np.diag(near) / (1 - np.diag(off))
        error = 2 * (np.linalg.norm((near - np.diag(values)).astype(float)) + size * np.linalg.norm(off.astype(float)))
        order = np.argsort(-values, kind="stable")
        x, values, off, near = x[:, order], values[order], off[np.ix_(order, order)], near[np.ix_(order, order)]
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > error
        step = np.where(apart, (near + off * values) / np.where(apart, gaps, 1), off / 2)
        x = x + x @ step
        edges = np.flatnonzero(np.concatenate([[True], np.diff(-values) > error, [True]]))
        for start, stop in zip(edges, edges[1:], strict=False):
            if stop - start > 1:
                part = x[:, start:stop]
                inside = part.T @ (a - values[start] * unit) @ part
                turn = np.linalg.eigh(((inside + inside.T) / 2).astype(float))[1][:, ::-1]
                x[:, start:stop] = part @ turn
        if np.abs(step).max() < 1e-15:
            break
    x = x / np.sqrt((x * x).sum(axis=0))
    values = (x * (a @ x)).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return values[order].astype(float), x[:, order].astype(float)


def eigen(matrix: Matrix) -> tuple[Matrix, Matrix]:
    """Eigenvalues, falling, and unit eigenvectors to double precision."""
    return refine(matrix, np.linalg.eigh((matrix / max(np.abs(matrix).max(), 1e-300)).astype(np.float32))[1][:, ::-1])


class Whitening(NamedTuple):
    """``n`` vectors with sum ``n * base + rest`` per dimension, and their leading components."""

    n: int
    base: Matrix
    rest: Matrix
    values: Matrix
    vectors: Matrix
    total: float


def _whole_vectors(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, Matrix]]:
    """Ids and integer entries of usable vectors, for each length that occurs."""
    sizes = pc.fill_null(pc.list_value_length(batch.column("embedding")), 0).to_numpy()
    for size in np.unique(sizes[sizes > 0]):
        rows = batch.filter(pa.array(sizes == size))
        entries = rows.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
        good = (np.abs(entries) < LARGEST).all(axis=1)
        yield rows.column("vec_id").filter(pa.array(good)), np.floor(SCALE * entries[good]).astype(np.int64) + OFFSET


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[int, Matrix] = {}
    for batch in batches:
        for _, x in _whole_vectors(batch):
            found.setdefault(x.shape[1], np.zeros(x.shape[1] + 1, np.int64))[:] += [len(x), *x.sum(axis=0)]
    for size, sums in found.items():
        yield pa.RecordBatch.from_pydict({"size": np.full(size + 1, size), "at": np.arange(size + 1), "sum": sums})


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn from every usable vector; nothing if there is none.

    A vector is usable if no entry is missing, infinite, not a number or 65,536 and more in size.
    Where lengths differ, the most common one counts (the smaller on a tie).  Only the sums and the
    products of each pair of dimensions reach the driver.
    """
    rows = vectors.select("vec_id", "embedding")
    sums = rows.mapInArrow(_sums, "size long, at long, sum long").groupBy("size", "at").agg(F.sum("sum").alias("sum")).toPandas()
    counts = sums[(sums["at"] == 0) & (sums["sum"] > 0)].sort_values(["sum", "size"], ascending=[False, True])
    if counts.empty:
        return None
    n, size = int(counts["sum"].iloc[0]), int(counts["size"].iloc[0])
    total = sums[sums["size"] == size].sort_values("at")["sum"].to_numpy()[1:]
    base, rest = total // n, total % n

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((size, size))
        for batch in batches:
            for _, x in _whole_vectors(batch):
                if x.shape[1] == size:
                    y = (x - base).astype(float)
                    found += y.T @ y
        a, b = np.triu_indices(size)
        yield pa.RecordBatch.from_pydict({"a": a, "b": b, "sum": found[a, b]})

    pairs = rows.mapInArrow(products, "a long, b long, sum double").groupBy("a", "b").agg(F.sum("sum").alias("sum")).toPandas()
    covariance = np.zeros((size, size))
    covariance[pairs["a"], pairs["b"]] = covariance[pairs["b"], pairs["a"]] = pairs["sum"] / n
    covariance -= np.outer(rest / n, rest / n)  # the mean lies this far above ``base``
    values, axes = eigen(covariance)
    kept = min(components, int((values > 1e-12 * max(values[0], 0)).sum()))
    return Whitening(n, base, rest, values[:kept], axes[:, :kept], float(np.trace(covariance)))


def whiten(vectors: DataFrame, model: Whitening | None) -> DataFrame:
    """``(vec_id, deviation, whitened)`` for every usable vector of the model's length.

    ``whitened`` holds one value per component, largest variance first; directions without variance
    are no components.  ``deviation`` is the exact squared distance from the mean times ``n``
    squared, or null where that exceeds 64 bits.  Repeated rows and ids are kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, rest = model.n, model.rest
        scaled = model.vectors / np.sqrt(model.values)
        fixed = sum(r * r for r in rest.tolist())
        for batch in batches:
            for ids, x in _whole_vectors(batch):
                if x.shape[1] != len(rest):
                    continue
                y = x - model.base
                squares, mixed = np.einsum("ij,ij->i", y, y).tolist(), (y @ rest).tolist()
                exact = [n * n * a - 2 * n * b + fixed for a, b in zip(squares, mixed, strict=True)]
                white = (y - rest / n) @ scaled
                columns = [ids, pa.array([e if e < EXACT else None for e in exact], pa.int64()), pa.ListArray.from_arrays(np.arange(len(white) + 1, dtype=np.int32) * white.shape[1], white.ravel())]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "deviation", "whitened"])

    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    return (rows if model else rows.limit(0)).mapInArrow(run, "vec_id long, deviation long, whitened array<double>")


def identity_error(whitened: DataFrame, components: int) -> float:
    """How far the covariance of the whitened values is from the identity, at most."""
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    at = lambda i: F.col("whitened")[i]
    row = whitened.agg(*(F.covar_pop(at(i), at(j)).alias(f"{i}_{j}") for i, j in pairs)).first()
    return max((abs(row[f"{i}_{j}"] - (i == j)) for i, j in pairs), default=0.0)


def whitened_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector on the eight leading components, with the quality of the fit."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    model = fit_whitening(vectors)
    rows = settle(whiten(vectors, model))
    shares = F.array(*(F.lit(float(v / model.total)) for v in model.values)) if model else F.array().cast("array<double>")
    error = identity_error(rows, len(model.values)) if model else None
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n if model else None).cast("long").alias("n"),
        "deviation",
        "whitened",
        shares[F.col("at")].alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
