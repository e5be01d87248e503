"""Exact top-k inner-product search over a bit-sliced index.

Vectors are quantised to integers and split by a hash of their id into blocks of about
32,000.  A block stores, for every attribute, one bitmap per binary digit.  A query adds the
slices it needs with carry-save adders, which yields the score of every row of the block as
bitmaps again, 64 rows to a machine word.  The best rows are then picked from the most
significant score slice downward, and ties at the boundary are settled by the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.storage import settle

SCALE = 256
BLOCK_ROWS = 32768
QUERY_ROWS = 1024


def quantise(vectors: DataFrame) -> DataFrame:
    """``(vec_id, values)`` with ``floor(256 * x)`` per component, as 64-bit integers.

    Vectors that are null or empty or hold a null, NaN or infinite component are left out, and
    so are rows without an id.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(F.lit(SCALE) * x.cast("double"))).alias("values"),
    )


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy()
    return flat.reshape(len(column), -1)


def _index(group: pa.Table) -> pa.Table:
    """The bit slices of one block, its rows in id order."""
    group = group.sort_by("vec_id")
    values = _matrix(group["values"])
    low = values.min(axis=0)
    digits = max(1, int((values - low).max()).bit_length())
    size = -(-len(values) // 64) * 8
    slices = np.zeros((values.shape[1], digits, size), np.uint8)
    for d, column in enumerate((values - low).T):
        for b in range(digits):
            packed = np.packbits(((column >> b) & 1).astype(np.uint8), bitorder="little")
            slices[d, b, : len(packed)] = packed
    return pa.table(
        {
            "dims": group["dims"][:1],
            "block": group["block"][:1],
            "ids": [group["vec_id"].to_numpy().tobytes()],
            "rows": [np.ascontiguousarray(values).tobytes()],
            "slices": [slices.tobytes()],
        }
    )


def _chunk(group: pa.Table) -> pa.Table:
    return pa.table(
        {
            "dims": group["dims"][:1],
            "query_ids": [group["vec_id"].to_numpy().tobytes()],
            "query_rows": [_matrix(group["values"]).tobytes()],
        }
    )


def score_slices(query: np.ndarray, slices: np.ndarray, inverse: np.ndarray) -> list[np.ndarray]:
    """Bitmaps of the score's binary digits, lowest first, up to a constant per query.

    A negative weight adds the complement of an attribute, which differs by that constant.
    """
    columns: list[list[np.ndarray]] = [[]]
    for d, weight in enumerate(query.tolist()):
        source = slices[d] if weight > 0 else inverse[d]
        weight = abs(weight)
        for shift in range(weight.bit_length()):
            if weight >> shift & 1:
                columns += [[] for _ in range(shift + len(source) - len(columns))]
                for b, bits in enumerate(source):
                    columns[shift + b].append(bits)
    digits = []
    for at, column in enumerate(columns):
        if len(column) > 1 and at + 1 == len(columns):
            columns.append([])
        while len(column) > 2:
            a, b, c = column.pop(), column.pop(), column.pop()
            half = a ^ b
            column.append(half ^ c)
            columns[at + 1].append((a & b) | (half & c))
        if len(column) == 2:
            a, b = column
            columns[at + 1].append(a & b)
            column = [a ^ b]
        digits.append(column[0] if column else np.zeros(slices.shape[2], np.uint64))
    return digits


def best_rows(digits: list[np.ndarray], among: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores in ``among``; ties go to the lower position."""
    sure, open_ = np.zeros_like(among), among
    for bits in reversed(digits):
        ones = open_ & bits
        more = sure | ones
        count = int(np.bitwise_count(more).sum())
        if count > k:
            open_ = ones
        else:
            sure, open_ = more, open_ & ~bits
            if count == k:
                open_ = np.zeros_like(among)
                break
    positions = lambda bitmap: np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))
    chosen = positions(sure)
    return np.concatenate([chosen, positions(open_)[: k - len(chosen)]])


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = (np.frombuffer(row[c], np.int64) for c in ("ids", "query_ids"))
                values, queries = (np.frombuffer(row[c], np.int64).reshape(-1, row["dims"]) for c in ("rows", "query_rows"))
                slices = np.frombuffer(row["slices"], np.uint64).reshape(row["dims"], -1, -(-len(ids) // 64))
                inverse = ~slices
                everyone = np.zeros(slices.shape[2] * 64, np.uint8)
                everyone[: len(ids)] = 1
                found = []
                for query_id, query in zip(query_ids, queries, strict=True):
                    among = everyone.copy()
                    among[: len(ids)][np.searchsorted(ids, query_id) : np.searchsorted(ids, query_id, "right")] = 0
                    among = np.packbits(among, bitorder="little").view(np.uint64)
                    best = best_rows(score_slices(query, slices, inverse), among, k)
                    found.append((np.full(len(best), query_id), ids[best], values[best] @ query))
                columns = [np.concatenate(c) for c in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])

    return run


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each query vector, the ``k`` other vectors with the highest integer inner product.

    Both tables have ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; ties go to the smaller ``vec_id``, and a query with fewer
    partners returns them all.  Only vectors of the query's own length are compared.  A vector
    never matches rows with its own id.
    """
    values = quantise(vectors).withColumn("dims", F.size("values"))
    asked = quantise(queries).withColumn("dims", F.size("values"))
    blocks = values.count() // BLOCK_ROWS + 1
    chunks = asked.count() // QUERY_ROWS + 1
    index = settle(
        values.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
        .groupBy("dims", "block")
        .applyInArrow(_index, "dims int, block int, ids binary, rows binary, slices binary")
    )
    packed = (
        asked.withColumn("chunk", F.pmod(F.xxhash64("vec_id"), F.lit(chunks)).cast("int"))
        .groupBy("dims", "chunk")
        .applyInArrow(_chunk, "dims int, query_ids binary, query_rows binary")
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    )
    found = index.join(packed, ["dims", "block"]).mapInArrow(_search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best partners of every fiftieth vector, among all vectors."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return exact_top_k(vectors, vectors.where("vec_id % 50 = 0"))
