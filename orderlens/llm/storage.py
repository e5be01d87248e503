"""Keeping intermediate results, and joining with tables that may be small."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_ROWS = 200_000


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Only a local session without ``spark.checkpoint.dir`` gets a folder of its own.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not context.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="orderlens-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the checkpoint folder, where it survives lost executors."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcasting if it has few rows; a larger one is joined by a shuffle.

    ``df`` should have narrow rows and be cheap to count.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df.hint("shuffle_hash")


def without(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is not in ``unwanted``; rows without an id stay."""
    return docs.join(small(settle(unwanted.select("doc_id").distinct())), "doc_id", "left_anti").select(*docs.columns)


def one_per_id(docs: DataFrame) -> DataFrame:
    """One row per ``doc_id``: of rows that repeat an id, the last in the order of their columns.

    A missing text comes before any other, so it never replaces one.  Rows without an id stay.
    """
    repeated = settle(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return docs
    rest = ["text", *(c for c in docs.columns if c not in ("doc_id", "text"))]
    rows = docs.join(small(repeated), "doc_id", "left_semi").groupBy("doc_id").agg(F.max(F.struct(*rest)).alias("row"))
    chosen = rows.select(*("doc_id" if c == "doc_id" else F.col("row")[c].alias(c) for c in docs.columns))
    return without(docs, repeated).unionByName(settle(chosen))
