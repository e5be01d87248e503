"""Structured Streaming over a landing folder of order export files.

Files are read oldest first, a bounded number or size per micro-batch, and cleaned with the same
expressions as the batch preparation, so a stream that has processed everything equals
the batch result.  Progress and state live in the checkpoint folder; a restarted query
resumes at the first uncommitted batch.

Running aggregates keep their totals in Spark's state store (update mode, no watermark:
late rows add to their own earlier month and nothing is dropped for lateness).  Each
micro-batch writes the keys it changed to ``<result>/batch_id=<n>``, overwriting that one
folder, so a batch replayed after a failure rewrites the same rows instead of adding
them twice.  Readers take the newest row per key.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderlens.plans.prepare import prepare_orders
from orderlens.schema import RAW_SCHEMA
from orderlens.session import cleaning_settings

LINEAGE = ("file_id", "sheet_row")

INGEST_COLUMNS = [
    "file_id",
    "sheet_row",
    "order_id",
    "order_date",
    "customer_id",
    "region",
    "product_category",
    "product_name",
    "quantity_sold",
    "unit_price",
    "discount_pct",
    "salesperson",
    "payment_method",
    "order_status",
    "total_sales",
    "profit_margin",
    "year",
    "month",
    "year_month",
    "revenue",
]


def order_stream(
    spark: SparkSession, landing: str, files_per_batch: int = 1, bytes_per_batch: int | None = None
) -> DataFrame:
    """The raw export rows of the Parquet files landing under ``landing``, oldest first.

    A micro-batch takes ``files_per_batch`` files or, if given, as many waiting files as fit in
    ``bytes_per_batch``, at least one.  Every micro-batch commits all state
    partitions, so a backlog of many small files is best bounded by size.

    ``landing`` is a folder or a path pattern.  A file counts as new however old its modification time is.
    """
    limit = ("maxBytesPerTrigger", bytes_per_batch) if bytes_per_batch else ("maxFilesPerTrigger", files_per_batch)
    return (
        spark.readStream.schema(RAW_SCHEMA)
        .option(*limit)
        .option("latestFirst", "false")
        .option("maxFileAge", "36500d")
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )


def _start(
    writer: DataStreamWriter,
    spark: SparkSession,
    available_now: bool,
    output: str | None = None,
    settings: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start the stream; it keeps the session settings that hold at this moment."""
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    with cleaning_settings(spark, settings):
        return writer.start(output)


def start_incremental_ingest(
    stream: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append the prepared rows of every landed file to the Parquet table at ``output``.

    The file sink commits each batch in its own log, so a restart neither loses nor
    repeats rows; batch readers of ``output`` see only committed files.
    """
    prepared = prepare_orders(stream, keep=LINEAGE).select(*INGEST_COLUMNS)
    writer = (
        prepared.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .partitionBy("year")
    )
    return _start(writer, stream.sparkSession, available_now, output)


def read_ingested(spark: SparkSession, output: str) -> DataFrame:
    """The committed rows of an incremental ingest, in the documented column order."""
    return spark.read.parquet(output).select(*INGEST_COLUMNS)


# Running aggregates: the state kept per key, and how a current result is read from it.
AGGREGATES = {
    "monthly_revenue": (
        ["year_month"],
        lambda: [F.sum("revenue").alias("revenue")],
    ),
    "status_counts": (
        ["order_status"],
        lambda: [F.count(F.lit(1)).alias("orders")],
    ),
    "customer_counts": (
        ["customer_id"],
        lambda: [F.count(F.lit(1)).alias("orders")],
    ),
    "customer_ledger": (
        ["customer_id"],
        lambda: [
            F.count(F.lit(1)).alias("orders"),
            F.sum("revenue").alias("revenue"),
            F.sum("profit_margin").alias("margin_sum"),
            F.count("profit_margin").alias("margin_n"),
            F.sum("discount_pct").alias("discount_sum"),
            F.count("discount_pct").alias("discount_n"),
        ],
    ),
}

# Aggregates whose key must be present; the ledger keeps a NULL-customer row for the KPIs.
_NON_NULL_KEYS = {"status_counts", "customer_counts"}


def start_running_aggregate(
    stream: DataFrame,
    kind: str,
    result: str,
    checkpoint: str,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain one of :data:`AGGREGATES` over the cleaned stream.

    The state store holds one row per key; each micro-batch writes only the keys it
    updated.  The partial aggregation before the state shuffle combines hot keys (such
    as the guest customer) inside each task.

    Every micro-batch commits each of the ``state_partitions`` (default: the session's
    shuffle partitions), also those without changes, so their number should follow the
    size of the state.  A checkpoint keeps the number that it began with.
    """
    keys, aggs = AGGREGATES[kind]
    rows = prepare_orders(stream)
    if kind in _NON_NULL_KEYS:
        for k in keys:
            rows = rows.where(F.col(k).isNotNull())
    totals = rows.groupBy(*keys).agg(*aggs())

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(result, f"batch_id={batch_id}"))

    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    settings = {"spark.sql.shuffle.partitions": str(state_partitions)} if state_partitions else None
    return _start(writer, stream.sparkSession, available_now, settings=settings)


def _latest_snapshot(
    spark: SparkSession, snapshots: str | None, bound: int | None = None
) -> tuple[DataFrame, int] | None:
    """The newest snapshot under ``snapshots`` (covering no batch after ``bound``) and its last batch."""
    if snapshots is None:
        return None
    try:
        stored = spark.read.parquet(snapshots)
    except AnalysisException:
        return None
    if bound is not None:
        stored = stored.where(F.col("upto") <= F.lit(bound))
    upto = stored.agg(F.max("upto")).first()[0]
    if upto is None:
        return None
    snapshot = stored.where(F.col("upto") == F.lit(upto)).drop("upto").withColumn("batch_id", F.lit(upto))
    return snapshot, int(upto)


def current_totals(
    spark: SparkSession,
    result: str,
    kind: str,
    snapshots: str | None = None,
    upto: int | None = None,
) -> DataFrame:
    """The newest row per key written by :func:`start_running_aggregate`.

    With ``snapshots`` the newest snapshot of :func:`compact_totals` stands for every
    batch it covers, and only change folders after it are read (the ``batch_id`` filter
    prunes the others before any file is opened).  ``upto`` ignores later batches.  The
    newest row per key is a hash aggregation (``max_by`` over ``batch_id``) with a partial
    step before the shuffle, so keys changed in many batches are reduced in each task.
    """
    keys, _ = AGGREGATES[kind]
    changes = spark.read.parquet(result)
    latest = _latest_snapshot(spark, snapshots, upto)
    if latest is not None:
        snapshot, covered = latest
        changes = changes.where(F.col("batch_id") > F.lit(covered))
    if upto is not None:
        changes = changes.where(F.col("batch_id") <= F.lit(upto))
    values = [c for c in changes.columns if c not in keys and c != "batch_id"]
    if latest is not None:
        changes = changes.unionByName(snapshot.select(*changes.columns))
    newest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def compact_totals(spark: SparkSession, result: str, kind: str, snapshots: str) -> int:
    """Write the current totals as a snapshot ``<snapshots>/upto=<last batch>``.

    Later reads through :func:`current_totals` start from the newest snapshot, so their
    cost follows the number of keys and of batches since the snapshot, not the whole
    history.  A stream may keep running meanwhile: batches after the last one seen here
    are left for the next snapshot.  Nothing is deleted.  Returns the last batch covered.
    """
    last = spark.read.parquet(result).agg(F.max("batch_id")).first()[0]
    if last is None:
        raise ValueError(f"no micro-batch has written to {result} yet")
    totals = current_totals(spark, result, kind, snapshots, upto=int(last))
    totals.write.mode("overwrite").parquet(os.path.join(snapshots, f"upto={int(last)}"))
    return int(last)


def monthly_revenue_view(totals: DataFrame) -> DataFrame:
    """Monthly revenue from the running monthly totals."""
    return totals.select("year_month", "revenue").orderBy("year_month")


def status_share_view(totals: DataFrame) -> DataFrame:
    """Orders and share per status from the running status counts."""
    total = totals.agg(F.sum("orders").alias("_t"))
    return (
        totals.crossJoin(F.broadcast(total))
        .select(
            "order_status",
            F.col("orders").cast("bigint").alias("orders"),
            F.try_divide(F.col("orders") * F.lit(100.0), F.col("_t")).alias("share_pct"),
        )
        .orderBy(F.desc("orders"), "order_status")
    )


def customer_counts_view(totals: DataFrame) -> DataFrame:
    """Orders per customer from the running customer counts."""
    return totals.select("customer_id", F.col("orders").cast("bigint").alias("orders"))


def kpi_view(ledger: DataFrame) -> DataFrame:
    """The headline KPIs from the running per-customer ledger (one row)."""
    return ledger.agg(
        F.sum("revenue").alias("total_revenue"),
        F.sum("orders").cast("bigint").alias("total_orders"),
        F.try_divide(F.sum("revenue"), F.sum("orders")).alias("avg_order_value"),
        F.try_divide(F.sum("margin_sum"), F.sum("margin_n")).alias("avg_profit_margin"),
        F.try_divide(F.sum("discount_sum"), F.sum("discount_n")).alias("avg_discount"),
        F.count("customer_id").alias("unique_customers"),
    )

