"""The current version of every order, kept as export files land.

Exports resend orders, so several rows may describe one order.  The store keeps, per landed file,
the newest version of each order in it; the current orders are the newest versions over all
files.  Picking the newest is the same in any order and however often it is repeated, so files can
land late, twice or side by side, and landing a file costs as much as that file, not the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans.prepare import LANDED_ORDERS_SQL, derive_columns
from orderlens.schema import LINEAGE_COLUMNS, PREPARED_COLUMNS, SHEET_COLUMNS

_COLUMNS = [*LINEAGE_COLUMNS, *PREPARED_COLUMNS]
_SENT = {*LINEAGE_COLUMNS, *SHEET_COLUMNS}


def newest_versions(orders: DataFrame, by: list[str] | None = None) -> DataFrame:
    """One row per ``order_id`` (and ``by``): the latest landed, then greatest file, row and cells.

    ``orders`` are prepared orders with ``file_id``, ``sheet_row`` and ``loaded_at``.  Rows without
    an order id cannot be matched and all stay.  Partial aggregation folds resent rows in each task.
    Columns that follow from others are left out of the exchange and derived again after it.
    """
    alone = F.when(F.col("order_id").isNull(), F.monotonically_increasing_id())
    order = ["loaded_at", *(c for c in _COLUMNS if c in _SENT and c not in ("loaded_at", "order_id"))]
    kept = orders.withColumn("_alone", alone).groupBy("order_id", "_alone", *(by or [])).agg(F.max(F.struct(*order)).alias("_row"))
    return derive_columns(kept.select("order_id", *(F.col("_row")[c].alias(c) for c in order))).select(*_COLUMNS)


def file_versions(orders: DataFrame) -> DataFrame:
    """The newest version of each order in each file, dealt out by file in one exchange."""
    return newest_versions(orders.repartition("file_id"), by=["file_id"])


def land_orders(orders: DataFrame, store: str) -> None:
    """Merge the files in ``orders`` into the store at ``store``, which is made if missing.

    The rows of a file replace what the store has of that file, so a repeated or resumed
    landing changes nothing.  Each file must be complete.
    """
    file_versions(orders).write.partitionBy("file_id").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(store)


def read_current(spark: SparkSession, store: str) -> DataFrame:
    """The current orders of a store."""
    return newest_versions(spark.read.parquet(store).withColumn("file_id", F.col("file_id").cast("long")))


_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in ("loaded_at", *(c for c in _COLUMNS if c not in ("loaded_at", "order_id"))))

CURRENT_ORDERS_SQL = f"""WITH landed AS ({LANDED_ORDERS_SQL})
SELECT {", ".join(_COLUMNS)} FROM landed WHERE order_id IS NULL
UNION ALL SELECT {", ".join(_COLUMNS)} FROM
  (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {_ORDER}) AS version FROM landed WHERE order_id IS NOT NULL)
WHERE version = 1"""
