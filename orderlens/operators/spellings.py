"""One spelling for every label, such as ``north`` and `` North``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.plans.prepare import with_prepared

LABELS = ["region", "product_category", "product_name", "salesperson", "payment_method", "order_status"]

# Up to this many changed values, their table is sent to every task.
FEW_CHANGES = 100_000
PARTS = 64

_SPACE = r"[\s\p{Z}\x0B\x{85}]+"


def likeness(value: Column) -> Column:
    """What alike spellings share: lower case, trimmed, inner white space as one space."""
    return F.trim(F.regexp_replace(F.lower(value), _SPACE, " "))


def standard_spellings(orders: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column and exact value: its orders and the spelling that most orders with an alike value have.

    Ties go to the first by code point.  Values are counted before any are compared, so windows hold
    the few spellings of one label.
    """
    cells = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns or LABELS))
    counted = orders.select(F.explode(cells).alias("cell")).where("cell.value is not null").groupBy("cell.column_name", "cell.value").agg(F.count(F.lit(1)).alias("orders"))
    alike = Window.partitionBy("column_name", likeness(F.col("value"))).orderBy(F.desc("orders"), "value")
    return counted.select("column_name", "value", "orders", F.first("value").over(alike).alias("standard"))


def with_standard_spellings(orders: DataFrame, spellings: DataFrame) -> DataFrame:
    """``orders`` with every label in its standard spelling; rows and other columns stay."""
    changed = spellings.where("value <> standard")
    few = changed.count() <= FEW_CHANGES
    found = orders
    for c in spellings.select("column_name").distinct().toPandas()["column_name"]:
        change = changed.where(F.col("column_name") == c).select(F.col("value").alias(c), F.col("standard").alias("_standard"))
        if few:
            found = found.join(F.broadcast(change), c, "left")
        else:  # a common value may fill a large share of the rows, so its change goes to many tasks
            spread = change.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
            found = found.withColumn("_part", F.pmod(F.xxhash64(*orders.columns), F.lit(PARTS)).cast("int")).join(spread, [c, "_part"], "left").drop("_part")
        found = found.withColumn(c, F.coalesce("_standard", c)).drop("_standard")
    return found.select(*orders.columns)


STANDARD_SPELLINGS_SQL = with_prepared(
    ", v AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM prepared WHERE {c} IS NOT NULL" for c in LABELS)
    + r"""), c AS (SELECT column_name, value, count(*) AS orders FROM v GROUP BY ALL)
SELECT column_name, value, orders, first_value(value) OVER (
  PARTITION BY column_name, trim(regexp_replace(lower(value), '[\s\p{Z}\x0B\x{85}]+', ' ', 'g'))
  ORDER BY orders DESC, value) AS standard
FROM c"""
)
