"""Hierarchical tables for treemap and sunburst charts, built with ``rollup``.

Each node carries its revenue and a revenue-weighted colour value ``sum(x^2) / sum(x)``.
Charts add a subtotal for every path prefix but no grand total, so the top rollup level
is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.plans.prepare import with_prepared


def region_category_rollup(df: DataFrame) -> DataFrame:
    """Treemap table: leaves per region and category, plus region subtotals.

    The colour of a region is weighted by its **leaf totals**, so leaves are summed first
    (a small table) and the rollup runs over them.
    """
    leaves = (
        df.where(F.col("region").isNotNull() & F.col("product_category").isNotNull())
        .groupBy("region", "product_category")
        .agg(F.sum("revenue").alias("revenue"))
    )
    rolled = leaves.rollup("region", "product_category").agg(
        F.sum("revenue").alias("revenue"),
        F.sum(F.col("revenue") * F.col("revenue")).alias("_sq"),
        F.grouping_id().alias("_gid"),
    )
    return (
        rolled.where(F.col("_gid") < 3)
        .select(
            F.when(F.col("_gid") == 0, "leaf").otherwise("region").alias("level"),
            "region",
            "product_category",
            "revenue",
            F.when(F.col("_gid") == 0, F.col("revenue"))
            .otherwise(F.try_divide(F.col("_sq"), F.col("revenue")))
            .alias("weighted_revenue"),
        )
        .orderBy("region", F.asc_nulls_first("product_category"))
    )


REGION_CATEGORY_ROLLUP_SQL = with_prepared(
    """, leaves AS (
  SELECT region, product_category, sum(revenue) AS revenue FROM prepared
  WHERE region IS NOT NULL AND product_category IS NOT NULL GROUP BY region, product_category)
SELECT 'leaf' AS level, region, product_category, revenue, revenue AS weighted_revenue FROM leaves
UNION ALL
SELECT 'region', region, NULL, sum(revenue),
  CASE WHEN sum(revenue) = 0 THEN NULL ELSE sum(revenue * revenue) / sum(revenue) END
FROM leaves GROUP BY region"""
)


def region_category_payment_rollup(df: DataFrame) -> DataFrame:
    """Sunburst table: region, category and payment method nodes from individual orders.

    The colour of every node is weighted by **single orders**.  Rows missing any path key
    are left out, as charts reject a missing parent.
    """
    keys = ["region", "product_category", "payment_method"]
    rows = df.where(F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull() & F.col(keys[2]).isNotNull())
    rolled = rows.rollup(*keys).agg(
        F.sum("revenue").alias("revenue"),
        F.sum(F.col("revenue") * F.col("revenue")).alias("_sq"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "payment").when(F.col("_gid") == 1, "category").otherwise("region")
    return (
        rolled.where(F.col("_gid") < 7)
        .select(
            level.alias("level"),
            *keys,
            "revenue",
            F.try_divide(F.col("_sq"), F.col("revenue")).alias("weighted_revenue"),
        )
        .orderBy(*[F.asc_nulls_first(k) for k in keys])
    )


REGION_CATEGORY_PAYMENT_ROLLUP_SQL = with_prepared(
    """, rows AS (
  SELECT * FROM prepared
  WHERE region IS NOT NULL AND product_category IS NOT NULL AND payment_method IS NOT NULL)
SELECT CASE WHEN grouping(product_category) = 1 THEN 'region'
            WHEN grouping(payment_method) = 1 THEN 'category' ELSE 'payment' END AS level,
  region, product_category, payment_method, sum(revenue) AS revenue,
  CASE WHEN sum(revenue) = 0 THEN NULL ELSE sum(revenue * revenue) / sum(revenue) END AS weighted_revenue
FROM rows
GROUP BY ROLLUP (region, product_category, payment_method)
HAVING grouping(region) = 0"""
)
