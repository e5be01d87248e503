"""Grouped aggregations over prepared orders: trends, KPIs, shares and per-group means.

Every operator is one ``groupBy().agg()`` (partial aggregation before the shuffle, so hot
keys such as the guest customer are combined map-side) or a single global ``agg``.  Rows
whose group key is NULL are left out.  Shares divide by a one-row total that Spark
broadcasts; its size is one row by construction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.plans.prepare import with_prepared

SEGMENT_COLUMNS = ("product_category", "region", "order_status")


def _keyed(df: DataFrame, *keys: str) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def _share(grouped: DataFrame, value: str, out: str) -> DataFrame:
    """Add ``out`` = 100 * value / total of value over all rows of the small grouped table."""
    total = grouped.agg(F.sum(value).alias("_total"))
    return grouped.crossJoin(F.broadcast(total)).withColumn(
        out, F.try_divide(F.col(value) * F.lit(100.0), F.col("_total"))
    ).drop("_total")


def monthly_revenue(df: DataFrame) -> DataFrame:
    """Revenue per calendar month present, ascending by ``year_month``."""
    return df.groupBy("year_month").agg(F.sum("revenue").alias("revenue")).orderBy("year_month")


MONTHLY_REVENUE_SQL = with_prepared(
    "SELECT year_month, sum(revenue) AS revenue FROM prepared GROUP BY year_month ORDER BY year_month"
)


def kpi_columns() -> list[Column]:
    """The headline KPI aggregates; see :func:`kpi_summary`."""
    return [
        F.sum("revenue").alias("total_revenue"),
        F.count(F.lit(1)).alias("total_orders"),
        F.avg("revenue").alias("avg_order_value"),
        F.avg("profit_margin").alias("avg_profit_margin"),
        F.avg("discount_pct").alias("avg_discount"),
        F.count_distinct("customer_id").alias("unique_customers"),
    ]


def kpi_summary(df: DataFrame) -> DataFrame:
    """One row of headline KPIs.

    Orders are rows, not distinct ids; means are unweighted over non-NULL values; nothing is
    excluded for status, sign or duplication.
    """
    return df.agg(*kpi_columns())


_KPI_SQL_COLUMNS = """sum(revenue) AS total_revenue, CAST(count(*) AS BIGINT) AS total_orders,
  avg(revenue) AS avg_order_value, avg(profit_margin) AS avg_profit_margin,
  avg(discount_pct) AS avg_discount, CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers"""

KPI_SUMMARY_SQL = with_prepared(f"SELECT {_KPI_SQL_COLUMNS} FROM prepared")


def category_share(df: DataFrame) -> DataFrame:
    """Revenue per product category and its percent of the total over all categories."""
    grouped = _keyed(df, "product_category").groupBy("product_category").agg(F.sum("revenue").alias("revenue"))
    return _share(grouped, "revenue", "share_pct").orderBy(F.desc("revenue"), "product_category")


CATEGORY_SHARE_SQL = with_prepared(
    """SELECT product_category, revenue, 100.0 * revenue / sum(revenue) OVER () AS share_pct
FROM (SELECT product_category, sum(revenue) AS revenue FROM prepared
      WHERE product_category IS NOT NULL GROUP BY product_category)
ORDER BY revenue DESC, product_category"""
)


def _counts(df: DataFrame, key: str, orders: str | None = None) -> DataFrame:
    """Orders per ``key``; ``orders`` names a column that says how many orders a row stands for."""
    total = F.count(F.lit(1)) if orders is None else F.sum(orders)
    return _keyed(df, key).groupBy(key).agg(total.alias("orders"))


def payment_counts(df: DataFrame, orders: str | None = None) -> DataFrame:
    """Orders per payment method (exact text), most frequent first.

    ``orders`` names the column with the number of orders if ``df`` holds counts instead of orders.
    """
    return _counts(df, "payment_method", orders).orderBy(F.desc("orders"), "payment_method")


def _count_sql(key: str) -> str:
    return with_prepared(
        f"SELECT {key}, CAST(count(*) AS BIGINT) AS orders FROM prepared "
        f"WHERE {key} IS NOT NULL GROUP BY {key} ORDER BY orders DESC, {key}"
    )


PAYMENT_COUNTS_SQL = _count_sql("payment_method")


def status_share(df: DataFrame, orders: str | None = None) -> DataFrame:
    """Orders per order status and their percent of all orders that have a status.

    ``orders`` as in :func:`payment_counts`.
    """
    return _share(_counts(df, "order_status", orders), "orders", "share_pct").orderBy(F.desc("orders"), "order_status")


STATUS_SHARE_SQL = with_prepared(
    """SELECT order_status, orders, 100.0 * orders / sum(orders) OVER () AS share_pct
FROM (SELECT order_status, CAST(count(*) AS BIGINT) AS orders FROM prepared
      WHERE order_status IS NOT NULL GROUP BY order_status)
ORDER BY orders DESC, order_status"""
)


def category_counts(df: DataFrame, orders: str | None = None) -> DataFrame:
    """Orders per product category, most frequent first; ``orders`` as in :func:`payment_counts`."""
    return _counts(df, "product_category", orders).orderBy(F.desc("orders"), "product_category")


CATEGORY_COUNTS_SQL = _count_sql("product_category")


def year_category_revenue(df: DataFrame) -> DataFrame:
    """Revenue per year and product category present."""
    return (
        _keyed(df, "product_category")
        .groupBy("year", "product_category")
        .agg(F.sum("revenue").alias("revenue"))
        .orderBy("year", "product_category")
    )


YEAR_CATEGORY_REVENUE_SQL = with_prepared(
    "SELECT year, product_category, sum(revenue) AS revenue FROM prepared "
    "WHERE product_category IS NOT NULL GROUP BY year, product_category"
)


def region_year_revenue(df: DataFrame) -> DataFrame:
    """Revenue per region and year present."""
    return (
        _keyed(df, "region")
        .groupBy("region", "year")
        .agg(F.sum("revenue").alias("revenue"))
        .orderBy("region", "year")
    )


REGION_YEAR_REVENUE_SQL = with_prepared(
    "SELECT region, year, sum(revenue) AS revenue FROM prepared "
    "WHERE region IS NOT NULL GROUP BY region, year"
)


def quarterly_revenue(df: DataFrame) -> DataFrame:
    """Revenue per calendar quarter present (``2021Q4``), ascending."""
    return df.groupBy("year", "quarter").agg(F.sum("revenue").alias("revenue")).orderBy("quarter")


QUARTERLY_REVENUE_SQL = with_prepared(
    "SELECT year, quarter, sum(revenue) AS revenue FROM prepared GROUP BY year, quarter ORDER BY quarter"
)


def region_margin(df: DataFrame) -> DataFrame:
    """Unweighted mean profit margin per region, highest first."""
    return (
        _keyed(df, "region")
        .groupBy("region")
        .agg(F.avg("profit_margin").alias("avg_profit_margin"))
        .orderBy(F.desc_nulls_last("avg_profit_margin"), "region")
    )


REGION_MARGIN_SQL = with_prepared(
    "SELECT region, avg(profit_margin) AS avg_profit_margin FROM prepared "
    "WHERE region IS NOT NULL GROUP BY region ORDER BY avg_profit_margin DESC NULLS LAST, region"
)


def month_discount_revenue(df: DataFrame) -> DataFrame:
    """Mean discount and mean revenue per month of the year, all years pooled."""
    return (
        df.groupBy("month")
        .agg(F.avg("discount_pct").alias("avg_discount"), F.avg("revenue").alias("avg_revenue"))
        .orderBy("month")
    )


MONTH_DISCOUNT_REVENUE_SQL = with_prepared(
    "SELECT month, avg(discount_pct) AS avg_discount, avg(revenue) AS avg_revenue "
    "FROM prepared GROUP BY month ORDER BY month"
)


def customer_order_counts(df: DataFrame) -> DataFrame:
    """Orders per customer.

    The key is high-cardinality and skewed (the guest account holds about a tenth of all
    rows); the partial count before the shuffle reduces the hot key to one row per task.
    """
    return _counts(df, "customer_id")


CUSTOMER_ORDER_COUNTS_SQL = with_prepared(
    "SELECT customer_id, CAST(count(*) AS BIGINT) AS orders FROM prepared "
    "WHERE customer_id IS NOT NULL GROUP BY customer_id"
)


def month_category_pivot(df: DataFrame, categories: list[str] | None = None) -> DataFrame:
    """Mean revenue per month of year and category: one row per filled heat-map cell.

    The long form needs no pivot value list, so no extra job discovers the categories.
    """
    rows = _keyed(df, "product_category")
    if categories is not None:
        rows = rows.where(F.col("product_category").isin(*categories))
    return (
        rows.groupBy("month", "month_name", "product_category")
        .agg(F.avg("revenue").alias("avg_revenue"))
        .orderBy("month", "product_category")
    )


MONTH_CATEGORY_PIVOT_SQL = with_prepared(
    "SELECT month, month_name, product_category, avg(revenue) AS avg_revenue FROM prepared "
    "WHERE product_category IS NOT NULL GROUP BY month, month_name, product_category"
)


def _segment_check(col: str) -> None:
    if col not in SEGMENT_COLUMNS:
        raise ValueError(f"segment column must be one of {', '.join(SEGMENT_COLUMNS)}")


def category_segment(df: DataFrame, col: str = "product_category", value: str = "Electronics") -> DataFrame:
    """The prepared orders whose ``col`` equals ``value`` exactly; NULL never matches."""
    _segment_check(col)
    return df.where(F.col(col) == F.lit(value)).select(
        "order_id", F.col(col).alias("segment_value"), "revenue", "profit_margin"
    )


CATEGORY_SEGMENT_SQL = with_prepared(
    "SELECT order_id, product_category AS segment_value, revenue, profit_margin FROM prepared "
    "WHERE product_category = 'Electronics'"
)


def segment_monthly_revenue(df: DataFrame, col: str = "product_category") -> DataFrame:
    """Monthly revenue and order count for every value of ``col`` in one pass."""
    _segment_check(col)
    return (
        _keyed(df, col)
        .groupBy(F.col(col).alias("segment_value"), "year_month")
        .agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("orders"))
        .orderBy("segment_value", "year_month")
    )


SEGMENT_MONTHLY_REVENUE_SQL = with_prepared(
    "SELECT product_category AS segment_value, year_month, sum(revenue) AS revenue, "
    "CAST(count(*) AS BIGINT) AS orders FROM prepared WHERE product_category IS NOT NULL "
    "GROUP BY product_category, year_month"
)


def segment_kpi_summary(df: DataFrame, col: str = "region") -> DataFrame:
    """The headline KPIs for every value of ``col`` in one pass."""
    _segment_check(col)
    return (
        _keyed(df, col)
        .groupBy(F.col(col).alias("segment_value"))
        .agg(*kpi_columns())
        .orderBy("segment_value")
    )


SEGMENT_KPI_SUMMARY_SQL = with_prepared(
    f"SELECT region AS segment_value, {_KPI_SQL_COLUMNS} FROM prepared "
    "WHERE region IS NOT NULL GROUP BY region"
)
