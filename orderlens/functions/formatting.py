"""Display labels for report tables.

Labels use ``format_number``, which rounds half to even on the binary value of a double,
the same rule as Python's formatting; numbers themselves are never rounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def currency(c: Column, decimals: int) -> Column:
    """``$`` and the value with comma grouping, e.g. ``$1,234,568``; negatives as ``$-5``."""
    return F.concat(F.lit("$"), F.format_number(c, decimals))


def grouped_count(c: Column) -> Column:
    """A count with comma grouping, e.g. ``12,345``."""
    return F.format_number(c, 0)


def percent(c: Column, decimals: int = 1) -> Column:
    """A percent with ``decimals`` decimals, e.g. ``24.7%``."""
    return F.concat(F.format_number(c, decimals), F.lit("%"))


def kpi_labels(kpis: DataFrame) -> DataFrame:
    """One row per headline KPI, in report order, with its value and display label."""
    metrics = [
        ("Total Revenue", "total_revenue", currency(F.col("total_revenue"), 0)),
        ("Total Orders", "total_orders", grouped_count(F.col("total_orders"))),
        ("Avg Order Value", "avg_order_value", currency(F.col("avg_order_value"), 2)),
        ("Avg Profit Margin", "avg_profit_margin", percent(F.col("avg_profit_margin"))),
        ("Avg Discount", "avg_discount", percent(F.col("avg_discount"))),
        ("Unique Customers", "unique_customers", grouped_count(F.col("unique_customers"))),
    ]
    return kpis.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i + 1).alias("position"),
                        F.lit(name).alias("metric"),
                        F.col(c).cast("double").alias("value"),
                        label.alias("label"),
                    )
                    for i, (name, c, label) in enumerate(metrics)
                ]
            )
        ).alias("_k")
    ).select("_k.*")
