"""Column names and types of the raw order export and of the prepared order table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The fifteen documented sheet headers, in sheet order, and the column each one fills.
SHEET_HEADERS = [
    ("Order ID", "order_id"),
    ("Order Date", "order_date"),
    ("Customer ID", "customer_id"),
    ("Customer Name", "customer_name"),
    ("Region", "region"),
    ("Product Category", "product_category"),
    ("Product Name", "product_name"),
    ("Quantity Sold", "quantity_sold"),
    ("Unit Price", "unit_price"),
    ("Discount (%)", "discount_pct"),
    ("Salesperson", "salesperson"),
    ("Payment Method", "payment_method"),
    ("Order Status", "order_status"),
    ("Total Sales", "total_sales"),
    ("Profit Margin", "profit_margin"),
]

SHEET_COLUMNS = [name for _, name in SHEET_HEADERS]

# The five numeric measures of an order.
MEASURES = ["quantity_sold", "unit_price", "discount_pct", "total_sales", "profit_margin"]

TEXT_COLUMNS = [c for c in SHEET_COLUMNS if c not in MEASURES and c != "order_date"]

# Lineage columns that every landed export row carries.
LINEAGE_COLUMNS = ["file_id", "sheet_row", "loaded_at"]

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in SHEET_COLUMNS]
    + [
        T.StructField("file_id", T.LongType(), True),
        T.StructField("sheet_row", T.IntegerType(), True),
        T.StructField("loaded_at", T.TimestampType(), True),
    ]
)

PREPARED_COLUMNS = SHEET_COLUMNS + [
    "year",
    "month",
    "quarter",
    "month_name",
    "year_month",
    "revenue",
    "profit_amount",
]


class MissingColumnsError(ValueError):
    """Raised when an input table lacks columns that an operator needs."""


def require_columns(df: DataFrame, columns: list[str], what: str = "input") -> None:
    """Fail early, listing every column of ``columns`` that ``df`` does not have."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(f"{what} is missing columns: {', '.join(missing)}")
