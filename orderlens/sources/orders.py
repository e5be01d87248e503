"""Reading the raw order export."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from orderlens.schema import RAW_SCHEMA, require_columns


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def read_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw order export, checked against the declared raw schema."""
    df = read_table(spark, tables_dir, "order_lines")
    require_columns(df, RAW_SCHEMA.fieldNames(), "order_lines")
    return df
