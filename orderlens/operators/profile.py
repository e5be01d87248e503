"""Profiling: shape, missing values, summaries, ranges, cardinalities and duplicates.

Each profile is one aggregation over the table (plus, for quantiles, the exact bucketed
quantile job), then a tiny unpivot of the one-row result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.quantiles import (
    exact_quantiles,
    long_measures,
    quantile_columns,
    weighted_moments,
    weighted_values,
)
from orderlens.plans.prepare import with_prepared
from orderlens.schema import MEASURES, PREPARED_COLUMNS, SHEET_COLUMNS

DESCRIBED_COLUMNS = MEASURES + ["revenue", "profit_amount"]


def _rows_per_column(df: DataFrame, values: dict[str, list]) -> DataFrame:
    """Unpivot a one-row aggregate: one row per schema column with its position."""
    fields = df.schema.fields
    structs = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            *[vals[i].alias(name) for name, vals in values.items()],
        )
        for i, f in enumerate(fields)
    ]
    return F.explode(F.array(*structs)).alias("_c")


def table_shape(df: DataFrame) -> DataFrame:
    """One row per column: position, name, Spark type name, row count, column count."""
    n_cols = len(df.columns)
    counted = df.agg(F.count(F.lit(1)).alias("_rows"))
    return counted.select(_rows_per_column(df, {"n_rows": [F.col("_rows")] * n_cols})).select(
        "_c.position", "_c.column_name", "_c.data_type", "_c.n_rows", F.lit(n_cols).alias("n_columns")
    ).orderBy("position")


def raw_column_profile(df: DataFrame) -> DataFrame:
    """One row per column of the table as stored: type, rows, NULLs and exact distinct values.

    Cells are stacked as (column, value) and counted per value first, so equal values fold in
    each task and one column's distinct values spread over all tasks.
    """
    fields = df.schema.fields
    text = [F.unix_micros(F.col(f.name)) if f.dataType.typeName() == "timestamp" else F.col(f.name) for f in fields]
    cells = F.array(*[F.struct(F.lit(i + 1).alias("position"), c.cast("string").alias("value")) for i, c in enumerate(text)])
    values = df.select(F.explode(cells).alias("cell")).groupBy("cell.position", "cell.value").agg(F.count("*").alias("n"))
    counted = values.groupBy("position").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.count("value").alias("distinct_values"),
    )
    names = df.sparkSession.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)], "position int, column_name string, data_type string"
    )
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "nulls", "distinct_values")]
    return names.join(counted, "position", "left").select("position", "column_name", "data_type", *counts).orderBy("position")


def null_counts(df: DataFrame, only_missing: bool = False) -> DataFrame:
    """Missing values per column in schema order, with their percent of all rows."""
    cols = df.columns
    one = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(cols)])
    rows = one.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("_pos"),
                        F.lit(c).alias("column_name"),
                        F.col(f"_m{i}").alias("missing"),
                        F.try_divide(F.col(f"_m{i}") * F.lit(100.0), F.col("_rows")).alias("missing_pct"),
                    )
                    for i, c in enumerate(cols)
                ]
            )
        ).alias("_c")
    ).select("_c.*")
    if only_missing:
        rows = rows.where(F.col("missing") > 0)
    return rows.orderBy("_pos").drop("_pos")


NULL_COUNTS_SQL = with_prepared(
    ", n AS (SELECT count(*) AS rows FROM prepared)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS missing, "
        f"100.0 * count(*) FILTER (WHERE {c} IS NULL) / max(n.rows) AS missing_pct FROM prepared, n"
        for c in PREPARED_COLUMNS
    )
)


def describe_columns(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Count, mean, sample sd, min, linear quartiles and max per numeric column."""
    cols = cols or DESCRIBED_COLUMNS
    stacked = long_measures(df, cols).where(F.col("value").isNotNull())
    vals = weighted_values(stacked, "value", ["column_name"])
    moments = weighted_moments(vals, "value", ["column_name"]).select(
        "column_name", "n", "mean", F.sqrt("var_samp").alias("sd"), "min", "max"
    )
    q = quantile_columns(
        exact_quantiles(stacked, "value", ["column_name"], [0.25, 0.5, 0.75], "linear", values=vals),
        ["column_name"],
        {"q25": 0.25, "q50": 0.5, "q75": 0.75},
    )
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, _pos int")
    return (
        names.join(moments, "column_name", "left")
        .join(q, "column_name", "left")
        .select(
            "column_name",
            F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
            "mean",
            "sd",
            "min",
            "q25",
            "q50",
            "q75",
            "max",
            "_pos",
        )
        .orderBy("_pos")
        .drop("_pos")
    )


DESCRIBE_COLUMNS_SQL = with_prepared(
    "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS n, avg({c}) AS mean, stddev_samp({c}) AS sd, "
        f"min({c}) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
        f"quantile_cont({c}, 0.75) AS q75, max({c}) AS max FROM prepared"
        for c in DESCRIBED_COLUMNS
    )
)


def order_date_range(df: DataFrame) -> DataFrame:
    """First and last order date (time of day dropped) and the days between them."""
    return df.agg(
        F.to_date(F.min("order_date")).alias("first_order"),
        F.to_date(F.max("order_date")).alias("last_order"),
    ).select("first_order", "last_order", F.datediff("last_order", "first_order").alias("days_spanned"))


ORDER_DATE_RANGE_SQL = with_prepared(
    "SELECT CAST(min(order_date) AS DATE) AS first_order, CAST(max(order_date) AS DATE) AS last_order, "
    "CAST(date_diff('day', CAST(min(order_date) AS DATE), CAST(max(order_date) AS DATE)) AS INTEGER) AS days_spanned "
    "FROM prepared"
)


def _per_column(one: DataFrame, cols: list[str], name: str) -> DataFrame:
    return one.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").alias(name)) for i, c in enumerate(cols)])
        ).alias("_c")
    ).select("_c.*")


def distinct_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Exact count of distinct non-NULL values per column, compared exactly."""
    cols = cols or ["customer_id", "product_name"]
    one = df.agg(*[F.count_distinct(c).alias(f"_{i}") for i, c in enumerate(cols)])
    return _per_column(one, cols, "distinct")


DISTINCT_COUNTS_SQL = with_prepared(
    "SELECT 'customer_id' AS column_name, CAST(count(DISTINCT customer_id) AS BIGINT) AS \"distinct\" FROM prepared "
    "UNION ALL SELECT 'product_name', CAST(count(DISTINCT product_name) AS BIGINT) FROM prepared"
)


def approx_distinct_counts(df: DataFrame, cols: list[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL values per column (relative sd ``rsd``)."""
    cols = cols or ["customer_id", "product_name"]
    one = df.agg(*[F.approx_count_distinct(c, rsd).alias(f"_{i}") for i, c in enumerate(cols)])
    return _per_column(one, cols, "approx_distinct")


def region_values(df: DataFrame, col: str = "region") -> DataFrame:
    """Distinct non-NULL members of a dimension with the rows holding each."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy("value")
    )


REGION_VALUES_SQL = with_prepared(
    "SELECT region AS value, CAST(count(*) AS BIGINT) AS orders FROM prepared WHERE region IS NOT NULL GROUP BY region"
)


def preview_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest order id (NULL ids last), ties by order date."""
    return df.orderBy(
        F.asc_nulls_last("order_id"),
        F.asc_nulls_last("order_date"),
        F.asc_nulls_last("customer_id"),
        F.asc_nulls_last("product_name"),
        F.asc_nulls_last("revenue"),
    ).limit(n).select("order_id", "order_date", "customer_id", "product_name", "revenue")


PREVIEW_ROWS_SQL = with_prepared(
    "SELECT order_id, order_date, customer_id, product_name, revenue FROM prepared "
    "ORDER BY order_id NULLS LAST, order_date NULLS LAST, customer_id NULLS LAST, product_name NULLS LAST, "
    "revenue NULLS LAST LIMIT 5"
)


def prepared_profile(df: DataFrame) -> DataFrame:
    """One-row profile: rows, columns, date range, distinct customers and products, NULL cells."""
    missing = None
    for c in df.columns:
        term = F.count_if(F.col(c).isNull())
        missing = term if missing is None else missing + term
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(df.columns)).alias("columns"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("product_name").alias("products"),
        missing.alias("missing_cells"),
    )


PREPARED_PROFILE_SQL = with_prepared(
    "SELECT CAST(count(*) AS BIGINT) AS rows, 22 AS columns, min(order_date) AS first_order, "
    "max(order_date) AS last_order, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers, "
    "CAST(count(DISTINCT product_name) AS BIGINT) AS products, CAST("
    + " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in PREPARED_COLUMNS)
    + " AS BIGINT) AS missing_cells FROM prepared"
)


def duplicate_order_ids(raw: DataFrame) -> DataFrame:
    """Order ids (as stored) that occur in two or more rows, with whether all are pure copies.

    Rows fold per id and file, then per id.  Only digests of the sheet rows are exchanged: two
    64-bit hashes with different seeds.  All rows of an id are copies when the smallest and the
    largest value of each hash are equal.
    """
    # Hashes skip NULL, so each cell is hashed after a flag that tells a missing one.
    cells = [part for c in SHEET_COLUMNS for part in (F.col(c).isNull(), F.col(c))]
    hashes = {"a": F.xxhash64(F.lit(1), *cells), "b": F.xxhash64(F.lit(2), *cells)}
    return (
        raw.where(F.col("order_id").isNotNull())
        .select("order_id", "file_id", *[h.alias(k) for k, h in hashes.items()])
        .groupBy("order_id", "file_id")
        .agg(
            F.count("*").alias("n"),
            *[F.min(k).alias(f"low_{k}") for k in hashes],
            *[F.max(k).alias(f"high_{k}") for k in hashes],
        )
        .groupBy("order_id")
        .agg(
            F.sum("n").alias("occurrences"),
            F.count("file_id").alias("files"),
            ((F.min("low_a") == F.max("high_a")) & (F.min("low_b") == F.max("high_b"))).alias("identical"),
        )
        .where(F.col("occurrences") >= 2)
        .orderBy("order_id")
    )


DUPLICATE_ORDER_IDS_SQL = (
    "SELECT order_id, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT file_id) AS BIGINT) AS files, "
    "count(DISTINCT (" + ", ".join(f"coalesce({c}, chr(0))" for c in SHEET_COLUMNS) + ")) = 1 AS identical "
    "FROM order_lines WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2"
)
