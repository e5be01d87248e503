"""The cleaning pass: raw order export text to the typed 22-column order table.

Preparation is one projection and one filter over the scan, so it adds no shuffle and
every later filter or column selection still reaches the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from orderlens.functions.calendar import calendar_columns
from orderlens.functions.parsing import (
    clean_text,
    is_missing,
    number_from_trimmed,
    parse_number,
    parse_timestamp,
    strip_space,
    timestamp_from_trimmed,
)
from orderlens.plans.scratch import stored
from orderlens.schema import (
    MEASURES,
    PREPARED_COLUMNS,
    SHEET_COLUMNS,
    TEXT_COLUMNS,
    require_columns,
)
from orderlens.session import cleaning_settings

# Columns a row must have, after parsing, to be kept.
REQUIRED_FOR_ANALYSIS = ["order_date", "total_sales"]


def parsed_columns(formats: list[str] | None = None) -> dict[str, Column]:
    """The 15 sheet columns parsed to their types, before the completeness filter."""
    cols: dict[str, Column] = {}
    for c in SHEET_COLUMNS:
        if c == "order_date":
            cols[c] = parse_timestamp(c, formats)
        elif c in MEASURES:
            cols[c] = parse_number(c)
        else:
            cols[c] = clean_text(c)
    return cols


def parse_orders(raw: DataFrame, formats: list[str] | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse the 15 sheet columns of ``raw``; rows are neither added nor removed.

    ``keep`` names further raw columns (such as ``file_id``) to carry along first.  Numbers
    and dates are trimmed in a first projection and parsed from it in a second, so the trim
    runs once per cell however many tests the parse makes.
    """
    require_columns(raw, SHEET_COLUMNS + list(keep), "raw order export")
    typed = ["order_date"] + MEASURES
    trimmed = raw.select(
        *[F.col(k) for k in keep],
        *[strip_space(c).alias(c) if c in typed else clean_text(c).alias(c) for c in SHEET_COLUMNS],
    )
    out = []
    for c in SHEET_COLUMNS:
        if c == "order_date":
            out.append(timestamp_from_trimmed(F.col(c), formats).alias(c))
        elif c in MEASURES:
            out.append(number_from_trimmed(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return trimmed.select(*[F.col(k) for k in keep], *out)


def derive_columns(parsed: DataFrame) -> DataFrame:
    """Add the calendar fields, ``revenue`` (a copy of total sales) and ``profit_amount``."""
    derived = calendar_columns("order_date")
    derived["revenue"] = F.col("total_sales")
    derived["profit_amount"] = F.col("total_sales") * F.col("profit_margin") / F.lit(100.0)
    return parsed.withColumns(derived)


def prepare_orders(
    raw: DataFrame,
    formats: list[str] | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """The prepared order table that every analysis reads.

    One row per raw row (repeats kept) whose order date and total sales both parse; text
    columns keep their exact value unless missing.  ``keep`` carries extra raw columns
    (for example lineage columns) in front of the 22 prepared ones.
    """
    parsed = parse_orders(raw, formats, keep)
    kept = parsed.where(F.col("order_date").isNotNull() & F.col("total_sales").isNotNull())
    return derive_columns(kept).select(*keep, *PREPARED_COLUMNS)


def cleaning_quarantine(raw: DataFrame, formats: list[str] | None = None) -> DataFrame:
    """The raw rows that :func:`prepare_orders` drops, with the reason.

    ``reason`` is ``order_date`` or ``total_sales`` when only that column fails to parse,
    and ``both`` otherwise.  Together with the prepared rows this accounts for every row.
    """
    require_columns(raw, ["file_id", "sheet_row", "order_id", "order_date", "total_sales"], "raw order export")
    staged = raw.select(
        "file_id",
        "sheet_row",
        clean_text("order_id").alias("order_id"),
        F.col("order_date").alias("raw_order_date"),
        F.col("total_sales").alias("raw_total_sales"),
        strip_space("order_date").alias("_d"),
        strip_space("total_sales").alias("_t"),
    )
    checked = staged.select(
        "*",
        timestamp_from_trimmed(F.col("_d"), formats).isNull().alias("_bad_date"),
        number_from_trimmed(F.col("_t")).isNull().alias("_bad_total"),
    )
    bad_date, bad_total = F.col("_bad_date"), F.col("_bad_total")
    return checked.where(bad_date | bad_total).select(
        "file_id",
        "sheet_row",
        "order_id",
        "raw_order_date",
        "raw_total_sales",
        F.when(bad_date & bad_total, "both").when(bad_date, "order_date").otherwise("total_sales").alias("reason"),
    )


def parse_order_dates(raw: DataFrame, formats: list[str] | None = None) -> DataFrame:
    """Each raw order date next to its parsed zone-less timestamp (NULL when invalid)."""
    return raw.select(
        "file_id",
        "sheet_row",
        F.col("order_date").alias("raw_order_date"),
        parse_timestamp("order_date", formats).alias("order_date"),
    )


def parse_measures(raw: DataFrame) -> DataFrame:
    """The five raw measures of each row parsed to double (NULL when invalid)."""
    return raw.select("file_id", "sheet_row", *[parse_number(c).alias(c) for c in MEASURES])


def complete_cases(prepared: DataFrame, cols: list[str] | None = None, key: str | None = "order_id") -> DataFrame:
    """Project to ``cols`` (plus ``key``) and keep rows with none of ``cols`` NULL.

    Infinite values count as present.  Regression and matrix inputs use this.
    """
    cols = cols or MEASURES
    keep = ([key] if key else []) + [c for c in cols if c != key]
    return prepared.select(*keep).dropna(subset=cols)


def derive_measures(prepared: DataFrame) -> DataFrame:
    """Revenue and profit amount next to the inputs they come from."""
    return prepared.select("order_id", "total_sales", "profit_margin", "revenue", "profit_amount")


def drop_incomplete_counts(
    raw: DataFrame,
    subset: list[str] | None = None,
    formats: list[str] | None = None,
) -> DataFrame:
    """One row counting the rows the completeness filter keeps and drops for ``subset``."""
    subset = subset or REQUIRED_FOR_ANALYSIS
    cols = parsed_columns(formats)
    derived = calendar_columns(cols["order_date"])
    derived["revenue"] = cols["total_sales"]
    derived["profit_amount"] = cols["total_sales"] * cols["profit_margin"] / F.lit(100.0)
    cols.update(derived)
    unknown = [c for c in subset if c not in cols]
    if unknown:
        raise ValueError(f"unknown columns in subset: {', '.join(unknown)}")
    complete = F.lit(True)
    for c in subset:
        complete = complete & cols[c].isNotNull()
    return raw.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(complete).alias("rows_kept"),
    ).select(
        "rows_in",
        "rows_kept",
        (F.col("rows_in") - F.col("rows_kept")).alias("rows_dropped"),
    )


# The raw columns that have a type to parse into.
TYPED_COLUMNS = ["order_date"] + MEASURES


def invalid_cell_counts(raw: DataFrame, formats: list[str] | None = None, examples: int = 5) -> DataFrame:
    """Per typed raw column: cells present, cells that fail to parse, and a few examples.

    One pass: the typed cells are unpivoted and reduced to one row per column and distinct
    invalid value (valid cells collapse into one row per column) by a partial aggregation.
    That reduced table is stored, and counts and examples both read it; examples are the ``examples``
    smallest distinct invalid values, kept per task before the final shuffle.
    """
    trimmed = raw.select(
        *[F.col(c).alias(f"_raw_{c}") for c in TYPED_COLUMNS],
        *[strip_space(c).alias(c) for c in TYPED_COLUMNS],
    )
    parsed = trimmed.select(
        *[f"_raw_{c}" for c in TYPED_COLUMNS],
        timestamp_from_trimmed(F.col("order_date"), formats).alias("order_date"),
        *[number_from_trimmed(F.col(c)).alias(c) for c in MEASURES],
    )
    cells = parsed.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        (~is_missing(f"_raw_{c}")).alias("present"),
                        F.when(~is_missing(f"_raw_{c}") & F.col(c).isNull(), F.col(f"_raw_{c}")).alias("bad"),
                    )
                    for c in TYPED_COLUMNS
                ]
            )
        ).alias("cell")
    ).select("cell.*")
    reduced = stored(
        cells.groupBy("column_name", "bad").agg(
            F.count_if("present").alias("present"), F.count_if(F.col("bad").isNotNull()).alias("invalid")
        ),
        "invalid-cells",
    )
    counts = reduced.groupBy("column_name").agg(F.sum("present").alias("present"), F.sum("invalid").alias("invalid"))
    first = Window.partitionBy("column_name").orderBy("bad")
    picked = (
        reduced.where(F.col("bad").isNotNull())
        .withColumn("rn", F.row_number().over(first))
        .where(F.col("rn") <= examples)
        .groupBy("column_name")
        .agg(F.array_sort(F.collect_list("bad")).alias("examples"))
    )
    names = raw.sparkSession.createDataFrame([(c, i) for i, c in enumerate(TYPED_COLUMNS)], "column_name string, pos int")
    return (
        names.join(counts, "column_name", "left")
        .join(picked, "column_name", "left")
        .select(
            "column_name",
            F.coalesce("present", F.lit(0)).cast("bigint").alias("present"),
            F.coalesce("invalid", F.lit(0)).cast("bigint").alias("invalid"),
            F.coalesce("examples", F.array().cast("array<string>")).alias("examples"),
            "pos",
        )
        .orderBy("pos")
        .drop("pos")
    )


@dataclass
class PreparationReport:
    """What one preparation run read, kept and dropped."""

    rows_read: int
    rows_kept: int
    rows_dropped: int


def write_prepared(
    raw: DataFrame,
    path: str,
    formats: list[str] | None = None,
    mode: str = "overwrite",
    quarantine_path: str | None = None,
    keep: tuple[str, ...] = (),
) -> PreparationReport:
    """Write the prepared table partitioned by ``year`` and report the row counts.

    The counts are gathered with an :class:`Observation` during the write itself, so
    counting costs no second pass over the export.  With ``quarantine_path`` the dropped
    rows are written there too (see :func:`cleaning_quarantine`).  ``keep`` carries extra
    raw columns, as in :func:`prepare_orders`.
    """
    obs = Observation("preparation")
    parsed = parse_orders(raw, formats, keep)
    observed = parsed.observe(
        obs,
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("order_date").isNotNull() & F.col("total_sales").isNotNull()).alias("rows_kept"),
    )
    kept = observed.where(F.col("order_date").isNotNull() & F.col("total_sales").isNotNull())
    with cleaning_settings(raw.sparkSession):
        derive_columns(kept).select(*keep, *PREPARED_COLUMNS).write.mode(mode).partitionBy("year").parquet(path)
    if quarantine_path is not None:
        cleaning_quarantine(raw, formats).write.mode(mode).parquet(quarantine_path)
    metrics = obs.get
    read, kept_n = int(metrics["rows_read"]), int(metrics["rows_kept"])
    return PreparationReport(rows_read=read, rows_kept=kept_n, rows_dropped=read - kept_n)


_MISSING_SQL = "('NA','N/A','n/a','NULL','null','NaN','nan','None','#N/A','<NA>')"


def _text_sql(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} = '' OR {c} IN {_MISSING_SQL} THEN NULL ELSE {c} END"


def _number_sql(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN CAST({t} AS DOUBLE) "
        f"WHEN regexp_full_match(lower({t}), '[+-]?inf(inity)?') "
        f"THEN CASE WHEN {t} LIKE '-%' THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END "
        f"ELSE NULL END"
    )


def _date_sql(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"COALESCE("
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN try_strptime({t}, '%Y-%m-%d') END, "
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') END)"
    )


def _parsed_select_sql() -> str:
    parts = []
    for c in SHEET_COLUMNS:
        if c == "order_date":
            parts.append(f"{_date_sql(c)} AS order_date")
        elif c in MEASURES:
            parts.append(f"{_number_sql(c)} AS {c}")
        else:
            parts.append(f"{_text_sql(c)} AS {c}")
    return ",\n  ".join(parts)


# Reference SQL (DuckDB) for the parsed export, one row per raw row, with lineage.
PARSED_ORDERS_SQL = f"SELECT file_id, sheet_row, loaded_at,\n  {_parsed_select_sql()}\nFROM order_lines"

# Reference SQL (DuckDB) for the prepared order table with the file, row and landing time of each order.
LANDED_ORDERS_SQL = f"""
SELECT file_id, sheet_row, loaded_at, {', '.join(c for c in SHEET_COLUMNS)},
  CAST(year(order_date) AS INTEGER) AS year,
  CAST(month(order_date) AS INTEGER) AS month,
  CAST(year(order_date) AS VARCHAR) || 'Q' || CAST(quarter(order_date) AS VARCHAR) AS quarter,
  strftime(order_date, '%b') AS month_name,
  strftime(order_date, '%Y-%m') AS year_month,
  total_sales AS revenue,
  total_sales * profit_margin / 100.0 AS profit_amount
FROM ({PARSED_ORDERS_SQL}) parsed
WHERE order_date IS NOT NULL AND total_sales IS NOT NULL
"""

# Reference SQL (DuckDB) for the prepared order table.
PREPARED_ORDERS_SQL = f"SELECT {', '.join(PREPARED_COLUMNS)} FROM ({LANDED_ORDERS_SQL}) landed"


def with_prepared(sql: str) -> str:
    """Prefix a query over ``prepared`` with the SQL form of the preparation as a CTE."""
    return f"WITH prepared AS ({PREPARED_ORDERS_SQL})\n{sql}"


PREPARE_ORDERS_SQL = with_prepared("SELECT * FROM prepared")

CLEANING_QUARANTINE_SQL = f"""
SELECT file_id, sheet_row, order_id, raw_order_date, raw_total_sales,
  CASE WHEN d IS NULL AND t IS NULL THEN 'both' WHEN d IS NULL THEN 'order_date' ELSE 'total_sales' END AS reason
FROM (SELECT file_id, sheet_row, {_text_sql('order_id')} AS order_id,
        order_date AS raw_order_date, total_sales AS raw_total_sales,
        {_date_sql('order_date')} AS d, {_number_sql('total_sales')} AS t
      FROM order_lines) q
WHERE d IS NULL OR t IS NULL
"""

PARSE_ORDER_DATES_SQL = f"""
SELECT file_id, sheet_row, order_date AS raw_order_date,
  CAST({_date_sql('order_date')} AS TIMESTAMP) AS order_date
FROM order_lines
"""

PARSE_MEASURES_SQL = (
    "SELECT file_id, sheet_row, "
    + ", ".join(f"{_number_sql(c)} AS {c}" for c in MEASURES)
    + " FROM order_lines"
)

DERIVE_MEASURES_SQL = with_prepared(
    "SELECT order_id, total_sales, profit_margin, revenue, profit_amount FROM prepared"
)

DROP_INCOMPLETE_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS rows_in,
  CAST(count(*) FILTER (WHERE order_date IS NOT NULL AND total_sales IS NOT NULL) AS BIGINT) AS rows_kept,
  CAST(count(*) FILTER (WHERE order_date IS NULL OR total_sales IS NULL) AS BIGINT) AS rows_dropped
FROM ({PARSED_ORDERS_SQL}) parsed
"""

COMPLETE_MEASURE_CASES_SQL = with_prepared(
    f"SELECT order_id, {', '.join(MEASURES)} FROM prepared WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in MEASURES)
)

CALENDAR_LABELS_SQL = with_prepared(
    "SELECT order_id, order_date, year, month, quarter, month_name, year_month FROM prepared"
)
