"""How often, and which columns of, the raw export the queries read."""

from __future__ import annotations

import re

import pytest
from duckdb import connect
from orderlens.operators.profile import duplicate_order_ids
from orderlens.plans import jobs
from orderlens.schema import RAW_SCHEMA
from orderlens.sources.orders import read_order_lines


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    ("job", "scans"),
    [(jobs.region_revenue_anova, 1), (jobs.top_region_ztest, 1), (jobs.statistical_tests_summary, 2)],
)
def test_region_tests_scan_once(spark, data_root, job, scans):
    assert _plan(job(spark, f"{data_root}/sf0.001")).count("FileScan parquet") == scans


def test_samples_read_only_their_columns(spark, data_root):
    plan = _plan(jobs.price_sales_sample(spark, f"{data_root}/sf0.001"))
    read = " ".join(re.findall(r"ReadSchema: (\S+)", plan))
    assert "unit_price" in read
    assert not re.search("customer_name|salesperson|order_status", read)


def test_column_profile_counts(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = jobs.raw_column_profile(spark, folder).collect()
    assert [r.column_name for r in got] == read_order_lines(spark, folder).columns
    with connect() as db:
        for r in got:
            query = f"select count(*), count(*) - count({r.column_name}), count(distinct {r.column_name}) from '{folder}/order_lines.parquet'"
            assert db.sql(query).fetchall() == [(r.rows, r.nulls, r.distinct_values)]


def test_table_shape_values(spark, data_root):
    folder = f"{data_root}/sf0.001"
    raw = read_order_lines(spark, folder)
    want = [(k, name, kind, raw.count(), len(raw.columns)) for k, (name, kind) in enumerate(raw.dtypes, start=1)]
    assert [tuple(r) for r in jobs.table_shape(spark, folder).collect()] == want


def test_duplicates_exchange_no_sheet_cells(spark):
    # Made-up rows: copies, a value that moved to the next cell, a missing and an empty cell, one row without an id.
    cells = {
        "copies": [("x", None), ("x", None), ("x", None)],
        "moved": [("x", None), (None, "x")],
        "empty": [("x", None), ("x", "")],
        "single": [("x", "y")],
        "": [("x", "y"), ("x", "z")],
        None: [("x", "y"), ("x", "y")],
    }
    rows = [
        {"order_id": k, "region": a, "product_category": b, "file_id": i // 2, "sheet_row": i}
        for k, pairs in cells.items()
        for i, (a, b) in enumerate(pairs)
    ]
    found = duplicate_order_ids(spark.createDataFrame([tuple(r.get(c) for c in RAW_SCHEMA.names) for r in rows], RAW_SCHEMA))
    assert [tuple(r) for r in found.collect()] == [("", 2, 1, False), ("copies", 3, 2, True), ("empty", 2, 1, False), ("moved", 2, 1, False)]
    sent = [line for line in _plan(found).splitlines() if "Aggregate(" in line]
    assert sent and not any("region" in line or "SortAggregate" in line for line in sent)
