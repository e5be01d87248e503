"""Workbook ingest, catalog and header audit, over hand-written .xlsx files and the stored cells."""

import datetime
import io
import os
import tempfile
import zipfile

import pytest
from orderlens.plans import jobs
from orderlens.plans.prepare import prepare_orders
from orderlens.schema import SHEET_HEADERS

HEADERS = [h for h, _ in SHEET_HEADERS]


def _orders_sheet(headers, rows):
    cells = {(1, c + 1): ("s", h) for c, h in enumerate(headers)}
    for r, row in enumerate(rows, start=2):
        for c, cell in enumerate(row, start=1):
            if cell is not None:
                cells[(r, c)] = cell
    return cells


def test_landed_files_all_count(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    orders = jobs.workbook_orders(spark, tables)
    assert orders.count() == orders.select("file_id", "row_num").distinct().count() > 0
