"""The report export writes every result table and a manifest of pages."""

import os
import tempfile
from oracle import same_rows

from orderlens.functions.formatting import kpi_labels
from orderlens.operators import aggregates as A
from orderlens.plans import jobs
from orderlens.plans.prepare import prepare_orders
from orderlens.sources.export import results_export
from orderlens.sources.orders import read_order_lines, read_table


def test_export_writes_every_result_and_manifest(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    raw = read_order_lines(spark, tables)
    out = tempfile.mkdtemp(prefix="orderlens-export-")
    manifest = results_export(
        raw, read_table(spark, tables, "funnel_stages"), read_table(spark, tables, "sample_presets"), out
    ).toPandas()
    assert manifest["page"].drop_duplicates().tolist()[:2] == ["overview", "distribution"]
    for page_no, part in manifest.groupby("page_no"):
        assert part["position"].tolist() == list(range(1, len(part) + 1))
    for name in set(manifest["name"]) | {"kpi_labels", "statistical_tests"}:
        assert os.path.isdir(os.path.join(out, name)), name
    written = spark.read.parquet(os.path.join(out, "monthly_trend")).toPandas()
    direct = A.monthly_revenue(prepare_orders(raw)).toPandas()
    assert same_rows(written, direct) is None
    # Samples are drawn by file and row, so they hold the rows of the sample queries.
    sampled = spark.read.parquet(os.path.join(out, "discount_margin_scatter")).toPandas()
    assert same_rows(sampled, jobs.discount_margin_sample(spark, tables).toPandas()) is None
