"""The report's entry point: every result over the prepared orders, written as tables.

The prepared table is written once (partitioned by year) and every result reads it back,
so the export text is parsed a single time and each result's lineage starts at a stored
table.  Results that only count orders or rank products read small stored totals instead.
Each result becomes ``<out>/<name>``; the manifest of pages is ``<out>/manifest`` and the
statistical test table ``<out>/statistical_tests``.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.formatting import kpi_labels
from orderlens.operators import aggregates as A
from orderlens.operators import distribution as D
from orderlens.operators import hierarchy as H
from orderlens.operators import ranking as R
from orderlens.operators import sampling as S
from orderlens.operators import stats as X
from orderlens.plans.jobs import ROW_IDENTITY
from orderlens.plans.prepare import write_prepared
from orderlens.plans.scratch import scratch_dir, stored
from orderlens.sources.orders import read_order_lines, read_table

Result = Callable[[DataFrame], DataFrame]


def report_pages(stages: DataFrame, presets: dict[str, S.SamplePreset]) -> list[tuple[str, list[tuple[str, Result]]]]:
    """The report's pages in order, each with its named results in order.

    Results named in :data:`COUNT_RESULTS` are built from numbers of orders, those in
    :data:`PRODUCT_RESULTS` from the revenue of each product, the others from the prepared orders.
    """

    def sample(name: str) -> Result:
        return lambda df: S.preset_sample(df, presets[name], ROW_IDENTITY)

    return [
        ("overview", [("monthly_trend", A.monthly_revenue), ("kpi_table", lambda df: kpi_labels(A.kpi_summary(df)))]),
        (
            "distribution",
            [
                ("revenue_dist", D.revenue_histogram),
                ("boxplots", D.measure_boxes),
                ("violin_margin", D.margin_violins),
                ("qty_dist", D.quantity_distribution),
            ],
        ),
        (
            "composition",
            [
                ("category_donut", A.category_share),
                ("payment_method", lambda df: A.payment_counts(df, "orders")),
                ("order_status", lambda df: A.status_share(df, "orders")),
                ("treemap", H.region_category_rollup),
                ("stacked_bar_yr", A.year_category_revenue),
            ],
        ),
        (
            "relationship",
            [
                ("corr_heatmap", X.correlation_matrix),
                ("discount_margin_scatter", sample("discount_margin")),
                ("price_sales_scatter", sample("price_sales")),
                ("splom", sample("scatter_matrix")),
            ],
        ),
        (
            "comparison",
            [
                ("region_year_bar", A.region_year_revenue),
                ("salesperson_avg", R.top_salespeople),
                ("margin_cat_box", D.category_margin_boxes),
                ("heatmap_month_cat", A.month_category_pivot),
                ("yoy_growth", R.yoy_growth),
            ],
        ),
        (
            "univariate",
            [
                ("uni_cat", lambda df: A.category_counts(df, "orders")),
                ("uni_discount", D.discount_distribution),
                ("uni_cust_freq", D.customer_frequency),
            ],
        ),
        (
            "bivariate",
            [
                ("bi_qty_rev", sample("quantity_revenue")),
                ("bi_region_margin", A.region_margin),
                ("bi_disc_rev_month", A.month_discount_revenue),
            ],
        ),
        (
            "multivariate",
            [
                ("scatter_3d", sample("price_discount_revenue")),
                ("parallel_coords", sample("parallel_coordinates")),
                ("sunburst", H.region_category_payment_rollup),
                ("facet_status_cat", D.category_status_boxes),
            ],
        ),
        (
            "statistical",
            [
                ("ols_coef", X.ols_coefficients),
                ("qq_plot", lambda df: X.qq_points(S.preset_sample(df, presets["qq_input"], ROW_IDENTITY))),
                ("corr_heatmap", X.correlation_matrix),
            ],
        ),
        (
            "advanced",
            [
                ("top10_products", R.top_products),
                ("pareto", R.product_pareto),
                ("quarterly_cohort", A.quarterly_revenue),
                ("funnel", lambda df: R.status_funnel(df, stages)),
            ],
        ),
    ]


# Results that need only numbers of orders, each by one of the keys.
COUNT_KEYS = ["product_category", "order_status", "payment_method"]
COUNT_RESULTS = {"payment_method", "order_status", "uni_cat"}

# Results that need only the revenue of each product.
PRODUCT_RESULTS = {"top10_products", "pareto"}

# Results that are listed only when they have rows.
CONDITIONAL_RESULTS = {"funnel"}


def results_export(
    raw: DataFrame,
    stages: DataFrame,
    presets: DataFrame,
    out: str,
    mode: str = "overwrite",
    parallel_writes: int = 4,
) -> DataFrame:
    """Prepare ``raw`` once, write every result table under ``out`` and return the manifest.

    The stored table keeps each order's file and row, so a sample reads these two and its own
    columns instead of whole rows.

    Order counts, product revenue and the KPI labels are stored first, as several results
    need them.  Results are small aggregates of the stored tables, each a job whose last
    stages have few tasks, so up to ``parallel_writes`` of them run at once to keep the
    cluster busy.  Every result is its own written table: a failed job is retried alone
    and never recomputes the others.
    """
    spark = raw.sparkSession
    prepared_path = os.path.join(out, "prepared")
    write_prepared(raw, prepared_path, mode=mode, keep=ROW_IDENTITY)
    df = spark.read.parquet(prepared_path)
    pages = report_pages(stages, S.load_presets(presets))
    builds: dict[str, Result] = {}
    for _, results in pages:
        for name, build in results:
            builds.setdefault(name, build)
    builds["statistical_tests"] = X.statistical_tests_summary
    shared = {
        "order-counts": df.groupBy(*COUNT_KEYS).agg(F.count(F.lit(1)).alias("orders")),
        "product-revenue": df.groupBy("product_name").agg(F.sum("revenue").alias("revenue")),
        "kpi-labels": builds["kpi_table"](df),
    }

    def write(item: tuple[str, Result]) -> None:
        name, build = item
        source = counts if name in COUNT_RESULTS else products if name in PRODUCT_RESULTS else df
        build(source).write.mode(mode).parquet(os.path.join(out, name))

    with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
        counts, products, labels = pool.map(stored, shared.values(), shared)
        builds["kpi_table"] = builds["kpi_labels"] = lambda _: labels
        list(pool.map(write, builds.items()))
    manifest = []
    for page_no, (page, results) in enumerate(pages, start=1):
        position = 0
        for name, _ in results:
            if name in CONDITIONAL_RESULTS and spark.read.parquet(os.path.join(out, name)).limit(1).count() == 0:
                continue
            position += 1
            manifest.append((page_no, page, position, name))
    table = spark.createDataFrame(manifest, "page_no int, page string, position int, name string")
    table.write.mode(mode).parquet(os.path.join(out, "manifest"))
    return spark.read.parquet(os.path.join(out, "manifest")).orderBy("page_no", "position")


def results_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the export over the tables in ``tables_dir`` into a fresh folder under the checkpoint folder."""
    return results_export(
        read_order_lines(spark, tables_dir),
        read_table(spark, tables_dir, "funnel_stages"),
        read_table(spark, tables_dir, "sample_presets"),
        scratch_dir(spark, "results_export"),
    )
