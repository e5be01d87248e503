"""Runnable jobs: each reads the stored tables under a folder and returns its result.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one Parquet table per
name (``order_lines.parquet``, ``workbooks.parquet`` ...).  Most jobs only build the plan; those
that write tables or fit a model first run what that takes, and say so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.formatting import kpi_labels as _kpi_labels
from orderlens.operators import aggregates as A
from orderlens.operators import anomalies, baskets, churn
from orderlens.operators import customers as C
from orderlens.operators import demand
from orderlens.operators import distribution as D
from orderlens.operators import hierarchy as H
from orderlens.operators import profile as PR
from orderlens.operators import ranking as R
from orderlens.operators import ranktests
from orderlens.operators import sampling as S
from orderlens.operators import spellings
from orderlens.operators import stats as X
from orderlens.plans import prepare as P
from orderlens.plans.scratch import scratch_dir
from orderlens.schema import LINEAGE_COLUMNS
from orderlens.sources import current
from orderlens.sources import workbooks as W
from orderlens.sources import xlsx
from orderlens.sources.orders import read_order_lines, read_table


def prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prepared order table built from the raw export under ``tables_dir``."""
    return P.prepare_orders(read_order_lines(spark, tables_dir))


# What tells the rows of the raw export apart.
ROW_IDENTITY = ("file_id", "sheet_row")


def _identified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.prepare_orders(read_order_lines(spark, tables_dir), keep=ROW_IDENTITY)


def _presets(spark: SparkSession, tables_dir: str) -> dict[str, S.SamplePreset]:
    return S.load_presets(read_table(spark, tables_dir, "sample_presets"))


# Cleaning and validation.


def prepare_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned, typed 22-column order table that every analysis starts from."""
    return prepared(spark, tables_dir)


def cleaning_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that cleaning drops, each with the column that failed, so no row vanishes unseen."""
    return P.cleaning_quarantine(read_order_lines(spark, tables_dir))


def invalid_cell_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per typed raw column: present cells, cells that do not parse, and a few failing examples."""
    return P.invalid_cell_counts(read_order_lines(spark, tables_dir))


def parse_order_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw order date next to its parsed timestamp (NULL when it is not a valid date)."""
    return P.parse_order_dates(read_order_lines(spark, tables_dir))


def parse_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five raw measures of every row parsed to numbers (NULL when not a number)."""
    return P.parse_measures(read_order_lines(spark, tables_dir))


def derive_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and profit amount next to the parsed inputs they come from."""
    return P.derive_measures(prepared(spark, tables_dir))


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many raw rows the completeness filter keeps and drops."""
    return P.drop_incomplete_counts(read_order_lines(spark, tables_dir))


def complete_measure_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared orders reduced to the measures, keeping only rows where all are present."""
    return P.complete_cases(prepared(spark, tables_dir))


def category_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Electronics orders with their revenue and margin, matched exactly."""
    return A.category_segment(prepared(spark, tables_dir))


def calendar_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year, month, quarter, month name and year-month derived from each order date."""
    return prepared(spark, tables_dir).select(
        "order_id", "order_date", "year", "month", "quarter", "month_name", "year_month"
    )


def kpi_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headline KPIs formatted as display text."""
    return _kpi_labels(A.kpi_summary(prepared(spark, tables_dir)))


def test_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistical test results with a significance verdict and rounded figures for display."""
    return X.test_verdicts(X.pearson_tests(prepared(spark, tables_dir)))


# Workbooks.


def _workbooks(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "workbooks"), read_table(spark, tables_dir, "sheet_cells")


def ingest_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One text row per data row of each workbook's first sheet, columns matched by trimmed header."""
    return W.ingest_workbooks(*_workbooks(spark, tables_dir))


def workbook_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per workbook and sheet: the used range and the header row, to audit files before ingest."""
    return W.workbook_catalog(*_workbooks(spark, tables_dir))


def header_drift_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header cells of each first sheet that differ from the documented header at their position."""
    return W.header_drift_audit(*_workbooks(spark, tables_dir))


def trim_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header cells of each first sheet with surrounding white space removed."""
    return W.trim_headers(*_workbooks(spark, tables_dir))


# Profiling.


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, column count and column names and types of the raw export."""
    return PR.table_shape(read_order_lines(spark, tables_dir))


def raw_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type and missing count of every column of the raw export, before cleaning."""
    return PR.raw_column_profile(read_order_lines(spark, tables_dir))


def prepared_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, date range and distinct customers and products of the prepared orders, in one row."""
    return PR.prepared_profile(prepared(spark, tables_dir))


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column of the prepared orders."""
    return PR.null_counts(prepared(spark, tables_dir))


def describe_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample sd, min, exact quartiles and max of each numeric column."""
    return PR.describe_columns(prepared(spark, tables_dir))


def order_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last order date."""
    return PR.order_date_range(prepared(spark, tables_dir))


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact numbers of distinct customers and products."""
    return PR.distinct_counts(prepared(spark, tables_dir))


def approx_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customers and products, for inputs where exact counts cost too much."""
    return PR.approx_distinct_counts(prepared(spark, tables_dir))


def region_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct regions, with their order counts."""
    return PR.region_values(prepared(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first few orders in order-id order, for a quick look."""
    return PR.preview_rows(prepared(spark, tables_dir))


def duplicate_order_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids that occur more than once: how often, in how many files, and whether the rows are copies."""
    return PR.duplicate_order_ids(read_order_lines(spark, tables_dir))


def approx_revenue_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate revenue quartiles and deciles per category."""
    probs = [0.1, 0.25, 0.5, 0.75, 0.9]
    df = prepared(spark, tables_dir).where(F.col("product_category").isNotNull())
    grouped = df.groupBy("product_category").agg(
        F.percentile_approx("revenue", probs, 10000).alias("_q"), F.count(F.lit(1)).alias("n")
    )
    return grouped.select(
        "product_category",
        F.posexplode("_q").alias("_i", "value"),
        "n",
    ).select(
        "product_category",
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_i") + 1).alias("p"),
        "value",
        "n",
    )


# Aggregations.


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per calendar month: the report's headline trend."""
    return A.monthly_revenue(prepared(spark, tables_dir))


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline KPIs in one row: revenue, orders, average order value, margin, discount, customers."""
    return A.kpi_summary(prepared(spark, tables_dir))


def category_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per category and its share of all revenue."""
    return A.category_share(prepared(spark, tables_dir))


def payment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per payment method."""
    return A.payment_counts(prepared(spark, tables_dir))


def status_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per status and their share of orders with a status."""
    return A.status_share(prepared(spark, tables_dir))


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per product category."""
    return A.category_counts(prepared(spark, tables_dir))


def year_category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per year and category: the category mix over time."""
    return A.year_category_revenue(prepared(spark, tables_dir))


def region_year_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per region and year."""
    return A.region_year_revenue(prepared(spark, tables_dir))


def quarterly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per calendar quarter."""
    return A.quarterly_revenue(prepared(spark, tables_dir))


def region_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean profit margin per region (each order counts once)."""
    return A.region_margin(prepared(spark, tables_dir))


def month_discount_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean discount and mean revenue per month of the year, all years together."""
    return A.month_discount_revenue(prepared(spark, tables_dir))


def customer_order_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per customer, over a large and skewed key."""
    return A.customer_order_counts(prepared(spark, tables_dir))


def month_category_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean revenue per month of the year and category, one row per filled cell."""
    return A.month_category_pivot(prepared(spark, tables_dir))


def region_category_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per region and category with region subtotals, for a treemap."""
    return H.region_category_rollup(prepared(spark, tables_dir))


def region_category_payment_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue over region, category and payment method with subtotals, for a sunburst."""
    return H.region_category_payment_rollup(prepared(spark, tables_dir))


def segment_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue and orders of each product category, in one pass."""
    return A.segment_monthly_revenue(prepared(spark, tables_dir))


def segment_kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headline KPIs of each region, in one pass."""
    return A.segment_kpi_summary(prepared(spark, tables_dir))


# Rankings and windows.


def yoy_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per year and its growth over the previous year present."""
    return R.yoy_growth(prepared(spark, tables_dir))


def product_pareto(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products by revenue with their running share of all revenue."""
    return R.product_pareto(prepared(spark, tables_dir))


def status_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue at each fulfilment stage and its percentage of the stage before."""
    return R.status_funnel(prepared(spark, tables_dir), read_table(spark, tables_dir, "funnel_stages"))


def top_salespeople(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salespeople with the highest mean order value."""
    return R.top_salespeople(prepared(spark, tables_dir))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with the highest revenue, smallest of them first."""
    return R.top_products(prepared(spark, tables_dir))


def top_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The region with the highest mean order revenue."""
    return R.top_region(prepared(spark, tables_dir))


# Distributions.


def revenue_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed-width revenue histogram from the minimum, with densities."""
    return D.revenue_histogram(prepared(spark, tables_dir))


def revenue_kde(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of revenue on an evenly spaced grid."""
    return D.revenue_kde(prepared(spark, tables_dir))


def measure_boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics of each measure."""
    return D.measure_boxes(prepared(spark, tables_dir))


def category_margin_boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics of profit margin per category."""
    return D.category_margin_boxes(prepared(spark, tables_dir))


def category_status_boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics of revenue per category and status."""
    return D.category_status_boxes(prepared(spark, tables_dir))


def box_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders beyond their category's profit-margin box fences."""
    return D.box_outliers(prepared(spark, tables_dir))


def margin_violins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, a profit-margin density curve and the mean, for violin plots."""
    return D.margin_violins(prepared(spark, tables_dir))


def quantity_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of quantity with automatically chosen bins."""
    return D.quantity_distribution(prepared(spark, tables_dir))


def discount_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of discount with automatically chosen bins; the density drawn beside it is stored as ``density``."""
    orders = prepared(spark, tables_dir)
    D.discount_density(orders).write.parquet(f"{scratch_dir(spark, 'discount-distribution')}/density")
    return D.discount_distribution(orders)


def customer_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers placed each number of orders, binned."""
    return D.customer_frequency(prepared(spark, tables_dir))


# Samples.


def sample_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded sample of exactly 2,000 prepared orders (fewer only when the table is smaller)."""
    return S.sample_rows(_identified(spark, tables_dir), 2000, 42, identity=ROW_IDENTITY)


def _preset(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return S.preset_sample(_identified(spark, tables_dir), _presets(spark, tables_dir)[name], ROW_IDENTITY)


def discount_margin_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded sample of discount, margin, category and sales for a scatter plot."""
    return _preset(spark, tables_dir, "discount_margin")


def price_sales_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded sample of unit price against total sales."""
    return _preset(spark, tables_dir, "price_sales")


def scatter_matrix_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded sample of complete measure rows for a scatter matrix."""
    return _preset(spark, tables_dir, "scatter_matrix")


def quantity_revenue_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded sample of quantity against revenue with payment method."""
    return _preset(spark, tables_dir, "quantity_revenue")


def price_discount_revenue_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded sample of price, discount and revenue for a 3-D scatter."""
    return _preset(spark, tables_dir, "price_discount_revenue")


def parallel_coordinates_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded sample of complete measure rows with year for parallel coordinates."""
    return _preset(spark, tables_dir, "parallel_coordinates")


def qq_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded revenue sample that the normal Q-Q plot is drawn from."""
    return _preset(spark, tables_dir, "qq_input")


# Statistics.


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every pair of measures on pairwise-complete rows."""
    return X.correlation_matrix(prepared(spark, tables_dir))


def pearson_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson tests of the report's measure pairs with p-values."""
    return X.pearson_tests(prepared(spark, tables_dir))


def region_revenue_anova(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-way ANOVA of revenue across regions."""
    return X.anova(prepared(spark, tables_dir))


def top_region_ztest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """z-test of the top region's mean revenue against the overall mean."""
    return X.top_region_ztest(prepared(spark, tables_dir))


def ols_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares coefficients of revenue on price, quantity and discount, with inference."""
    return X.ols_coefficients(prepared(spark, tables_dir))


def ols_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and R-squared of that least-squares fit."""
    return X.ols_fit(prepared(spark, tables_dir))


def discount_margin_trendline(spark: SparkSession, tables_dir: str, n: int | None = 2000, seed: int = 42) -> DataFrame:
    """Least-squares line of margin on discount over a seeded sample of ``n`` orders, or over all if None.

    The defaults give the sample behind the discount-margin scatter.
    """
    orders = _identified(spark, tables_dir)
    if n is not None:
        orders = S.sample_rows(orders, n, seed, list(_presets(spark, tables_dir)["discount_margin"].columns), identity=ROW_IDENTITY)
    return X.trendline(orders)


def qq_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted revenue sample against normal quantiles."""
    return X.qq_points(qq_sample(spark, tables_dir))


def qq_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line through the Q-Q points and its end points."""
    return X.qq_fit(qq_points(spark, tables_dir))


def statistical_tests_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every statistical test of the report in one table."""
    return X.statistical_tests_summary(prepared(spark, tables_dir))


# Further analyses of the same data.


def discount_margin_trendline_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The discount-margin line fitted on every prepared row instead of the scatter's sample."""
    return discount_margin_trendline(spark, tables_dir, n=None)


def discount_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The marginal violin density drawn beside the discount histogram."""
    return D.discount_density(prepared(spark, tables_dir))


def mismatched_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbooks whose first-sheet headers do not all match after trimming, before ingest."""
    return W.mismatched_workbooks(*_workbooks(spark, tables_dir))


def revenue_kde_grouped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue density of every product category on one shared grid, for overlaid curves."""
    return D.revenue_kde_grouped(prepared(spark, tables_dir))


def region_revenue_rank_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kruskal-Wallis and pairwise Mann-Whitney tests of revenue between regions, for skewed revenue."""
    return ranktests.rank_tests(prepared(spark, tables_dir))


def product_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly demand of each product for the next year, with a backtest on the last one, to plan stock."""
    return demand.demand_forecast(prepared(spark, tables_dir))


def price_elasticity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each product's monthly demand reacts to its price, to set prices."""
    return demand.price_elasticity(prepared(spark, tables_dir))


def market_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules for products bought together in one order; the frequent item sets are stored as ``item_sets``."""
    items = baskets.order_items(read_table(spark, tables_dir, "lineitem"), read_table(spark, tables_dir, "part"))
    found = baskets.frequent_sets(items)
    found.sets.write.parquet(f"{scratch_dir(spark, 'market-baskets')}/item_sets")
    return baskets.basket_rules(found)


def order_anomalies(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Every order scored by how unusual its measures are together, to find fraud and odd returns."""
    return anomalies.order_anomalies(_identified(spark, tables_dir), seed, ROW_IDENTITY)


def standard_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One spelling per label; the prepared orders with those spellings are stored as ``orders``."""
    out = scratch_dir(spark, "standard-spellings")
    orders = prepared(spark, tables_dir)
    spellings.standard_spellings(orders).write.parquet(f"{out}/spellings")
    found = spark.read.parquet(f"{out}/spellings")
    spellings.with_standard_spellings(orders, found).write.parquet(f"{out}/orders")
    return found


# Customers and current orders.


def customer_churn(spark: SparkSession, tables_dir: str, horizon: int = churn.HORIZON) -> DataFrame:
    """Each customer's probability to stop buying, with a backtest whose quality is stored as ``quality``."""
    out = scratch_dir(spark, "customer-churn")
    churn.customer_churn(prepared(spark, tables_dir), horizon).write.parquet(f"{out}/customers")
    predicted = spark.read.parquet(f"{out}/customers")
    churn.backtest_quality(predicted).write.parquet(f"{out}/quality")
    return predicted.drop("recency")


def current_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current version of every order, so that resent rows count no revenue twice.

    Lands all export files in a new store, writes the current orders beside it and returns them.
    """
    out = scratch_dir(spark, "current-orders")
    orders = P.prepare_orders(read_order_lines(spark, tables_dir), keep=tuple(LINEAGE_COLUMNS))
    current.land_orders(orders, f"{out}/versions")
    current.read_current(spark, f"{out}/versions").write.parquet(f"{out}/current")
    return spark.read.parquet(f"{out}/current")


def customer_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer scored by recency, frequency and monetary value, to choose whom to address."""
    return C.rfm_scores(prepared(spark, tables_dir))


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers by the quarter of their first order: how many return in later quarters, and revenue."""
    return C.cohort_retention(prepared(spark, tables_dir))


def customer_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected purchases and value of each customer in the next year.

    Fits the purchase model first and stores its parameters and log-likelihood as ``parameters``.
    """
    histories = C.purchase_histories(prepared(spark, tables_dir))
    model = C.fit_purchase_model(histories)
    fields = "r double, alpha double, a double, b double, log_likelihood double"
    parameters = spark.createDataFrame([model] if model else [], fields)
    parameters.write.parquet(f"{scratch_dir(spark, 'lifetime-value')}/parameters")
    return C.lifetime_values(histories, model)


# Workbook files.


def xlsx_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cell of the landed ``.xlsx`` files; workbooks and unreadable files are stored beside it."""
    decoded = xlsx.decode_files(read_table(spark, tables_dir, "workbook_files"))
    return xlsx.store_tables(decoded, scratch_dir(spark, "workbooks"))[1]


def workbook_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared orders straight from the landed ``.xlsx`` files, with their file and sheet row.

    Stored beside them are the dropped rows with the reason, the unreadable files and the
    workbooks whose headers do not all match.
    """
    out = scratch_dir(spark, "workbook-orders")
    workbooks, cells = xlsx.store_tables(xlsx.decode_files(read_table(spark, tables_dir, "workbook_files")), out)
    W.mismatched_workbooks(workbooks, cells).write.parquet(f"{out}/mismatched_workbooks")
    xlsx.workbook_orders(workbooks, cells).write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    P.cleaning_quarantine(rows.withColumnRenamed("row_num", "sheet_row")).write.parquet(f"{out}/quarantine")
    P.prepare_orders(rows, keep=("file_id", "row_num")).write.parquet(f"{out}/orders")
    return spark.read.parquet(f"{out}/orders")
