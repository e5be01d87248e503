"""Monthly demand per product: history, forecast and backtest.

The series of a product has one entry per calendar month, so it stays short however many orders
there are.  Spark sums the months and deals the products out; the forecasts of many products are
then computed together as rows of a matrix.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.plans.prepare import with_prepared
from orderlens.plans.scratch import stored

# Tasks carry this module's Python code with them, so workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

YEAR = 12


def monthly_demand(orders: DataFrame) -> DataFrame:
    """``(product_name, at, demand)``: quantity sold per product and month, counted from year 0."""
    quantity = F.col("quantity_sold")
    return (
        orders.where(F.col("product_name").isNotNull() & (F.abs(quantity) < float("inf")) & ~F.isnan(quantity))
        .groupBy("product_name", (F.col("year") * YEAR + F.col("month") - 1).alias("at"))
        .agg(F.sum("quantity_sold").alias("demand"))
    )


def seasons(totals: np.ndarray) -> np.ndarray:
    """How much each of the next twelve months of the year stands out in the demand of all products.

    ``totals`` covers all past months.  Each month is compared with the mean of the twelve
    months that end with it, and the factors are drawn halfway to 1 for a single year.
    """
    months = len(totals)
    if months < YEAR:
        return np.ones(YEAR)
    whole = totals[months % YEAR :].reshape(-1, YEAR)
    level = np.maximum(whole.mean(axis=1, keepdims=True), 1e-9)
    years = len(whole)
    return np.maximum(1 + ((whole / level).mean(axis=0) - 1) * years / (years + 1), 0)


def predict(history: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Demand of the next twelve months for each row of ``history``, never negative.

    Averages three views: the level of the last one and two years spread by season, and the
    same month of last year.  Each counts by how well it would have predicted the last year
    known, with a quarter of the weight given to the level of the last year in any case.
    """

    def views(known: np.ndarray) -> np.ndarray:
        sold = np.cumsum(known > 0, axis=1) > 0  # months since the first sale
        level = []
        for span in (YEAR, 2 * YEAR):
            months = np.maximum(sold[:, -span:].sum(axis=1), 1)
            level.append(known[:, -span:].sum(axis=1) / months)
        repeated = known[:, -YEAR:] if known.shape[1] >= YEAR else np.repeat(level[0][:, None], YEAR, axis=1)
        return np.stack([level[0][:, None] * factors, level[1][:, None] * factors, repeated])

    found = views(history)
    weights = np.full((3, len(history)), 1 / 3)
    if history.shape[1] >= 2 * YEAR:
        missed = ((views(history[:, :-YEAR]) - history[:, -YEAR:]) ** 2).sum(axis=2) + 1e-9
        weights = 1 / missed / (1 / missed).sum(axis=0)
    weights = 0.75 * weights + 0.25 * np.array([[1.0], [0.0], [0.0]])
    return np.maximum((weights[:, :, None] * found).sum(axis=0), 0)


def demand_forecast(orders: DataFrame) -> DataFrame:
    """Each product's demand in the year after the last month, and a backtest on the last year.

    The backtest learns from earlier months only.  Months without orders count as 0; a product
    first sold in the backtest year has only a forecast.  Empty with under 24 months of orders.
    """
    schema = "product_name string, phase string, at int, actual double, predicted double"
    monthly = stored(monthly_demand(orders), "monthly-demand")
    totals = monthly.groupBy("at").agg(F.sum("demand").alias("demand")).toPandas()  # one row per month
    start, end = (int(totals["at"].min()), int(totals["at"].max())) if len(totals) else (0, 0)
    months = end - start + 1
    everything = np.zeros(months)
    everything[totals["at"] - start] = totals["demand"]
    known = months - YEAR
    phases = [("backtest", known, seasons(everything[:known])), ("forecast", months, seasons(everything))]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            demand = np.zeros((len(batch), months))
            for row, pairs in zip(demand, batch["months"], strict=True):
                for pair in pairs:
                    row[pair["at"] - start] = pair["demand"]
            first = np.array([min(pair["at"] for pair in pairs) - start for pairs in batch["months"]])
            for phase, seen, factors in phases:
                rows = first < seen
                names = batch["product_name"][rows]
                yield pd.DataFrame(
                    {
                        "product_name": np.repeat(names.to_numpy(), YEAR),
                        "phase": phase,
                        "at": np.tile(np.arange(seen, seen + YEAR) + start, len(names)),
                        "actual": demand[rows, seen : seen + YEAR].ravel() if seen < months else None,
                        "predicted": predict(demand[rows, :seen], factors).ravel(),
                    }
                )

    series = monthly.groupBy("product_name").agg(F.collect_list(F.struct("at", "demand")).alias("months"))
    found = (series if months >= 2 * YEAR else series.limit(0)).mapInPandas(run, schema)
    year, month = F.floor(F.col("at") / YEAR), F.col("at") % YEAR + 1
    label = F.concat(F.lpad(year.cast("string"), 4, "0"), F.lit("-"), F.lpad(month.cast("string"), 2, "0"))
    return found.select("product_name", "phase", label.alias("year_month"), "actual", "predicted")


def price_elasticity(orders: DataFrame) -> DataFrame:
    """How a product's monthly demand reacts to its price: slope of log demand on log price.

    A month's price is the mean over the units sold.  Slope and standard error are NULL with under
    three months or where the highest monthly price is less than 0.01% above the lowest.
    """
    quantity, price = F.col("quantity_sold"), F.col("unit_price")
    usable = [F.col("product_name").isNotNull(), *(test for c in (quantity, price) for test in (c > 0, c < float("inf")))]
    sold = orders
    for test in usable:
        sold = sold.where(test)
    months = sold.groupBy("product_name", "year_month").agg(F.sum(quantity).alias("demand"), F.sum(quantity * price).alias("paid"))
    months = months.select("product_name", F.log("demand").alias("y"), F.log(F.col("paid") / F.col("demand")).alias("x"))
    sums = months.groupBy("product_name").agg(
        F.count(F.lit(1)).alias("months"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_sxy("y", "x").alias("sxy"),
        F.regr_syy("y", "x").alias("syy"),
        (F.max("x") - F.min("x")).alias("span"),
    )
    fitted = (F.col("months") >= 3) & (F.exp("span") - 1 >= 1e-4)
    slope = F.try_divide("sxy", "sxx")
    left = F.greatest(F.col("syy") - slope * F.col("sxy"), F.lit(0.0))
    error = F.sqrt(F.try_divide(left, (F.col("months") - 2) * F.col("sxx")))
    return sums.select("product_name", "months", F.when(fitted, slope).alias("elasticity"), F.when(fitted, error).alias("std_err"))


PRICE_ELASTICITY_SQL = with_prepared(
    """, m AS (SELECT product_name, ln(sum(quantity_sold)) AS y, ln(sum(quantity_sold * unit_price) / sum(quantity_sold)) AS x
       FROM prepared WHERE product_name IS NOT NULL AND quantity_sold > 0 AND unit_price > 0
         AND isfinite(quantity_sold) AND isfinite(unit_price) GROUP BY product_name, year_month),
s AS (SELECT product_name, count(*) AS months, regr_slope(y, x) AS e, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy,
        count(*) >= 3 AND exp(max(x) - min(x)) - 1 >= 0.0001 AS fitted FROM m GROUP BY product_name)
SELECT product_name, months, CASE WHEN fitted THEN e END AS elasticity,
  CASE WHEN fitted THEN sqrt(greatest(syy - e * e * sxx, 0) / ((months - 2) * sxx)) END AS std_err FROM s"""
)
