"""Customer analyses: scores by recency, frequency and value, cohorts, and expected purchases.

Rows are first folded to one per customer and day, quarter or total by partial aggregation, so
the guest account, which holds a large share of all orders, is a customer like any other
afterwards.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.quantiles import values_at_ranks, weighted_values
from orderlens.plans.prepare import with_prepared
from orderlens.plans.scratch import stored

# Tasks carry this module's Python code with them, so workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _finite_revenue(orders: DataFrame) -> DataFrame:
    """Orders with a customer and a finite revenue."""
    revenue = F.col("revenue")
    return orders.where(F.col("customer_id").isNotNull() & (F.abs(revenue) < float("inf")) & ~F.isnan(revenue))


def rfm_scores(orders: DataFrame, levels: int = 5) -> DataFrame:
    """Recency, frequency and monetary value of every customer, each scored from 1 to ``levels``.

    A score is ``1 + floor(levels * w / N)`` for ``w`` of the ``N`` customers strictly worse.  It
    passes ``k`` exactly when the value beats the ``ceil(k N / levels)``-th worst one, so a few
    order statistics per measure score everyone, without ranking all customers in one task.
    """
    day = F.to_date("order_date")
    customers = stored(
        _finite_revenue(orders)
        .groupBy("customer_id")
        .agg(F.max(day).alias("last_day"), F.count(F.lit(1)).alias("frequency"), F.round(F.sum("revenue"), 2).alias("monetary")),
        "customers",
    )
    total = customers.agg(F.count(F.lit(1)).alias("n"), F.max("last_day").alias("day")).first()
    measured = customers.select(
        "customer_id", F.datediff(F.lit(total["day"]), "last_day").alias("recency_days"), "frequency", "monetary"
    )
    better = {
        "r_score": -F.col("recency_days").cast("double"),
        "f_score": F.col("frequency").cast("double"),
        "m_score": F.col("monetary"),
    }
    long = measured.select(F.explode(F.array(*(F.struct(F.lit(k).alias("score"), v.alias("value")) for k, v in better.items()))).alias("m"))
    ranks = [(score, -(-k * total["n"] // levels) - 1) for score in better for k in range(1, levels) if total["n"]]
    wanted = customers.sparkSession.createDataFrame(ranks, "score string, _rank long")
    marks: dict[str, list[float]] = {score: [] for score in better}
    for row in values_at_ranks(weighted_values(long.select("m.*"), "value", ["score"]), "value", ["score"], wanted).collect():
        marks[row["score"]].append(row["value"])
    passed = lambda score: sum(((better[score] > F.lit(m)).cast("int") for m in marks[score]), F.lit(1))
    return measured.select("*", *(passed(score).alias(score) for score in better))


CUSTOMER_RFM_SCORES_SQL = with_prepared(
    """, c AS (SELECT customer_id, max(CAST(order_date AS DATE)) AS last_day, count(*) AS frequency,
         round(sum(revenue), 2) AS monetary
       FROM prepared WHERE customer_id IS NOT NULL AND isfinite(revenue) GROUP BY customer_id),
m AS (SELECT customer_id, CAST((SELECT max(last_day) FROM c) - last_day AS INTEGER) AS recency_days, frequency, monetary FROM c)
SELECT *,
  CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS r_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS INTEGER) AS f_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS INTEGER) AS m_score
FROM m"""
)


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers by the quarter of their first order: who returns in later quarters, and revenue.

    One row per cohort and quarter with orders.  The windows run over one row per customer and
    quarter, and over the cohorts' own few rows.
    """
    quarter = F.year("order_date") * 4 + F.quarter("order_date") - 1
    active = (
        _finite_revenue(orders)
        .groupBy("customer_id", quarter.alias("at"), F.col("quarter").alias("name"))
        .agg(F.sum("revenue").alias("revenue"))
    )
    first = Window.partitionBy("customer_id").orderBy("at")
    followed = active.select("at", "revenue", F.first("at").over(first).alias("start"), F.first("name").over(first).alias("cohort"))
    cells = followed.groupBy("cohort", (F.col("at") - F.col("start")).alias("quarters_since")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("revenue").alias("revenue")
    )
    size = F.first("customers").over(Window.partitionBy("cohort").orderBy("quarters_since"))
    return cells.select(
        "cohort",
        "quarters_since",
        size.alias("cohort_size"),
        "customers",
        (F.lit(100.0) * F.col("customers") / size).alias("retention_pct"),
        "revenue",
    )


CUSTOMER_COHORT_RETENTION_SQL = with_prepared(
    """, o AS (SELECT customer_id, order_date, revenue, year(order_date) * 4 + quarter(order_date) AS q
       FROM prepared WHERE customer_id IS NOT NULL AND isfinite(revenue)),
f AS (SELECT customer_id, min(q) AS q0, min(order_date) AS first_order FROM o GROUP BY customer_id),
s AS (SELECT q0, count(*) AS cohort_size FROM f GROUP BY q0)
SELECT CAST(year(min(first_order)) AS VARCHAR) || 'Q' || CAST(quarter(min(first_order)) AS VARCHAR) AS cohort,
  CAST(q - q0 AS INTEGER) AS quarters_since, min(cohort_size) AS cohort_size, count(DISTINCT customer_id) AS customers,
  100.0 * count(DISTINCT customer_id) / min(cohort_size) AS retention_pct, sum(revenue) AS revenue
FROM o JOIN f USING (customer_id) JOIN s USING (q0) GROUP BY q0, q"""
)


class PurchaseModel(NamedTuple):
    """Parameters of the BG/NBD model and its mean log-likelihood per customer."""

    r: float
    alpha: float
    a: float
    b: float
    log_likelihood: float


def purchase_histories(orders: DataFrame) -> DataFrame:
    """Per customer: repeat purchase days, days to the last one, days since the first, mean value.

    All orders of one day are one purchase.
    """
    days = _finite_revenue(orders).groupBy("customer_id", F.to_date("order_date").alias("day")).agg(F.sum("revenue").alias("revenue"))
    totals = days.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.min("day").alias("first"), F.max("day").alias("last"), F.sum("revenue").alias("revenue")
    )
    totals = stored(totals, "purchases")
    end = totals.agg(F.max("last")).first()[0]
    return totals.select(
        "customer_id",
        (F.col("purchases") - 1).alias("repeat_purchases"),
        F.datediff("last", "first").alias("recency_days"),
        F.datediff(F.lit(end), "first").alias("age_days"),
        (F.col("revenue") / F.col("purchases")).alias("avg_value"),
    )


def _running(terms: np.ndarray) -> np.ndarray:
    return np.concatenate([[0.0], np.cumsum(terms)])


def likelihood(point: np.ndarray, x: np.ndarray, recency: np.ndarray, age: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Summed log-likelihood at ``exp(point)`` and its slope by each logarithmic parameter.

    Ratios of gamma functions are products of whole steps here, because ``x`` is a count.
    """
    r, alpha, a, b = np.exp(point)
    steps = np.arange(x.max(initial=0))
    logs = _running(np.log(r + steps) + np.log(b + steps) - np.log(a + b + steps))[x]
    by_r, by_b, by_ab = (_running(1 / (start + steps))[x] for start in (r, b, a + b))
    again = np.maximum(x, 1)
    active = -(r + x) * np.log(alpha + age)
    gone = np.where(x > 0, np.log(a) - np.log(b + again - 1) - (r + x) * np.log(alpha + recency), -np.inf)
    both = np.logaddexp(active, gone)
    stays, leaves = np.exp(active - both), np.exp(gone - both)
    slopes = (
        r * (by_r + np.log(alpha) - stays * np.log(alpha + age) - leaves * np.log(alpha + recency)),
        r - alpha * (r + x) * (stays / (alpha + age) + leaves / (alpha + recency)),
        leaves - a * by_ab,
        b * (by_b - by_ab - leaves / (b + again - 1)),
    )
    return np.array([weight @ (logs + r * np.log(alpha) + both), *(weight @ s for s in slopes)])


def fit_purchase_model(histories: DataFrame, tolerance: float = 1e-9, most: int = 60) -> PurchaseModel | None:
    """Fit BG/NBD by maximum likelihood to all customers; nothing if there are none.

    Customers with equal histories are counted once with their number.  Every turn of the damped
    Newton search is one pass over that table, which tries several step sizes and measures the
    curvature at each; only sums reach this process.
    """
    keys = ["repeat_purchases", "recency_days", "age_days"]
    counted = stored(histories.groupBy(*keys).agg(F.count(F.lit(1)).alias("customers")), "histories")
    n = counted.agg(F.sum("customers")).first()[0]
    if not n:
        return None

    def measure(points: np.ndarray) -> np.ndarray:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums = np.zeros((len(points), 5))
            for batch in batches:
                columns = [batch[c].to_numpy() for c in (*keys, "customers")]
                sums += [likelihood(p, *columns) for p in points]
            yield pd.DataFrame({"point": np.arange(len(points)), **{f"s{k}": sums[:, k] for k in range(5)}})

        sums = counted.mapInPandas(run, "point int, s0 double, s1 double, s2 double, s3 double, s4 double")
        rows = sums.groupBy("point").agg(*(F.sum(f"s{k}") for k in range(5))).toPandas().sort_values("point")
        return rows.to_numpy()[:, 1:] / n

    starts = np.log(np.array(np.meshgrid([0.2, 1, 5], [5, 50, 500], [0.1, 1], [1, 5])).reshape(4, -1).T)
    here = starts[measure(starts)[:, 0].argmax()]
    nudge, candidates, best = 1e-4, here[None], -np.inf
    for _ in range(most):
        around = np.concatenate([candidates[:, None], candidates[:, None] + nudge * np.eye(4)], axis=1)
        found = measure(around.reshape(-1, 4)).reshape(len(candidates), 5, 5)
        top = np.nanargmax(found[:, 0, 0])
        gain = found[top, 0, 0] - best
        if gain > 0:
            here, best, slope = candidates[top], found[top, 0, 0], found[top, 0, 1:]
            bend = (found[top, 1:, 1:] - slope) / nudge
            values, axes = np.linalg.eigh(-(bend + bend.T) / 2)
        if gain < tolerance:
            break
        steps = [axes @ ((axes.T @ slope) / (np.abs(values) + damping)) for damping in (1e-9, 1e-4, 1e-3, 1e-2, 0.1, 1)]
        candidates = np.array([here + s * min(1, 2 / max(np.abs(s).max(), 1e-300)) for s in steps])
    return PurchaseModel(*(float(v) for v in np.exp(here)), float(best))


def expected_purchases(model: PurchaseModel, x: np.ndarray, recency: np.ndarray, age: np.ndarray, days: float) -> np.ndarray:
    """Expected purchases in the next ``days`` of customers with the given histories.

    The hypergeometric function of the published formula is summed after Euler's transformation,
    with the factor ``a - 1`` divided out, so that no parameter value is singular.
    """
    r, alpha, a, b, _ = model
    c = a + b + x - 1
    share = days / (alpha + age + days)
    log_rest = np.log1p(-share)
    term = (a + b - 1 - r) * share
    series, k = term.copy(), 1
    while term.any():
        term = term * ((a + b - 1 - r + k) * (a + k - 1) / ((c + k) * (k + 1))) * share
        series += term
        term[np.abs(term) <= 1e-16 * np.abs(series)] = 0  # each customer ends alone, so equal ones stay equal
        k += 1
    power = (a - 1) * log_rest
    lost = -log_rest if abs(a - 1) < 1e-12 else -np.expm1(power) / (a - 1)
    again = np.maximum(x, 1)
    gone = np.where(x > 0, a / (b + again - 1) * np.exp((r + x) * (np.log(alpha + age) - np.log(alpha + recency))), 0)
    return np.maximum(c * lost - np.exp(power) * series, 0) / (1 + gone)


def lifetime_values(histories: DataFrame, model: PurchaseModel | None, days: int = 365) -> DataFrame:
    """``histories`` with the expected purchases of the next ``days`` and what they are worth."""

    def expected(x: pd.Series, recency: pd.Series, age: pd.Series) -> pd.Series:
        return pd.Series(expected_purchases(model, x.to_numpy(), recency.to_numpy(), age.to_numpy(), days))

    found: Column = F.pandas_udf(expected, "double")("repeat_purchases", "recency_days", "age_days") if model else F.lit(None).cast("double")
    return histories.withColumn("expected_purchases", found).withColumn("expected_value", F.col("expected_purchases") * F.col("avg_value"))
