"""Which customers will stop buying: a logistic regression over purchase days.

The model learns from earlier days of reference, whose outcome is known by the day it predicts from,
so nothing later than that day is ever used.
"""

from __future__ import annotations

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.ranktests import pair_sums
from orderlens.plans.scratch import stored

HORIZON = 180
HISTORY = 730
REFERENCES = 3
SPANS = (30, 90, 180, 365)
FEATURES = ["quiet", "age", "purchases", "rate", "overdue", *(f"last_{span}" for span in SPANS)]


def purchase_days(orders: DataFrame) -> DataFrame:
    """``(customer_id, day)``: each day with an order once."""
    return orders.where(F.col("customer_id").isNotNull()).select("customer_id", F.to_date("order_date").alias("day")).distinct()


def customer_features(days: DataFrame, at: datetime.date, horizon: int, known: bool) -> DataFrame:
    """Customers with an order up to ``at``: days since the last one, features, and whether they left.

    ``churned`` says that the ``horizon`` days after ``at`` have no order; it is null unless ``known``.
    """
    ago = F.datediff(F.lit(at), "day")
    past = ago >= 0
    counts = [F.count_if(past & (ago < span)).alias(f"last_{span}") for span in SPANS]
    seen = days.where(ago >= -horizon).groupBy("customer_id").agg(
        F.min(F.when(past, ago)).alias("recency"),
        F.max(F.when(past, ago)).alias("first"),
        F.count_if(past).alias("purchases"),
        (F.count_if(~past) == 0).alias("churned"),
        *counts,
    )
    log = lambda c: F.log1p(c.cast("double"))
    gap = (F.col("first") - F.col("recency") + 30) / F.col("purchases")  # mean days between purchases, drawn to a month for few
    return seen.where("purchases > 0").select(
        "customer_id",
        "recency",
        (F.col("churned") if known else F.lit(None).cast("boolean")).alias("churned"),
        log(F.col("recency")).alias("quiet"),
        log(F.col("first")).alias("age"),
        log(F.col("purchases")).alias("purchases"),
        log(horizon / gap).alias("rate"),
        log(F.col("recency") / gap).alias("overdue"),
        *(log(F.col(f"last_{span}")).alias(f"last_{span}") for span in SPANS),
    )


def predict_churn(days: DataFrame, at: datetime.date, horizon: int, known: bool) -> DataFrame:
    """``(customer_id, churned, churn_probability, recency)`` on day ``at``, learnt from days up to it."""
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    past = days.where(F.col("day") <= F.lit(at))
    lessons = None
    for k in range(REFERENCES):
        reference = at - datetime.timedelta(days=horizon + k * horizon // 2)
        lesson = customer_features(past, reference, horizon, known=True)
        lessons = lessons.unionByName(lesson) if lessons else lesson
    lessons = stored(lessons.withColumn("label", F.col("churned").cast("double")), "churn-lessons")
    outcomes = lessons.agg(F.avg("label").alias("share"), F.countDistinct("label").alias("n")).first()
    asked = customer_features(days, at, horizon, known)
    if outcomes["n"] < 2:  # nothing to tell apart
        return asked.select("customer_id", "churned", F.lit(outcomes["share"]).cast("double").alias("churn_probability"), "recency")
    model = LogisticRegression(regParam=1e-4, maxIter=100).fit(vectors.transform(lessons))
    scored = model.transform(vectors.transform(asked))
    return scored.select("customer_id", "churned", vector_to_array("probability")[1].alias("churn_probability"), "recency")


def customer_churn(orders: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Every customer's probability to stay away for ``horizon`` days: a backtest and a forecast.

    Empty with under ``HISTORY`` days of orders.  ``recency`` holds the days since the last order.
    """
    days = stored(purchase_days(orders), "purchase-days")
    span = days.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    if span["first"] is None or (span["last"] - span["first"]).days < HISTORY:
        return days.limit(0).select(
            "customer_id", F.lit("").alias("phase"), F.lit(None).cast("boolean").alias("churned"), F.lit(0.0).alias("churn_probability"), F.lit(0).alias("recency")
        )
    phases = (("backtest", span["last"] - datetime.timedelta(days=horizon), True), ("forecast", span["last"], False))
    parts = [predict_churn(days, at, horizon, known).withColumn("phase", F.lit(phase)) for phase, at, known in phases]
    return parts[0].unionByName(parts[1]).select("customer_id", "phase", "churned", "churn_probability", "recency")


def backtest_quality(predicted: DataFrame) -> DataFrame:
    """How well the backtest did: squared error, and the share of pairs put in the right order.

    ``recency_ranking`` is that share for the days since the last order alone, ``base_error`` the
    squared error of giving everyone the churned share.
    """
    known = predicted.where("phase = 'backtest'").withColumn("outcome", F.col("churned").cast("string"))
    error = F.col("churn_probability") - F.col("churned").cast("double")
    figures = known.agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("churned").cast("double")).alias("churned_share"),
        F.avg(error * error).alias("squared_error"),
        F.var_pop(F.col("churned").cast("double")).alias("base_error"),
    )
    for name, value in (("ranking", "churn_probability"), ("recency_ranking", "recency")):
        right = pair_sums(known, value, "outcome").where("a = 'true' and b = 'false'")
        figures = figures.join(F.broadcast(right.agg(F.max(F.col("wins") / (F.col("n_a") * F.col("n_b"))).alias(name))))
    return figures
