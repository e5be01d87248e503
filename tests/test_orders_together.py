"""Baskets, anomalies, churn and spellings on small made-up orders."""

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from oracle import same_rows
from orderlens.operators import anomalies, churn, spellings
from orderlens.schema import MEASURES


def test_unusual_orders_score_highest(spark):
    rng = np.random.default_rng(2)
    rows = [(f"O{k}", *map(float, r)) for k, r in enumerate(rng.normal(10, 1, (3000, 5)))]
    rows += [("far", 30.0, 40.0, -9.0, 60.0, 35.0), ("far too", -8.0, 40.0, -20.0, -10.0, 50.0), rows[0]]
    odd = [("none", None, 1.0, 1.0, 1.0, 1.0), ("endless", float("inf"), 1.0, 1.0, 1.0, 1.0)]
    table = spark.createDataFrame(rows + odd, "order_id string, " + ", ".join(f"{m} double" for m in MEASURES))
    scored = anomalies.order_anomalies(table.repartition(5)).toPandas()
    best = scored.sort_values("score", ascending=False)
    assert set(best["order_id"][:2]) == {"far", "far too"} and best["score"].iloc[2] < best["score"].iloc[1]
    assert scored[scored["order_id"] == "O0"]["score"].nunique() == 1 and scored["score"].isna().sum() == 2 and len(scored) == 3005
    assert same_rows(scored, anomalies.order_anomalies(table.repartition(2)).toPandas()) is None
    assert anomalies.order_anomalies(table.where("order_id = 'O3'")).first().score is None


def test_path_lengths_of_a_single_measure():
    # two rows: one split sets them apart, so each has path length 1, which is also usual
    forest = anomalies.grow(np.array([[0.0, 5.0], [1.0, 5.0]]), seed=1, trees=7)
    assert forest.scores(np.array([[0.0, 5.0], [1.0, 5.0], [np.nan, 5.0]]))[:2].tolist() == [0.5, 0.5]


def test_churn_backtest_keeps_its_promises(spark):
    rng, rows = np.random.default_rng(3), []
    for c in range(600):
        gap, start, stop = rng.choice([15, 60, 150]), rng.integers(0, 700), rng.integers(300, 2500)
        rows += [(f"C{c}", int(d)) for d in np.cumsum(rng.exponential(gap, 80)) + start if d < min(stop, 1100)]
    table = spark.createDataFrame([*rows, (None, 5)], "customer_id string, d int")
    table = table.select("customer_id", F.timestamp_add("DAY", F.col("d"), F.lit("2020-01-01").cast("timestamp_ntz")).alias("order_date"))
    predicted = churn.customer_churn(table)
    quality = churn.backtest_quality(predicted).first()
    assert quality.ranking > quality.recency_ranking and quality.squared_error < quality.base_error
    back, ahead = (predicted.where(F.col("phase") == phase).toPandas() for phase in ("backtest", "forecast"))
    assert back["churned"].notna().all() and ahead["churned"].isna().all() and len(ahead) == table.select("customer_id").dropna().distinct().count()
    last = max(d for _, d in rows)
    early = churn.customer_churn(table.where(F.col("order_date") < F.timestamp_add("DAY", F.lit(last - 179), F.lit("2020-01-01").cast("timestamp_ntz"))))
    early = early.where("phase = 'forecast'").toPandas().set_index("customer_id")["churn_probability"]
    late = back.set_index("customer_id")["churn_probability"]
    assert np.allclose(early.sort_index(), late.sort_index())  # later orders change no backtest prediction
    assert churn.customer_churn(table.where("order_date < '2021-06-01'")).count() == 0


def test_standard_spellings_are_stable(spark, monkeypatch):
    values = ["North", "north", " North", "NORTH", "North", "south  east", "South East", "Nörth", None]
    table = spark.createDataFrame([(v, k) for k, v in enumerate(values)], "region string, k int")
    found = spellings.standard_spellings(table, ["region"])
    assert {r.value: r.standard for r in found.collect()} == {
        "North": "North", "north": "North", " North": "North", "NORTH": "North", "south  east": "South East", "South East": "South East", "Nörth": "Nörth"
    }
    for few in (100, 0):
        monkeypatch.setattr(spellings, "FEW_CHANGES", few)
        fixed = spellings.with_standard_spellings(table, found)
        assert [r.region for r in fixed.orderBy("k").collect()] == ["North"] * 5 + ["South East"] * 2 + ["Nörth", None]
        assert spellings.standard_spellings(fixed, ["region"]).where("value <> standard").count() == 0
