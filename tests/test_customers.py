"""Current orders, customer analyses, rank tests and forecasts on small made-up orders."""

import datetime
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from oracle import same_rows
from orderlens.functions.distributions import chi2_sf, norm_sf
from orderlens.operators import customers, demand, ranktests
from orderlens.plans.prepare import prepare_orders
from orderlens.plans.scratch import scratch_dir, stored
from orderlens.schema import LINEAGE_COLUMNS, RAW_SCHEMA, SHEET_COLUMNS
from orderlens.sources import current

START = datetime.datetime(2020, 1, 1)


def orders(spark, rows):
    """Prepared columns the analyses read, from ``(customer, day, revenue)``."""
    made = [(c, START + datetime.timedelta(days=d), float(r)) for c, d, r in rows]
    table = spark.createDataFrame(made, "customer_id string, order_date timestamp_ntz, revenue double").repartition(3)
    return table.withColumn("quarter", F.concat(F.year("order_date"), F.lit("Q"), F.quarter("order_date")))


def raw_row(file, row, order, total, landed):
    cells = dict.fromkeys(SHEET_COLUMNS) | {"order_id": order, "order_date": "2020-05-01", "total_sales": total}
    return (*cells.values(), file, row, START + datetime.timedelta(days=landed))


def test_landing_order_and_repeats_change_nothing(spark):
    rng = random.Random(1)
    rows = [raw_row(f, r, f"O{rng.randrange(40)}", str(rng.randrange(9)), f // 2) for f in range(6) for r in range(20)]
    rows += [raw_row(2, 90, None, "5", 1), raw_row(2, 90, None, "5", 1), raw_row(5, 91, "O1", "not a number", 9)]
    table = prepare_orders(spark.createDataFrame(rows, RAW_SCHEMA), keep=tuple(LINEAGE_COLUMNS))
    whole = current.newest_versions(table).toPandas()
    newest = {}
    for row in table.where("order_id is not null").collect():
        newest[row.order_id] = max(newest.get(row.order_id, row), row, key=lambda r: (r.loaded_at, r.file_id, r.sheet_row, r.total_sales))
    assert {r.order_id: (r.file_id, r.sheet_row) for r in whole.dropna(subset=["order_id"]).itertuples()} == {
        k: (r.file_id, r.sheet_row) for k, r in newest.items()
    }
    assert whole["order_id"].isna().sum() == 2
    store = scratch_dir(spark, "store")
    for files in ([3], [5, 0], [2], [1, 4], [2], [3, 0]):
        current.land_orders(table.where(F.col("file_id").isin(files)), store)
    assert same_rows(current.read_current(spark, store).toPandas(), whole) is None


def test_a_file_is_dealt_out_once_and_without_derived_columns(spark):
    table = prepare_orders(spark.createDataFrame([raw_row(1, 1, "O1", "5", 1)], RAW_SCHEMA), keep=tuple(LINEAGE_COLUMNS))
    plan = current.file_versions(stored(table, "orders"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    (scan,) = [line for line in plan.splitlines() if "FileScan" in line]
    assert "month_name" not in scan
    assert "customer_name" in scan


def test_scores_count_the_strictly_worse(spark):
    rng = random.Random(2)
    table = orders(spark, [(f"C{rng.randrange(57)}", rng.randrange(30), rng.randrange(4)) for _ in range(300)])
    got = customers.rfm_scores(table).toPandas()
    for score, value, sign in (("r_score", "recency_days", -1), ("f_score", "frequency", 1), ("m_score", "monetary", 1)):
        v = sign * got[value].to_numpy(float)
        assert got[score].tolist() == [1 + 5 * int((v < x).sum()) // len(v) for x in v]
    assert customers.rfm_scores(table.limit(0)).count() == 0
    assert customers.rfm_scores(orders(spark, [("only", 1, 1)])).collect()[0][4:] == (1, 1, 1)


def test_retention_laws(spark):
    rng = random.Random(3)
    table = orders(spark, [(f"C{min(rng.randrange(90), 40)}", rng.randrange(900), rng.randrange(9)) for _ in range(700)])
    got = customers.cohort_retention(table).toPandas()
    first = got[got["quarters_since"] == 0]
    assert (first["retention_pct"] == 100).all() and first["cohort_size"].sum() == table.select("customer_id").distinct().count()
    assert got["revenue"].sum() == table.agg(F.sum("revenue")).first()[0]
    assert customers.cohort_retention(table.limit(0)).count() == 0


def bought(rng, n):
    """Histories drawn from the purchase model itself with r 0.8, alpha 40, a 0.9 and b 2.5."""
    rate, quits, age = rng.gamma(0.8, 1 / 40, n), rng.beta(0.9, 2.5, n), rng.integers(100, 1500, n)
    rows = []
    for lam, p, t in zip(rate, quits, age, strict=True):
        x, at = 0, 0.0
        while True:
            step = rng.exponential(1 / lam)
            if at + step > t:
                break
            x, at = x + 1, at + step
            if rng.random() < p:
                break
        rows.append((x, int(at), int(t), 10.0))
    return rows


def test_purchase_model(spark):
    schema = "repeat_purchases long, recency_days int, age_days int, avg_value double"
    rows = bought(np.random.default_rng(4), 4000)
    histories = spark.createDataFrame(rows, schema)
    model = customers.fit_purchase_model(histories)
    columns = [np.array(c) for c in list(zip(*rows, strict=True))[:3]]
    score = lambda point: customers.likelihood(np.log(point), *columns, np.full(len(rows), 1 / len(rows)))
    assert model.log_likelihood >= score([0.8, 40, 0.9, 2.5])[0]
    assert np.abs(score(model[:4])[1:]).max() < 1e-4  # flat in every direction
    assert model[:4] == pytest.approx((0.8, 40, 0.9, 2.5), rel=0.35)
    got = customers.lifetime_values(histories, model)
    assert got.groupBy("repeat_purchases", "recency_days", "age_days").agg(F.countDistinct("expected_purchases").alias("n")).where("n > 1").isEmpty()
    assert got.where("expected_purchases < 0 or expected_value <> 10 * expected_purchases").isEmpty()
    assert customers.fit_purchase_model(histories.limit(0)) is None


def test_slopes_of_the_likelihood():
    x, recency, age, weight = np.array([0, 1, 4]), np.array([0, 30, 200]), np.array([50, 90, 210]), np.array([3, 1, 2])
    point = np.log([0.7, 30, 0.5, 3])
    value, *slopes = customers.likelihood(point, x, recency, age, weight)
    for k, slope in enumerate(slopes):
        step = 1e-6 * np.eye(4)[k]
        high, low = (customers.likelihood(point + s, x, recency, age, weight)[0] for s in (step, -step))
        assert slope == pytest.approx((high - low) / 2e-6, rel=1e-5, abs=1e-7)


def test_expected_purchases_of_the_published_example():
    model = customers.PurchaseModel(0.243, 4.414, 0.793, 2.426, 0)
    assert customers.expected_purchases(model, np.array([2]), np.array([30.43]), np.array([38.86]), 39) == pytest.approx(1.226, abs=5e-4)
    beside = [customers.expected_purchases(model._replace(a=a), np.array([2]), np.array([30.0]), np.array([39.0]), 39)[0] for a in (1 - 1e-9, 1, 1 + 1e-9)]
    assert beside[0] == pytest.approx(beside[1], rel=1e-6) and beside[2] == pytest.approx(beside[1], rel=1e-6)


def test_rank_tests_with_ties(spark, monkeypatch):
    monkeypatch.setattr(ranktests, "STEP_ROWS", 3)
    rng = np.random.default_rng(5)
    rows = [(g, float(v)) for g, n, low in (("a", 40, 0), ("b", 25, 3), ("c", 1, 0)) for v in rng.integers(low, 12, n)]
    table = spark.createDataFrame([*rows, (None, 1.0), ("a", None)], "region string, revenue double").repartition(4)
    got = {(r.group_a, r.group_b): r for r in ranktests.rank_tests(table).collect()}
    values = pd.DataFrame(rows, columns=["g", "v"])
    ranks, n, ties = values["v"].rank(), len(values), (values["v"].value_counts() ** 3 - values["v"].value_counts()).sum()
    sums = ranks.groupby(values["g"]).agg(["sum", "count"])
    h = (12 / (n * (n + 1)) * (sums["sum"] ** 2 / sums["count"]).sum() - 3 * (n + 1)) / (1 - ties / (n**3 - n))
    assert got["all", "all"].statistic == pytest.approx(h) and got["all", "all"].p_value == pytest.approx(chi2_sf(h, 2))
    a, b = (values.loc[values["g"] == g, "v"].to_numpy() for g in "ab")
    u = (a[:, None] > b).sum() + (a[:, None] == b).sum() / 2
    t = pd.Series([*a, *b]).value_counts()
    spread = len(a) * len(b) / 12 * (66 - (t**3 - t).sum() / (65 * 64))
    assert got["a", "b"].statistic == u and got["a", "b"].p_value == pytest.approx(2 * norm_sf(abs(u - len(a) * len(b) / 2) / spread**0.5))
    assert len(got) == 4
    same = ranktests.rank_tests(spark.createDataFrame([("a", 1.0), ("b", 1.0)], "region string, revenue double")).collect()
    assert [(r.test, r.statistic, r.p_value, r.significant) for r in same] == [("kruskal_wallis", None, None, None), ("mann_whitney", 0.5, None, None)]
    assert ranktests.rank_tests(table.where("region = 'a'")).count() == 0


def sales(spark, months, change=0.0):
    rng = np.random.default_rng(6)
    rows = [(p, 2020 + m // 12, m % 12 + 1, float(rng.poisson(9 + 6 * (m % 12 > 9)))) for p in ("A", "B", "C") for m in range(months)]
    rows += [("new", 2020 + (months - 3) // 12, (months - 3) % 12 + 1, 4.0), (None, 2020, 1, 5.0), ("A", 2020, 1, None)]
    rows = [(p, y, m, q and q + change * ((y - 2020) * 12 + m > months - 12)) for p, y, m, q in rows]
    return spark.createDataFrame(rows, "product_name string, year int, month int, quantity_sold double")


def test_demand_forecast(spark):
    table = sales(spark, 50)
    got = demand.demand_forecast(table).toPandas()
    back = got[got["phase"] == "backtest"].sort_values(["product_name", "year_month"])
    assert len(back) == 36 and set(back["product_name"]) == {"A", "B", "C"} and back["year_month"].min() == "2023-03"
    known = {(r.product_name, r.year * 12 + r.month): r.quantity_sold for r in table.dropna().collect()}
    at = [int(m[:4]) * 12 + int(m[5:]) for m in back["year_month"]]
    assert back["actual"].tolist() == [known.get((p, m), 0) for p, m in zip(back["product_name"], at, strict=True)]
    repeated = np.array([known.get((p, m - 12), 0) for p, m in zip(back["product_name"], at, strict=True)])
    assert ((back["predicted"] - back["actual"]) ** 2).sum() < ((repeated - back["actual"]) ** 2).sum()
    ahead = got[got["phase"] == "forecast"]
    assert len(ahead) == 48 and ahead["actual"].isna().all() and ahead["predicted"].min() >= 0 and ahead["year_month"].max() == "2025-02"
    changed = demand.demand_forecast(sales(spark, 50, change=70.0)).toPandas()
    changed = changed[changed["phase"] == "backtest"].sort_values(["product_name", "year_month"])
    assert changed["predicted"].tolist() == back["predicted"].tolist() and changed["actual"].sum() > back["actual"].sum()
    assert demand.demand_forecast(sales(spark, 23)).count() == 0 and demand.demand_forecast(table.limit(0)).count() == 0
