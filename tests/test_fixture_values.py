"""Expected values on the twelve-row dirty fixture."""

import math

import pytest
from pyspark.sql import functions as F

from fixture import fixture_raw
from orderlens.operators import aggregates as A
from orderlens.operators import hierarchy as H
from orderlens.operators import profile as PR
from orderlens.operators import stats as X
from orderlens.plans.prepare import cleaning_quarantine, invalid_cell_counts, prepare_orders
from orderlens.schema import PREPARED_COLUMNS


@pytest.fixture(scope="module")
def prepared(spark):
    return prepare_orders(fixture_raw(spark)).cache()


def close(a, b, tol=1e-6):
    return a is not None and math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_preparation_keeps_ten_rows(prepared, spark):
    rows = {r["order_id"]: r for r in prepared.collect()}
    assert prepared.columns == PREPARED_COLUMNS
    assert len(rows) == 10 and "O11" not in rows and "O12" not in rows
    assert rows["O09"]["discount_pct"] is None and rows["O09"]["region"] is None
    assert rows["O04"]["order_date"].isoformat() == "2020-02-29T00:00:00"
    assert rows["O04"]["quarter"] == "2020Q1" and rows["O04"]["month_name"] == "Feb"
    q = {r["order_id"]: r["reason"] for r in cleaning_quarantine(fixture_raw(spark)).collect()}
    assert q == {"O11": "order_date", "O12": "total_sales"}


def test_invalid_cells(spark):
    got = {r["column_name"]: (r["present"], r["invalid"], r["examples"]) for r in invalid_cell_counts(fixture_raw(spark)).collect()}
    assert got == {
        "order_date": (12, 1, ["not-a-date"]),
        "quantity_sold": (12, 0, []),
        "unit_price": (12, 0, []),
        "discount_pct": (12, 1, ["oops"]),
        "total_sales": (12, 1, ["1,200"]),
        "profit_margin": (11, 0, []),
    }


def test_kpis(prepared):
    k = A.kpi_summary(prepared).first()
    assert k["total_revenue"] == 4515 and k["total_orders"] == 10
    assert close(k["avg_order_value"], 451.5)
    assert close(k["avg_profit_margin"], 24.666667)
    assert close(k["avg_discount"], 9.444444)
    assert k["unique_customers"] == 5


def test_category_share_and_rollup(prepared):
    share = [(r["product_category"], r["revenue"]) for r in A.category_share(prepared).collect()]
    assert share == [("Tech", 3590), ("Home", 735), ("Toys", 190)]
    assert math.isclose(sum(r["share_pct"] for r in A.category_share(prepared).collect()), 100.0)
    subtotal = {
        r["region"]: r["revenue"] for r in H.region_category_rollup(prepared).where("level = 'region'").collect()
    }
    assert subtotal == {"East": 1000, "North": 1875, "West": 1440}


def test_describe_uses_linear_quartiles(prepared):
    row = PR.describe_columns(prepared).where("column_name = 'revenue'").first()
    assert close(row["sd"], 462.012806) and row["min"] == 90 and row["max"] == 1520
    assert (row["q25"], row["q50"], row["q75"]) == (120, 227.5, 695)


def test_correlation_pairwise_complete(prepared):
    r = X.correlation_matrix(prepared).where("col_a = 'discount_pct' AND col_b = 'profit_margin'").first()
    assert r["n"] == 8 and close(r["r"], -0.901662)


def test_anova_and_ztest(prepared):
    a = X.anova(prepared).first()
    assert close(a["f_stat"], 0.222152) and (a["df_between"], a["df_within"]) == (2, 6)
    assert close(a["p_value"], 0.807097)
    z = X.top_region_ztest(prepared).first()
    assert z["region"] == "North" and close(z["z_stat"], 0.385786) and close(z["p_value"], 0.699655)


def test_ols(prepared):
    coef = {r["term"]: r for r in X.ols_coefficients(prepared).collect()}
    expected = {
        "intercept": (-129.813711, 239.190031, 0.610628),
        "unit_price": (1.286378, 0.282336, 0.006078),
        "quantity_sold": (28.709430, 37.126427, 0.474304),
        "discount_pct": (6.513352, 9.527784, 0.524604),
    }
    for term, (c, se, p) in expected.items():
        assert close(coef[term]["coef"], c) and close(coef[term]["std_err"], se) and close(coef[term]["p_value"], p, 1e-5)
    crit = (coef["unit_price"]["ci_high"] - coef["unit_price"]["coef"]) / coef["unit_price"]["std_err"]
    assert close(crit, 2.570582)
    fit = X.ols_fit(prepared).first()
    assert fit["n"] == 9 and close(fit["r2"], 0.855196) and close(fit["adj_r2"], 0.768313)
    assert fit["rank_deficient"] is False


def test_collinear_predictors_are_flagged(spark):
    df = spark.range(20).select(
        (F.col("id") * 2.0).alias("unit_price"),
        (F.col("id") * 4.0).alias("quantity_sold"),
        (F.col("id") % 3).cast("double").alias("discount_pct"),
        (F.col("id") * 3.0 + 1).alias("revenue"),
    )
    fit = X.ols_fit(df).first()
    assert fit["rank_deficient"] is True and fit["r2"] is None
    assert all(r["coef"] is None for r in X.ols_coefficients(df).collect())
