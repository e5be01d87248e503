"""Queries without reference SQL, checked against brute-force pandas and NumPy versions."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from orderlens.functions.distributions import norm_ppf, t_two_sided
from orderlens.plans import jobs


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def prepared(spark, tables):
    return jobs.prepared(spark, tables).toPandas()


def hazen(x, p):
    x = np.sort(np.asarray(x, dtype=float))
    t = min(max(len(x) * p - 0.5, 0.0), len(x) - 1)
    lo, hi = math.floor(t), math.ceil(t)
    return x[lo] + (t - lo) * (x[hi] - x[lo])


def kde(values, grid, h):
    v = np.asarray(values, dtype=float)
    return np.array([np.exp(-0.5 * ((g - v) / h) ** 2).sum() for g in grid]) / (len(v) * h * math.sqrt(2 * math.pi))


def test_revenue_kde(spark, tables, prepared):
    got = jobs.revenue_kde(spark, tables).toPandas()
    v = prepared["revenue"].to_numpy(dtype=float)
    v = v[np.isfinite(v)]
    h = v.std(ddof=1) * len(v) ** -0.2
    grid = v.min() + np.arange(500) * (v.max() - v.min()) / 500
    assert np.allclose(got["x"], grid)
    assert np.allclose(got["density"], kde(v, grid, h), rtol=1e-9, atol=1e-15)


def test_margin_violins(spark, tables, prepared):
    got = jobs.margin_violins(spark, tables).toPandas()
    rows = prepared.dropna(subset=["product_category", "profit_margin"])
    checked = 0
    for cat, part in rows.groupby("product_category"):
        v = part["profit_margin"].to_numpy(dtype=float)
        if len(v) < 2 or v.min() == v.max():
            assert cat not in set(got["product_category"])
            continue
        iqr = hazen(v, 0.75) - hazen(v, 0.25)
        h = 1.059 * min(v.std(ddof=1), iqr / 1.349) * len(v) ** -0.2
        h = max(h, (v.max() - v.min()) / 100)
        grid = np.linspace(v.min() - 2 * h, v.max() + 2 * h, 100)
        mine = got[got["product_category"] == cat].sort_values("point")
        assert np.allclose(mine["x"], grid)
        assert np.allclose(mine["density"], kde(v, grid, h), rtol=1e-9, atol=1e-15)
        assert np.allclose(mine["mean"], v.mean())
        checked += 1
    assert checked > 0


def row_counts(df: pd.DataFrame) -> pd.Series:
    return df.astype(str).apply(tuple, axis=1).value_counts()


def test_samples_are_exact_and_contained(spark, tables, prepared):
    for name, size, cols, required in [
        ("discount_margin_sample", 2000, ["discount_pct", "profit_margin", "product_category", "total_sales"], []),
        ("scatter_matrix_sample", 1500, ["quantity_sold", "unit_price", "discount_pct", "total_sales", "profit_margin"], "all"),
        ("qq_sample", 500, ["revenue"], "all"),
    ]:
        got = getattr(jobs, name)(spark, tables).toPandas()
        assert list(got.columns) == cols
        eligible = prepared[cols].dropna() if required == "all" else prepared[cols]
        assert len(got) == min(size, len(eligible))
        key = row_counts
        have, pool = key(got), key(eligible)
        assert all(pool.get(k, 0) >= n for k, n in have.items())
        again = getattr(jobs, name)(spark, tables).toPandas()
        assert key(again).equals(have) or key(again).sort_index().equals(have.sort_index())


def test_qq_points_and_fit(spark, tables):
    sample = jobs.qq_sample(spark, tables).toPandas()["revenue"].sort_values().to_numpy()
    got = jobs.qq_points(spark, tables).toPandas().sort_values("rank")
    m = len(sample)
    u = (np.arange(1, m + 1) - 0.3175) / (m + 0.365)
    u[-1] = 0.5 ** (1 / m)
    u[0] = 1 - u[-1]
    assert np.allclose(got["observed"], sample)
    assert np.allclose(got["theoretical"], [norm_ppf(x) for x in u], rtol=1e-12)
    fit = jobs.qq_fit(spark, tables).first()
    slope, intercept = np.polyfit(got["theoretical"], got["observed"], 1)
    assert math.isclose(fit["slope"], slope, rel_tol=1e-9) and math.isclose(fit["intercept"], intercept, rel_tol=1e-9, abs_tol=1e-9)
    assert math.isclose(fit["r"], np.corrcoef(got["theoretical"], got["observed"])[0, 1], rel_tol=1e-9)


def test_pearson_tests_and_verdicts(spark, tables, prepared):
    got = jobs.test_verdicts(spark, tables).toPandas()
    for _, row in got.iterrows():
        pair = prepared[[row["col_a"], row["col_b"]]].dropna().to_numpy(dtype=float)
        r = np.corrcoef(pair[:, 0], pair[:, 1])[0, 1]
        n = len(pair)
        t = r * math.sqrt((n - 2) / (1 - r * r))
        assert math.isclose(row["r"], r, rel_tol=1e-9)
        assert math.isclose(row["p_value"], t_two_sided(t, n - 2), rel_tol=1e-9, abs_tol=1e-300)
        assert row["r_label"] == f"{r:.4f}" and row["p_label"] == f"{row['p_value']:.4e}"
        assert row["verdict"] == ("Significant" if row["p_value"] < 0.05 else "Not significant")


def test_kpi_labels(spark, tables, prepared):
    got = jobs.kpi_labels(spark, tables).toPandas()
    rev = prepared["revenue"].sum()
    expected = [
        f"${rev:,.0f}",
        f"{len(prepared):,}",
        f"${prepared['revenue'].mean():,.2f}",
        f"{prepared['profit_margin'].mean():.1f}%",
        f"{prepared['discount_pct'].mean():.1f}%",
        f"{prepared['customer_id'].nunique():,}",
    ]
    assert got["label"].tolist() == expected
    assert got["position"].tolist() == [1, 2, 3, 4, 5, 6]


def test_ols_against_numpy(spark, tables, prepared):
    rows = prepared.dropna(subset=["revenue", "unit_price", "quantity_sold", "discount_pct"])
    x = np.column_stack([np.ones(len(rows)), rows[["unit_price", "quantity_sold", "discount_pct"]].to_numpy(float)])
    y = rows["revenue"].to_numpy(float)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    got = {r["term"]: r["coef"] for r in jobs.ols_coefficients(spark, tables).collect()}
    assert np.allclose([got["intercept"], got["unit_price"], got["quantity_sold"], got["discount_pct"]], beta, rtol=1e-7)
    fit = jobs.ols_fit(spark, tables).first()
    resid = y - x @ beta
    r2 = 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
    assert fit["n"] == len(rows) and math.isclose(fit["r2"], r2, rel_tol=1e-9)


def test_approximate_queries_within_bounds(spark, tables, prepared):
    approx = {r["column_name"]: r["approx_distinct"] for r in jobs.approx_distinct_customers(spark, tables).collect()}
    for col in ("customer_id", "product_name"):
        exact = prepared[col].nunique()
        assert abs(approx[col] - exact) <= 0.05 * exact
    q = jobs.approx_revenue_quantiles(spark, tables).toPandas()
    rows = prepared.dropna(subset=["product_category", "revenue"])
    for (cat, p), part in q.groupby(["product_category", "p"]):
        values = np.sort(rows.loc[rows["product_category"] == cat, "revenue"].to_numpy(float))
        n = len(values)
        value = part["value"].iloc[0]
        lo, hi = np.searchsorted(values, value, "left"), np.searchsorted(values, value, "right")
        assert part["n"].iloc[0] == n
        assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1


def test_ztest_and_anova_against_pandas(spark, tables, prepared):
    rows = prepared.dropna(subset=["region"])
    means = rows.groupby("region")["revenue"].agg(["mean", "count"]).reset_index()
    top = means.sort_values(["mean", "region"], ascending=[False, True]).iloc[0]
    part = rows.loc[rows["region"] == top["region"], "revenue"]
    z = (part.mean() - prepared["revenue"].mean()) / (part.std(ddof=1) / math.sqrt(len(part)))
    got = jobs.top_region_ztest(spark, tables).first()
    assert got["region"] == top["region"] and math.isclose(got["z_stat"], z, rel_tol=1e-9)
    assert math.isclose(got["p_value"], math.erfc(abs(z) / math.sqrt(2)), rel_tol=1e-9)
    g = rows.groupby("region")["revenue"]
    k, n, m = g.ngroups, len(rows), rows["revenue"].mean()
    ssb = sum(len(s) * (s.mean() - m) ** 2 for _, s in g)
    ssw = sum(((s - s.mean()) ** 2).sum() for _, s in g)
    f = (ssb / (k - 1)) / (ssw / (n - k))
    a = jobs.region_revenue_anova(spark, tables).first()
    assert math.isclose(a["f_stat"], f, rel_tol=1e-9) and (a["df_between"], a["df_within"]) == (k - 1, n - k)


def test_grouped_revenue_kde(spark, tables, prepared):
    got = jobs.revenue_kde_grouped(spark, tables).toPandas()
    rows = prepared[np.isfinite(prepared["revenue"])].dropna(subset=["product_category"])
    grid = rows["revenue"].min() + np.arange(500) * (rows["revenue"].max() - rows["revenue"].min()) / 500
    for category, part in rows.groupby("product_category"):
        v = part["revenue"].to_numpy()
        mine = got[got["product_category"] == category].sort_values("point")
        if len(v) < 2 or v.min() == v.max():
            assert mine.empty
        else:
            assert np.allclose(mine["x"], grid)
            assert np.allclose(mine["density"], kde(v, grid, v.std(ddof=1) * len(v) ** -0.2), rtol=1e-9, atol=1e-15)


def test_trendline_parameters(spark, tables, prepared):
    pairs = prepared.dropna(subset=["discount_pct", "profit_margin"])
    whole = jobs.discount_margin_trendline(spark, tables, n=None).first()
    assert whole.n == len(pairs)
    assert np.allclose((whole.slope, whole.intercept), np.polyfit(pairs["discount_pct"], pairs["profit_margin"], 1))
    one, two = (jobs.discount_margin_trendline(spark, tables, n=500, seed=s).first() for s in (1, 2))
    assert one.n <= 500 and one.slope != two.slope
