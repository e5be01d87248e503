"""Statistical tests and fits as moment aggregations.

Every statistic is reduced on the executors to a handful of centred sums in one ``agg``;
only the final step (tail probabilities, a small linear solve) runs in Python, on the
one-row or few-row aggregate.  ANSI-safe: divisions use ``try_divide`` and a constant
column gives NULL instead of an error.
"""

from __future__ import annotations

import itertools
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.distributions import (
    f_sf_col,
    norm_ppf_col,
    norm_two_sided_col,
    scientific4_col,
    t_ppf,
    t_two_sided,
)
from orderlens.functions.distributions import t_two_sided_col
from orderlens.plans.prepare import with_prepared
from orderlens.schema import MEASURES

# Python code from this module runs on executors; ship it with the task so workers
# need only pandas and NumPy, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PEARSON_PAIRS = [
    ("discount_pct", "profit_margin"),
    ("unit_price", "total_sales"),
    ("quantity_sold", "total_sales"),
    ("discount_pct", "total_sales"),
    ("unit_price", "profit_margin"),
]


def _no_nan(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def _pair_moments(a: str, b: str, tag: str) -> list[Column]:
    ya, xb = F.col(a).cast("double"), F.col(b).cast("double")
    return [
        F.regr_count(ya, xb).alias(f"{tag}_n"),
        F.regr_sxy(ya, xb).alias(f"{tag}_sxy"),
        F.regr_sxx(ya, xb).alias(f"{tag}_sxx"),
        F.regr_syy(ya, xb).alias(f"{tag}_syy"),
    ]


def _pearson_r(tag: str, diagonal: bool = False) -> Column:
    n, sxy, sxx, syy = (F.col(f"{tag}_{s}") for s in ("n", "sxy", "sxx", "syy"))
    valid = (n >= 2) & (sxx > 0) & (syy > 0)
    r = F.lit(1.0) if diagonal else F.try_divide(sxy, F.sqrt(sxx * syy))
    return F.when(valid, _no_nan(F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))))


def correlation_matrix(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Pearson r for every ordered pair of ``cols`` on pairwise-complete rows.

    One aggregation computes the centred sums of each unordered pair; the matrix is then
    mirrored, so it is exactly symmetric and the diagonal is exactly 1 where defined.
    """
    cols = cols or MEASURES
    pairs = list(itertools.combinations_with_replacement(range(len(cols)), 2))
    aggs = []
    for i, j in pairs:
        aggs += _pair_moments(cols[i], cols[j], f"p{i}_{j}")
    one = df.agg(*aggs)
    cells = []
    for i, j in pairs:
        tag = f"p{i}_{j}"
        r = _pearson_r(tag, diagonal=(i == j))
        cells.append(F.struct(F.lit(cols[i]).alias("col_a"), F.lit(cols[j]).alias("col_b"), F.col(f"{tag}_n").alias("n"), r.alias("r"), F.lit(i * len(cols) + j).alias("_pos")))
        if i != j:
            cells.append(F.struct(F.lit(cols[j]).alias("col_a"), F.lit(cols[i]).alias("col_b"), F.col(f"{tag}_n").alias("n"), r.alias("r"), F.lit(j * len(cols) + i).alias("_pos")))
    return one.select(F.explode(F.array(*cells)).alias("_c")).select("_c.*").orderBy("_pos").drop("_pos")


def _corr_sql(a: str, b: str) -> str:
    return (
        f"CASE WHEN regr_count({a}, {b}) >= 2 AND regr_sxx({a}, {b}) > 0 AND regr_syy({a}, {b}) > 0 "
        f"THEN {'1.0' if a == b else f'regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b}))'} END"
    )


CORRELATION_MATRIX_SQL = with_prepared(
    "\nUNION ALL\n".join(
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, CAST(regr_count({a}, {b}) AS BIGINT) AS n, {_corr_sql(a, b)} AS r FROM prepared"
        for a in MEASURES
        for b in MEASURES
    )
)


def pearson_tests(df: DataFrame, pairs: list[tuple[str, str]] | None = None) -> DataFrame:
    """Pearson tests per pair: n, r, two-sided p on n - 2 degrees of freedom, significance."""
    pairs = pairs or PEARSON_PAIRS
    aggs = []
    for k, (a, b) in enumerate(pairs):
        aggs += _pair_moments(a, b, f"t{k}")
    one = df.agg(*aggs)
    rows = one.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(k).alias("_pos"),
                        F.lit(a).alias("col_a"),
                        F.lit(b).alias("col_b"),
                        F.col(f"t{k}_n").alias("n"),
                        _pearson_r(f"t{k}").alias("r"),
                    )
                    for k, (a, b) in enumerate(pairs)
                ]
            )
        ).alias("_c")
    ).select("_c.*")
    dof = F.col("n") - F.lit(2)
    t = F.try_divide(F.col("r") * F.sqrt(dof.cast("double")), F.sqrt(F.lit(1.0) - F.col("r") * F.col("r")))
    p = (
        F.when(F.col("r").isNull(), F.lit(None).cast("double"))
        .when(F.abs(F.col("r")) >= 1.0, F.when(F.col("n") == 2, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(t_two_sided_col(t, dof))
    )
    return (
        rows.withColumn("p_value", p)
        .withColumn("significant", F.when(F.col("p_value").isNotNull(), F.col("p_value") < 0.05))
        .orderBy("_pos")
        .select("col_a", "col_b", "n", "r", "p_value", "significant")
    )


def test_verdicts(tests: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Display labels for test results: verdict, r to 4 decimals, p in scientific notation."""
    sig = F.when(F.col("p_value").isNotNull(), F.col("p_value") < F.lit(alpha))
    return tests.select(
        "col_a",
        "col_b",
        "r",
        "p_value",
        sig.alias("significant"),
        F.when(sig, "Significant").when(~sig, "Not significant").alias("verdict"),
        F.when(F.col("r").isNotNull(), F.format_number("r", 4)).alias("r_label"),
        scientific4_col(F.col("p_value")).alias("p_label"),
    )


def _group_moments(df: DataFrame, value: str, by: str) -> DataFrame:
    """Rows, mean and population variance of ``value`` per member of ``by``, NULL included.

    The tests below read this small table once each.  They weigh it with unpartitioned windows,
    which hold one row per group, and filter it only afterwards, so that both need the same plan.
    """
    return df.groupBy(by).agg(F.count(value).alias("n_i"), F.avg(value).alias("m_i"), F.var_pop(value).alias("v_i"))


def anova(df: DataFrame, value: str = "revenue", by: str = "region") -> DataFrame:
    """One-way ANOVA of ``value`` across the groups of ``by`` (rows without a group left out)."""
    named = F.when(F.col(by).isNotNull() & (F.col("n_i") > 0), F.col("n_i"))
    everyone = Window.partitionBy()
    groups = _group_moments(df, value, by).select(named.alias("n_i"), "m_i", "v_i")
    groups = groups.withColumn("m", F.try_divide(F.sum(F.col("n_i") * F.col("m_i")).over(everyone), F.sum("n_i").over(everyone)))
    stats = groups.agg(
        F.count("n_i").alias("k"),
        F.sum("n_i").alias("N"),
        F.sum(F.col("n_i") * (F.col("m_i") - F.col("m")) * (F.col("m_i") - F.col("m"))).alias("ssb"),
        F.sum(F.col("n_i") * F.col("v_i")).alias("ssw"),
    )
    k, n = F.coalesce(F.col("k"), F.lit(0)), F.coalesce(F.col("N"), F.lit(0))
    valid = (k >= 2) & (n - k >= 1) & (F.col("ssw") > 0)
    f = F.when(valid, (F.col("ssb") / (k - 1)) / (F.col("ssw") / (n - k)))
    return stats.select(
        f.alias("f_stat"),
        (k - 1).cast("bigint").alias("df_between"),
        (n - k).cast("bigint").alias("df_within"),
        F.when(valid, f_sf_col(f, k - 1, n - k)).alias("p_value"),
    ).withColumn("significant", F.when(F.col("p_value").isNotNull(), F.col("p_value") < 0.05))


REGION_REVENUE_ANOVA_STATS_SQL = with_prepared(
    """, g AS (SELECT region, count(*) AS n_i, avg(revenue) AS m_i, var_pop(revenue) AS v_i
           FROM prepared WHERE region IS NOT NULL GROUP BY region),
t AS (SELECT count(*) AS k, sum(n_i) AS N, sum(n_i * m_i) / sum(n_i) AS m FROM g)
SELECT (sum(n_i * (m_i - m) * (m_i - m)) / (max(k) - 1)) / (sum(n_i * v_i) / (max(N) - max(k))) AS f_stat,
  CAST(max(k) - 1 AS BIGINT) AS df_between, CAST(max(N) - max(k) AS BIGINT) AS df_within
FROM g, t"""
)


def top_region_ztest(df: DataFrame) -> DataFrame:
    """One-sample two-sided z-test of the top region's mean revenue against the overall mean.

    The overall mean includes every prepared row (also rows without a region) and is
    treated as a known constant.  The region is picked from the same data, so the p-value
    is optimistic.
    """
    everyone = Window.partitionBy()
    overall = F.try_divide(F.sum(F.col("n_i") * F.col("m_i")).over(everyone), F.sum("n_i").over(everyone))
    top = (
        _group_moments(df, "revenue", "region")
        .withColumn("m", overall)
        .where("region is not null")
        .orderBy(F.desc("m_i"), "region")
        .limit(1)
    )
    # variance of the sample mean: the sample variance over n
    error = F.sqrt(F.try_divide(F.col("v_i"), F.col("n_i") - 1))
    z = F.when((F.col("n_i") >= 2) & (F.col("v_i") > 0), F.try_divide(F.col("m_i") - F.col("m"), error))
    return (
        top.select("region", F.col("n_i").alias("n"), z.alias("z_stat"))
        .withColumn("p_value", F.when(F.col("z_stat").isNotNull(), norm_two_sided_col(F.col("z_stat"))))
        .withColumn("significant", F.when(F.col("p_value").isNotNull(), F.col("p_value") < 0.05))
    )


TOP_REGION_ZTEST_STATS_SQL = with_prepared(
    """, best AS (SELECT region FROM prepared WHERE region IS NOT NULL GROUP BY region
              ORDER BY avg(revenue) DESC, region LIMIT 1)
SELECT p.region, CAST(count(*) AS BIGINT) AS n,
  (avg(p.revenue) - (SELECT avg(revenue) FROM prepared)) / (stddev_samp(p.revenue) / sqrt(count(*))) AS z_stat
FROM prepared p JOIN best USING (region) GROUP BY p.region"""
)


OLS_TERMS = ["unit_price", "quantity_sold", "discount_pct"]

_OLS_COEF_SCHEMA = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("coef", T.DoubleType()),
        T.StructField("std_err", T.DoubleType()),
        T.StructField("t_stat", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()),
        T.StructField("ci_low", T.DoubleType()),
        T.StructField("ci_high", T.DoubleType()),
    ]
)
_OLS_FIT_SCHEMA = T.StructType(
    [
        T.StructField("n", T.LongType()),
        T.StructField("r2", T.DoubleType()),
        T.StructField("adj_r2", T.DoubleType()),
        T.StructField("rank_deficient", T.BooleanType()),
    ]
)


def ols_moments(df: DataFrame, y: str = "revenue", xs: list[str] | None = None) -> DataFrame:
    """One row of sufficient statistics for least squares on complete cases.

    Means and population covariances of every pair of ``[xs..., y]`` come from one
    aggregation, so the fit needs a single pass whatever the row count.
    """
    xs = xs or OLS_TERMS
    names = xs + [y]
    rows = df
    for c in names:
        rows = rows.where(F.col(c).isNotNull())
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(F.col(c).cast("double")).alias(f"mean_{i}") for i, c in enumerate(names)]
    for i, j in itertools.combinations_with_replacement(range(len(names)), 2):
        aggs.append(F.covar_pop(F.col(names[i]).cast("double"), F.col(names[j]).cast("double")).alias(f"cov_{i}_{j}"))
    return rows.agg(*aggs)


def _solve(row: pd.Series, k: int) -> dict:
    """Least-squares solution from the moment row; NULL statistics when rank deficient."""
    n = int(row["n"])
    cov = np.empty((k + 1, k + 1))
    for i in range(k + 1):
        for j in range(i, k + 1):
            v = row[f"cov_{i}_{j}"]
            cov[i, j] = cov[j, i] = np.nan if v is None else float(v)
    means = np.array([row[f"mean_{i}"] for i in range(k + 1)], dtype=float)
    out = {"n": n, "fitted": False, "dependent": True}
    if n <= k or not np.all(np.isfinite(cov)):
        return out
    sxx = cov[:k, :k] * n
    sxy = cov[:k, k] * n
    syy = cov[k, k] * n
    scale = np.sqrt(np.diag(sxx))
    if np.any(scale <= 0):
        return out
    corr = sxx / np.outer(scale, scale)
    if np.linalg.matrix_rank(corr, tol=1e-10) < k:
        return out
    out["dependent"] = False
    if n == k + 1:  # the fit passes through every row and leaves nothing to test
        return out
    inv = np.linalg.inv(sxx)
    b = inv @ sxy
    intercept = means[k] - means[:k] @ b
    rss = max(syy - b @ sxy, 0.0)
    dof = n - k - 1
    sigma2 = rss / dof
    se_b = np.sqrt(np.maximum(np.diag(inv) * sigma2, 0.0))
    se_0 = float(np.sqrt(max(sigma2 * (1.0 / n + means[:k] @ inv @ means[:k]), 0.0)))
    r2 = 1.0 - rss / syy if syy > 0 else None
    out.update(
        fitted=True,
        coef=[float(intercept)] + [float(v) for v in b],
        se=[se_0] + [float(v) for v in se_b],
        dof=dof,
        r2=r2,
        adj_r2=None if r2 is None else 1.0 - (1.0 - r2) * (n - 1) / dof,
    )
    return out


def _coef_rows(terms: list[str]):
    k = len(terms)

    def run(batches):
        for pdf in batches:
            for _, row in pdf.iterrows():
                fit = _solve(row, k)
                names = ["intercept"] + terms
                if not fit["fitted"]:
                    yield pd.DataFrame({"term": names, **{c: [None] * len(names) for c in _OLS_COEF_SCHEMA.fieldNames()[1:]}})
                    continue
                crit = t_ppf(0.975, fit["dof"])
                recs = []
                for name, c, se in zip(names, fit["coef"], fit["se"]):
                    t = c / se if se > 0 else None
                    p = t_two_sided(t, fit["dof"]) if t is not None else None
                    recs.append((name, c, se, t, p, c - crit * se, c + crit * se))
                yield pd.DataFrame(recs, columns=_OLS_COEF_SCHEMA.fieldNames())

    return run


def _fit_rows(k: int):
    def run(batches):
        for pdf in batches:
            for _, row in pdf.iterrows():
                fit = _solve(row, k)
                yield pd.DataFrame(
                    [
                        (
                            fit["n"],
                            fit.get("r2"),
                            fit.get("adj_r2"),
                            fit["dependent"],
                        )
                    ],
                    columns=_OLS_FIT_SCHEMA.fieldNames(),
                )

    return run


def ols_coefficients(df: DataFrame, y: str = "revenue", xs: list[str] | None = None) -> DataFrame:
    """OLS with intercept: coefficient, standard error, t, p and 95% interval per term."""
    xs = xs or OLS_TERMS
    return ols_moments(df, y, xs).coalesce(1).mapInPandas(_coef_rows(xs), _OLS_COEF_SCHEMA)


def ols_fit(df: DataFrame, y: str = "revenue", xs: list[str] | None = None) -> DataFrame:
    """Rows used, R squared and adjusted R squared of the OLS fit, with a rank flag."""
    xs = xs or OLS_TERMS
    return ols_moments(df, y, xs).coalesce(1).mapInPandas(_fit_rows(len(xs)), _OLS_FIT_SCHEMA)


def trendline(df: DataFrame, x: str = "discount_pct", y: str = "profit_margin") -> DataFrame:
    """Least-squares line of ``y`` on ``x``: pairs used, slope, intercept and R squared."""
    xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
    one = df.agg(
        F.regr_count(yc, xc).alias("n"),
        F.regr_sxx(yc, xc).alias("_sxx"),
        F.regr_slope(yc, xc).alias("_slope"),
        F.regr_intercept(yc, xc).alias("_icpt"),
        F.regr_r2(yc, xc).alias("_r2"),
    )
    ok = (F.col("n") >= 2) & (F.col("_sxx") > 0)
    return one.select(
        "n",
        F.when(ok, F.col("_slope")).alias("slope"),
        F.when(ok, F.col("_icpt")).alias("intercept"),
        F.when(ok, F.col("_r2")).alias("r2"),
    )


DISCOUNT_MARGIN_TRENDLINE_FULL_SQL = with_prepared(
    "SELECT CAST(regr_count(profit_margin, discount_pct) AS BIGINT) AS n, regr_slope(profit_margin, discount_pct) AS slope, "
    "regr_intercept(profit_margin, discount_pct) AS intercept, regr_r2(profit_margin, discount_pct) AS r2 FROM prepared"
)


def qq_points(sample: DataFrame, col: str = "revenue") -> DataFrame:
    """Normal Q-Q points of a sample: sorted values against Filliben's median quantiles.

    The sample is small by construction (a fixed-size draw), so one ordered window over it
    is bounded.
    """
    vals = sample.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("observed"))
    ordered = Window.orderBy("observed")
    ranked = vals.withColumns(
        {"rank": F.row_number().over(ordered).cast("int"), "_m": F.count(F.lit(1)).over(Window.partitionBy(F.lit(1)))}
    )
    m = F.col("_m").cast("double")
    last = F.pow(F.lit(0.5), F.lit(1.0) / m)
    u = (
        F.when(F.col("rank") == F.col("_m"), last)
        .when(F.col("rank") == 1, F.lit(1.0) - last)
        .otherwise((F.col("rank") - F.lit(0.3175)) / (m + F.lit(0.365)))
    )
    return ranked.select("rank", norm_ppf_col(u).alias("theoretical"), "observed").orderBy("rank")


def qq_fit(points: DataFrame) -> DataFrame:
    """Least-squares line of observed on theoretical through Q-Q points, with end points."""
    o, t = F.col("observed"), F.col("theoretical")
    one = points.agg(
        F.regr_slope(o, t).alias("slope"),
        F.regr_intercept(o, t).alias("intercept"),
        F.regr_sxy(o, t).alias("_sxy"),
        F.regr_sxx(o, t).alias("_sxx"),
        F.regr_syy(o, t).alias("_syy"),
        F.min(t).alias("x_start"),
        F.max(t).alias("x_end"),
    )
    r = F.when((F.col("_sxx") > 0) & (F.col("_syy") > 0), F.col("_sxy") / F.sqrt(F.col("_sxx") * F.col("_syy")))
    return one.select(
        "slope",
        "intercept",
        r.alias("r"),
        "x_start",
        (F.col("intercept") + F.col("slope") * F.col("x_start")).alias("y_start"),
        "x_end",
        (F.col("intercept") + F.col("slope") * F.col("x_end")).alias("y_end"),
    )


def statistical_tests_summary(df: DataFrame) -> DataFrame:
    """Every test of the report in one table: statistic, degrees of freedom, p and verdict."""
    pearson = pearson_tests(df).select(
        F.lit("pearson").alias("test"),
        F.concat_ws("~", "col_a", "col_b").alias("subject"),
        F.col("r").alias("statistic"),
        (F.col("n") - 2).cast("bigint").alias("df1"),
        F.lit(None).cast("bigint").alias("df2"),
        "p_value",
    )
    av = anova(df).select(
        F.lit("anova").alias("test"),
        F.lit("revenue~region").alias("subject"),
        F.col("f_stat").alias("statistic"),
        F.col("df_between").alias("df1"),
        F.col("df_within").alias("df2"),
        "p_value",
    )
    z = top_region_ztest(df).select(
        F.lit("ztest").alias("test"),
        F.col("region").alias("subject"),
        F.col("z_stat").alias("statistic"),
        F.lit(None).cast("bigint").alias("df1"),
        F.lit(None).cast("bigint").alias("df2"),
        "p_value",
    )
    return pearson.unionByName(av).unionByName(z).withColumn(
        "significant", F.when(F.col("p_value").isNotNull(), F.col("p_value") < 0.05)
    )
