"""Tail probabilities and quantiles of the normal, Student t and F distributions.

Spark has no ``erf`` or incomplete beta function, so these run as vectorised pandas UDFs
over already aggregated rows (a handful per query).  The code is plain Python: the normal
tail uses ``math.erfc``; t and F tails use the regularized incomplete beta function,
evaluated by a continued fraction with the modified Lentz method; the inverse normal is
Wichura's algorithm AS 241 (1988); the t quantile inverts the t tail by bisection.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Python code from this module runs on executors; ship it with the task so workers
# need only pandas and NumPy, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EPS = 1e-15
_TINY = 1e-300

# Beyond these degrees of freedom log-gamma differences lose precision; the limits are exact to 1e-6.
LARGE_DF = 1e9


def _beta_continued_fraction(a: float, b: float, x: float) -> float:
    """Continued fraction for the incomplete beta function (modified Lentz)."""
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        step = d * c
        h *= step
        if abs(step - 1.0) < _EPS:
            return h
    raise ArithmeticError(f"incomplete beta did not converge for a={a}, b={b}, x={x}")


def betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    front = math.exp(log_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_continued_fraction(a, b, x) / a
    return 1.0 - front * _beta_continued_fraction(b, a, 1.0 - x) / b


def norm_sf(z: float) -> float:
    """Upper tail P(Z > z) of the standard normal."""
    return 0.5 * math.erfc(z / math.sqrt(2.0))


def chi2_sf(x: float, k: int) -> float:
    """Upper tail P(X > x) of the chi-squared distribution with ``k`` degrees of freedom."""
    half, a = x / 2, (k % 2) / 2
    total = math.erfc(math.sqrt(half)) if a else 0.0
    term = math.exp(-half) * half**a / math.gamma(a + 1)
    while a < k / 2:
        total += term
        a += 1
        term *= half / a
    return total


def t_two_sided(t: float, df: float) -> float:
    """Two-sided tail P(|T| > |t|) of Student's t with ``df`` degrees of freedom."""
    if math.isinf(t):
        return 0.0
    if df > LARGE_DF:
        density = math.exp(-t * t / 2) / math.sqrt(2 * math.pi)
        return 2 * (norm_sf(abs(t)) + density * abs(t) * (t * t + 1) / (4 * df))
    x = df / (df + t * t)
    return betainc(df / 2.0, 0.5, x)


def f_sf(f: float, d1: float, d2: float) -> float:
    """Upper tail P(F > f) of the F distribution with (d1, d2) degrees of freedom."""
    if f <= 0.0:
        return 1.0
    if math.isinf(f):
        return 0.0
    if d2 > LARGE_DF and d1 == int(d1) and d1 <= 1000:
        return chi2_sf(d1 * f, int(d1))
    x = d2 / (d2 + d1 * f)
    return betainc(d2 / 2.0, d1 / 2.0, x)


def norm_ppf(p: float) -> float:
    """Standard normal quantile (Wichura, AS 241, double precision)."""
    if p <= 0.0:
        return -math.inf
    if p >= 1.0:
        return math.inf
    q = p - 0.5
    if abs(q) <= 0.425:
        r = 0.180625 - q * q
        num = (((((((2509.0809287301226727 * r + 33430.575583588128105) * r + 67265.770927008700853) * r
                   + 45921.953931549871457) * r + 13731.693765509461125) * r + 1971.5909503065514427) * r
                 + 133.14166789178437745) * r + 3.387132872796366608)
        den = (((((((5226.495278852545925 * r + 28729.085735721942674) * r + 39307.89580009271061) * r
                   + 21213.794301586595867) * r + 5394.1960214247511077) * r + 687.1870074920579083) * r
                 + 42.313330701600911252) * r + 1.0)
        return q * num / den
    r = p if q < 0 else 1.0 - p
    r = math.sqrt(-math.log(r))
    if r <= 5.0:
        r -= 1.6
        num = (((((((7.7454501427834140764e-4 * r + 0.0227238449892691845833) * r + 0.24178072517745061177) * r
                   + 1.27045825245236838258) * r + 3.64784832476320460504) * r + 5.7694972214606914055) * r
                 + 4.6303378461565452959) * r + 1.42343711074968357734)
        den = (((((((1.05075007164441684324e-9 * r + 5.475938084995344946e-4) * r + 0.0151986665636164571966) * r
                   + 0.14810397642748007459) * r + 0.68976733498510000455) * r + 1.6763848301838038494) * r
                 + 2.05319162663775882187) * r + 1.0)
    else:
        r -= 5.0
        num = (((((((2.01033439929228813265e-7 * r + 2.71155556874348757815e-5) * r + 0.0012426609473880784386) * r
                   + 0.026532189526576123093) * r + 0.29656057182850489123) * r + 1.7848265399172913358) * r
                 + 5.4637849111641143699) * r + 6.6579046435011037772)
        den = (((((((2.04426310338993978564e-15 * r + 1.4215117583164458887e-7) * r + 1.8463183175100546818e-5) * r
                   + 7.868691311456132591e-4) * r + 0.0148753612908506148525) * r + 0.13692988092273580531) * r
                 + 0.59983220655588793769) * r + 1.0)
    x = num / den
    return -x if q < 0 else x


def t_ppf(p: float, df: float) -> float:
    """Quantile of Student's t for ``p`` in (0.5, 1), by bisection on the tail."""
    if not 0.0 < p < 1.0:
        return math.nan
    if p < 0.5:
        return -t_ppf(1.0 - p, df)
    if p == 0.5:
        return 0.0
    target = 2.0 * (1.0 - p)
    lo, hi = 0.0, 1.0
    while t_two_sided(hi, df) > target:
        hi *= 2.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_two_sided(mid, df) > target:
            lo = mid
        else:
            hi = mid
        if hi - lo <= 1e-14 * max(1.0, hi):
            break
    return 0.5 * (lo + hi)


def _vectorise(fn, *series: pd.Series) -> pd.Series:
    out = []
    for values in zip(*series):
        if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in values):
            out.append(None)
        else:
            out.append(fn(*[float(v) for v in values]))
    return pd.Series(out, dtype="float64")


@F.pandas_udf(T.DoubleType())
def _t_two_sided_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    return _vectorise(t_two_sided, t, df)


@F.pandas_udf(T.DoubleType())
def _f_sf_udf(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    return _vectorise(f_sf, f, d1, d2)


@F.pandas_udf(T.DoubleType())
def _chi2_sf_udf(x: pd.Series, k: pd.Series) -> pd.Series:
    return _vectorise(lambda v, d: chi2_sf(v, int(d)), x, k)


@F.pandas_udf(T.DoubleType())
def _norm_two_sided_udf(z: pd.Series) -> pd.Series:
    return _vectorise(lambda v: 2.0 * norm_sf(abs(v)), z)


@F.pandas_udf(T.DoubleType())
def _norm_ppf_udf(p: pd.Series) -> pd.Series:
    return _vectorise(norm_ppf, p)


@F.pandas_udf(T.DoubleType())
def _t_ppf_udf(p: pd.Series, df: pd.Series) -> pd.Series:
    return _vectorise(t_ppf, p, df)


@F.pandas_udf(T.StringType())
def _sci4_udf(x: pd.Series) -> pd.Series:
    return pd.Series([None if v is None or np.isnan(v) else f"{v:.4e}" for v in x], dtype="object")


def t_two_sided_col(t: Column, df: Column) -> Column:
    """Column: two-sided Student-t tail probability."""
    return _t_two_sided_udf(t.cast("double"), df.cast("double"))


def f_sf_col(f: Column, d1: Column, d2: Column) -> Column:
    """Column: upper tail of the F distribution."""
    return _f_sf_udf(f.cast("double"), d1.cast("double"), d2.cast("double"))


def chi2_sf_col(x: Column, k: Column) -> Column:
    """Column: upper tail of the chi-squared distribution."""
    return _chi2_sf_udf(x.cast("double"), k.cast("double"))


def norm_two_sided_col(z: Column) -> Column:
    """Column: two-sided standard normal tail ``2 (1 - Phi(|z|))``."""
    return _norm_two_sided_udf(z.cast("double"))


def norm_ppf_col(p: Column) -> Column:
    """Column: standard normal quantile."""
    return _norm_ppf_udf(p.cast("double"))


def t_ppf_col(p: Column, df: Column) -> Column:
    """Column: Student-t quantile."""
    return _t_ppf_udf(p.cast("double"), df.cast("double"))


def scientific4_col(x: Column) -> Column:
    """Column: ``x`` in scientific notation with four decimals, rounded as Python does."""
    return _sci4_udf(x.cast("double"))
