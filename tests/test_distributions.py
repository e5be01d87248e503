"""Tail probabilities and quantiles against closed forms and Commons Math in Spark's JVM."""

import math

import pytest

from orderlens.functions.distributions import betainc, f_sf, norm_ppf, norm_sf, t_ppf, t_two_sided


def test_closed_forms():
    # t with one degree of freedom is Cauchy; with two, it has a simple closed form.
    for t in (0.1, 1.0, 3.0, 25.0):
        assert math.isclose(t_two_sided(t, 1), 1 - 2 * math.atan(t) / math.pi, rel_tol=1e-12)
        assert math.isclose(t_two_sided(t, 2), 1 - t / math.sqrt(2 + t * t), rel_tol=1e-10)
    assert math.isclose(norm_sf(1.959963984540054), 0.025, rel_tol=1e-12)
    assert math.isclose(norm_ppf(0.975), 1.959963984540054, rel_tol=1e-14)
    assert math.isclose(norm_ppf(1e-10), -6.361340902404056, rel_tol=1e-12)
    assert betainc(2, 3, 0.0) == 0.0 and betainc(2, 3, 1.0) == 1.0
    assert math.isclose(betainc(1, 1, 0.3), 0.3, rel_tol=1e-14)


@pytest.mark.parametrize("dof", [1, 2, 5, 30, 1000, 250000])
def test_against_commons_math(spark, dof):
    jvm = spark.sparkContext._jvm
    dist = jvm.org.apache.commons.math3.distribution
    td = dist.TDistribution(float(dof))
    for t in (0.05, 0.7, 2.0, 4.5):
        expected = 2 * (1 - td.cumulativeProbability(t))
        assert math.isclose(t_two_sided(t, dof), expected, rel_tol=1e-8, abs_tol=1e-13)
    assert math.isclose(t_ppf(0.975, dof), td.inverseCumulativeProbability(0.975), rel_tol=1e-8)
    fd = dist.FDistribution(3.0, float(dof))
    for f in (0.2, 1.0, 3.5):
        assert math.isclose(f_sf(f, 3, dof), 1 - fd.cumulativeProbability(f), rel_tol=1e-8, abs_tol=1e-13)
    nd = dist.NormalDistribution()
    for p in (1e-6, 0.01, 0.3, 0.5, 0.8, 0.999):
        assert math.isclose(norm_ppf(p), nd.inverseCumulativeProbability(p), rel_tol=1e-9, abs_tol=1e-12)
