"""Values at the edge of what the cleaning, labels and statistics accept; all made up."""

import math

from pyspark.sql import functions as F

from orderlens.functions.distributions import f_sf, norm_sf, t_two_sided
from orderlens.functions.formatting import currency
from orderlens.functions.parsing import parse_timestamp
from orderlens.operators.stats import ols_fit


def test_second_sixty_is_no_time(spark):
    df = spark.createDataFrame([("2021-12-31 23:59:60",), ("2021-12-31 23:59:59",)], "t string")
    assert [r.x is None for r in df.select(parse_timestamp("t").alias("x")).collect()] == [True, False]


def test_a_date_followed_by_a_line_separator_is_no_date(spark):
    # Only the white space that is trimmed may follow a date.
    df = spark.createDataFrame([("2020-01-01\u0085",), ("2020-01-01 10:00:00\u2028",), ("2020-01-01\n",)], "t string")
    assert [r.x is None for r in df.select(parse_timestamp("t").alias("x")).collect()] == [True, True, False]


def test_rank_flag_means_dependent_predictors(spark):
    rows = [(1.0, 0.0, 0.0, 1.0), (0.0, 1.0, 0.0, 2.0), (0.0, 0.0, 1.0, 3.0), (0.0, 0.0, 0.0, 4.0)]
    few = spark.createDataFrame(rows, "a double, b double, c double, y double")
    assert ols_fit(few, "y", ["a", "b", "c"]).first().rank_deficient is False
    same = few.unionByName(few).withColumn("b", F.col("a") * 2)
    assert ols_fit(same, "y", ["a", "b", "c"]).first().rank_deficient is True


def test_negative_amount_keeps_its_sign_after_the_currency(spark):
    assert spark.range(1).select(currency(F.lit(-1234.5), 0)).first()[0] == "$-1,234"


def test_tails_meet_their_limits_at_many_degrees_of_freedom():
    for df in (1e8, 1e10, 1e13):
        assert math.isclose(t_two_sided(2.5, df), 2 * norm_sf(2.5), rel_tol=1e-6)
        assert math.isclose(f_sf(3.0, 4, df), 7 * math.exp(-6), rel_tol=1e-6)
        assert math.isclose(f_sf(4.0, 1, df), 2 * norm_sf(2.0), rel_tol=1e-6)
