"""Each query with reference SQL returns the same rows as that SQL run in DuckDB."""

import inspect
import os

import pytest

from oracle import duckdb_frame, same_rows
from orderlens.operators import  ranktests, stats
from orderlens.plans import jobs


@pytest.mark.parametrize("name", ["region_revenue_anova", "top_region_ztest"])
def test_region_statistics_match_reference_sql(spark, data_root, name):
    tables = os.path.join(data_root, "sf0.001")
    theirs = duckdb_frame(tables, getattr(stats, f"{name.upper()}_STATS_SQL"))
    ours = getattr(jobs, name)(spark, tables).toPandas()[list(theirs.columns)]
    assert same_rows(ours, theirs) is None


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_rank_statistics_match_reference_sql(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    theirs = duckdb_frame(tables, ranktests.REGION_REVENUE_RANK_TESTS_STATS_SQL)
    assert same_rows(jobs.region_revenue_rank_tests(spark, tables).toPandas()[list(theirs.columns)], theirs) is None
