"""Rank tests between groups over values sorted by the cluster.

Equal values are folded per group first.  The rest is split into value ranges, each summed by one
task in sorted order; what a range needs from the ranges below it is only the size of every group
there.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.distributions import chi2_sf_col, norm_two_sided_col
from orderlens.plans.prepare import with_prepared
from orderlens.plans.scratch import stored

# Tasks carry this module's Python code with them, so workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STEP_ROWS = 4096


def _whole_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows in pieces that never part equal values."""
    held: pa.Table | None = None
    for batch in batches:
        for start in range(0, len(batch), STEP_ROWS):
            rows = pa.Table.from_batches([batch.slice(start, STEP_ROWS)])
            rows = pa.concat_tables([held, rows]) if held is not None else rows
            values = rows["value"].to_numpy()
            last = int(np.searchsorted(values, values[-1], "left"))
            if last:
                yield rows.slice(0, last)
            held = rows.slice(last)
    if held is not None:
        yield held


def _range_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of one value range, one row per ordered pair of its groups.

    ``wins`` counts pairs with the higher value in ``a``, equal ones half; ``mixed`` sums
    ``m_a(v)**2 * m_b(v)`` over all values, for ``m(v)`` rows of a group with value ``v``.  One row
    has in ``ties`` the summed cubes of how many rows share a value, the others 0.
    """
    names: dict[str, int] = {}
    below = np.zeros(0)
    wins, mixed, ties = np.zeros((0, 0)), np.zeros((0, 0)), 0.0
    for rows in _whole_values(batches):
        groups = rows["group"].to_pylist()
        for g in groups:
            names.setdefault(g, len(names))
        grow = len(names) - len(below)
        below, wins, mixed = np.pad(below, (0, grow)), np.pad(wins, (0, grow)), np.pad(mixed, (0, grow))
        values = rows["value"].to_numpy()
        at = np.concatenate([[0], np.cumsum(values[1:] != values[:-1])])
        m = np.zeros((at[-1] + 1, len(names)))
        m[at, [names[g] for g in groups]] = rows["n"].to_numpy()
        until = np.cumsum(m, axis=0)
        wins += m.T @ (below + until - m / 2)
        mixed += (m * m).T @ m
        below += until[-1]
        ties += (m.sum(axis=1) ** 3).sum()
    label = list(names)
    a, b = (i.ravel() for i in np.indices(wins.shape))
    pick = lambda index: pc.take(pa.array(label, pa.string()), pa.array(index))
    once = np.where(np.arange(len(a)) == 0, ties, 0.0)
    columns = [pick(a), pick(b), *map(pa.array, (below[a], wins.ravel(), mixed.ravel(), once))]
    yield pa.RecordBatch.from_arrays(columns, names=["a", "b", "n", "wins", "mixed", "ties"])


def pair_sums(df: DataFrame, value: str, by: str) -> DataFrame:
    """Per ordered pair of groups: ``n_a``, ``n_b``, ``wins``, ``mixed`` and ``ties`` over all values."""
    folded = (
        df.where(F.col(by).isNotNull() & F.col(value).isNotNull())
        .groupBy(F.col(by).alias("group"), F.col(value).cast("double").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ordered = folded.repartitionByRange("value").sortWithinPartitions("value")
    schema = "a string, b string, n double, wins double, mixed double, ties double"
    # the number of a partition gives the place of its range
    sums = ordered.mapInArrow(_range_sums, schema).withColumn("range", F.spark_partition_id())
    sums = stored(sums, "rank-ranges")
    sizes = sums.where("a = b").select(F.col("a").alias("group"), "range", "n")
    ranges = sizes.select("range").distinct()
    groups = sizes.groupBy("group").agg(F.sum("n").alias("total"))
    filled = groups.join(ranges).join(sizes, ["group", "range"], "left").fillna(0.0, ["n"])
    before = Window.partitionBy("group").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    lower = filled.withColumn("lower", F.coalesce(F.sum("n").over(before), F.lit(0.0)))
    left = lower.select(F.col("group").alias("a"), "range", F.col("n").alias("here"), F.col("total").alias("n_a"))
    right = lower.select(F.col("group").alias("b"), "range", "lower", F.col("total").alias("n_b"))
    inside = sums.select("a", "b", "range", "wins", "mixed", "ties")
    return (
        left.join(right, "range")
        .join(inside, ["a", "b", "range"], "left")
        .groupBy("a", "b")
        .agg(
            F.first("n_a").alias("n_a"),
            F.first("n_b").alias("n_b"),
            F.sum(F.coalesce("wins", F.lit(0.0)) + F.col("here") * F.col("lower")).alias("wins"),
            F.sum(F.coalesce("mixed", F.lit(0.0))).alias("mixed"),
            F.sum(F.coalesce("ties", F.lit(0.0))).alias("ties"),
        )
    )


def rank_tests(df: DataFrame, value: str = "revenue", by: str = "region") -> DataFrame:
    """Kruskal-Wallis over all groups and Mann-Whitney for every pair of them.

    Equal values share their mean rank, and both variances are corrected for ties.  Where all
    values compared are equal there is no p-value.  Empty with fewer than two groups.
    """
    pairs = stored(pair_sums(df, value, by), "rank-pairs")
    other = pairs.select(F.col("a").alias("b"), F.col("b").alias("a"), F.col("mixed").alias("back"))
    own = pairs.where("a = b").select("a", F.col("mixed").alias("cubes"))
    n = F.col("n_a") + F.col("n_b")
    tied = F.col("cubes") + F.col("cubes_b") + 3 * (F.col("mixed") + F.col("back"))  # sum of t**3 over the pair's values
    spread = F.col("n_a") * F.col("n_b") / 12 * (n + 1 - F.try_divide(tied - n, n * (n - 1)))
    z = F.when(tied < n * n * n, (F.col("wins") - F.col("n_a") * F.col("n_b") / 2) / F.sqrt(spread))
    two = (
        pairs.where("a < b")
        .join(other, ["a", "b"])
        .join(own, "a")
        .join(own.toDF("b", "cubes_b"), "b")
        .select(F.lit("mann_whitney").alias("test"), "a", "b", n.cast("long").alias("n"), F.col("wins").alias("statistic"), z.alias("z"))
        .select("*", F.when(F.col("z").isNotNull(), norm_two_sided_col(F.col("z"))).alias("p_value"))
        .drop("z")
    )
    # the mean rank sum of a group is its wins against everyone, itself included, plus half its size
    ranks = pairs.groupBy("a").agg(F.first("n_a").alias("n"), F.sum("wins").alias("wins"), F.sum("ties").alias("ties"))
    h = F.sum(F.pow(F.col("wins") - F.col("n") * F.col("all") / 2, F.lit(2.0)) / F.col("n"))
    everyone = Window.partitionBy()
    whole = ranks.withColumn("all", F.sum("n").over(everyone)).agg(
        h.alias("h"), F.first("all").alias("n"), F.count(F.lit(1)).alias("k"), F.sum("ties").alias("ties")
    )
    size = F.col("n")
    corrected = F.when(F.col("ties") < size * size * size, 12 * F.col("h") / (size * (size + 1)) / (1 - F.try_divide(F.col("ties") - size, size * size * size - size)))
    every = (
        whole.where("k >= 2")
        .select(F.lit("kruskal_wallis").alias("test"), F.lit("all").alias("a"), F.lit("all").alias("b"), size.cast("long").alias("n"), corrected.alias("statistic"), "k")
        .select("test", "a", "b", "n", "statistic", F.when(F.col("statistic").isNotNull(), chi2_sf_col(F.col("statistic"), F.col("k") - 1)).alias("p_value"))
    )
    return every.unionByName(two).select(
        "test", F.col("a").alias("group_a"), F.col("b").alias("group_b"), "n", "statistic", "p_value", (F.col("p_value") < 0.05).alias("significant")
    )


# Statistics only: DuckDB has no tail probabilities.
REGION_REVENUE_RANK_TESTS_STATS_SQL = with_prepared(
    """, o AS (SELECT region, revenue FROM prepared WHERE region IS NOT NULL),
r AS (SELECT region, rank() OVER (ORDER BY revenue) + (count(*) OVER (PARTITION BY revenue) - 1) / 2.0 AS mid,
        count(*) OVER (PARTITION BY revenue) AS t FROM o),
g AS (SELECT region, count(*) AS n, sum(mid) AS s FROM r GROUP BY region),
k AS (SELECT sum(CAST(t AS DOUBLE) * t - 1) AS ties, count(*)::DOUBLE AS n FROM r),
p AS (SELECT a.region AS group_a, b.region AS group_b, count(*) AS pairs,
        sum(CASE WHEN a.revenue > b.revenue THEN 1 WHEN a.revenue = b.revenue THEN 0.5 ELSE 0 END) AS u
      FROM o a JOIN o b ON a.region < b.region GROUP BY a.region, b.region)
SELECT 'kruskal_wallis' AS test, 'all' AS group_a, 'all' AS group_b, CAST(max(k.n) AS BIGINT) AS n,
  (12 / (max(k.n) * (max(k.n) + 1)) * sum(g.s * g.s / g.n) - 3 * (max(k.n) + 1))
    / (1 - max(k.ties) / (max(k.n) ** 3 - max(k.n))) AS statistic
FROM g, k
UNION ALL
SELECT 'mann_whitney', group_a, group_b, a.n + b.n, CAST(u AS DOUBLE)
FROM p JOIN g a ON a.region = group_a JOIN g b ON b.region = group_b"""
)
