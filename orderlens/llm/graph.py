"""Connected components by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.storage import settle


def _both(stars: DataFrame, low: str, high: str) -> DataFrame:
    """Two links for every row: ``(u, low)`` and ``(v, high)``."""
    ends = F.array(F.struct(F.col("u"), F.col(low).alias("v")), F.struct(F.col("v").alias("u"), F.col(high).alias("v")))
    return stars.select(F.explode(ends).alias("link")).select("link.*")


def _unfinished(stars: DataFrame) -> bool:
    """Whether a node hangs on two others, or hangs on one while others hang on it."""
    ends = F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("up")), F.struct(F.col("v").alias("node"), F.lit(0).alias("up")))
    nodes = stars.select(F.explode(ends).alias("end")).groupBy("end.node").agg(F.sum("end.up").alias("up"), F.count("*").alias("n"))
    return not nodes.where("up > 1 or (up = 1 and n > 1)").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """One row ``(node, component)`` per linked node; a component is named by its smallest node.

    ``links`` has the integer columns ``a`` and ``b``; order, repeats and self-links do not
    matter.  Every round hangs the neighbours of each node on its smallest one, first the
    larger neighbours, then the smaller, so long chains shrink to stars in few rounds.
    """
    stars = settle(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct())
    while _unfinished(stars):
        both = _both(stars, "v", "u")
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        stars = settle(_both(large.join(least, "u"), "m", "m").where("u <> v").distinct())
    return _both(stars, "v", "v").distinct().toDF("node", "component")
