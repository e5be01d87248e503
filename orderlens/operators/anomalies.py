"""Unusual orders by an isolation forest over the five measures.

The trees need only a small random sample of orders, whatever the size of the table.  They are
grown here and sent to the tasks, which score every order.
"""

from __future__ import annotations

import sys
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.sampling import sample_rows
from orderlens.schema import MEASURES

# Tasks carry this module's Python code with them, so workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TREES = 200
TREE_ROWS = 256
STEP_ROWS = 2048


def average_path(n: int) -> float:
    """Mean depth of an unsuccessful search among ``n`` values."""
    return 2 * float((1 / np.arange(1, n)).sum()) - 2 * (n - 1) / n if n > 1 else 0.0


class Forest(NamedTuple):
    """Nodes of all trees in flat arrays; a leaf points to itself.

    ``depth`` is the path length of an order that ends in a node.
    """

    measure: np.ndarray
    cut: np.ndarray
    below: np.ndarray
    above: np.ndarray
    depth: np.ndarray
    roots: np.ndarray
    height: int
    usual: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1, higher for rows that fewer splits set apart; NaN where a measure is missing or infinite."""
        found = np.full(len(rows), np.nan)
        whole = np.flatnonzero(np.isfinite(rows).all(axis=1))
        for start in range(0, len(whole), STEP_ROWS):
            some = rows[whole[start : start + STEP_ROWS]]
            at = np.broadcast_to(self.roots, (len(some), len(self.roots)))
            for _ in range(self.height):
                at = np.where(np.take_along_axis(some, self.measure[at], axis=1) < self.cut[at], self.below[at], self.above[at])
            found[whole[start : start + STEP_ROWS]] = 2 ** (-self.depth[at].mean(axis=1) / self.usual)
        return found


def grow(sample: np.ndarray, seed: int, trees: int = TREES, tree_rows: int = TREE_ROWS) -> Forest | None:
    """A forest from sampled rows; nothing with fewer than two rows."""
    if len(sample) < 2:
        return None
    rng = np.random.default_rng(seed)
    size = min(tree_rows, len(sample))
    height = int(np.ceil(np.log2(size)))
    apart = len(sample) >= trees * size
    nodes: list[list[float]] = []

    def split(rows: np.ndarray, depth: int) -> int:
        at = len(nodes)
        nodes.append([0, np.inf, at, at, depth + average_path(len(rows))])
        low, high = rows.min(axis=0), rows.max(axis=0)
        varied = np.flatnonzero(high > low)
        if depth < height and len(varied):
            measure = rng.choice(varied)
            cut = rng.uniform(low[measure], high[measure])
            left = rows[:, measure] < cut
            if left.any() and not left.all():
                nodes[at][:4] = [measure, cut, split(rows[left], depth + 1), split(rows[~left], depth + 1)]
        return at

    roots = []
    for t in range(trees):
        rows = sample[t * size : (t + 1) * size] if apart else sample[rng.choice(len(sample), size, replace=False)]
        roots.append(split(rows, 0))
    measure, cut, below, above, depth = (np.array(c) for c in zip(*nodes, strict=True))
    ints = (c.astype(np.int64) for c in (measure, below, above))
    measure, below, above = ints
    return Forest(measure, cut, below, above, depth, np.array(roots), height, average_path(size))


def order_anomalies(orders: DataFrame, seed: int = 42, identity: tuple[str, ...] = ()) -> DataFrame:
    """Every order with its measures and anomaly score, NULL where a measure is missing or infinite.

    ``identity`` names the columns that tell orders apart, for sampling.
    """
    finite = orders
    for c in MEASURES:
        finite = finite.where((F.abs(c) < float("inf")) & ~F.isnan(c))
    sample = sample_rows(finite, TREES * TREE_ROWS, seed, MEASURES, identity=identity).toPandas().to_numpy(float)
    forest = grow(sample, seed)

    def score(*measures: pd.Series) -> pd.Series:
        return pd.Series(forest.scores(np.stack([m.to_numpy(float) for m in measures], axis=1)))

    found = F.pandas_udf(score, "double")(*MEASURES) if forest else F.lit(None).cast("double")
    return orders.select("order_id", *MEASURES, F.nanvl(found, F.lit(None).cast("double")).alias("score"))
