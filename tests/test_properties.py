"""Properties that must hold for any input: exact quantiles, bucketed running sums, samples."""

import re

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from orderlens.operators.sampling import sample_rows


def hazen(values, p):
    x = np.sort(np.asarray(values, dtype=float))
    n = len(x)
    t = min(max(n * p - 0.5, 0.0), n - 1)
    lo, hi = int(np.floor(t)), int(np.ceil(t))
    return x[lo] + (t - lo) * (x[hi] - x[lo])


def test_sample_is_exact_size_and_partition_independent(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("order_id"), (F.col("id") % 7).cast("double").alias("revenue"))
    a = sample_rows(df, 300, 42, ["order_id", "revenue"]).toPandas()
    b = sample_rows(df.repartition(13), 300, 42, ["order_id", "revenue"]).toPandas()
    c = sample_rows(df, 300, 43, ["order_id", "revenue"]).toPandas()
    assert len(a) == 300 and a["order_id"].is_unique
    assert sorted(a["order_id"]) == sorted(b["order_id"])
    assert sorted(a["order_id"]) != sorted(c["order_id"])
    assert len(sample_rows(df, 10**6, 1, ["order_id"]).toPandas()) == 5000
