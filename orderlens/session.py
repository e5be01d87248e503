"""Session settings the library's plans are tuned for.

Cleaning parses fifteen text columns in one projection.  Whole-stage code generation
turns that projection into a single Java method far above HotSpot's 8000-byte limit for
JIT compilation, so the JVM would interpret it row by row.  With ``hugeMethodLimit`` at
8000, Spark runs such a stage with its split, compiled projections instead (about twice
as fast per task); stages of ordinary size keep whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession, overrides: dict[str, str] | None = None) -> SparkSession:
    """Apply :data:`RECOMMENDED_CONF` (then ``overrides``) to a running session's SQL settings."""
    for key, value in {**RECOMMENDED_CONF, **(overrides or {})}.items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def cleaning_settings(spark: SparkSession, overrides: dict[str, str] | None = None) -> Iterator[None]:
    """Run a block that cleans whole exports with the compiled projections, whatever the session's own setting.

    ``overrides`` holds further SQL settings for the block; the session's values are put back afterwards.
    """
    values = {"spark.sql.codegen.hugeMethodLimit": RECOMMENDED_CONF["spark.sql.codegen.hugeMethodLimit"], **(overrides or {})}
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
