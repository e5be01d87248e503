"""Reproducible fixed-size samples without replacement.

Rows are ordered by a seeded 64-bit hash of their identity and the first ``n`` are kept.  Spark plans this as ``TakeOrderedAndProject``: every task keeps only its ``n``
best rows, so the sample costs one scan and never gathers more than ``n`` rows per task.
The hash depends only on the row, so the same seed and input give the same sample under
any partitioning, and every row has the same chance to be drawn.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SAMPLE_COLUMNS = ["order_id", "quantity_sold", "unit_price", "discount_pct", "total_sales", "profit_margin", "revenue"]


def sample_rows(
    df: DataFrame,
    n: int,
    seed: int,
    cols: list[str] | None = None,
    require: list[str] | tuple[str, ...] = (),
    identity: tuple[str, ...] = (),
) -> DataFrame:
    """Exactly ``min(n, eligible rows)`` rows drawn without replacement, projected to ``cols``.

    Eligible rows have no NULL in any ``require`` column.  ``identity`` names the columns that
    tell rows apart; without it the whole row does, which makes the sample read every column.
    Ties are broken by the returned columns, so tied rows are interchangeable.
    """
    cols = list(cols or DEFAULT_SAMPLE_COLUMNS)
    rows = df
    for c in require:
        rows = rows.where(F.col(c).isNotNull())
    key = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in identity or df.columns])
    return rows.orderBy(key, *[F.asc_nulls_first(c) for c in cols]).limit(int(n)).select(*cols)


@dataclass(frozen=True)
class SamplePreset:
    """A named sample: size, seed, kept columns and columns required to be present."""

    name: str
    size: int
    seed: int
    columns: tuple[str, ...]
    required: tuple[str, ...]


def load_presets(presets: DataFrame) -> dict[str, SamplePreset]:
    """Read the small preset table (one row per preset) into a dictionary."""
    out = {}
    for r in presets.select("preset", "sample_size", "sample_seed", "columns", "required").collect():
        out[r["preset"]] = SamplePreset(
            r["preset"], int(r["sample_size"]), int(r["sample_seed"]), tuple(r["columns"]), tuple(r["required"] or ())
        )
    return out


def preset_sample(df: DataFrame, preset: SamplePreset, identity: tuple[str, ...] = ()) -> DataFrame:
    """The sample a preset describes."""
    return sample_rows(df, preset.size, preset.seed, list(preset.columns), preset.required, identity)
