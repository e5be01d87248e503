"""Helpers to compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "order_lines",
    "workbooks",
    "sheet_cells",
    "sample_presets",
    "funnel_stages",
]


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with each Parquet table of ``tables_dir`` as a view."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else str(v)) for v in row)


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.itertuples(index=False)), key=_key)


def same_rows(a: pd.DataFrame, b: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-6) -> str | None:
    """None when both frames hold the same multiset of rows (floats within tolerance)."""
    if list(a.columns) != list(b.columns):
        return f"columns differ: {list(a.columns)} vs {list(b.columns)}"
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    ra, rb = rows_of(a), rows_of(b)
    for x, y in zip(ra, rb):
        for cx, cy in zip(x, y):
            if isinstance(cx, float) and isinstance(cy, (float, int)) and cy is not None:
                if not math.isclose(cx, float(cy), rel_tol=rel, abs_tol=abs_tol):
                    return f"value differs: {x} vs {y}"
            elif isinstance(cy, float) and isinstance(cx, int):
                if not math.isclose(float(cx), cy, rel_tol=rel, abs_tol=abs_tol):
                    return f"value differs: {x} vs {y}"
            elif cx != cy:
                return f"value differs: {x} vs {y}"
    return None
