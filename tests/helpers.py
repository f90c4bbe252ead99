"""Shared test helpers: test data location, DuckDB reference runs and row comparison."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "emission_wide", "output_wide", "panel_text", "area_codes", "name_overrides", "world_areas",
    "customer", "orders", "nation", "region", "embeddings",
]


def data_dir(scale: str) -> str:
    """Folder of one scale's tables, below the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(sql: str, base: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _key(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return (0, "")
    if isinstance(v, float):
        return (1, f"{v:.9g}")
    return (1, str(v))


def _rows(df: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(None if (x is None or (isinstance(x, float) and math.isnan(x))) or x is pd.NA else x for x in rec))
    return out


def same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-12) -> str | None:
    """None when both frames hold the same multiset of rows (floats within tolerance);
    otherwise a short description of the first difference."""
    cols = list(expected.columns)
    if list(actual.columns) != cols:
        return f"columns differ: {list(actual.columns)} vs {cols}"
    if len(actual) != len(expected):
        return f"row counts differ: {len(actual)} vs {len(expected)}"
    a = sorted(_rows(actual, cols), key=lambda r: tuple(_key(v) for v in r))
    e = sorted(_rows(expected, cols), key=lambda r: tuple(_key(v) for v in r))
    for ra, re_ in zip(a, e):
        for va, ve in zip(ra, re_):
            if va is None or ve is None:
                if not (va is None and ve is None):
                    return f"null mismatch: {ra} vs {re_}"
            elif isinstance(ve, (float, np.floating)) or isinstance(va, (float, np.floating)):
                fa, fe = float(va), float(ve)
                if math.isinf(fa) or math.isinf(fe):
                    if fa != fe:
                        return f"value mismatch: {ra} vs {re_}"
                elif not math.isclose(fa, fe, rel_tol=rel, abs_tol=abs_tol):
                    return f"value mismatch: {ra} vs {re_}"
            elif va != ve:
                return f"value mismatch: {ra} vs {re_}"
    return None
