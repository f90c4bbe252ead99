"""Test inputs read straight from the parquet tables with pandas/DuckDB."""

from __future__ import annotations

import numpy as np
import pandas as pd

from panelhac.plans.reference_sql import reference_sql
from tests.helpers import duck


def valid_points(base: str) -> pd.DataFrame:
    """Valid panel rows in point order with row ids, from the reference SQL."""
    df = duck(reference_sql("index_panel_rows"), base)
    return df.sort_values(["year", "row_id"]).reset_index(drop=True)


def by_group(df: pd.DataFrame, group: str):
    for key, part in df.groupby(group, sort=True):
        yield key, part.reset_index(drop=True)


def features(part: pd.DataFrame, cols) -> np.ndarray:
    return part[list(cols)].to_numpy(np.float64)
