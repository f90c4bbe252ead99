"""Reference SQL (DuckDB dialect) stating what a query returns, for tests.

Each ``sql/<query>.sql`` file reads the input tables as views named after
them and returns the query's rows.  Only queries whose result plain SQL can
state are covered; the clustering queries are tested against a brute-force
implementation instead.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def reference_sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
