"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["rating_events", "rating_lines", "title_files", "user_factor_cells",
          "title_factor_cells", "score_requests"]
SQL_DIR = os.path.join(os.path.dirname(__file__), "..", "tilefactor", "plans", "sql")
STREAM_SQL_DIR = os.path.join(os.path.dirname(__file__), "..", "tilefactor", "streaming", "sql")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def oracle_rows(base_dir: str, name: str) -> pd.DataFrame:
    path = os.path.join(SQL_DIR, f"{name}.sql")
    if not os.path.exists(path):
        path = os.path.join(STREAM_SQL_DIR, f"{name}.sql")
    with open(path) as fh:
        sql = fh.read()
    return duck(base_dir).execute(sql).df()


def _norm(v):
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        if v.is_integer() and abs(v) < 2 ** 53:
            return int(v)
        return float(f"{v:.7g}")
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).tz_localize(None).isoformat() if pd.Timestamp(v).tzinfo else pd.Timestamp(v).isoformat()
    return v


def _close(a, b, tol):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def _missing(v) -> bool:
    return v is None or v is pd.NaT or v is pd.NA


def rows_of(df: pd.DataFrame, columns) -> list:
    out = []
    for rec in df[list(columns)].astype(object).itertuples(index=False):
        # pandas turns a null float into NaN on one side only, so both read as "nan" here
        out.append(tuple("nan" if _missing(v) else _norm(v) for v in rec))
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-6) -> None:
    """Multiset equality of two frames on the expected columns, floats within ``tol``."""
    cols = list(expected.columns)
    assert list(actual.columns) == cols, (list(actual.columns), cols)
    a = sorted(rows_of(actual, cols), key=repr)
    e = sorted(rows_of(expected, cols), key=repr)
    assert len(a) == len(e), (len(a), len(e))
    bad = [(x, y) for x, y in zip(a, e) if not _close(x, y, tol)]
    assert not bad, bad[:5]
