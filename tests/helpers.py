"""Comparison helpers: DuckDB statements over the raw tables, and frame equality."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["datasets", "libsvm_lines", "csv_lines", "matrix_rows", "fold_masks", "models",
          "model_centers", "scored_rows", "lineitem", "documents", "labels"]


def duckdb_query(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _close(a, b, rel, abs_tol) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if b is None or (isinstance(b, float) and math.isnan(b)):
        return False
    if isinstance(a, (list, np.ndarray)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def _norm(v):
    if v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.ndarray):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, list):
        return [_norm(x) for x in v]
    if isinstance(v, np.generic):
        return v.item()
    return v


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str],
                        rel: float = 1e-9, abs_tol: float = 1e-12) -> None:
    """Same key set and, per key, the same values within tolerance."""
    assert sorted(actual.columns) == sorted(expected.columns), (list(actual.columns), list(expected.columns))
    a = {tuple(_norm(r[k]) for k in keys): r for _, r in actual.iterrows()}
    e = {tuple(_norm(r[k]) for k in keys): r for _, r in expected.iterrows()}
    assert len(a) == len(actual), "duplicate keys in result"
    missing = set(e) - set(a)
    extra = set(a) - set(e)
    assert not missing and not extra, (list(missing)[:5], list(extra)[:5])
    bad = []
    for k, row in e.items():
        for c in expected.columns:
            if not _close(_norm(a[k][c]), _norm(row[c]), rel, abs_tol):
                bad.append((k, c, _norm(a[k][c]), _norm(row[c])))
    assert not bad, bad[:5]
