"""Helpers for comparing Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck_query(root: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every ``*.parquet`` table under ``root`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    table = con.sql(sql).to_arrow_table()
    return pd.DataFrame(table.to_pylist(maps_as_pydicts="strict"), columns=table.column_names, dtype=object)


def spark_frame(df) -> pd.DataFrame:
    """Rows of a Spark DataFrame as Python objects, so long integers stay exact."""
    rows = [r.asDict(recursive=True) for r in df.collect()]
    return pd.DataFrame(rows, columns=df.columns, dtype=object)


def _norm(v):
    """Comparable form of a cell; NaN and null stay different."""
    if isinstance(v, np.ndarray) and v.ndim == 0:
        v = v.item()
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=True)
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_norm(x) for x in v]
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in sorted(v.items())}
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, (float, np.floating)) and math.isnan(v):
        return "NaN"
    if isinstance(v, (pd.Timestamp, np.datetime64, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.value
    if isinstance(v, np.generic):
        return v.item()
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in rec) for rec in df[columns].itertuples(index=False, name=None)]


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        if not (isinstance(a, list) and isinstance(b, list)) or len(a) != len(b):
            return False
        return all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, dict) or isinstance(b, dict):
        return a == b
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return False
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def _key(row):
    return tuple((x is None, str(x) if isinstance(x, (list, dict)) else x) for x in row)


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, key: list[str] | None = None, tol: float = 1e-9):
    """Same columns, same number of rows and equal rows (floats within ``tol``),
    irrespective of row order."""
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    cols = list(got.columns)
    g = rows_of(got, cols)
    w = rows_of(want, cols)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    idx = [cols.index(k) for k in key] if key else None

    def sk(r):
        if idx is not None:
            return _key([r[i] for i in idx])
        return _key([x if not isinstance(x, float) else round(x, 6) for x in r])

    g.sort(key=sk)
    w.sort(key=sk)
    bad = []
    for a, b in zip(g, w):
        if not all(_close(x, y, tol) for x, y in zip(a, b)):
            bad.append((a, b))
    assert not bad, f"{len(bad)} rows differ, first: got {bad[0][0]} want {bad[0][1]}"
