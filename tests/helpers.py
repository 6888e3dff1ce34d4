"""Comparison helpers for query results."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duck_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every stored table registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, (str, bytes))
                                        and getattr(v, "ndim", 0) > 0):
        return [_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v)]
    if isinstance(v, pd.Timestamp):
        return v.tz_convert(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(pdf: pd.DataFrame, key: list[str]) -> dict:
    cols = list(pdf.columns)
    out = {}
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        row = {c: _norm(v) for c, v in zip(cols, rec)}
        out[tuple(row[k] for k in key)] = row
    return out


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str], rel: float = 1e-9) -> None:
    """Same keys and, per key, equal values (doubles within a relative tolerance)."""
    a, e = rows_of(actual, key), rows_of(expected, key)
    assert len(a) == len(actual), "duplicate keys in the query result"
    assert set(a) == set(e), f"keys differ: only in result {sorted(set(a) - set(e))[:5]}, only expected {sorted(set(e) - set(a))[:5]}"
    for k, row in e.items():
        got = a[k]
        for c, want in row.items():
            have = got[c]
            if isinstance(want, float) and isinstance(have, float):
                assert math.isclose(have, want, rel_tol=rel, abs_tol=1e-9), (k, c, have, want)
            else:
                assert have == want, (k, c, have, want)
