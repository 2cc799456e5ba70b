"""Comparing a Spark result with a DuckDB result, ignoring row order."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("ad_pages", "advert_feed", "feed_sellers", "drop_files", "drop_rows", "raw_listings")


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        if pd.isna(v):
            return None
        if (v.hour, v.minute, v.second, v.microsecond) == (0, 0, 0, 0):
            return v.date().isoformat()
        return pd.Timestamp(v).tz_localize(None).isoformat() if getattr(v, "tzinfo", None) else v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if v is pd.NaT:
        return None
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(row):
    return tuple("" if v is None else (f"{v:.6g}" if isinstance(v, float) else str(v)) for v in row)


def _rows(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, tol: float = 1e-9, ordered: bool = False) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    g, e = _rows(got, cols), _rows(expected, cols)
    assert len(g) == len(e), f"row counts differ: got {len(g)}, expected {len(e)}"
    if not ordered:
        g, e = sorted(g, key=_sort_key), sorted(e, key=_sort_key)
    for i, (rg, re_) in enumerate(zip(g, e)):
        if not all(_close(a, b, tol) for a, b in zip(rg, re_)):
            raise AssertionError(f"row {i} differs:\n got      {rg}\n expected {re_}")
