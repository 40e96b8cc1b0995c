"""Order-insensitive comparison of a Spark result with an expected pandas frame."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

from clientele.sources.raw import RAW_TABLES


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in (*RAW_TABLES, "customer_snapshots", "segment_catalog"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row: tuple) -> tuple:
    return tuple((v is None, str(round(v, 6)) if isinstance(v, float) else str(v)) for v in row)


def _same(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-9) -> None:
    """Same column names and the same multiset of rows, floats within ``tol``."""
    cols = list(actual.columns)
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    a = sorted(_rows(actual, cols), key=_key)
    e = sorted(_rows(expected, cols), key=_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    bad = []
    for ra, re_ in zip(a, e):
        if not all(_same(x, y, tol) for x, y in zip(ra, re_)):
            bad.append((ra, re_))
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
