"""Helpers to compare a Spark result with rows from another engine."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ("locations", "shifts", "shift_sales", "shift_tips", "gazetteer", "station_features", "station_index",
          "station_daily", "station_overrides", "panel_export", "weather_files")


def duckdb_rows(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(records, columns) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def spark_rows(df, columns) -> list[tuple]:
    return rows_of([r.asDict() for r in df.collect()], columns)


def pandas_rows(pdf: pd.DataFrame, columns) -> list[tuple]:
    pdf = pdf.astype(object).where(pd.notna(pdf), None)
    return rows_of(pdf.to_dict("records"), columns)


def _close(a, b, rel=1e-9, abs_tol=1e-7) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got: list[tuple], want: list[tuple], columns, key_idx=None, rel=1e-9, abs_tol=1e-7):
    """Same multiset of rows, compared in key order with a float tolerance."""
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"

    def sort_key(r):
        idx = key_idx if key_idx is not None else range(len(r))
        return tuple((r[i] is None, str(type(r[i])), r[i] if r[i] is not None else 0) for i in idx)
    g, w = sorted(got, key=sort_key), sorted(want, key=sort_key)
    for a, b in zip(g, w):
        for i, c in enumerate(columns):
            assert _close(a[i], b[i], rel, abs_tol), f"column {c}: {a[i]!r} != {b[i]!r}\n got row  {a}\n want row {b}"
