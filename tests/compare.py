"""Comparing Spark results with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["card_accounts", "account_lines", "statement_events", "score_log", "code_domains"]


def duckdb_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float | np.floating):
        f = float(v)
        if math.isnan(f):
            return None
        if f.is_integer() and abs(f) < 2**53:
            return int(f)
        return round(f, digits) + 0.0
    if isinstance(v, bool | np.bool_):
        return bool(v)
    if isinstance(v, int | np.integer):
        return int(v)
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if v.time() == dt.time(0):
            return v.date()
        return v
    if v is pd.NaT:
        return None
    return v


def normalise(df: pd.DataFrame, digits: int = 6) -> list[tuple]:
    rows = []
    for rec in df.itertuples(index=False, name=None):
        rows.append(tuple(_norm(v, digits) for v in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(sdf) -> pd.DataFrame:
    return sdf.toPandas()


def assert_same(spark_df, con, sql: str, digits: int = 6) -> None:
    got = spark_rows(spark_df)
    want = con.execute(sql).df()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = normalise(got, digits), normalise(want, digits)
    assert len(g) == len(w), f"{len(g)} rows against {len(w)}"
    bad = [(a, b) for a, b in zip(g, w) if not _close(a, b, digits)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def _close(a, b, digits: int) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, tuple) and isinstance(y, tuple):
            if not _close(x, y, digits):
                return False
        elif isinstance(x, float | int) and isinstance(y, float | int) and not isinstance(x, bool):
            if abs(x - y) > 10 ** (-digits + 1) * max(1.0, abs(y)):
                return False
        elif x != y:
            return False
    return True
