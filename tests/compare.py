"""Compare a Spark result with the same result computed by DuckDB SQL."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "cities_population", "cities_regions", "bookings", "keyed_log", "readings", "telemetry",
    "chat", "subscriptions", "publications", "controls", "moves",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp,)):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "astimezone"):
        import datetime as dt
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def _rows(records):
    return [tuple(_norm(v) for v in r) for r in records]


def _sortable(x):
    if x is None:
        return (1, "", 0)
    if isinstance(x, float):
        return (0, "num", float(f"{x:.6g}"))
    if isinstance(x, (int, bool)):
        return (0, "num", x)
    if isinstance(x, tuple):
        return (0, "tuple", tuple(_sortable(y) for y in x))
    return (0, type(x).__name__, x)


def _key(row):
    return tuple(_sortable(x) for x in row)


def _close(a, b, rel=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    return _rows([tuple(r) for r in df.collect()])


def duck_rows(data_dir: str, sql: str):
    con = duck(data_dir)
    return _rows(con.execute(sql).fetchall())


def assert_same(df, data_dir: str, sql: str, rel: float = 1e-9, columns: list[str] | None = None):
    """Assert the Spark DataFrame and the DuckDB query hold the same bag of rows."""
    if columns is not None:
        assert df.columns == columns, (df.columns, columns)
    got = sorted(spark_rows(df), key=_key)
    want = sorted(duck_rows(data_dir, sql), key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not all(_close(x, y, rel) for x, y in zip(g, w))]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
