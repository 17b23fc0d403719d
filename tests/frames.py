"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("houses", "interactions", "video_posts", "user_profiles", "host_samples", "text_lines")


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf_dir}/{name}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return str(v)
        return round(v, digits)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is None:
            ts = ts.tz_localize("UTC")
        return ts.tz_convert("UTC").isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x, digits) for x in v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of_spark(df, digits: int = 6) -> list[tuple]:
    return [tuple(_norm(x, digits) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str, columns: list[str], digits: int = 6) -> list[tuple]:
    res = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall()
    return [tuple(_norm(x, digits) for x in r) for r in res]


def _key(r):
    return tuple((x is None, str(type(x)), str(x)) for x in r)


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    """Empty when equal as multisets, else a short description."""
    sa, sb = sorted(a, key=_key), sorted(b, key=_key)
    if sa == sb:
        return ""
    from collections import Counter

    ca, cb = Counter(sa), Counter(sb)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"rows {len(a)} vs {len(b)}; only spark: {only_a}; only sql: {only_b}"
