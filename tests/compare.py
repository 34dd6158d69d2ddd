"""Compare Spark results with DuckDB results as multisets of canonical rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = [
    "raw_states",
    "snapshot_files",
    "clean_states",
    "current_flights",
    "event_log",
    "countries",
    "airport_zones",
]

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.12g}")
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        d = v - EPOCH
        return (d.days * 86400 + d.seconds) * 1_000_000 + d.microseconds
    if isinstance(v, dict):
        return tuple(canon(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(canon(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(canon(x) for x in row) for row in df.collect())


def duckdb_rows(folder: str, sql: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return Counter(tuple(canon(x) for x in row) for row in con.execute(sql).fetchall())


def _close(x, y) -> bool:
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(i, j) for i, j in zip(x, y))
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return x == y


def same(a: Counter, b: Counter) -> bool:
    """Multiset equality, pairing leftover rows whose floats differ only by rounding."""
    if a == b:
        return True
    left = list((a - b).elements())
    right = list((b - a).elements())
    if len(left) != len(right):
        return False
    for row in left:
        for k, other in enumerate(right):
            if _close(row, other):
                right.pop(k)
                break
        else:
            return False
    return not right


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only spark ({sum((a - b).values())}): {only_a}\nonly duckdb ({sum((b - a).values())}): {only_b}"
