"""Helpers to compare a Spark result with rows from DuckDB or literals."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

TABLES = ["behavior_log", "timed_lines", "ticks", "app_logs", "control_feed",
          "transactions", "device_log", "query_log", "students", "subjects",
          "examinations", "kv_lines"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return (v - _EPOCH) // dt.timedelta(microseconds=1)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.col(f.name).cast("string").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return [tuple(_norm(x) for x in r) for r in df.select(*cols).collect()]


def duck_rows(sql: str, data_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    con.close()
    return [tuple(_norm(x) for x in r) for r in rows]


def _key(row):
    return tuple((x is None, repr(x) if not isinstance(x, (int, float)) else x) for x in row)


def same_multiset(a: list[tuple], b: list[tuple]) -> bool:
    return sorted(a, key=_key) == sorted(b, key=_key)


def _close(a: tuple, b: tuple) -> bool:
    """Equal but for floats that rounding took to neighbouring last digits."""
    return all(x == y or isinstance(x, float) and isinstance(y, float) and abs(x - y) < 1.5e-6 for x, y in zip(a, b))


def assert_same(a: list[tuple], b: list[tuple]) -> None:
    sa, sb = sorted(a, key=_key), sorted(b, key=_key)
    if len(sa) != len(sb) or not all(map(_close, sa, sb)):
        from collections import Counter
        ca, cb = Counter(sa), Counter(sb)
        extra = list((ca - cb).elements())[:5]
        missing = list((cb - ca).elements())[:5]
        raise AssertionError(f"{len(sa)} vs {len(sb)} rows; only left {extra}; only right {missing}")
