"""Compare Spark results with DuckDB results as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("source_rows", "landed_lines", "table_files", "run_attempts", "log_events",
          "alert_rules", "alert_policies", "retry_policies")


def norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if value == 0:
            return 0.0
        return float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value else "NaN"
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(sorted((norm(k), norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in df.collect())


def duck_rows(root: str, sql: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    result = con.execute(sql)
    kinds = [str(d[1]) for d in result.description]
    rows = result.fetchall()
    return Counter(tuple(norm(_as_spark(v, k)) for v, k in zip(row, kinds)) for row in rows)


def _as_spark(value, kind: str):
    """DuckDB returns STRUCT and MAP values both as dicts; Spark rows compare structs by
    field order, so structs become tuples of their values."""
    if value is not None and kind.upper().startswith("STRUCT"):
        return tuple(value.values())
    return value


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only ({sum((a - b).values())}): {only_a}\nduckdb-only ({sum((b - a).values())}): {only_b}"
