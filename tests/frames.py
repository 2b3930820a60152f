"""Helpers that compare Spark results with DuckDB results as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["quote_messages", "markets", "listings", "tick_history", "indicator_responses",
          "countries", "indicator_codes"]


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        return float(f"{value:.{digits}g}") + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dict):  # a DuckDB struct, fields in declaration order
        return tuple(_norm(v, digits) for v in value.values())
    return value


def normalized(rows, columns, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(r[c], digits) for c in columns) for r in rows)


def spark_rows(df):
    return [r.asDict(recursive=False) for r in df.collect()]


def duck_rows(con, sql: str):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def tolerant_diff(left: Counter, right: Counter, rel: float = 1e-7):
    """Remove pairs of rows that agree up to ``rel`` in their float columns."""
    only_left, only_right = left - right, right - left
    pending = list(only_right.elements())
    unmatched = Counter()
    for row in only_left.elements():
        for i, other in enumerate(pending):
            if len(other) == len(row) and all(_close(a, b, rel) for a, b in zip(row, other)):
                del pending[i]
                break
        else:
            unmatched[row] += 1
    return unmatched, Counter(pending)


def diff(spark_df, con, sql: str, columns=None, digits: int = 9):
    """(only in Spark, only in DuckDB) as Counters of normalized rows."""
    columns = columns or spark_df.columns
    left = normalized(spark_rows(spark_df), columns, digits)
    right = normalized(duck_rows(con, sql), columns, digits)
    return tolerant_diff(left, right)
