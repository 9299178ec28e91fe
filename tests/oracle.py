"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "listen_lines", "user_lines", "play_lines", "message_lines", "text_lines", "account_cells",
    "account_puts", "account_requests", "budget_alerts", "vm_instances", "utterances", "user_export_lines", "play_export_lines",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    return v


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)


def compare(spark_df, con, sql: str, limit: int = 5) -> list[str]:
    """Differences between the Spark rows and the DuckDB rows, as messages."""
    ours = bag(spark_df.collect())
    theirs = bag(con.sql(sql).fetchall())
    problems = []
    extra = ours - theirs
    missing = theirs - ours
    if extra or missing:
        problems.append(f"{sum(ours.values())} rows vs {sum(theirs.values())} expected")
        problems += [f"unexpected {r}" for r in list(extra)[:limit]]
        problems += [f"missing {r}" for r in list(missing)[:limit]]
    return problems
