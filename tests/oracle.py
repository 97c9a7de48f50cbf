"""Compare a Spark DataFrame with the result of a SQL statement run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["study_log", "log_uploads", "schedule_changes", "holiday_feeds", "subjects", "learners"]


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)


def diff(df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal as multisets (floats to 6 decimals), else a short description."""
    dcols, drows = rows_of_duck(con, sql)
    if list(df.columns) != list(dcols):
        return f"columns differ: spark={df.columns} sql={dcols}"
    srows = rows_of_spark(df)
    if srows == drows:
        return None
    s_set, d_set = set(srows), set(drows)
    only_s = [r for r in srows if r not in d_set][:limit]
    only_d = [r for r in drows if r not in s_set][:limit]
    return f"rows spark={len(srows)} sql={len(drows)}; only spark: {only_s}; only sql: {only_d}"
