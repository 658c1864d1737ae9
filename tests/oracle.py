"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["patient_staging", "claims_raw", "appointments_raw", "shipment_logs", "listings_usa", "listings_europe",
          "listings_apac", "landing_files", "quarantine_log", "load_marks"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 6))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if v is None:
        return ("null",)
    if hasattr(v, "as_integer_ratio"):
        return ("num", round(float(v), 6))
    return ("v", str(v))


def _key(row):
    return tuple(_norm(v) for v in row)


def compare(spark_df, con, sql: str) -> list[str]:
    """Differences between the Spark rows and the SQL rows (empty when equal)."""
    problems = []
    left = [tuple(r) for r in spark_df.collect()]
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    right = res.fetchall()
    if list(spark_df.columns) != cols:
        problems.append(f"columns differ: {spark_df.columns} vs {cols}")
    if len(left) != len(right):
        problems.append(f"row counts differ: {len(left)} vs {len(right)}")
    a = sorted(_key(r) for r in left)
    b = sorted(_key(r) for r in right)
    if a != b:
        sa, sb = set(a), set(b)
        only_a = [r for r in a if r not in sb][:3]
        only_b = [r for r in b if r not in sa][:3]
        problems.append(f"rows differ; spark only: {only_a}; sql only: {only_b}")
    return problems
