"""Compare a Spark DataFrame with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = ["sites", "solar_readings", "meter_readings", "export_statements", "excluded_days",
          "tariff_changes", "battery_scenarios"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and v == 0.0:
        return 0.0
    return v


def _key(row):
    return tuple((x is None, str(round(x, 6)) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in res.fetchall()]


def diff(spark_rows, sql_rows, columns, limit=5):
    """Differences as readable strings; empty when the results agree."""
    out = []
    if len(spark_rows) != len(sql_rows):
        out.append(f"row count spark={len(spark_rows)} sql={len(sql_rows)}")
    a, b = sorted(spark_rows, key=_key), sorted(sql_rows, key=_key)
    for ra, rb in zip(a, b):
        bad = [c for c, x, y in zip(columns, ra, rb) if not _close(x, y)]
        if bad:
            out.append(f"spark={ra} sql={rb} columns={bad}")
            if len(out) >= limit:
                break
    return out


def compare(spark_df, con, sql):
    columns = spark_df.columns
    return diff(rows_of_spark(spark_df), rows_of_sql(con, sql, columns), columns)
