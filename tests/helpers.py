"""Comparing Spark results with reference SQL run in DuckDB, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

RAW_TABLES = ("order_headers", "order_details", "sensor_messages")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}") + 0.0
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


def spark_rows(df) -> tuple[list[str], Counter]:
    import os as _os

    _os.environ.setdefault("TZ", "UTC")
    return df.columns, Counter(tuple(_norm(x) for x in r) for r in df.collect())


def sql_rows(con, sql: str) -> tuple[list[str], Counter]:
    res = con.execute(sql)
    cols = [c[0] for c in res.description]
    return cols, Counter(tuple(_norm(x) for x in row) for row in res.fetchall())


def assert_same(df, con, sql: str) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = sql_rows(con, sql)
    assert s_cols == d_cols
    only_spark = list((s_rows - d_rows).items())[:3]
    only_sql = list((d_rows - s_rows).items())[:3]
    assert s_rows == d_rows, f"only in Spark: {only_spark}; only in SQL: {only_sql}"
