"""Row normalisation and comparison between Spark results and DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
from pyspark.sql import Row

FLEET_TABLES = ("vehicles", "drivers", "trips", "vehicle_events", "telemetry", "csv_drops")


def norm(value):
    if isinstance(value, Row):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, (dt.datetime, dt.date, str, int, bool)) or value is None:
        return value
    return value


def norm_rows(rows) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    try:
        con.execute("SET TimeZone = 'UTC'")
        for name in FLEET_TABLES:
            con.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')"
            )
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()
    finally:
        con.close()


def diff(spark_rows: list[tuple], expected_rows: list[tuple], limit: int = 5) -> str:
    a = {}
    for r in spark_rows:
        a[r] = a.get(r, 0) + 1
    b = {}
    for r in expected_rows:
        b[r] = b.get(r, 0) + 1
    only_spark = [r for r in a if a[r] != b.get(r, 0)][:limit]
    only_expected = [r for r in b if b[r] != a.get(r, 0)][:limit]
    return f"spark-only {only_spark}\nexpected-only {only_expected}"
