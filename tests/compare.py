"""Helpers that compare Spark results with DuckDB statements as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("incident_rows", "export_lines", "delay_messages", "reason_messages")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def normalize(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df) -> list[tuple]:
    return normalize(tuple(r) for r in df.collect())


def sql_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    got = rel.columns
    idx = [got.index(c) for c in columns]
    return normalize(tuple(r[i] for i in idx) for r in rel.fetchall())


def assert_same(spark_df, con, sql: str) -> None:
    cols = spark_df.columns
    expected = sql_rows(con, sql, cols)
    actual = spark_rows(spark_df)
    if actual != expected:
        a, e = set(actual), set(expected)
        only_a = sorted(a - e, key=repr)[:5]
        only_e = sorted(e - a, key=repr)[:5]
        raise AssertionError(
            f"{len(actual)} rows vs {len(expected)} expected; only in Spark: {only_a}; only in SQL: {only_e}"
        )
