"""Shared helpers: DuckDB cross-checks and row comparison."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb

from starloom import duck_sql

RAW_TABLES = ["customer_master", "product_master", "txn_feed"]


def normalise(value):
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def as_multiset(rows) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=repr)


def duck_rows(folder: str, name: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in RAW_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con.execute(duck_sql.statement(name)).fetchall()


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_frame_rows(tables: dict, sql: str) -> list[tuple]:
    """Run ``sql`` on DuckDB over small pandas frames."""
    con = duckdb.connect()
    for name, frame in tables.items():
        con.register(name, frame)
    return con.execute(sql).fetchall()
