"""Comparing Spark results with DuckDB reference SQL and with expected rows."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os

import duckdb

INPUT_TABLES = ("delivery_feed", "courier_pages", "dm_orders", "dm_restaurants", "dm_timestamps", "fct_product_sales",
                "bonus_ranks", "api_requests", "stored_settlement_report")


def normalize(value):
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value.to_integral_value() else value
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, list):
        return tuple(normalize(v) for v in value)
    if isinstance(value, (dt.datetime, dt.date)):
        return value
    return value


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return collections.Counter(tuple(normalize(r[c]) for c in columns) for r in df.select(*columns).collect())


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in INPUT_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, collections.Counter(tuple(normalize(v) for v in row) for row in cur.fetchall())


def assert_same(left: collections.Counter, right: collections.Counter, label: str = ""):
    if left == right:
        return
    only_left = list((left - right).elements())[:5]
    only_right = list((right - left).elements())[:5]
    raise AssertionError(f"{label}: {sum(left.values())} vs {sum(right.values())} rows; "
                         f"only in first: {only_left}; only in second: {only_right}")
