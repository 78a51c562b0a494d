"""Build small input tables for tests and write them as a data folder."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from ledgerline import schemas


def write_tables(spark, tables: dict[str, list[tuple]]) -> str:
    """Write each table's rows with its declared schema to a new folder; return the folder."""
    folder = tempfile.mkdtemp(prefix="ledgerline-tables-")
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def page(fetch_id: int, fetched_at: str, couriers: list[dict], offset: int = 0) -> tuple:
    return (fetch_id, ts(fetched_at), offset, json.dumps(couriers, ensure_ascii=False))


def delivery(order: str, delivery_id: str, courier: str, order_ts: str, delivery_ts: str | None, rate, amount, tip=0,
             address: str = "addr") -> dict:
    record = {"order_id": order, "order_ts": order_ts, "delivery_id": delivery_id, "courier_id": courier,
              "address": address, "rate": rate, "sum": amount, "tip_sum": tip}
    if delivery_ts is not None:
        record["delivery_ts"] = delivery_ts
    return record


def feed_rows(run_ts: str, records: list[dict], slice_id: int, days: int = 7) -> list[tuple]:
    """One run's slice: records in the given order, 50 per page."""
    end = ts(run_ts)
    start = end - dt.timedelta(days=days)
    rows = []
    for i, r in enumerate(records):
        rows.append((slice_id, end, start, (i // 50) * 50, i % 50, r.get("delivery_id"), json.dumps(r, ensure_ascii=False)))
    return rows
