"""Payrolls against the ledgers of every month end, each computed on its own."""

import os
from collections import Counter, defaultdict

import duckdb
import pytest

from ledgerline import jobs
from ledgerline.plans.reference_sql import COURIER_LEDGER_SQL
from tests.conftest import data_root
from tests.helpers import assert_same, normalize, spark_rows
from tests.tables import delivery, feed_rows, page, write_tables


def payrolls_by_ledger(folder: str) -> Counter:
    """Every payroll as the difference of two whole ledgers."""
    con = duckdb.connect()
    feed, pages = (f"'{folder}/{name}.parquet{'/*.parquet' if os.path.isdir(f'{folder}/{name}.parquet') else ''}'" for name in ("delivery_feed", "courier_pages"))
    months = con.execute(f"SELECT unnest(generate_series(date_trunc('month', min(run_ts)), max(run_ts), INTERVAL 1 MONTH))::DATE FROM {feed}").fetchall()
    before, rows = {}, Counter()
    for (month,) in months:
        end = f"DATE '{month}' + INTERVAL 1 MONTH"
        con.execute(f"CREATE OR REPLACE TEMP TABLE delivery_feed AS SELECT * FROM {feed} WHERE run_ts < {end}")
        con.execute(f"CREATE OR REPLACE TEMP TABLE courier_pages AS SELECT * FROM {pages} WHERE fetched_at < {end}")
        total, own = defaultdict(int), defaultdict(int)
        for courier, year, number, reward in con.execute(
                f"SELECT courier_key, settlement_year, settlement_month, courier_reward_sum FROM ({COURIER_LEDGER_SQL})").fetchall():
            total[courier] += reward
            own[courier] += reward if (year, number) == (month.year, month.month) else 0
        for courier in total.keys() | before.keys():
            payment = total[courier] - before.get(courier, 0)
            if own[courier] or payment != own[courier]:
                rows[tuple(map(normalize, (month, courier, own[courier], payment - own[courier], payment)))] += 1
        before = dict(total)
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_payrolls_equal_the_difference_of_ledgers(spark, folder):
    path = os.path.join(data_root(), folder)
    expected = payrolls_by_ledger(path)
    assert sum(expected.values()) > 100
    assert_same(spark_rows(jobs.courier_payroll(spark, path)), expected, folder)


def test_late_names_moves_and_orders_dated_ahead(spark):
    """Made-up rows: a courier named late, an order that changes courier, one dated after its run, months without runs."""
    a, b = {"_id": "a", "name": "Ann"}, {"_id": "b", "name": "Bo"}
    pages = [page(1, "2024-01-01 00:00:00", [a, {"_id": "b"}]), page(2, "2024-03-05 00:00:00", [a, b]), page(3, "2024-09-01 00:00:00", [{"_id": "c", "name": "Cy"}])]

    def order(number, delivery_id, courier, day, amount, rate=5):
        return delivery(f"o{number}", delivery_id, courier, f"{day} 10:00:00", f"{day} 11:00:00", rate, amount)

    feed = [
        *feed_rows("2024-01-31 23:00:00", [order(1, "d1", "a", "2024-01-30", 5000), order(2, "d2", "b", "2024-01-30", 9000), order(3, "d3", "a", "2024-04-02", 100)], 1),
        *feed_rows("2024-02-28 23:00:00", [order(1, "d1", "b", "2024-01-30", 5000)], 2),
        *feed_rows("2024-06-30 23:00:00", [order(4, "d2", "a", "2024-01-30", 9000, 1), order(2, "d9", "a", "2024-01-30", 10)], 3)]
    folder = write_tables(spark, {"courier_pages": pages, "delivery_feed": feed})
    expected = payrolls_by_ledger(folder)
    assert len(expected) >= 5
    assert_same(spark_rows(jobs.courier_payroll(spark, folder)), expected)


def test_payloads_are_decoded_before_the_months_are_compared(spark, sf001):
    files = jobs.courier_payroll(spark, sf001).inputFiles()
    assert files and not any("delivery_feed" in file for file in files)


def test_no_payroll_without_runs(spark):
    folder = write_tables(spark, {"courier_pages": [], "delivery_feed": []})
    assert jobs.courier_payroll(spark, folder).count() == 0
