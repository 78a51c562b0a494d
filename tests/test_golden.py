"""Worked cases for the reward bands, rounding, settlement and the window reload.

All couriers, orders and amounts below are made up for the tests.
"""

from decimal import Decimal

import pytest

from ledgerline import jobs
from tests.tables import delivery, feed_rows, page, ts, write_tables

D = Decimal


def _ledger_case(spark, ratings, each):
    records = [delivery(f"o{i}", f"d{i}", "c1", "2024-01-10 10:00:00", "2024-01-10 11:00:00", r, each)
               for i, r in enumerate(ratings)]
    folder = write_tables(spark, {
        "courier_pages": [page(1, "2024-01-01 00:00:00", [{"_id": "c1", "name": "Courier One"}])],
        "delivery_feed": feed_rows("2024-01-31 23:59:00", records, slice_id=1),
    })
    rows = jobs.courier_ledger(spark, folder).collect()
    assert len(rows) == 1
    return rows[0]


LEDGER_CASES = [
    # ratings, each order, total, rate_avg, fee, reward
    ([3, 4], "500.00", "1000.00", "3.50", "250.00", "100.00"),
    ([3, 4], "2000.00", "4000.00", "3.50", "1000.00", "200.00"),
    ([4, 4], "500.00", "1000.00", "4.00", "250.00", "150.00"),
    ([4, 4], "2000.00", "4000.00", "4.00", "1000.00", "280.00"),
    ([4, 5], "500.00", "1000.00", "4.50", "250.00", "175.00"),
    ([4, 5], "2000.00", "4000.00", "4.50", "1000.00", "320.00"),
    ([5], "1000.00", "1000.00", "5.00", "250.00", "200.00"),
    ([5] * 9 + [4], "400.00", "4000.00", "4.90", "1000.00", "400.00"),
    ([5] * 26 + [4] * 3, "100.00", "2900.00", "4.90", "725.00", "232.00"),
    ([5], "100.02", "100.02", "5.00", "25.01", "200.00"),
]


@pytest.mark.parametrize("ratings,each,total,avg,fee,reward", LEDGER_CASES)
def test_ledger_bands_floors_and_rounding(spark, ratings, each, total, avg, fee, reward):
    row = _ledger_case(spark, ratings, each)
    assert row.orders_total_sum == D(total)
    assert row.rate_avg == D(avg)
    assert row.order_processing_fee == D(fee)
    assert row.courier_reward_sum == D(reward)
    assert row.courier_order_sum == row.orders_total_sum


def test_order_month_not_delivery_month_and_zone_ignored(spark):
    records = [
        delivery("o1", "d1", "c1", "2024-01-31 23:30:00", "2024-02-01 00:10:00", 5, 100),
        delivery("o2", "d2", "c1", "2024-01-31T23:30:00-03:00", "2024-02-01T01:00:00Z", 5, 100),
    ]
    folder = write_tables(spark, {
        "courier_pages": [page(1, "2024-01-01 00:00:00", [{"_id": "c1", "name": "Courier One"}])],
        "delivery_feed": feed_rows("2024-02-02 23:59:00", records, slice_id=1),
    })
    rows = jobs.courier_ledger(spark, folder).collect()
    assert [(r.settlement_year, r.settlement_month, r.orders_count) for r in rows] == [(2024, 1, 2)]


def test_three_decimal_amount_rounds_half_away_from_zero(spark):
    # 5245.805 is below the half as a binary double; decoded exactly it rounds up.
    records = [delivery("o1", "d1", "c1", "2024-01-10 10:00:00", "2024-01-10 11:00:00", 5, 5245.805)]
    folder = write_tables(spark, {
        "courier_pages": [page(1, "2024-01-01 00:00:00", [{"_id": "c1", "name": "Courier One"}])],
        "delivery_feed": feed_rows("2024-01-31 23:59:00", records, slice_id=1),
    })
    assert jobs.load_fact_deliveries(spark, folder).first().sum == D("5245.81")


def _settlement_folder(spark):
    # Orders, restaurants and sale lines made up for the test.
    orders = [(1, "k1", 1, 101, "CLOSED"), (2, "k2", 1, 102, "CLOSED"), (3, "k3", 1, 101, "CANCELLED"),
              (4, "k4", 1, 101, "CLOSED"), (5, "k5", 2, 103, "CLOSED"), (6, "k6", 2, 103, "closed")]
    sales = [(1, 9, 1, 1, D("100.00"), D("100.00"), D("10.00"), D("5.00")),
             (2, 9, 1, 1, D("50.00"), D("50.00"), D("0"), D("2.50")),
             (3, 9, 2, 1, D("50.02"), D("50.02"), D("0"), D("0")),
             (4, 9, 3, 1, D("999.00"), D("999.00"), D("0"), D("0")),
             (5, 9, 5, 1, D("100.00"), D("100.00"), D("90.00"), D("0")),
             (6, 9, 6, 1, D("70.00"), D("70.00"), D("0"), D("0"))]
    return write_tables(spark, {
        "dm_orders": orders,
        "dm_restaurants": [(1, "r1", "Restaurant One"), (2, "r2", "Restaurant Two")],
        "dm_timestamps": [(101, ts("2024-01-10 12:00:00"), ts("2024-01-10 12:00:00").date()),
                          (102, ts("2024-01-10 18:00:00"), ts("2024-01-10 18:00:00").date()),
                          (103, ts("2024-01-11 12:00:00"), ts("2024-01-11 12:00:00").date())],
        "fct_product_sales": sales,
    })


def test_settlement_report_worked_case(spark):
    rows = {r.restaurant_id: r for r in jobs.settlement_report(spark, _settlement_folder(spark)).collect()}
    r1, r2 = rows[1], rows[2]
    assert (r1.orders_count, r1.orders_total_sum, r1.orders_bonus_payment_sum, r1.orders_bonus_granted_sum,
            r1.order_processing_fee, r1.restaurant_reward_sum) == (2, D("200.02"), D("10.00"), D("7.50"), D("50.01"), D("140.02"))
    assert (r2.orders_count, r2.orders_total_sum, r2.order_processing_fee, r2.restaurant_reward_sum) == (
        1, D("100.00"), D("25.00"), D("-15.00"))


def _reload_folder(spark, second_batch):
    first = [
        delivery("o1", "d1", "c1", "2024-01-07 23:00:00", "2024-01-07 23:59:59", 5, 1),
        delivery("o2", "d2", "c1", "2024-01-07 23:00:00", "2024-01-08 00:00:00", 5, 1),
        delivery("o3", "d3", "c1", "2024-01-14 23:00:00", "2024-01-15 00:00:00", 5, 1),
        delivery("o4", "d4", "c1", "2024-01-14 23:00:00", "2024-01-15 00:00:00.5", 5, 1),
        delivery("o5", "d5", "c1", "2024-01-10 11:00:00", "2024-01-10 12:00:00", 5, 1),
        delivery("o6", "d6", "c1", "2024-01-11 11:00:00", "2024-01-11 12:00:00", 5, 1),
        delivery("o7", "d7", "c1", "2024-01-01 11:00:00", "2024-01-01 12:00:00", 5, 1),
        delivery("o9", "d9", "c1", "2024-01-01 11:00:00", None, 5, 1),
    ]
    return write_tables(spark, {
        "courier_pages": [page(1, "2023-12-31 00:00:00", [{"_id": "c1", "name": "Courier One"}])],
        "delivery_feed": feed_rows("2024-01-01 23:59:00", first, slice_id=1)
        + feed_rows("2024-01-15 00:00:00", second_batch, slice_id=2),
    })


def test_window_reload_worked_case(spark):
    second = [
        delivery("o5", "d5", "c1", "2024-01-10 11:00:00", "2024-01-10 12:00:00", 5, 10),
        delivery("o5", "d5", "c1", "2024-01-10 11:00:00", "2024-01-10 12:00:00", 5, 20),
        delivery("o5", "d5", "cX", "2024-01-10 11:00:00", "2024-01-10 12:00:00", 5, 30),
        delivery("o6", "d6", "cX", "2024-01-11 11:00:00", "2024-01-11 12:00:00", 5, 1),
        delivery("o7", "d7", "c1", "2024-01-01 11:00:00", "2024-01-01 12:00:00", 4, 7),
        delivery("o8", "d8", "c1", "2024-01-09 11:00:00", "2024-01-09 12:00:00", 5, 1),
    ]
    folder = _reload_folder(spark, second)
    staged = {r.delivery_id: r.data for r in jobs.reload_window(spark, folder).collect()}
    assert sorted(staged) == ["d1", "d4", "d5", "d7", "d8", "d9"]
    assert '"sum": 20' in staged["d5"] and '"rate": 4' in staged["d7"]
    counts = {r.run_ts: r for r in jobs.load_counts(spark, folder).collect()}
    last = counts[ts("2024-01-15 00:00:00")]
    assert (last.fetched, last.skipped, last.deleted, last.upserted, last.inserted) == (6, 2, 4, 3, 1)


def test_window_reload_run_without_loadable_records_still_clears_the_window(spark):
    folder = _reload_folder(spark, [])
    # A run that returned nothing usable: its one landed record is cut short (made up for the test).
    extra = write_tables(spark, {"delivery_feed": [(3, ts("2024-01-15 00:00:00"), ts("2024-01-08 00:00:00"), 0, 0, None,
                                                    '{"order_id": "o1", "deliv')]})
    merged = write_tables(spark, {
        "courier_pages": [tuple(r) for r in spark.read.parquet(f"{folder}/courier_pages.parquet").collect()],
        "delivery_feed": [tuple(r) for r in spark.read.parquet(f"{folder}/delivery_feed.parquet").collect()]
        + [tuple(r) for r in spark.read.parquet(f"{extra}/delivery_feed.parquet").collect()],
    })
    staged = sorted(r.delivery_id for r in jobs.reload_window(spark, merged).collect())
    assert staged == ["d1", "d4", "d7", "d9"]
