"""Refreshing a stored settlement report, request audits and peak loads on rows made up for each case."""

import datetime as dt
from decimal import Decimal

from ledgerline import schemas
from ledgerline.operators.merge import upsert
from ledgerline.plans import refresh as RF
from ledgerline.plans.requests import page_faults
from ledgerline.plans.workload import peak_load
from tests.tables import ts

DAY = dt.date(2024, 3, 1)


def report_row(restaurant, day, total, name="Cafe"):
    total = Decimal(total)
    return (restaurant, day, name, 1, total, Decimal(0), None, total / 4, total - total / 4)


def stored_frame(spark, rows):
    return spark.createDataFrame([(i, *report_row(*x)) for i, *x in rows], schemas.STORED_SETTLEMENT_REPORT)


def test_refreshing_a_stored_report(spark):
    big = 3_000_000_000  # beyond 32 bits
    stored = stored_frame(spark, [(big, 1, DAY, 10), (7, 2, DAY, 20), (5, 3, None, 30), (4, 1, DAY, 99)])
    fresh = spark.createDataFrame([report_row(1, DAY, 11, "Bistro"), report_row(3, None, 30), report_row(9, None, 1),
                                   report_row(2, dt.date(2024, 2, 1), 2), report_row(1, dt.date(2024, 2, 1), 3)], schemas.SETTLEMENT_REPORT)
    merged = RF.merge_stored(stored, fresh)
    rows = {(x.restaurant_id, x.settlement_date): (x.id, x.orders_total_sum, x.restaurant_name) for x in merged.collect()}
    assert rows == {
        (1, DAY): (big, 11, "Bistro"),  # of the key stored twice, the greatest id counts
        (2, DAY): (7, 20, "Cafe"), (3, None): (5, 30, "Cafe"),
        (9, None): (big + 1, 1, "Cafe"), (1, dt.date(2024, 2, 1)): (big + 2, 3, "Cafe"), (2, dt.date(2024, 2, 1)): (big + 3, 2, "Cafe")}
    assert merged.schema == stored.schema
    assert tuple(RF.merge_counts(stored, merged).first()) == (3, 1, 2)
    assert sorted(RF.merge_stored(merged, fresh).collect(), key=str) == sorted(merged.collect(), key=str)
    first = RF.merge_stored(stored.where("false"), fresh)
    assert sorted(x.id for x in first.collect()) == [1, 2, 3, 4, 5]


def test_each_fault_of_a_page_and_their_order(spark):
    run, fetch = ts("2024-03-10 23:59:00"), ts("2024-03-10 20:00:00")
    sent = ("2024-03-03 23:59:00", "2024-03-10 23:59:00")
    late = ("2024-03-03 23:59:01", "2024-03-10 23:59:00")

    def asked(k, offset, status, records, window=sent, slice_id=1, endpoint="/deliveries"):
        couriers = endpoint == "/couriers"
        return (k, endpoint, run, None if couriers else run, None if couriers else slice_id, fetch if couriers else None,
                *((None, None) if couriers else window), offset, 2, status, records)

    requests = spark.createDataFrame([
        asked(1, 0, 500, None), asked(2, 0, 200, 2), asked(3, 2, 503, None, late), asked(4, 4, 200, 2, late), asked(5, 6, 200, 1, late),
        asked(6, 0, 200, None, slice_id=2), asked(7, 0, 200, 2, endpoint="/couriers"), asked(8, 2, 200, 1, endpoint="/couriers"),
        asked(9, 0, 200, 2, endpoint="/other"), asked(10, 0, 200, 2, slice_id=3)], schemas.API_REQUESTS)
    landed = [(1, 0, 0), (1, 0, 1), (1, 0, 1), (1, 4, 0), (1, 6, 0), (3, 0, 0), (3, 0, 1)]
    feed = spark.createDataFrame([(s, run, run, offset, pos, None, "{}") for s, offset, pos in landed], schemas.DELIVERY_FEED)
    pages = spark.createDataFrame([(1, fetch, 0, "[]")], schemas.COURIER_PAGES)
    found = {(x.endpoint, x.slice_id, x.page_offset): (x.fault, x.missing) for x in page_faults(requests, feed, pages).collect()}
    assert found == {
        ("/deliveries", 1, 2): ("failed", None), ("/deliveries", 1, 4): ("lost", 1), ("/deliveries", 1, 6): ("wrong_window", None),
        ("/couriers", None, 2): ("lost", 1), ("/deliveries", 3, 2): ("not_requested", None)}


def test_peak_load_with_equal_moments_and_days(spark):
    rows = [("a", "2024-03-01 10:00:00", "2024-03-01 11:00:00"), ("a", "2024-03-01 10:00:00", "2024-03-02 12:00:00"),
            ("a", "2024-03-01 11:00:00", "2024-03-01 11:30:00"),  # opens as the first one closes
            ("a", "2024-03-02 09:00:00", "2024-03-02 09:00:00"),  # never open
            ("a", "2024-03-02 12:00:00", "2024-03-02 12:10:00"), ("b", "2024-03-05 09:00:00", "2024-03-04 09:00:00")]
    fact = spark.createDataFrame([(c, ts(a), ts(b)) for c, a, b in rows], "courier_key string, order_ts timestamp_ntz, delivery_ts timestamp_ntz")
    assert {tuple(x) for x in peak_load(fact).collect()} == {
        ("a", dt.date(2024, 3, 1), 3, 2, ts("2024-03-01 10:00:00")), ("a", dt.date(2024, 3, 2), 2, 1, ts("2024-03-02 09:00:00")),
        ("b", dt.date(2024, 3, 5), 1, 0, ts("2024-03-05 09:00:00"))}


def test_upsert_keeps_the_type_of_ids(spark):
    target = spark.createDataFrame([(1, "a", 1)], "id int, key string, value int")
    merged = upsert(target, spark.createDataFrame([("b", 2)], "key string, value int"), ["key"])
    assert merged.schema["id"].dataType == target.schema["id"].dataType
