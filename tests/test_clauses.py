"""Single rules of typing, checking and storing, each on rows made up for it."""

import datetime as dt
import glob
import os
import subprocess
import sys
from decimal import Decimal as D

import pytest

from ledgerline import jobs
from ledgerline.operators.records import type_payload
from ledgerline.sources import tables
from tests.tables import delivery, feed_rows, page, write_tables

RUN = "2024-01-31 23:59:00"
COURIERS = [page(1, "2024-01-01 00:00:00", [{"_id": "c1", "name": "Ann"}])]


def one(amount, rate=5, k=1):
    return delivery(f"o{k}", f"d{k}", "c1", "2024-01-30 10:00:00", "2024-01-30 11:00:00", rate, amount)


@pytest.mark.parametrize("text,expected", [
    ("0.00499999999999", "0.00"), ("0.005", "0.01"), ("-0.005", "-0.01"), ('" 12.345 "', "12.35"), ("1e2", "100.00"), ("true", None),
    ("999999999999.994999999999", "999999999999.99"), ("12345678901234567890123456789012", None), ('"x"', None), ("null", None)])
def test_amounts_are_rounded_once(spark, text, expected):
    row = type_payload(spark.createDataFrame([(f'{{"sum": {text}}}',)], "data string"), keep_raw=True).first()
    assert row["sum"] == (expected and D(expected))


def test_amounts_of_any_length_are_reported(spark):
    amounts = ["9" * 32, "-" + "9" * 45, "1" + "0" * 12, "999999999999.99", "0.1"]
    records = [one(f"{x}", k=k) for k, x in enumerate(amounts)]
    folder = write_tables(spark, {"courier_pages": COURIERS, "delivery_feed": feed_rows(RUN, records, 1)})
    found = {tuple(x) for x in jobs.check_numeric_fit(spark, folder).collect() if x.table == "deliveries"}
    assert found == {("deliveries", "fit:sum", f"d{k}") for k in range(3)}


@pytest.mark.parametrize("ratings,broken", [([-1] + [0] * 249, False), ([-1] + [0] * 199, True), ([5, 5, 6], True), ([5] * 399 + [6], False)])
def test_the_rounded_mean_rating_is_judged(spark, ratings, broken):
    records = [one(10, rate, k) for k, rate in enumerate(ratings)]
    folder = write_tables(spark, {"courier_pages": COURIERS, "delivery_feed": feed_rows(RUN, records, 1), "bonus_ranks": []})
    assert [x.rule for x in jobs.check_ranges(spark, folder).collect()] == ["range:rate_avg"] * broken


def test_a_default_fills_only_an_absent_column(spark, tmp_path):
    spark.createDataFrame([(1, "gold", None)], "id long, name string, min_payment_threshold decimal(19,5)").write.parquet(f"{tmp_path}/bonus_ranks.parquet")
    assert tuple(jobs.conform_schema(spark, str(tmp_path)).first()) == (1, "gold", D(0), None)


def test_a_damaged_table_is_noticed(spark, tmp_path, monkeypatch):
    df = spark.range(100).selectExpr("id", "id % 3 as part", "if(id = 5, null, 'x') as text").repartition(4)
    assert tables.write_checked(df, f"{tmp_path}/whole", ["part"]).count() == 100
    write = tables.write_table

    def lossy(df, path, partition_by=None):
        write(df, path, partition_by)
        os.remove(glob.glob(f"{path}/part-*.parquet")[0])

    monkeypatch.setattr(tables, "write_table", lossy)
    with pytest.raises(tables.StoredDiffers):
        tables.write_checked(df, f"{tmp_path}/damaged")


def test_repeated_keys_are_reported(spark):
    at = dt.datetime(2024, 1, 10)
    folder = write_tables(spark, {"courier_pages": COURIERS, "delivery_feed": feed_rows(RUN, [one(1), one(2, k=2)], 1),
                                  "dm_orders": [(1, "k", 1, 1, "CLOSED"), (1, "j", 1, 1, "OPEN")], "dm_restaurants": [(1, "r", "R")],
                                  "dm_timestamps": [(1, at, at.date())], "fct_product_sales": [(2, 1, 1, 1, D(1), D(1), None, None)] * 3})
    assert {tuple(x) for x in jobs.check_unique(spark, folder).collect()} == {("dm_orders", "unique:id", "1"), ("fct_product_sales", "unique:id", "2")}


def test_each_courier_object_is_landed_whole(spark):
    pages = [page(1, "2024-01-01 00:00:00", [{"_id": "c1", "name": "Ann", "more": [1]}, {"name": "nobody"}]), (2, dt.datetime(2024, 1, 2), 50, '[{"_id": ')]
    rows = jobs.land_raw_json(spark, write_tables(spark, {"courier_pages": pages})).collect()
    assert [(x.fetch_id, x.pos, x.seq, x["_id"]) for x in sorted(rows, key=lambda x: x.pos)] == [(1, 0, 0, "c1"), (1, 1, 1, None)]
    assert '"more":[1]' in rows[0].data + rows[1].data


def test_a_plain_local_session_can_store_tables(tmp_path):
    code = ("from ledgerline.session import build_session\nfrom ledgerline.operators.keys import number_rows\n"
            "spark = build_session('local[1]', shuffle_partitions=1)\nprint(number_rows(spark.range(3), ['id'], 'nr').count())")
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=300)
    assert done.stdout.strip() == "3", done.stderr[-2000:]
