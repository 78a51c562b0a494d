"""The stored courier flow doesn't depend on how and when its runs land. All rows are made up."""

import pytest

from ledgerline import schemas
from ledgerline.sources.tables import read_table
from ledgerline.streaming import flow
from tests import brute_force
from tests.tables import delivery, feed_rows, page, write_tables

PAGES = [page(1, "2024-01-01 00:00:00", [{"_id": "c1", "name": "Ann"}, {"_id": "c2", "name": "Bo"}])]
FIRST = feed_rows("2024-01-10 00:00:00", [
    delivery("o1", "d1", "c1", "2024-01-08 10:00:00", "2024-01-08 11:00:00", 5, 10),
    delivery("o2", "d2", "c1", "2024-01-08 12:00:00", "2024-01-08 13:00:00", 4, 20)], 1)
#: The first order moves to another courier; the second is no longer returned.
SECOND = feed_rows("2024-01-11 00:00:00", [delivery("o1", "d1", "c2", "2024-01-08 10:00:00", "2024-01-08 11:00:00", 5, 10)], 2)
THIRD = feed_rows("2024-01-12 00:00:00", [
    delivery("o3", "d3", "c1", "2024-01-11 10:00:00", "2024-01-11 11:00:00", 3, 7),
    delivery("o4", "d4", "c2", "2024-01-11 12:00:00", "2024-01-11 13:00:00", 5, 9)], 3)


@pytest.fixture(autouse=True)
def one_partition(spark):
    """A handful of rows needs no more; it saves most of the time of the many small jobs."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def as_dicts(rows, table):
    return [dict(zip(schemas.TABLES[table].names, row)) for row in rows]


def apply_landed(spark, rows, warehouse):
    folder = write_tables(spark, {"delivery_feed": rows, "courier_pages": PAGES})
    return flow.run_batch(spark, read_table(spark, folder, "delivery_feed"), read_table(spark, folder, "courier_pages"), warehouse)


def check(state, rows):
    want = brute_force.run_flow(as_dicts(rows, "delivery_feed"), as_dicts(PAGES, "courier_pages"))[2]
    got = {(r.courier_key, r.settlement_year, r.settlement_month): r.asDict() for r in flow.ledger_output(state).collect()}
    assert {key: {name: got[key][name] for name in row} for key, row in want.items()} == want
    assert set(got) == set(want)


def test_split_late_and_repeated_loads_give_the_ledger_of_all_runs_in_order(spark, tmp_path, monkeypatch):
    warehouse, write = f"file://{tmp_path}/warehouse", flow.write_table
    check(apply_landed(spark, FIRST, warehouse), FIRST)

    def failing(df, path, **options):
        if path.endswith("dm_deliveries"):
            raise OSError("made up for the test")
        write(df, path, **options)

    rows = FIRST + THIRD[:1]  # the rest of this run follows later, with the run before it
    monkeypatch.setattr(flow, "write_table", failing)
    with pytest.raises(OSError):
        apply_landed(spark, rows, warehouse)
    assert flow.load(spark, warehouse)[1] == 1
    monkeypatch.setattr(flow, "write_table", write)
    check(apply_landed(spark, rows, warehouse), rows)

    rows = FIRST + THIRD + SECOND
    check(apply_landed(spark, rows, warehouse), rows)
    assert flow.commits(spark, warehouse)[3].base == 1
    apply_landed(spark, rows, warehouse)
    assert flow.load(spark, warehouse)[1] == 3
