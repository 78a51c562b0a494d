"""The ledger's revisions and each run's totals against the run-by-run model. Made-up rows stand in for late and moved orders."""

import os
from decimal import Decimal

import pytest

from ledgerline import jobs, schemas
from ledgerline.plans.revisions import COMPARED, TOTALS
from ledgerline.sources.tables import read_table
from ledgerline.streaming import flow
from tests import brute_force
from tests.conftest import data_root
from tests.tables import delivery, feed_rows, page, write_tables


def expected(feed, pages):
    """Revisions and totals found by comparing the model's ledger before and after every run."""
    revisions, totals, before, count = {}, {}, {}, {}

    def after_run(run_ts, sizes, ledger):
        nonlocal before
        for key, row in ledger.items():
            new, old = ([x[c] for c in COMPARED] if x else [None] * len(COMPARED) for x in (row, before.get(key)))
            if new != old:
                count[key] = count.get(key, 0) + 1
                values = [x for pair in zip(old, new) for x in pair]
                revisions[(run_ts, *key)] = (count[key], *values, new[-1] - (old[-1] or Decimal(0)))
        totals[run_ts] = (*sizes.values(), len(ledger), sum((x["orders_total_sum"] for x in ledger.values()), Decimal(0)),
                          sum((x["courier_reward_sum"] for x in ledger.values()), Decimal(0)))
        before = ledger

    brute_force.run_flow(feed, pages, after_run)
    return revisions, totals


def stored(state):
    return ({tuple(x)[:4]: tuple(x)[4:] for x in flow.revisions_output(state).collect()},
            {x.run_ts: tuple(x[c] for c in TOTALS) for x in state.run_totals.collect()})


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_all_runs_at_once(spark, name):
    data_dir = os.path.join(data_root(), name)
    feed, pages = ([x.asDict() for x in read_table(spark, data_dir, table).collect()] for table in ("delivery_feed", "courier_pages"))
    revisions, totals = expected(feed, pages)
    state = jobs._batch_state(spark, data_dir)
    assert stored(state) == (revisions, totals)
    ledger = {(x.courier_key, x.settlement_year, x.settlement_month): x for x in flow.ledger_output(state).collect()}
    assert sum(x[-1] for x in revisions.values()) == sum(x.courier_reward_sum for x in ledger.values())


@pytest.fixture
def one_partition(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_one_call_per_run_on_a_kept_warehouse(spark, tmp_path, one_partition):
    pages = [page(1, "2024-01-01 00:00:00", [{"_id": "c1", "name": "Ann"}, {"_id": "c2", "name": "Bo"}]),
             page(2, "2024-01-10 12:00:00", [{"_id": "c1", "name": "Anne"}, {"_id": "c3"}])]
    moved = [delivery("o1", "d1", "c2", "2024-01-08 10:00:00", "2024-01-08 11:00:00", 5, 10)]
    runs = [
        feed_rows("2024-01-10 00:00:00", [delivery("o1", "d1", "c1", "2024-01-08 10:00:00", "2024-01-08 11:00:00", 5, 10),
                                          delivery("o2", "d2", "c2", "2024-01-08 12:00:00", "2024-01-08 13:00:00", 4, 3000)], 1),
        feed_rows("2024-01-11 00:00:00", moved, 2),
        feed_rows("2024-01-12 00:00:00", [*moved, delivery("o3", "d3", "c1", "2024-02-01 00:00:00", "2024-01-11 11:00:00", 3, 7)], 3),
        feed_rows("2024-01-13 00:00:00", [delivery("o1", "d1", "c1", "2024-01-08 10:00:00", "2024-01-08 11:00:00", 1, 10)], 4),
    ]
    landed = []
    for rows in (*runs, []):
        landed += rows
        folder = write_tables(spark, {"delivery_feed": landed, "courier_pages": pages})
        feed, listed = ([dict(zip(schemas.TABLES[t].names, x)) for x in y] for t, y in (("delivery_feed", landed), ("courier_pages", pages)))
        assert stored(jobs._batch_state(spark, folder, f"{tmp_path}/warehouse")) == expected(feed, listed)
    done = flow.commits(spark, f"{tmp_path}/warehouse")
    assert len(done) == 4
    # The last run only changed January, so February's parts are still those of the run that brought them.
    places = {(x["name"], x.part): x.folder for x in flow.manifest(spark, f"{tmp_path}/warehouse", done[4].folder) if x.part}
    assert places["dm_deliveries", "2024-02"] == places["dm_courier_ledger", "2024-02"] == done[3].folder
    assert places["dm_deliveries", "2024-01"] == places["dm_courier_ledger", "2024-01"] == done[4].folder
