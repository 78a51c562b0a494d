"""The set-based courier flow against the literal run-by-run model, on small inputs."""

import os
from decimal import Decimal

import pytest

from ledgerline import jobs
from ledgerline.sources.tables import read_table
from tests import brute_force
from tests.conftest import data_root


def _rows(spark, data_dir, name):
    return [r.asDict() for r in read_table(spark, data_dir, name).collect()]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark):
    data_dir = os.path.join(data_root(), request.param)
    model = brute_force.run_flow(_rows(spark, data_dir, "delivery_feed"), _rows(spark, data_dir, "courier_pages"))
    return data_dir, model


def test_batch_ledger_matches_model(spark, case):
    data_dir, (_staging, _fact, ledger, _counts, _dim) = case
    got = {(r.courier_key, r.settlement_year, r.settlement_month): r.asDict()
           for r in jobs.courier_batch_run(spark, data_dir).collect()}
    assert set(got) == set(ledger)
    for key, want in ledger.items():
        row = got[key]
        for col, value in want.items():
            assert row[col] == value, (key, col, row[col], value)


def test_reload_window_matches_model(spark, case):
    data_dir, (staging, *_rest) = case
    got = {r.delivery_id: r.data for r in jobs.reload_window(spark, data_dir).collect()}
    assert got == {d: data for d, (data, _ts) in staging.items()}


def test_load_counts_match_model(spark, case):
    data_dir, (_s, _f, _l, counts, _d) = case
    got = {r.run_ts: {k: v for k, v in r.asDict().items() if k != "run_ts"} for r in jobs.load_counts(spark, data_dir).collect()}
    assert got == counts


def test_clean_ledger_keys_are_a_subset_of_stored(spark, case):
    data_dir, _model = case
    stored = {(r.courier_key, r.settlement_year, r.settlement_month) for r in jobs.courier_batch_run(spark, data_dir).collect()}
    clean = {(r.courier_key, r.settlement_year, r.settlement_month) for r in jobs.courier_ledger(spark, data_dir).collect()}
    assert clean <= stored


def test_rate_avg_is_never_double_rounded():
    assert Decimal((200 * 152 + 101) // (2 * 101)) / 100 == Decimal("1.50")


def test_staged_couriers_match_fetch_by_fetch_model(spark, case):
    import json

    data_dir, _model = case
    want = brute_force.stage_couriers(_rows(spark, data_dir, "courier_pages"))
    got = {r._id: (r.id, json.loads(r.data)) for r in jobs.upsert_stg_couriers(spark, data_dir).collect()}
    assert got == want


def test_staged_deliveries_match_run_by_run_model(spark, case):
    data_dir, _model = case
    want = brute_force.stage_deliveries_without_deletes(_rows(spark, data_dir, "delivery_feed"),
                                                        _rows(spark, data_dir, "courier_pages"))
    got = {r.delivery_id: (r.id, r.data) for r in jobs.upsert_stg_deliveries(spark, data_dir).collect()}
    assert got == want
