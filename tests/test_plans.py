"""Physical plans keep filters at the scan, prune columns and aggregate before shuffling."""

from ledgerline import jobs
from ledgerline.operators.records import loadable, typed_records


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_status_filter_reaches_the_parquet_scan(spark, sf001):
    plan = _plan(jobs.settlement_report(spark, sf001))
    assert "EqualTo(order_status,CLOSED)" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.settlement_report(spark, sf001))
    assert "product_id" not in plan and "restaurant_key" not in plan


def test_report_aggregations_are_partial_before_the_shuffle(spark, sf001):
    for df in (jobs.settlement_report(spark, sf001), jobs.courier_ledger(spark, sf001),
               jobs.heavy_hitter_couriers(spark, sf001)):
        assert "partial_" in _plan(df)


def test_filters_on_typed_fields_decode_no_payload_again(spark, sf001):
    usable = loadable(typed_records(jobs.Inputs(spark, sf001).feed(), dedup=False))
    plan = _plan(usable.select("order_id", "sum"))
    assert plan.count("parseJson") == 1 and plan.count("$.sum, StringType") == 1
