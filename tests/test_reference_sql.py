"""Each query against an independently written DuckDB statement of what it returns."""

import os

import pytest

from ledgerline import jobs
from ledgerline.plans import reference_sql as R
from tests.conftest import data_root
from tests.helpers import assert_same, duck_rows, spark_rows

CASES = [
    ("courier_ledger", R.COURIER_LEDGER_SQL),
    ("load_fact_deliveries", R.LOAD_FACT_DELIVERIES_SQL),
    ("load_dim_couriers", R.LOAD_DIM_COURIERS_SQL),
    ("project_deliveries", R.PROJECT_DELIVERIES_SQL),
    ("group_courier_month", R.GROUP_COURIER_MONTH_SQL),
    ("avg_rating", R.AVG_RATING_SQL),
    ("processing_fee", R.PROCESSING_FEE_SQL),
    ("tiered_reward", R.TIERED_REWARD_SQL),
    ("filter_lookback", R.FILTER_LOOKBACK_SQL),
    ("settlement_report", R.SETTLEMENT_REPORT_SQL),
    ("count_distinct_orders", R.COUNT_DISTINCT_ORDERS_SQL),
    ("sum_money", R.SUM_MONEY_SQL),
    ("restaurant_reward", R.RESTAURANT_REWARD_SQL),
    ("group_restaurant_day", R.GROUP_RESTAURANT_DAY_SQL),
    ("join_sales_snowflake", R.JOIN_SALES_SNOWFLAKE_SQL),
    ("filter_closed_orders", R.FILTER_CLOSED_ORDERS_SQL),
    ("restaurant_monthly_settlement", R.RESTAURANT_MONTHLY_SETTLEMENT_SQL),
    ("settlement_rollup", R.SETTLEMENT_ROLLUP_SQL),
    ("hourly_demand_profile", R.HOURLY_DEMAND_PROFILE_SQL),
    ("conform_schema", R.CONFORM_SCHEMA_SQL),
    ("format_timestamp", R.FORMAT_TIMESTAMP_SQL),
    ("retried_pages", R.RETRIED_PAGES_SQL),
    ("scan_table", R.SCAN_TABLE_SQL),
    ("source_deliveries_paged", R.SOURCE_DELIVERIES_PAGED_SQL),
    ("dedup_last_write", R.DEDUP_LAST_WRITE_SQL),
    ("extract_year_month", R.EXTRACT_YEAR_MONTH_SQL),
    ("filter_json_time_range", R.FILTER_JSON_TIME_RANGE_SQL),
    ("join_courier_deliveries", R.JOIN_COURIER_DELIVERIES_SQL),
    ("check_rating_range", R.CHECK_RATING_RANGE_SQL),
    ("lookup_courier_key", R.LOOKUP_COURIER_KEY_SQL),
    ("semi_join_known_couriers", R.SEMI_JOIN_KNOWN_COURIERS_SQL),
    ("restaurant_courier_month", R.RESTAURANT_COURIER_MONTH_SQL),
    ("ledger_fact_reconciliation", R.LEDGER_FACT_RECONCILIATION_SQL),
    ("band_edge_audit", R.BAND_EDGE_AUDIT_SQL),
    ("top_couriers_by_reward", R.TOP_COURIERS_BY_REWARD_SQL),
    ("courier_activity_monthly", R.COURIER_ACTIVITY_MONTHLY_SQL),
    ("late_arrivals", R.LATE_ARRIVALS_SQL),
    ("key_collisions", R.KEY_COLLISIONS_SQL),
    ("run_coverage", R.RUN_COVERAGE_SQL),
    ("courier_name_history", R.COURIER_NAME_HISTORY_SQL),
    ("withdrawn_deliveries", R.WITHDRAWN_DELIVERIES_SQL),
    ("order_delivery_reconciliation", R.ORDER_DELIVERY_RECONCILIATION_SQL),
    ("quarantine_bad_deliveries", R.QUARANTINE_BAD_DELIVERIES_SQL),
    ("payload_schema_drift", R.PAYLOAD_SCHEMA_DRIFT_SQL),
    ("source_couriers", R.SOURCE_COURIERS_SQL),
    ("project_couriers", R.PROJECT_COURIERS_SQL),
    ("assign_surrogate_keys", R.ASSIGN_SURROGATE_KEYS_SQL),
    ("heavy_hitter_couriers", R.HEAVY_HITTER_COURIERS_SQL),
    ("record_version_changes", R.RECORD_VERSION_CHANGES_SQL),
    ("tip_share_by_band", R.TIP_SHARE_BY_BAND_SQL),
    ("upsert_stg_deliveries", R.UPSERT_STG_DELIVERIES_SQL),
    ("check_not_null", R.CHECK_NOT_NULL_SQL),
    ("incremental_ledger_refresh", R.INCREMENTAL_LEDGER_REFRESH_SQL),
    ("write_fact_table", R.WRITE_TABLE_SQL),
    ("json_get_text", R.JSON_GET_TEXT_SQL),
    ("parse_timestamp", R.PARSE_TIMESTAMP_SQL),
    ("ordered_page", R.ORDERED_PAGE_SQL),
    ("settlement_refresh", R.SETTLEMENT_REFRESH_SQL),
    ("slice_requests", R.SLICE_REQUESTS_SQL),
    ("unknown_courier_records", R.UNKNOWN_COURIER_RECORDS_SQL),
    ("source_couriers_unparseable", R.SOURCE_COURIERS_UNPARSEABLE_SQL),
    ("dim_couriers_quarantine", R.DIM_COURIERS_QUARANTINE_SQL),
    ("check_ranges", R.CHECK_RANGES_SQL),
    ("check_numeric_fit", R.CHECK_NUMERIC_FIT_SQL),
    ("check_foreign_key", R.CHECK_FOREIGN_KEY_FULL_SQL),
    ("upsert_courier_ledger", R.UPSERT_COURIER_LEDGER_SQL),
    ("upsert_settlement_report", R.UPSERT_SETTLEMENT_REPORT_SQL),
    ("settlement_corrections", R.SETTLEMENT_CORRECTIONS_SQL),
    ("settlement_refresh_monthly", R.SETTLEMENT_REFRESH_MONTHLY_SQL),
    ("double_posted_sales", R.DOUBLE_POSTED_SALES_SQL),
    ("unsettled_sales", R.UNSETTLED_SALES_SQL),
    ("monthly_margin", R.MONTHLY_MARGIN_SQL),
    ("courier_peak_load", R.COURIER_PEAK_LOAD_SQL),
    ("page_request_audit", R.PAGE_REQUEST_AUDIT_SQL),
    ("undelivered_orders", R.UNDELIVERED_ORDERS_SQL),
    ("products_bought_together", R.PRODUCTS_BOUGHT_TOGETHER_SQL),
    ("order_forecast", R.ORDER_FORECAST_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, sql):
    data_dir = os.path.join(data_root(), folder)
    cols, expected = duck_rows(data_dir, sql)
    got = spark_rows(getattr(jobs, name)(spark, data_dir), cols)
    assert_same(got, expected, f"{name} on {folder}")


def test_foreign_keys_match_reference_sql(spark, sf001):
    cols, expected = duck_rows(sf001, R.CHECK_FOREIGN_KEY_SQL)
    got = jobs.check_foreign_key(spark, sf001).filter("`table` != 'dm_deliveries'")
    assert_same(spark_rows(got, cols), expected, "check_foreign_key")
