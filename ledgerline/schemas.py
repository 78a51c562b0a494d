"""Declared table schemas and conforming raw DataFrames to them."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


MONEY = T.DecimalType(14, 2)
LEDGER_MONEY = T.DecimalType(10, 2)
RATING = T.DecimalType(3, 2)
NTZ = T.TimestampNTZType()

# Landed inputs.
DELIVERY_FEED = _struct([
    ("slice_id", T.LongType()),
    ("run_ts", NTZ),
    ("window_from", NTZ),
    ("page_offset", T.IntegerType()),
    ("page_pos", T.IntegerType()),
    ("delivery_id", T.StringType()),
    ("data", T.StringType()),
])
COURIER_PAGES = _struct([
    ("fetch_id", T.LongType()),
    ("fetched_at", NTZ),
    ("page_offset", T.IntegerType()),
    ("body", T.StringType()),
])

# Settlement inputs (order system).
DM_ORDERS = _struct([
    ("id", T.LongType()),
    ("order_key", T.StringType()),
    ("restaurant_id", T.LongType()),
    ("timestamp_id", T.LongType()),
    ("order_status", T.StringType()),
])
DM_RESTAURANTS = _struct([
    ("id", T.LongType()),
    ("restaurant_key", T.StringType()),
    ("restaurant_name", T.StringType()),
])
DM_TIMESTAMPS = _struct([
    ("id", T.LongType()),
    ("ts", NTZ),
    ("date", T.DateType()),
])
FCT_PRODUCT_SALES = _struct([
    ("id", T.LongType()),
    ("product_id", T.LongType()),
    ("order_id", T.LongType()),
    ("count", T.IntegerType()),
    ("price", MONEY),
    ("total_sum", MONEY),
    ("bonus_payment", MONEY),
    ("bonus_grant", MONEY),
])
BONUS_RANKS_RAW = _struct([
    ("id", T.LongType()),
    ("name", T.StringType()),
    ("bonus_percent", T.DecimalType(19, 5)),
    ("min_payment_threshold", T.DecimalType(19, 5)),
])

# Log of the page requests sent to the API, failed attempts included.
API_REQUESTS = _struct([
    ("request_id", T.LongType()),
    ("endpoint", T.StringType()),
    ("sent_at", NTZ),
    ("run_ts", NTZ),
    ("slice_id", T.LongType()),
    ("fetched_at", NTZ),
    ("from_sent", T.StringType()),
    ("to_sent", T.StringType()),
    ("page_offset", T.IntegerType()),
    ("page_limit", T.IntegerType()),
    ("status", T.IntegerType()),
    ("records", T.IntegerType()),
])
# The restaurant settlement as earlier refreshes left it.
STORED_SETTLEMENT_REPORT = _struct([
    ("id", T.LongType()),
    ("restaurant_id", T.LongType()),
    ("settlement_date", T.DateType()),
    ("restaurant_name", T.StringType()),
    ("orders_count", T.IntegerType()),
    ("orders_total_sum", MONEY),
    ("orders_bonus_payment_sum", MONEY),
    ("orders_bonus_granted_sum", MONEY),
    ("order_processing_fee", MONEY),
    ("restaurant_reward_sum", MONEY),
])

TABLES: dict[str, T.StructType] = {
    "delivery_feed": DELIVERY_FEED,
    "courier_pages": COURIER_PAGES,
    "dm_orders": DM_ORDERS,
    "dm_restaurants": DM_RESTAURANTS,
    "dm_timestamps": DM_TIMESTAMPS,
    "fct_product_sales": FCT_PRODUCT_SALES,
    "bonus_ranks": BONUS_RANKS_RAW,
    "api_requests": API_REQUESTS,
    "stored_settlement_report": STORED_SETTLEMENT_REPORT,
}

# Warehouse tables written by the loads.
STG_COURIERS = _struct([("id", T.IntegerType()), ("_id", T.StringType()), ("data", T.StringType())])
STG_DELIVERIES = _struct([("id", T.IntegerType()), ("delivery_id", T.StringType()), ("data", T.StringType())])
DM_COURIERS = _struct([("id", T.IntegerType()), ("_id", T.StringType()), ("name", T.StringType())])
DM_DELIVERIES = _struct([
    ("id", T.IntegerType()),
    ("order_id", T.StringType()),
    ("order_ts", NTZ),
    ("delivery_id", T.StringType()),
    ("courier_id", T.IntegerType()),
    ("courier_key", T.StringType()),
    ("address", T.StringType()),
    ("delivery_ts", NTZ),
    ("rate", T.IntegerType()),
    ("sum", MONEY),
    ("tip_sum", MONEY),
])
COURIER_LEDGER = _struct([
    ("courier_id", T.IntegerType()),
    ("courier_key", T.StringType()),
    ("courier_name", T.StringType()),
    ("settlement_year", T.IntegerType()),
    ("settlement_month", T.IntegerType()),
    ("orders_count", T.IntegerType()),
    ("orders_total_sum", LEDGER_MONEY),
    ("rate_avg", RATING),
    ("order_processing_fee", LEDGER_MONEY),
    ("courier_order_sum", LEDGER_MONEY),
    ("courier_tips_sum", LEDGER_MONEY),
    ("courier_reward_sum", LEDGER_MONEY),
])
SETTLEMENT_REPORT = _struct([
    ("restaurant_id", T.LongType()),
    ("settlement_date", T.DateType()),
    ("restaurant_name", T.StringType()),
    ("orders_count", T.IntegerType()),
    ("orders_total_sum", MONEY),
    ("orders_bonus_payment_sum", MONEY),
    ("orders_bonus_granted_sum", MONEY),
    ("order_processing_fee", MONEY),
    ("restaurant_reward_sum", MONEY),
])

# Loyalty ranks as declared: both decimals default to 0 when the column is omitted.
BONUS_RANKS = _struct([
    ("id", T.IntegerType()),
    ("name", T.StringType()),
    ("bonus_percent", T.DecimalType(19, 5)),
    ("min_payment_threshold", T.DecimalType(19, 5)),
])
BONUS_RANKS_DEFAULTS = {"bonus_percent": Decimal("0"), "min_payment_threshold": Decimal("0")}


def conform(df: DataFrame, schema: T.StructType, defaults: dict | None = None) -> DataFrame:
    """Order and cast ``df``'s columns to ``schema``.

    Casts are exact under ANSI rules, so a value that does not fit (an id beyond int,
    a decimal beyond its precision) fails the job instead of turning into null. A default
    fills a column only when ``df`` lacks that column entirely; explicit nulls stay null.
    """
    defaults = defaults or {}
    present = set(df.columns)
    cols: list[Column] = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            cols.append(F.lit(defaults[field.name]).cast(field.dataType).alias(field.name))
        else:
            raise ValueError(f"column {field.name!r} is required and has no default")
    return df.select(*cols)
