"""Closed orders that never reached the delivery fact, and the step that lost each of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.records import FEED_ORDER, is_loadable
from ledgerline.plans.deliveries import with_known_courier
from ledgerline.plans.settlement import CLOSED


def order_records(typed: DataFrame, first_seen: DataFrame, dim: DataFrame) -> DataFrame:
    """How far the records of each order_id came: one row per order, flags of the furthest one.

    ``current`` means that a record is the last loadable one of its delivery, ``named`` that its courier is in the
    dimension too, which puts the order into the fact. Records are summed per delivery and order before they are
    compared, so a delivery sent many times is one row for each order it named.
    """
    checked = with_known_courier(typed.filter(~F.col("corrupt")), first_seen).withColumn("valid", is_loadable())
    usable = F.col("valid") & F.col("known")
    versions = checked.groupBy("delivery_id", "order_id").agg(
        F.count(F.lit(1)).alias("records"), F.max("run_ts").alias("last_run_ts"), F.max("valid").alias("valid"), F.max(usable).alias("usable"),
        F.max(F.when(usable, F.struct(*FEED_ORDER, "courier_id"))).alias("last"))
    # Records without a delivery id are never usable; their order id keeps them from meeting in one task.
    delivery = Window.partitionBy(F.coalesce("delivery_id", "order_id"), F.col("delivery_id").isNull())
    latest = versions.withColumn("current", F.coalesce(F.col("last") == F.max("last").over(delivery), F.lit(False)))
    names = dim.select(F.col("_id").alias("_named"))
    found = latest.join(names, F.col("last.courier_id") == F.col("_named"), "left").withColumn("named", F.col("current") & F.col("_named").isNotNull())
    return found.filter(F.col("order_id").isNotNull()).groupBy(F.col("order_id").alias("order_key")).agg(
        F.sum("records").alias("records"), F.max("last_run_ts").alias("last_run_ts"),
        *[F.max(flag).alias(flag) for flag in ("valid", "usable", "current", "named")])


def undelivered_orders(orders: DataFrame, typed: DataFrame, first_seen: DataFrame, dim: DataFrame) -> DataFrame:
    """Closed orders without a row in the fact, each with the first step that none of its records passed."""
    closed = orders.filter(F.col("order_status") == CLOSED).select(F.col("id").alias("order_id"), "order_key")
    traced = closed.join(order_records(typed, first_seen, dim), "order_key", "left").filter(~F.coalesce("named", F.lit(False)))
    reason = (F.when(F.col("records").isNull(), "never_landed").when(~F.col("valid"), "invalid").when(~F.col("usable"), "unknown_courier")
              .when(~F.col("current"), "moved").otherwise("unnamed_courier"))
    return traced.select("order_id", "order_key", reason.alias("reason"), F.coalesce("records", F.lit(0)).cast("long").alias("records"), "last_run_ts")
