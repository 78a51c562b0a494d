"""Daily restaurant settlement over closed orders, and its parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import money as M

CLOSED = "CLOSED"


def closed_orders(orders: DataFrame) -> DataFrame:
    """Orders whose status is exactly 'CLOSED' (case and spaces matter; null is not kept)."""
    return orders.filter(F.col("order_status") == F.lit(CLOSED))


def sales_lines(sales: DataFrame, orders: DataFrame, restaurants: DataFrame, timestamps: DataFrame,
                closed_only: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Sale lines with their order, restaurant and date (three inner joins; misses drop).

    ``keep`` names further columns of ``sales`` to carry along.

    Orders are joined to their restaurant and timestamp first (the status filter is pushed
    to the scan and shrinks the order side), then the lines join the orders on order id.
    Restaurants are small and are broadcast once measured; orders and timestamps grow
    with the data and meet in sort-merge joins.
    """
    o = closed_orders(orders) if closed_only else orders
    o = o.select(F.col("id").alias("_order_id"), "restaurant_id", "timestamp_id", "order_status")
    r = restaurants.select(F.col("id").alias("_rid"), "restaurant_name")
    t = timestamps.select(F.col("id").alias("_tid"), F.col("date").alias("settlement_date"), F.col("ts").alias("order_ts"))
    orders_full = (
        o.join(r, o["restaurant_id"] == r["_rid"], "inner")
        .join(t, o["timestamp_id"] == t["_tid"], "inner")
        .drop("_rid", "_tid", "timestamp_id")
    )
    lines = sales.select("id", "order_id", "total_sum", "bonus_payment", "bonus_grant", *keep)
    return lines.join(orders_full, lines["order_id"] == orders_full["_order_id"], "inner").drop("_order_id")


def sums(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Exact per-group totals over lines (double-posted lines count twice; nulls skipped)."""
    return lines.groupBy(*keys).agg(
        F.count_distinct("order_id").alias("_orders"),
        F.sum("total_sum").alias("_total"),
        F.sum("bonus_payment").alias("_bonus_paid"),
        F.sum("bonus_grant").alias("_bonus_granted"),
        F.count(F.lit(1)).alias("_lines"),
    )


def reward(total, bonus_paid):
    """Total less the unrounded 25% fee less bonus paid, exact (rounded later, once)."""
    return total - M.fee(total) - bonus_paid


def settlement_values(groups: DataFrame, keys: list[str], precision: int = 14) -> DataFrame:
    return groups.select(
        *keys,
        F.col("_orders").cast("int").alias("orders_count"),
        M.to_money(F.col("_total"), precision).alias("orders_total_sum"),
        M.to_money(F.col("_bonus_paid"), precision).alias("orders_bonus_payment_sum"),
        M.to_money(F.col("_bonus_granted"), precision).alias("orders_bonus_granted_sum"),
        M.to_money(M.fee(F.col("_total")), precision).alias("order_processing_fee"),
        M.to_money(reward(F.col("_total"), F.col("_bonus_paid")), precision).alias("restaurant_reward_sum"),
    )


def settlement_report(sales: DataFrame, orders: DataFrame, restaurants: DataFrame, timestamps: DataFrame) -> DataFrame:
    """One row per restaurant and settlement date (a null date is its own row)."""
    lines = sales_lines(sales, orders, restaurants, timestamps)
    groups = sums(lines, ["restaurant_id", "settlement_date", "restaurant_name"])
    return settlement_values(groups, ["restaurant_id", "settlement_date", "restaurant_name"])


def repeated_postings(sales: DataFrame, orders: DataFrame, restaurants: DataFrame, timestamps: DataFrame) -> DataFrame:
    """What lines posted more than once add to each restaurant's day, over days that have any.

    Lines equal in all columns but ``id`` are one posting. Each posting is joined once with its number of lines, and
    both reports, over all lines and over one line a posting, come from one aggregation.
    """
    values = [c for c in sales.columns if c != "id"]
    postings = sales.groupBy(*values).agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("lines"))
    counted = sales_lines(postings, orders, restaurants, timestamps, keep=("lines",))

    def total(column: str, times: str) -> Column:
        return F.sum(F.col(column) * F.expr(times).cast("decimal(12,0)")).cast("decimal(24,2)")

    groups = counted.groupBy("restaurant_id", "settlement_date").agg(
        F.sum(F.col("lines") - 1).alias("repeats"), F.count_distinct(F.when(F.col("lines") > 1, F.col("order_id"))).alias("orders"),
        *[total(column, times).alias(f"_{kind}_{name}") for kind, times in (("all", "lines"), ("once", "1"))
          for name, column in (("total", "total_sum"), ("bonus", "bonus_payment"))])

    def excess(value) -> Column:
        return (M.to_money(value("all")) - M.to_money(value("once"))).cast("decimal(15,2)")

    return groups.filter(F.col("repeats") > 0).select(
        "restaurant_id", "settlement_date", "repeats", "orders",
        excess(lambda kind: F.col(f"_{kind}_total")).alias("total_excess"),
        excess(lambda kind: reward(F.col(f"_{kind}_total"), F.col(f"_{kind}_bonus"))).alias("reward_excess"))


def unsettled_lines(sales: DataFrame, orders: DataFrame, restaurants: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Sale lines that the settlement doesn't count, each with the first reason that holds."""
    o = (orders.join(restaurants.select(F.col("id").alias("_restaurant")).distinct(), F.col("restaurant_id") == F.col("_restaurant"), "left")
         .join(timestamps.select(F.col("id").alias("_timestamp")).distinct(), F.col("timestamp_id") == F.col("_timestamp"), "left")
         .select(F.col("id").alias("_order"), "order_status", "_restaurant", "_timestamp"))
    reason = (F.when(F.col("_order").isNull(), "no_order").when(F.col("_restaurant").isNull(), "no_restaurant")
              .when(F.col("_timestamp").isNull(), "no_timestamp").when(~F.col("order_status").eqNullSafe(F.lit(CLOSED)), "not_closed"))
    looks_closed = F.coalesce(F.lower(F.trim("order_status")) == "closed", F.lit(False))
    return (sales.join(o, F.col("order_id") == F.col("_order"), "left").withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select(F.col("id").alias("line_id"), "order_id", "total_sum", "order_status", looks_closed.alias("looks_closed"), "reason"))
