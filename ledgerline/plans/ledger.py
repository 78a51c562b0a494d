"""Monthly courier payout ledger and its parts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import money as M

LEDGER_KEY = ["courier_key", "settlement_year", "settlement_month"]
LEDGER_COLUMNS = ["courier_id", "courier_key", "courier_name", "settlement_year", "settlement_month", "orders_count",
                  "orders_total_sum", "rate_avg", "order_processing_fee", "courier_order_sum", "courier_tips_sum",
                  "courier_reward_sum"]


def with_period(df: DataFrame, ts: str = "order_ts") -> DataFrame:
    """Add settlement_year and settlement_month of a zoneless timestamp."""
    return df.withColumn("settlement_year", F.year(ts).cast("int")).withColumn("settlement_month", F.month(ts).cast("int"))


def attach_names(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Inner join of fact rows with the dimension on courier id; couriers without deliveries vanish."""
    names = dim.select(F.col("id").alias("_cid"), F.col("name").alias("courier_name"))
    return fact.join(names, fact["courier_id"] == names["_cid"], "inner").drop("_cid")


def group_totals(fact_named: DataFrame) -> DataFrame:
    """Exact per courier-month totals: order count, sum, tips and the rating sum and count.

    The fact holds one row per order_id, so counting rows counts distinct orders.
    Partial aggregation runs before the shuffle, so a courier with a large share of all
    deliveries sends one partial row per task, not its rows.
    """
    return with_period(fact_named).groupBy("courier_id", "courier_key", "courier_name", "settlement_year", "settlement_month").agg(
        F.count("order_id").alias("_orders"),
        F.sum("sum").alias("_total"),
        F.sum("tip_sum").alias("_tips"),
        F.sum(F.col("rate").cast("long")).alias("_rate_sum"),
        F.count("rate").alias("_rate_n"),
    )


def ledger_values(groups: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Final ledger columns from exact group totals, and the columns to ``keep``; each money value is rounded once."""
    total = F.col("_total")
    band = M.band(F.col("_rate_sum"), F.col("_rate_n"))
    return groups.select(
        *(keep or []),
        F.col("courier_id").cast("int").alias("courier_id"),
        "courier_key",
        "courier_name",
        "settlement_year",
        "settlement_month",
        F.col("_orders").cast("int").alias("orders_count"),
        M.to_money(total, 10).alias("orders_total_sum"),
        M.mean_rating(F.col("_rate_sum"), F.col("_rate_n")).alias("rate_avg"),
        M.to_money(M.fee(total), 10).alias("order_processing_fee"),
        M.to_money(total, 10).alias("courier_order_sum"),
        M.to_money(F.col("_tips"), 10).alias("courier_tips_sum"),
        M.to_money(M.reward(total, band), 10).alias("courier_reward_sum"),
    )


def courier_ledger(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Eleven ledger columns plus courier_key, one row per courier and order month."""
    return ledger_values(group_totals(attach_names(fact, dim)))
