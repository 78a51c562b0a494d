"""Typed delivery records to the delivery fact (one row per order)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.keys import number_rows, range_partitioned
from ledgerline.operators.records import FEED_ORDER, PAYLOAD_FIELDS, last_per_key, loadable

FACT_COLUMNS = ["id", "order_id", "order_ts", "delivery_id", "courier_id", "courier_key", "address",
                "delivery_ts", "rate", "sum", "tip_sum"]


def with_known_courier(records: DataFrame, first_seen: DataFrame) -> DataFrame:
    """Add ``known``: the record's courier was listed by a fetch at or before the record's run.

    The courier table is small next to the feed; adaptive execution broadcasts it once its
    size is measured, so the skewed courier never piles up in one task.
    """
    seen = first_seen.select(F.col("_id").alias("_seen_id"), "first_seen")
    joined = records.join(seen, records["courier_id"] == seen["_seen_id"], "left")
    return joined.withColumn(
        "known", F.coalesce(F.col("first_seen") <= F.col("run_ts"), F.lit(False))
    ).drop("_seen_id", "first_seen")


def fact_quarantine(typed: DataFrame, first_seen: DataFrame) -> DataFrame:
    """Records kept out of the fact, one row per broken rule: (run_ts, record key, rule).

    Rules: corrupt payload, a missing field ('missing:<field>'), negative money, and a
    courier not listed at the record's run ('unknown_courier').
    """
    checked = with_known_courier(typed, first_seen)
    rules = F.when(F.col("corrupt"), F.array(F.lit("corrupt"))).otherwise(F.filter(F.array(
        *[F.when(F.col(c).isNull(), F.lit(f"missing:{c}")) for c in PAYLOAD_FIELDS],
        F.when(F.col("sum") < 0, F.lit("negative:sum")),
        F.when(F.col("tip_sum") < 0, F.lit("negative:tip_sum")),
        F.when(F.col("courier_id").isNotNull() & ~F.col("known"), F.lit("unknown_courier")),
    ), lambda x: x.isNotNull()))
    return checked.select("run_ts", "slice_id", "page_offset", "page_pos", "delivery_id",
                          F.explode(rules).alias("rule"))


def current_deliveries(typed: DataFrame, first_seen: DataFrame) -> DataFrame:
    """Per delivery_id, its last loadable record with a known courier, in feed order.

    An invalid later record therefore never displaces an earlier valid version.
    """
    valid = with_known_courier(loadable(typed), first_seen).filter(F.col("known"))
    return last_per_key(valid, ["delivery_id"], FEED_ORDER)


def one_per_order(deliveries: DataFrame) -> DataFrame:
    """Per order_id, the delivery with the greatest (delivery_ts, delivery_id)."""
    return last_per_key(deliveries, ["order_id"], ["delivery_ts", "delivery_id"])


def resolve_courier(df: DataFrame, dim: DataFrame, key_col: str = "courier_id") -> DataFrame:
    """Swap the external courier id for the dimension id; rows without a match drop.

    Keeps the external id as ``courier_key``.
    """
    d = dim.select(F.col("_id").alias("_dim_key"), F.col("id").alias("_dim_id"))
    joined = df.join(d, df[key_col] == d["_dim_key"], "inner")
    return joined.withColumn("courier_key", F.col(key_col)).withColumn(key_col, F.col("_dim_id")).drop("_dim_key", "_dim_id")


def build_fact(deliveries: DataFrame, dim: DataFrame) -> DataFrame:
    """Delivery fact from current deliveries: one row per order, courier resolved, ids 1..n by order_id.

    The courier is resolved first; then deliveries are range-partitioned on order_id once,
    and the per-order choice (a window on order_id) and the id numbering (ascending
    order_id) both reuse that partitioning, with no join in between to reshuffle it.
    """
    ranged = range_partitioned(resolve_courier(deliveries, dim), ["order_id"])
    per_order = one_per_order(ranged)
    fact = number_rows(per_order, ["order_id"], partitioned=True)
    return fact.select(*[F.col(c) for c in FACT_COLUMNS]).withColumn("id", F.col("id").cast("int"))
