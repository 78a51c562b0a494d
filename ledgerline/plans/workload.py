"""How many orders each courier had open at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def peak_load(fact: DataFrame) -> DataFrame:
    """Per courier and order date: orders, the most deliveries open at an order's time, and when that was first.

    A delivery is open from its order time until just before its delivery time. Openings and closings
    are summed per moment, then along the moments of a day, on top of what was open when the day
    began. So no task holds more than one courier's moments of one day.
    """
    lasts = F.col("delivery_ts") > F.col("order_ts")
    opened = fact.select("courier_key", F.col("order_ts").alias("ts"), F.when(lasts, 1).otherwise(0).alias("change"), F.lit(1).alias("orders"))
    closed = fact.filter(lasts).select("courier_key", F.col("delivery_ts").alias("ts"), F.lit(-1), F.lit(0))
    moments = opened.union(closed).groupBy("courier_key", F.to_date("ts").alias("order_date"), "ts").agg(
        F.sum("change").alias("change"), F.sum("orders").alias("orders"))
    day = ["courier_key", "order_date"]
    earlier = Window.partitionBy("courier_key").orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    carried = moments.groupBy(*day).agg(F.sum("change").alias("change")).select(
        *day, F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried"))
    loads = (moments.withColumn("load", F.sum("change").over(Window.partitionBy(*day).orderBy("ts"))).filter(F.col("orders") > 0)
             .groupBy(*day).agg(F.sum("orders").alias("orders"), F.min(F.struct((-F.col("load")).alias("least"), "ts")).alias("peak")))
    return loads.join(carried, day).select(*day, F.col("orders").cast("int").alias("orders"),
                                           (F.col("carried") - F.col("peak.least")).cast("int").alias("peak_open"), F.col("peak.ts").alias("peak_ts"))
