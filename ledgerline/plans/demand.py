"""What customers order: forecasts per hour, and products ordered together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.plans.settlement import CLOSED

#: Days forecast, and the weeks before them whose mean is the forecast: half a year, so that chance evens out.
DAYS, WEEKS = 28, 26


def order_forecast(orders: DataFrame, timestamps: DataFrame, start: dt.date) -> DataFrame:
    """Orders to expect in each hour of the ``DAYS`` days from ``start`` on.

    The mean of the same weekday and hour over the last ``WEEKS`` weeks before ``start``, or over
    those since the first order if there are fewer. Later orders are never read.
    """
    placed = timestamps.filter(F.col("ts") < F.lit(start)).select(F.col("id").alias("timestamp_id"), "ts").join(orders.select("timestamp_id"), "timestamp_id")
    weeks_ago = F.floor((F.datediff(F.lit(start), F.to_date("ts")) - 1) / 7) + 1
    hourly = placed.groupBy(F.weekday("ts").alias("weekday"), F.hour("ts").alias("hour"), weeks_ago.alias("weeks_ago")).agg(F.count(F.lit(1)).alias("orders"))
    weeks = hourly.agg(F.least(F.max("weeks_ago"), F.lit(WEEKS))).scalar()
    recent = hourly.filter(F.col("weeks_ago") <= WEEKS).groupBy("weekday", "hour").agg(F.sum("orders").alias("orders"))
    hours = orders.sparkSession.range(DAYS * 24).select(
        F.date_add(F.lit(start), F.floor(F.col("id") / 24).cast("int")).alias("forecast_date"), (F.col("id") % 24).cast("int").alias("hour"))
    expected = hours.withColumn("weekday", F.weekday("forecast_date")).join(recent, ["weekday", "hour"], "left")
    return expected.select("forecast_date", "hour", F.coalesce(F.col("orders") / weeks, F.lit(0.0)).alias("orders_forecast"))


def bought_together(sales: DataFrame, orders: DataFrame) -> DataFrame:
    """Pairs of products that closed orders hold together, and how much more often than by chance.

    An order holds a product once, however many lines name it. Orders with the same products are counted
    first, and pairs are formed once for each such basket; a basket is never longer than the menu.
    """
    closed = orders.filter(F.col("order_status") == CLOSED).select(F.col("id").alias("order_id"))
    baskets = (sales.select("order_id", "product_id").join(closed, "order_id", "left_semi").groupBy("order_id")
               .agg(F.array_sort(F.collect_set("product_id")).alias("products")).groupBy("products").agg(F.count(F.lit(1)).alias("orders")))
    held = baskets.select("orders", "products", F.posexplode("products").alias("at", "product_a"))
    single = held.groupBy("product_a").agg(F.sum("orders").alias("orders_a"))
    pairs = (held.select("orders", "product_a", F.explode(F.expr("slice(products, at + 2, size(products))")).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.sum("orders").alias("orders_both")))
    lift = F.col("orders_both") * baskets.agg(F.sum("orders")).scalar() / (F.col("orders_a") * F.col("orders_b"))
    return (pairs.join(single, "product_a").join(single.toDF("product_b", "orders_b"), "product_b")
            .select("product_a", "product_b", "orders_both", "orders_a", "orders_b", lift.alias("lift")))
