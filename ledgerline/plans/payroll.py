"""Monthly payrolls: what each courier is paid for the new month, and what corrects earlier payrolls.

A payroll pays the difference between the courier's rewards in the ledger as known at the end of its month
and those in the ledger one month before. Instead of computing every ledger, each order's versions are kept with the months
from which and until which they counted. A courier-month of the ledger then changes only in the months in which an order joins
or leaves it, and its totals are running sums of these changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import money as M
from ledgerline.operators.records import FEED_ORDER, last_per_key, loadable
from ledgerline.plans.deliveries import with_known_courier
from ledgerline.plans.ledger import LEDGER_KEY, with_period

ALWAYS = 2**31 - 1  # the month until which a version counts when nothing replaces it
# What an order's delivery says; the greatest one counts.
ROW = ["delivery_ts", "delivery_id", "courier_id", "order_ts", "rate", "sum", "tip_sum"]
VERSION_COLUMNS = ["order_id", "since", "until", *ROW]
AMOUNTS = {"_orders": ("1", "bigint"), "_total": ("sum", "decimal(24,2)"), "_tips": ("tip_sum", "decimal(24,2)"),
           "_rate_sum": ("rate", "bigint")}


def month_number(ts: str) -> Column:
    """Months since year 0, so that following months have following numbers."""
    return F.year(ts) * 12 + F.month(ts) - 1


def delivery_versions(typed: DataFrame, first_seen: DataFrame, first_named: DataFrame) -> DataFrame:
    """What each delivery said at the end of the months ``since`` to before ``until``, from when its courier has a name."""
    usable = with_known_courier(loadable(typed), first_seen).filter("known").withColumn("month", month_number("run_ts"))
    monthly = last_per_key(usable, ["delivery_id", "month"], FEED_ORDER)
    until = F.coalesce(F.lead("month").over(Window.partitionBy("delivery_id").orderBy("month")), F.lit(ALWAYS))
    named = first_named.select(F.col("_id").alias("courier_id"), month_number("first_named").alias("named"))
    return monthly.withColumn("until", until).join(named, "courier_id").withColumn("since", F.greatest("month", "named")).filter("since < until")


def order_versions(deliveries: DataFrame) -> DataFrame:
    """The delivery that stood for each order, and the months ``since`` to before ``until`` in which it did.

    An order is looked at only in the months in which one of its deliveries changed, at most once per month of the calendar.
    """
    row = F.struct(*ROW)
    versions = deliveries.select("order_id", "since", "until", row.alias("row"))
    moments = versions.select("order_id", F.explode(F.array("since", "until")).alias("at")).filter(F.col("at") < ALWAYS).distinct()
    counts = (F.col("since") <= F.col("at")) & (F.col("at") < F.col("until"))
    chosen = moments.join(versions, "order_id").groupBy("order_id", "at").agg(F.max(F.when(counts, F.col("row"))).alias("row"))
    after = F.lead("at").over(Window.partitionBy("order_id").orderBy("at"))
    return chosen.withColumn("until", F.coalesce(after, F.lit(ALWAYS))).filter(F.col("row").isNotNull()).select(
        "order_id", F.col("at").alias("since"), "until", "row.*")


def ledger_rewards(orders: DataFrame) -> DataFrame:
    """``LEDGER_KEY, month, reward, change``: the reward of every ledger row in each month that changed its orders."""
    periods = with_period(orders).withColumnRenamed("courier_id", "courier_key")
    joins, leaves = (F.struct(F.col(month).alias("month"), F.lit(sign).alias("sign")) for month, sign in (("since", 1), ("until", -1)))
    moves = periods.withColumn("move", F.explode(F.array(joins, leaves))).filter(F.col("move.month") < ALWAYS)
    along = Window.partitionBy(*LEDGER_KEY).orderBy("month")
    sums = moves.groupBy(*LEDGER_KEY, F.col("move.month").alias("month")).agg(
        *[F.sum(F.expr(amount) * F.col("move.sign")).cast(kind).alias(name) for name, (amount, kind) in AMOUNTS.items()])
    states = sums.select(*LEDGER_KEY, "month", *[F.sum(name).over(along).cast(kind).alias(name) for name, (_, kind) in AMOUNTS.items()])
    earned = M.to_money(M.reward(F.col("_total"), M.band(F.col("_rate_sum"), F.col("_orders"))), 10)
    rewards = states.withColumn("reward", F.when(F.col("_orders") > 0, earned).otherwise(F.lit(0).cast("decimal(10,2)")))
    return rewards.select(*LEDGER_KEY, "month", "reward", (F.col("reward") - F.lag("reward", 1).over(along)).alias("_step")).withColumn(
        "change", F.coalesce("_step", "reward")).drop("_step")


def payroll(rewards: DataFrame, last_month: int) -> DataFrame:
    """One row per payroll up to ``last_month`` and courier that is paid for its month or corrected."""
    none = F.lit(0).cast("decimal(24,2)")
    own = F.col("settlement_year") * 12 + F.col("settlement_month") - 1
    known = rewards.filter(F.col("month") <= last_month)
    changes = known.select("courier_key", "month", F.col("change").cast("decimal(24,2)").alias("payment"), none.alias("month_reward"))
    current = known.filter((F.col("month") <= own) & (own <= last_month)).groupBy("courier_key", own.alias("month")).agg(
        F.max_by("reward", F.col("month")).alias("reward"))
    together = changes.union(current.select("courier_key", "month", none, F.col("reward").cast("decimal(24,2)")))
    paid = together.groupBy("courier_key", "month").agg(F.sum("payment").alias("payment"), F.sum("month_reward").alias("month_reward"))
    first_day = F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))
    return paid.filter((F.col("month_reward") != 0) | (F.col("payment") != 0)).select(
        first_day.alias("pay_month"), "courier_key", F.col("month_reward").cast("decimal(10,2)").alias("month_reward"),
        (F.col("payment") - F.col("month_reward")).cast("decimal(24,2)").alias("correction"), F.col("payment").cast("decimal(24,2)").alias("payment"))
