"""Refreshes of the stored settlement report with stable row ids."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.keys import number_rows
from ledgerline.operators.merge import join_null_safe, upsert
from ledgerline.plans import settlement as ST

REPORT_KEY = ["restaurant_id", "settlement_date"]
ID_ORDER = ["settlement_date", "restaurant_id"]


def month_end(month: dt.date) -> dt.datetime:
    """First instant of the month after ``month``."""
    nxt = dt.date(month.year + (month.month == 12), month.month % 12 + 1, 1)
    return dt.datetime(nxt.year, nxt.month, 1)


def report_until(lines: DataFrame, end: dt.datetime) -> DataFrame:
    """settlement_report over the lines of orders timed before ``end``."""
    until = lines.filter(F.col("order_ts") < F.lit(end))
    keys = ["restaurant_id", "settlement_date", "restaurant_name"]
    return ST.settlement_values(ST.sums(until, keys), keys)


def refresh(stored: DataFrame | None, lines: DataFrame, end: dt.datetime) -> DataFrame:
    """One refresh: recompute up to ``end`` and upsert on (restaurant_id, settlement_date).

    Matched rows take the new values and keep their id; new rows are numbered after the
    largest id in (settlement_date, restaurant_id) order, null dates first.
    """
    fresh = report_until(lines, end)
    if stored is None:
        return number_rows(fresh, ID_ORDER).select("id", *fresh.columns)
    return _upsert_ordered(stored, fresh)


def _upsert_ordered(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    # The generic upsert numbers newcomers by the merge key; the report numbers them by
    # date first, so the key is given in that order.
    merged = upsert(stored.select("id", *ID_ORDER, *[c for c in stored.columns if c not in ("id", *ID_ORDER)]),
                    fresh.select(*ID_ORDER, *[c for c in fresh.columns if c not in ID_ORDER]), ID_ORDER)
    return merged.select("id", *fresh.columns)


def settlement_after_refreshes(sales: DataFrame, orders: DataFrame, restaurants: DataFrame, timestamps: DataFrame,
                               first: dt.date, last: dt.date) -> DataFrame:
    """The stored report after refreshing every month from ``first`` to ``last`` in order.

    Computed in one pass with the same result as the monthly loop of ``refresh``: the
    inputs only grow, so every key holds the last refresh's values, and a key's id is
    given by the first refresh that produced it (the month of its earliest order, or
    ``first``), then by date and restaurant.
    """
    lines = ST.sales_lines(sales, orders, restaurants, timestamps)
    end = month_end(last)
    final = report_until(lines, end)
    first_month = (
        lines.filter(F.col("order_ts") < F.lit(end))
        .groupBy(*REPORT_KEY)
        .agg(F.greatest(F.trunc(F.min("order_ts"), "month"), F.lit(first)).alias("_first_refresh"))
    )
    keyed = join_null_safe(final, first_month, REPORT_KEY, "inner")
    numbered = number_rows(keyed, ["_first_refresh", *ID_ORDER])
    return numbered.select(F.col("id").cast("int").alias("id"), *final.columns)


def merge_stored(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """The stored report after upserting a newly computed one; of a key stored twice the greatest id counts.

    Known keys keep their id and take all other values, keys the new report lacks stay, and new keys get
    ids after the largest in (settlement_date, restaurant_id) order.
    """
    newest = Window.partitionBy(*REPORT_KEY).orderBy(F.desc("id"))
    once = stored.withColumn("_nth", F.row_number().over(newest)).filter(F.col("_nth") == 1).drop("_nth")
    return _upsert_ordered(once, fresh)


def corrections(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Rewards that changed since their days were settled: paid, due and the difference.

    Days after the last stored one, and null dates, are not settled yet and left out.
    """
    paid = stored.groupBy(*REPORT_KEY).agg(F.struct(F.max_by("restaurant_reward_sum", "id").alias("reward")).alias("paid"))
    last = stored.agg(F.max("settlement_date")).first()[0]
    due = fresh.select(*REPORT_KEY, F.struct(F.col("restaurant_reward_sum").alias("reward")).alias("due"))
    both = paid.join(due, REPORT_KEY, "full").filter(F.col("settlement_date") <= F.lit(last).cast("date"))
    zero = F.lit(0).cast("decimal(14,2)")
    status = F.when(F.col("paid").isNull(), "unpaid").when(F.col("due").isNull(), "withdrawn").otherwise("changed")
    return both.select(*REPORT_KEY, status.alias("status"), F.col("paid.reward").alias("paid_reward"), F.col("due.reward").alias("due_reward"),
                       (F.coalesce("due.reward", zero) - F.coalesce("paid.reward", zero)).cast("decimal(15,2)").alias("correction")).filter("correction <> 0")


def merge_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """``inserted``, ``updated`` and ``unchanged`` rows of a refresh, from the report before and after it."""
    values = [c for c in after.columns if c != "id"]
    old = before.select("id", F.struct(*values).alias("_old"))
    change = (F.when(F.col("_old").isNull(), "inserted").when(F.col("_new").eqNullSafe(F.col("_old")), "unchanged").otherwise("updated"))
    both = after.select("id", F.struct(*values).alias("_new")).join(old, "id", "left").select(change.alias("change"))
    return both.agg(*[F.count_if(F.col("change") == c).alias(c) for c in ("inserted", "updated", "unchanged")])


def monthly_states(sales: DataFrame, orders: DataFrame, restaurants: DataFrame, timestamps: DataFrame,
                   first: dt.date, last: dt.date) -> DataFrame:
    """The whole stored report after each monthly refresh from ``first`` to ``last``.

    Each key's lines are summed per month, an order counting in the month of its first line. Running totals
    along the months give the key's values at each refresh that changed it, and these hold until the next one.
    """
    lines = ST.sales_lines(sales, orders, restaurants, timestamps).filter(F.col("order_ts") < F.lit(month_end(last)))
    lines = lines.withColumn("month", F.greatest(F.trunc("order_ts", "month"), F.lit(first)))
    keys = [*REPORT_KEY, "restaurant_name"]
    sums = {"_total": "total_sum", "_bonus_paid": "bonus_payment", "_bonus_granted": "bonus_grant"}
    per_order = lines.groupBy(*keys, "order_id").agg(F.min("month").alias("month")).groupBy(*keys, "month").agg(
        F.count(F.lit(1)).alias("_orders"), *[F.lit(None).cast("decimal(24,2)").alias(name) for name in sums])
    per_month = lines.groupBy(*keys, "month").agg(F.lit(0).cast("bigint").alias("_orders"), *[
        F.sum(column).cast("decimal(24,2)").alias(name) for name, column in sums.items()])
    steps = per_order.union(per_month).groupBy(*keys, "month").agg(*[F.sum(c).alias(c) for c in ("_orders", *sums)])
    along = Window.partitionBy(*keys).orderBy("month")
    running = steps.select(*keys, "month", F.coalesce(F.add_months(F.lead("month").over(along), -1), F.lit(last)).alias("until"),
                           F.sum("_orders").over(along).alias("_orders"), *[F.sum(c).over(along).cast("decimal(24,2)").alias(c) for c in sums])
    ids = number_rows(steps.groupBy(*REPORT_KEY).agg(F.min("month").alias("month")), ["month", *ID_ORDER]).select("id", *REPORT_KEY)
    held = ST.settlement_values(running, [*keys, "month", "until"])
    listed = join_null_safe(held, ids, REPORT_KEY).withColumn("refresh_month", F.explode(F.sequence("month", "until", F.expr("interval 1 month"))))
    return listed.select("refresh_month", F.col("id").cast("int").alias("id"), *[c for c in held.columns if c not in ("month", "until")])
