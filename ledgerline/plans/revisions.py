"""What every run changed in the stored courier ledger, and what it left stored in each layer.

A run stores the ledger over the whole fact, so a row changes when an order joins or leaves its
courier-month, when an order's amounts change, or when the courier gets another name. Each version of
an order therefore adds its amounts to its group at the run that brings it and takes them away at
the run that ends it. Summed per group and run, and then along the runs, these moves give the group's totals
after each of them; a row of the result stands where the stored values differ from those before.

Moves are summed before they are ordered, so the busiest courier's months hold one row per run at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.plans import ledger as L
from ledgerline.plans.runs import first_run_at_or_after

#: Stored values whose change makes a revision; fee and order sum follow from the total.
COMPARED = ["courier_name", "orders_count", "orders_total_sum", "rate_avg", "courier_tips_sum", "courier_reward_sum"]
SUMS = {"_orders": "bigint", "_total": "decimal(24,2)", "_tips": "decimal(24,2)", "_rate_sum": "bigint", "_rate_n": "bigint"}
REVISION_COLUMNS = ["run_ts", *L.LEDGER_KEY, "revision", *[f"{side}_{c}" for c in COMPARED for side in ("old", "new")], "reward_change"]
#: Counts and sums kept for each run, in the order of the report.
TOTALS = ["staged_couriers", "staged_deliveries", "dim_couriers", "fact_deliveries", "ledger_rows", "ledger_total", "ledger_reward"]
BEFORE = -1  # stands for the time before a block's first run


def _moves(orders: DataFrame, run: Column, sign: int) -> DataFrame:
    """The orders' amounts joining (1) or leaving (-1) their groups at run index ``run``."""
    amounts = {"_orders": F.lit(1), "_total": F.col("sum"), "_tips": F.col("tip_sum"), "_rate_sum": F.col("rate"), "_rate_n": F.lit(1)}
    return orders.groupBy(*L.LEDGER_KEY, run.cast("int").alias("t")).agg(
        *[(F.sum(amount) * sign).cast(SUMS[name]).alias(name) for name, amount in amounts.items()])


def ledger_revisions(history: DataFrame, prior_fact: DataFrame | None, prior_ledger: DataFrame | None,
                     prior_revisions: DataFrame | None, new_names: DataFrame, names: DataFrame, runs_idx: DataFrame, m: int) -> DataFrame:
    """``REVISION_COLUMNS`` of every ledger row that a run of the block created or changed.

    ``history`` holds the versions of the orders the block touched over its ``m`` runs, ``new_names`` the periods of
    ``names`` that begin in it. The ``prior_`` tables are those stored before it.
    """
    key = L.LEDGER_KEY
    versions = L.with_period(history)
    moves = _moves(versions, F.col("a"), 1).union(_moves(versions.filter(F.col("b") < m), F.col("b"), -1))
    if prior_fact is not None:
        prior = L.with_period(prior_fact)
        left = prior.join(history.select("order_id").distinct(), "order_id", "left_semi")
        moves = moves.union(_moves(left, F.lit(0), -1))
        before = _moves(prior, F.lit(BEFORE), 1)
    renamed = first_run_at_or_after(new_names.select("_id", "valid_from"), "valid_from", runs_idx, "t").filter(F.col("t").isNotNull())
    groups = moves.select(*key) if prior_fact is None else moves.select(*key).union(before.select(*key))
    restored = (groups.distinct().join(renamed.select(F.col("_id").alias("courier_key"), "t"), "courier_key")
                .select(*key, "t", *[F.lit(0).cast(kind).alias(name) for name, kind in SUMS.items()]))
    moves = moves.union(restored)
    if prior_fact is not None:
        moves = moves.union(before.join(moves.select(*key).distinct(), key, "left_semi").select(*moves.columns))
    along = Window.partitionBy(*key).orderBy("t")
    sums = moves.groupBy(*key, "t").agg(*[F.sum(name).alias(name) for name in SUMS])
    states = sums.select(*key, "t", *[F.sum(name).over(along).cast(kind).alias(name) for name, kind in SUMS.items()]).filter(
        (F.col("t") > BEFORE) & (F.col("_orders") > 0))
    periods = names.select(F.col("_id").alias("courier_key"), F.col("name").alias("courier_name"), "valid_from", "valid_to")
    named = (states.join(F.broadcast(runs_idx.select(F.col("idx").alias("t"), "run_ts")), "t").join(periods, "courier_key")
             .filter((F.col("valid_from") <= F.col("run_ts")) & (F.col("valid_to").isNull() | (F.col("run_ts") < F.col("valid_to"))))
             .withColumn("courier_id", F.lit(None)))
    stored = L.ledger_values(named, ["t", "run_ts"]).select(*key, "t", "run_ts", *COMPARED)
    if prior_ledger is not None:
        touched = stored.select(*key).distinct()
        stored = stored.union(prior_ledger.join(touched, key, "left_semi").select(
            *key, F.lit(BEFORE), F.lit(None).cast("timestamp_ntz"), *COMPARED))
    new, old = (F.struct(*[F.col(c) for c in COMPARED]), F.lag(F.struct(*[F.col(c) for c in COMPARED])).over(along))
    changed = (stored.withColumn("_new", new).withColumn("_old", old)
               .filter((F.col("t") > BEFORE) & ~F.col("_new").eqNullSafe(F.col("_old")))
               .withColumn("revision", F.row_number().over(along)))
    if prior_revisions is not None:
        earlier = prior_revisions.groupBy(*key).agg(F.max("revision").alias("_earlier"))
        changed = changed.join(earlier, key, "left").withColumn("revision", F.col("revision") + F.coalesce("_earlier", F.lit(0)))
    change = F.col("_new.courier_reward_sum") - F.coalesce("_old.courier_reward_sum", F.lit(0).cast("decimal(10,2)"))
    return changed.select("run_ts", *key, "revision", *[F.col(f"_{side}.{c}").alias(f"{side}_{c}") for c in COMPARED for side in ("old", "new")],
                          change.cast("decimal(11,2)").alias("reward_change"))


def run_totals(first_seen: DataFrame, first_named: DataFrame, staged_versions: DataFrame, history: DataFrame,
               prior_fact: DataFrame | None, revisions: DataFrame, last: dict | None, runs_idx: DataFrame) -> DataFrame:
    """``run_ts`` and ``TOTALS`` after each run of the block; ``last`` has those of the run before it."""
    runs = runs_idx.select("run_ts", "idx")

    def changes(events: DataFrame, at: str, **totals: Column) -> DataFrame:
        """Sums of the events of each run; totals without events are 0."""
        found = events.groupBy(F.col(at).alias("at")).agg(*[F.sum(x).alias(name) for name, x in totals.items()])
        return found.select("at", *[(F.col(c) if c in totals else F.lit(0)).cast("decimal(24,2)").alias(c) for c in TOTALS])

    def entered(times: DataFrame, column: str) -> DataFrame:
        return first_run_at_or_after(times, column, runs_idx, "_idx").join(runs, F.col("_idx") == runs["idx"])

    orders = history.groupBy("order_id").agg(F.min("a").alias("idx"))
    if prior_fact is not None:
        orders = orders.join(prior_fact, "order_id", "left_anti")
    one = F.lit(1)
    events = [
        changes(entered(first_seen, "first_seen"), "run_ts", staged_couriers=one),
        changes(entered(first_named, "first_named"), "run_ts", dim_couriers=one),
        changes(staged_versions.filter(F.col("u").isNotNull()), "u", staged_deliveries=one),
        changes(staged_versions.filter(F.col("end_at").isNotNull()), "end_at", staged_deliveries=-one),
        changes(orders.join(F.broadcast(runs), "idx"), "run_ts", fact_deliveries=one),
        changes(revisions, "run_ts", ledger_rows=F.when(F.col("revision") == 1, 1).otherwise(0), ledger_reward=F.col("reward_change"),
                ledger_total=F.col("new_orders_total_sum") - F.coalesce("old_orders_total_sum", F.lit(0))),
    ]
    together = events[0]
    for other in events[1:]:
        together = together.union(other)
    per_run = runs.select(F.col("run_ts").alias("at")).join(together.groupBy("at").agg(*[F.sum(c).alias(c) for c in TOTALS]), "at", "left")
    # One row per run, so the calendar bounds this window. Couriers are counted from the first fetch on in every block.
    along = Window.orderBy("at")
    base = {c: 0 if last is None or c.endswith("_couriers") else last[c] for c in TOTALS}
    return per_run.select(F.col("at").alias("run_ts"), *[
        (F.coalesce(F.sum(c).over(along), F.lit(0)) + F.lit(base[c])).cast("decimal(24,2)" if c in ("ledger_total", "ledger_reward") else "bigint").alias(c)
        for c in TOTALS])
