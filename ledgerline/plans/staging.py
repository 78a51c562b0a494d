"""Staging loads of delivery records: skip rules, last-write upserts and window reloads.

A run's load, as a row-by-row loader would do it, is: delete staged rows whose delivery
time lies in the run's closed window, drop records that cannot be staged, keep the last
record of the run per delivery and upsert it. Here a whole block of runs is applied in
one set-based step with the same result as applying its runs one at a time in order:

* every staged row and every run's upsert is a *version* of its delivery;
* a version ends at the next upsert of the delivery, or earlier at the first later run
  whose window covers the version's delivery time (that run's delete);
* staging after the block is the last version of each delivery that no delete ended.

A block can be one run (a daily stream) or the whole history (a batch rebuild).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import session as S
from ledgerline.operators.keys import max_id, number_rows
from ledgerline.operators.records import RECORD_KEY, last_per_key
from ledgerline.plans.deliveries import with_known_courier
from ledgerline.plans.runs import next_covering_run

QUARANTINED, SKIPPED, STAGED = "quarantined", "skipped", "staged"
_NO_VERSION = "0001-01-01 00:00:00"


def with_status(typed: DataFrame, first_seen: DataFrame) -> DataFrame:
    """Add ``status`` to typed records.

    quarantined: corrupt, or the payload lacks delivery_id or courier_id; skipped: the
    courier was not listed by any fetch at or before the record's run; staged: the rest.
    """
    known = with_known_courier(typed, first_seen)
    status = (
        F.when(F.col("corrupt") | F.col("delivery_id").isNull() | F.col("courier_id").isNull(), F.lit(QUARANTINED))
        .when(~F.col("known"), F.lit(SKIPPED))
        .otherwise(F.lit(STAGED))
    )
    return known.withColumn("status", status)


def broken_rule() -> Column:
    """The first staging rule that a quarantined record breaks; null for other records."""
    rule = (
        F.when(F.col("corrupt"), F.lit("corrupt"))
        .when(F.col("delivery_id").isNull(), F.lit("missing:delivery_id"))
        .otherwise(F.lit("missing:courier_id"))
    )
    return F.when(F.col("status") == QUARANTINED, rule)


# Typed payload fields carried with every staged row, so later steps never decode it again.
CARRIED = ["order_id", "order_ts", "courier_id", "address", "delivery_ts", "rate", "sum", "tip_sum"]
STAGED_COLUMNS = ["id", "delivery_id", "data", *CARRIED]


def upsert_without_deletes(statused: DataFrame) -> DataFrame:
    """Staging after applying every run's upserts in order with no window delete: (id, delivery_id, data).

    Each delivery keeps its last stageable record in (run_ts, slice_id, page_offset,
    page_pos) order; ids follow first staging: (first run, delivery_id).
    """
    staged = statused.filter(F.col("status") == STAGED)
    first = staged.groupBy("delivery_id").agg(F.min("run_ts").alias("_first_run"))
    last = last_per_key(staged, ["delivery_id"], ["run_ts", "slice_id", "page_offset", "page_pos"]).select("delivery_id", "data")
    numbered = number_rows(last.join(first, "delivery_id"), ["_first_run", "delivery_id"])
    return numbered.select("id", "delivery_id", "data")


@dataclass
class StagingStep:
    """Result of applying a block of runs to staging."""

    records: DataFrame  # the versions, and one row per record that can't be staged: status, rule, its place and how many records it stands for
    versions: DataFrame  # delivery_id, u, data, typed fields, id, next_u, deleted_at, end_at, inserted
    staged: DataFrame  # id, delivery_id, data and the typed fields: staging after the block


def apply_runs(state: DataFrame | None, statused: DataFrame, runs: DataFrame) -> StagingStep:
    """Apply a block of runs (records with status, and the runs' windows) to staging ``state``.

    ``state`` has ``STAGED_COLUMNS`` or is None for an empty table; ``statused`` may hold copies of a record.
    Deletion looks only at runs of the block whose window covers a version's delivery
    time; rows with a missing or unreadable delivery time are never deleted.

    Payloads are the bulk of the data, so they are shuffled once, by delivery: every step up to the
    stored result works on that partitioning and on one sort within it.
    """
    rows = statused.select("status", broken_rule().alias("rule"), "delivery_id", F.col("run_ts").alias("u"), *RECORD_KEY,
                           F.when(F.col("status") == STAGED, F.col("data")).alias("data"), *CARRIED, F.lit(None).cast("int").alias("id"))
    if state is not None:
        prior = state.select(F.lit(STAGED).alias("status"), "delivery_id", "data", *CARRIED, F.col("id").cast("int").alias("id"))
        rows = rows.unionByName(prior, allowMissingColumns=True)
    # A record that can't be staged is no version of its delivery: it stands alone.
    rows = rows.withColumn("_alone", F.when(F.col("status") != STAGED, F.concat_ws("/", *RECORD_KEY))).withColumn(
        "_vkey", F.coalesce(F.col("u"), F.lit(_NO_VERSION).cast("timestamp_ntz")))
    own = Window.partitionBy("delivery_id", "_alone")
    landed, w = own.orderBy("_vkey", *RECORD_KEY), own.orderBy("_vkey")
    place = F.struct(*RECORD_KEY)
    counted = rows.withColumn("_new", (F.col("u").isNotNull() & ~F.lag(place).over(landed).eqNullSafe(place)).cast("int")).withColumn(
        "_last", ~F.lead("_vkey").over(landed).eqNullSafe(F.col("_vkey"))).withColumn(
        "records", F.sum("_new").over(w.rangeBetween(Window.currentRow, Window.currentRow)))
    # The last record of a run is the upsert that it performs.
    versions = counted.filter("_last").drop("_new", "_last").withColumn("next_u", F.lead("u").over(w))
    versions = next_covering_run(versions, "delivery_ts", "u", runs, "_covered")
    # The delete of a run precedes its upsert, so a cover at the next upsert's run still deletes.
    deletes = (F.col("status") == STAGED) & (F.col("next_u").isNull() | (F.col("_covered") <= F.col("next_u")))
    versions = versions.withColumn("deleted_at", F.when(deletes, F.col("_covered"))).withColumn("end_at", F.least("deleted_at", "next_u"))
    prev_deleted = F.lag("deleted_at").over(w)
    prev_exists = F.lag("_vkey").over(w).isNotNull()
    versions = versions.withColumn(
        "inserted",
        F.col("u").isNotNull() & (~prev_exists | (prev_deleted.isNotNull() & (prev_deleted < F.col("u")))),
    ).drop("_covered", "_vkey", "_alone")
    records = S.materialize(versions, "staging")
    versions = records.filter(F.col("status") == STAGED).drop("status", "rule", "records", *RECORD_KEY)
    final = versions.filter(F.col("next_u").isNull() & F.col("deleted_at").isNull())
    # Ids: a delivery staged before the block keeps its id; newcomers follow the largest.
    if state is not None:
        known_ids = state.select("delivery_id", F.col("id").alias("_old_id"))
        base = max_id(state)
        final = final.drop("id").join(known_ids, "delivery_id", "left")
        kept = final.filter(F.col("_old_id").isNotNull()).withColumn("id", F.col("_old_id"))
        fresh = number_rows(final.filter(F.col("_old_id").isNull()), ["delivery_id"], start=base + 1)
        staged = kept.select(*STAGED_COLUMNS).unionByName(fresh.select(*STAGED_COLUMNS))
    else:
        staged = number_rows(final.drop("id").select("delivery_id", "data", *CARRIED), ["delivery_id"]).select(*STAGED_COLUMNS)
    return StagingStep(records=records, versions=versions, staged=staged)


def run_counts(feed_block: DataFrame, step: StagingStep, runs: DataFrame) -> DataFrame:
    """Per run: fetched, repeated, quarantined, skipped, deleted, upserted and inserted counts."""
    landed = feed_block.groupBy("run_ts").agg(F.count(F.lit(1)).alias("_rows"))
    brought = step.records.filter(F.col("u").isNotNull()).groupBy(F.col("u").alias("run_ts")).agg(
        F.sum("records").alias("fetched"),
        F.sum(F.when(F.col("status") == QUARANTINED, F.col("records"))).alias("quarantined"),
        F.sum(F.when(F.col("status") == SKIPPED, F.col("records"))).alias("skipped"),
        F.count_if(F.col("status") == STAGED).alias("upserted"),
        F.count_if((F.col("status") == STAGED) & F.col("inserted")).alias("inserted"),
    )
    deleted = step.records.filter(F.col("deleted_at").isNotNull()).groupBy(F.col("deleted_at").alias("run_ts")).agg(
        F.count(F.lit(1)).alias("deleted"))
    out = runs.select("run_ts").join(landed, "run_ts", "left").join(brought, "run_ts", "left").join(deleted, "run_ts", "left")

    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    return out.select(
        "run_ts", z("fetched").alias("fetched"), (z("_rows") - z("fetched")).alias("repeated"), z("quarantined").alias("quarantined"),
        z("skipped").alias("skipped"), z("deleted").alias("deleted"), z("upserted").alias("upserted"), z("inserted").alias("inserted"),
    )
