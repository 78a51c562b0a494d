"""Courier flow: staged couriers and deliveries, dimension, fact and stored ledger.

Per run the flow stages couriers fetched by then, refreshes the dimension (ids stable,
names overwritten), reloads the run's window in staging, loads the fact from all staged
records (upserted on order_id, never deleted) and upserts the ledger computed over the
whole fact (never deleted). ``apply_block`` does this for a block of runs at once:

* staging versions come from ``plans.staging.apply_runs``;
* each valid staged version is a fact candidate for the runs it is alive in (and its
  courier is in the dimension); per order, the fact value at a run is the candidate with
  the greatest (delivery_ts, delivery_id), or the previous value when none is alive;
* the ledger row of a courier-month is produced by every run whose fact has an order in
  it, so the stored row takes the values of the last such run: the group's fact rows
  alive at that run and the courier's name at that run.

All of it is joins, windows partitioned by delivery or order, and aggregations.

``run_batch`` decides which runs a block holds. Each stored version knows what had landed
for every run and courier fetch it covers. When rows arrive late, or the rest of a run
follows its first part, the flow returns to the last version before them and applies all
runs from there, so the stored tables never depend on the order in which files landed.

Stored tables are divided into parts by month. A version writes the parts its runs changed and lists them
in its manifest beside the parts it takes over from the version before.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline import session as S
from ledgerline.operators.keys import max_id, number_rows
from ledgerline.operators.merge import upsert
from ledgerline.operators.records import PAYLOAD_FIELDS, all_present, typed_records
from ledgerline.plans import couriers as C
from ledgerline.plans import ledger as L
from ledgerline.plans import revisions as RV
from ledgerline.plans import staging as SG
from ledgerline.plans.feed import runs as feed_runs
from ledgerline.plans.runs import first_run_at_or_after, indexed_runs
from ledgerline.sources.tables import write_table

TABLES = ("stg_couriers", "stg_deliveries", "dm_couriers", "dm_deliveries", "dm_courier_ledger", "quarantine",
          "load_counts", "ledger_revisions", "run_totals", "applied")
VALUE_FIELDS = ["delivery_id", "order_ts", "courier_key", "address", "delivery_ts", "rate", "sum", "tip_sum"]

#: The time by whose month a table is divided; the ledger has its own month, and courier tables are one part.
PART_TIMES = {"stg_deliveries": "delivery_ts", "dm_deliveries": "order_ts", "quarantine": "run_ts", "load_counts": "run_ts",
              "ledger_revisions": "run_ts", "run_totals": "run_ts", "applied": "at"}
# ``part`` and ``folder`` are null in the one row per table that holds its schema.
MANIFEST = "name string, part string, folder string, columns string"
COMMIT = "version int, base int, last_run timestamp_ntz, folder string"


@dataclass
class State:
    """The stored layers; None means an empty table."""

    stg_couriers: DataFrame | None = None
    dm_couriers: DataFrame | None = None
    stg_deliveries: DataFrame | None = None
    dm_deliveries: DataFrame | None = None
    dm_courier_ledger: DataFrame | None = None
    quarantine: DataFrame | None = None
    load_counts: DataFrame | None = None
    ledger_revisions: DataFrame | None = None
    run_totals: DataFrame | None = None
    applied: DataFrame | None = None
    #: Per table the parts that differ from the state before; None if all may.
    changed: dict[str, list[str]] | None = None


def _union(a: DataFrame | None, b: DataFrame) -> DataFrame:
    return b if a is None else a.unionByName(b)


def _at(time: dt.datetime) -> Column:
    """A zoneless timestamp literal, whatever the machine's own zone."""
    return F.lit(time.isoformat(sep=" ")).cast("timestamp_ntz")


def part_of(name: str) -> Column:
    """The part of table ``name`` that a row belongs to: its month, ``none`` without one."""
    if name == "dm_courier_ledger":
        return F.format_string("%04d-%02d", "settlement_year", "settlement_month")
    return F.coalesce(F.date_format(PART_TIMES[name], "yyyy-MM"), F.lit("none")) if name in PART_TIMES else F.lit("all")


def changed_parts(rows: dict[str, DataFrame]) -> dict[str, list[str]]:
    """Per table, the parts that hold any of its changed ``rows``; as many as months at most."""
    found: dict[str, list[str]] = {name: [] for name in rows}
    parts = [df.select(F.lit(name).alias("name"), part_of(name).alias("part")).distinct() for name, df in rows.items()]
    for row in reduce(DataFrame.union, parts).collect():
        found[row["name"]].append(row.part)
    return found


def landed(feed: DataFrame, pages: DataFrame) -> DataFrame:
    """What has landed for each run and each courier fetch: row count and a digest of the rows."""

    def summary(rows: DataFrame, kind: str, time: str) -> DataFrame:
        content = F.xxhash64(*rows.columns).cast("decimal(20,0)")
        return (rows.where(F.col(time).isNotNull()).groupBy(F.lit(kind).alias("kind"), F.col(time).alias("at"))
                .agg(F.count(F.lit(1)).alias("rows"), F.sum(content).alias("digest")))

    return summary(feed, "run", "run_ts").unionByName(summary(pages, "couriers", "fetched_at"))


def stage_couriers_by_fetch(objects: DataFrame) -> DataFrame:
    """Staged couriers after applying fetches in order: (id, _id, data, first_seen).

    Data is the courier's last object; ids follow (first fetch listing it, _id), which is
    what numbering newcomers per fetch in ascending _id gives.
    """
    keyed = objects.filter(F.col("_id").isNotNull())
    last = C.last_per_key(keyed, ["_id"], C.OBJECT_ORDER).select("_id", "data")
    first = C.courier_first_seen(objects)
    return number_rows(last.join(first, "_id"), ["first_seen", "_id"]).select("id", "_id", "data", "first_seen")


def refresh_dimension(dim: DataFrame | None, objects: DataFrame, runs_idx: DataFrame) -> DataFrame:
    """Dimension after the block: names as of the block's last run, ids stable.

    Couriers entering the dimension in this block (first string name at or before one of
    its runs) are numbered after the largest id in (entry run, _id) order.
    """
    names = C.latest_names(objects)
    named = C.courier_first_named(objects)
    base = 0 if dim is None else max_id(dim)
    candidates = first_run_at_or_after(named, "first_named", runs_idx, "_entry").filter(F.col("_entry").isNotNull())
    if dim is not None:
        candidates = candidates.join(dim.select("_id"), "_id", "left_anti")
    fresh = number_rows(candidates.select("_id", "_entry"), ["_entry", "_id"], start=base + 1).select("id", "_id")
    ids = fresh if dim is None else dim.select("id", "_id").unionByName(fresh)
    return ids.join(names, "_id", "left").select(F.col("id").cast("int").alias("id"), "_id", "name")


def fact_candidates(versions: DataFrame, runs_idx: DataFrame, first_named: DataFrame, m: int) -> tuple[DataFrame, DataFrame]:
    """Valid staged versions as fact candidates alive over run indexes [s, e); and invalid ones.

    A version is valid when its payload has all nine fields and non-negative money; it
    counts only from the run its courier is in the dimension. The versions carry their
    typed fields, so nothing is decoded here.
    """
    valid = all_present() & (F.col("sum") >= 0) & (F.col("tip_sum") >= 0)
    typed = versions.withColumn("_valid", valid)
    reasons = F.filter(
        F.array(
            *[F.when(F.col(c).isNull(), F.lit(f"missing:{c}")) for c in PAYLOAD_FIELDS],
            F.when(F.col("sum") < 0, F.lit("negative:sum")),
            F.when(F.col("tip_sum") < 0, F.lit("negative:tip_sum")),
        ),
        lambda x: x.isNotNull(),
    )
    invalid = typed.filter(~F.col("_valid") & F.col("u").isNotNull()).select(
        F.col("u").alias("run_ts"), F.lit("dm_deliveries").alias("table"), F.explode(reasons).alias("rule"),
        F.col("delivery_id").alias("key"),
    )
    starts = runs_idx.select(F.col("run_ts").alias("_u"), F.col("idx").alias("_s"))
    ends = runs_idx.select(F.col("run_ts").alias("_end"), F.col("idx").alias("_e"))
    # One row per courier and a few numbers: far smaller than the versions.
    named = S.materialize(first_run_at_or_after(first_named.select(F.col("_id").alias("_nid"), "first_named"), "first_named", runs_idx,
                                                "_named_idx"), "named")
    cand = (
        typed.filter(F.col("_valid"))
        .join(F.broadcast(starts), F.col("u") == F.col("_u"), "left")
        .join(F.broadcast(ends), F.col("end_at") == F.col("_end"), "left")
        .join(named, F.col("courier_id") == F.col("_nid"), "inner")
        .withColumn("s", F.greatest(F.coalesce(F.col("_s"), F.lit(0)), F.col("_named_idx")))
        .withColumn("e", F.coalesce(F.col("_e"), F.lit(m)))
        .filter(F.col("_named_idx").isNotNull() & (F.col("s") < F.col("e")))
        .select("order_id", F.col("delivery_id"), "order_ts", F.col("courier_id").alias("courier_key"), "address",
                "delivery_ts", "rate", "sum", "tip_sum", "s", "e")
    )
    return merge_adjacent(cand), invalid


def merge_adjacent(cand: DataFrame) -> DataFrame:
    """Merge consecutive candidates of a delivery with equal values into one interval.

    A delivery re-sent unchanged by every run that covers it has one version per run;
    merged, it is one candidate, which keeps the per-order work of ``fact_history``
    proportional to real changes. Gaps-and-islands over a window partitioned by delivery.
    """
    fields = ["order_id", *VALUE_FIELDS]
    value = F.struct(*[F.col(c) for c in fields])
    w = Window.partitionBy("delivery_id").orderBy("s")
    flagged = cand.withColumn("_v", value).withColumn(
        "_new", F.when(F.lag("_v").over(w).eqNullSafe(F.col("_v")) & (F.lag("e").over(w) == F.col("s")), 0).otherwise(1))
    islands = flagged.withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    merged = islands.groupBy("delivery_id", "_island").agg(F.first("_v").alias("_v"), F.min("s").alias("s"),
                                                           F.max("e").alias("e"))
    return merged.select(*[F.col(f"_v.{c}").alias(c) for c in fields if c != "delivery_id"], "delivery_id", "s", "e")


def fact_history(cand: DataFrame, prior_fact: DataFrame | None, m: int) -> DataFrame:
    """Per order, its fact values over the block as versions (order_id, value fields, a, b).

    Value changes happen only where a candidate starts or ends. At each such point the
    fact takes the alive candidate with the greatest (delivery_ts, delivery_id); with
    none alive it keeps its previous value (the fact never deletes).
    """
    value = F.struct(*[F.col(c) for c in VALUE_FIELDS])
    points = cand.select("order_id", F.col("s").alias("t")).unionByName(
        cand.filter(F.col("e") < m).select("order_id", F.col("e").alias("t"))).distinct()
    alive = (
        points.join(cand, "order_id")
        .filter((F.col("s") <= F.col("t")) & (F.col("t") < F.col("e")))
        .groupBy("order_id", "t")
        .agg(F.max_by(value, F.struct("delivery_ts", "delivery_id")).alias("v"))
    )
    at_points = points.join(alive, ["order_id", "t"], "left")
    if prior_fact is not None:
        # Only orders with a change in this block need their history; the rest pass through.
        touched = points.select("order_id").distinct()
        seed = prior_fact.join(touched, "order_id", "left_semi").select(
            "order_id", F.lit(-1).alias("t"), F.struct(*[F.col(c) for c in VALUE_FIELDS]).alias("v"))
        at_points = at_points.unionByName(seed)
    w = Window.partitionBy("order_id").orderBy("t")
    filled = at_points.withColumn("v", F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    changes = (
        filled.filter(F.col("v").isNotNull())
        .withColumn("_prev", F.lag("v").over(w))
        .filter(~F.col("_prev").eqNullSafe(F.col("v")))
    )
    w2 = Window.partitionBy("order_id").orderBy("t")
    versions = changes.select(
        "order_id", "v", F.greatest(F.col("t"), F.lit(0)).alias("a"), F.coalesce(F.lead("t").over(w2), F.lit(m)).alias("b")
    ).filter(F.col("a") < F.col("b"))
    return versions.select("order_id", "v.*", "a", "b")


def final_fact(history: DataFrame, prior_fact: DataFrame | None, dim: DataFrame, m: int) -> DataFrame:
    """Fact after the block: each order's value at the last run; ids stable, newcomers by order_id."""
    last = history.filter(F.col("b") == m).drop("a", "b")
    if prior_fact is not None:
        untouched = prior_fact.join(history.select("order_id").distinct(), "order_id", "left_anti").select("order_id", *VALUE_FIELDS)
        last = last.unionByName(untouched)
    d = dim.select(F.col("_id").alias("courier_key"), F.col("id").alias("courier_id"))
    rows = last.join(d, "courier_key", "inner")
    if prior_fact is None:
        numbered = number_rows(rows, ["order_id"])
    else:
        ids = prior_fact.select("order_id", F.col("id").alias("_old"))
        rows = rows.join(ids, "order_id", "left")
        kept = rows.filter(F.col("_old").isNotNull()).withColumn("id", F.col("_old")).drop("_old")
        fresh = number_rows(rows.filter(F.col("_old").isNull()).drop("_old"), ["order_id"], start=max_id(prior_fact) + 1)
        numbered = kept.unionByName(fresh.select(*kept.columns))
    return numbered.select(F.col("id").cast("int").alias("id"), "order_id", "order_ts", "delivery_id",
                           F.col("courier_id").cast("int").alias("courier_id"), "courier_key", "address", "delivery_ts",
                           "rate", "sum", "tip_sum")


def block_ledger(history: DataFrame, prior_fact: DataFrame | None, prior_dim: DataFrame | None, dim: DataFrame,
                 names: DataFrame, runs_idx: DataFrame, m: int) -> DataFrame:
    """Ledger rows the block changes, each with the values of the last run producing it.

    Every run of the block produces the ledger over the whole fact, but a courier-month
    whose orders did not change in the block and whose courier kept its name comes out
    exactly as it is stored. So only touched groups are recomputed: those holding an
    order with a new fact version, and every group of a renamed courier. The upsert of
    the result into the stored ledger then equals the full recomputation.
    """
    touched_orders = history.select("order_id").distinct()
    versions = L.with_period(history)
    if prior_fact is not None:
        untouched = L.with_period(prior_fact.join(touched_orders, "order_id", "left_anti").select(
            "order_id", *VALUE_FIELDS, F.lit(0).alias("a"), F.lit(m).alias("b")))
        # A touched order may have left its group: that group's totals change as well.
        left = L.with_period(prior_fact.join(touched_orders, "order_id", "left_semi").select("order_id", *VALUE_FIELDS))
        touched_keys = versions.select(*L.LEDGER_KEY).unionByName(left.select(*L.LEDGER_KEY))
        if prior_dim is not None:
            renamed = dim.join(prior_dim.select("_id", F.col("name").alias("_old_name")), "_id", "inner").filter(
                ~F.col("name").eqNullSafe(F.col("_old_name"))).select(F.col("_id").alias("courier_key"))
            touched_keys = touched_keys.unionByName(untouched.join(renamed, "courier_key", "left_semi").select(*L.LEDGER_KEY))
        touched_keys = touched_keys.distinct()
        versions = versions.unionByName(untouched.join(touched_keys, L.LEDGER_KEY, "left_semi"))
    key = L.LEDGER_KEY
    # Totals per (group, end run) with partial aggregation, so a courier with a large share
    # of all orders sends one partial row per task; the group's row is the one ending last.
    per_end = versions.groupBy(*key, "b").agg(
        F.count("order_id").alias("_orders"), F.sum("sum").alias("_total"), F.sum("tip_sum").alias("_tips"),
        F.sum(F.col("rate").cast("long")).alias("_rate_sum"), F.count("rate").alias("_rate_n"))
    latest = per_end.groupBy(*key).agg(F.max_by(F.struct("b", "_orders", "_total", "_tips", "_rate_sum", "_rate_n"),
                                                 "b").alias("_t")).select(*key, "_t.*")
    rt = runs_idx.select((F.col("idx") + 1).alias("b"), F.col("run_ts").alias("_last_rt"))
    ids = dim.select(F.col("_id").alias("courier_key"), F.col("id").alias("courier_id"))
    hist = names.select(F.col("_id").alias("_hid"), F.col("name").alias("courier_name"), "valid_from", "valid_to")
    named = (
        latest.join(F.broadcast(rt), "b").join(ids, "courier_key", "inner")
        .join(hist, (F.col("courier_key") == F.col("_hid")) & (F.col("valid_from") <= F.col("_last_rt"))
              & (F.col("valid_to").isNull() | (F.col("_last_rt") < F.col("valid_to"))), "inner")
    )
    return L.ledger_values(named).select(*L.LEDGER_COLUMNS)


def _phase(spark: SparkSession, name: str) -> None:
    spark.sparkContext.setJobDescription(f"courier flow: {name}")


def apply_block(spark: SparkSession, state: State, feed_block: DataFrame, pages: DataFrame, checkpoint: bool = True) -> State:
    """Apply every run of ``feed_block``, all later than those in ``state``; without runs, ``state`` itself."""
    _phase(spark, "runs")
    runs_idx = indexed_runs(feed_runs(feed_block))
    m = runs_idx.count()
    if m == 0:
        return state
    _phase(spark, "couriers")
    last_rt = runs_idx.agg(F.max("run_ts")).first()[0]
    visible = pages.filter(F.col("fetched_at") <= _at(last_rt))
    objects = C.land_objects(visible)
    if checkpoint:
        # Decoded once per block; five steps below read the courier objects.
        objects = S.materialize(objects, "courier_objects")
    # One small row per courier: stored, its size is known and the joins below leave the records where they are.
    couriers = C.courier_first_seen(objects).join(C.courier_first_named(objects), "_id", "left")
    if checkpoint:
        couriers = S.materialize(couriers, "couriers")
    first_seen, first_named = couriers.select("_id", "first_seen"), couriers.select("_id", "first_named").filter(F.col("first_named").isNotNull())

    stg_couriers = stage_couriers_by_fetch(objects)
    dim = refresh_dimension(state.dm_couriers, objects, runs_idx)

    _phase(spark, "staging")
    statused = SG.with_status(typed_records(feed_block, dedup=False), first_seen)
    step = SG.apply_runs(state.stg_deliveries, statused, runs_idx.select("run_ts", "window_from"))
    versions = step.versions

    _phase(spark, "fact history")
    cand, invalid = fact_candidates(versions, runs_idx, first_named, m)
    if checkpoint:
        cand = S.materialize(cand, "candidates")
    history = fact_history(cand, state.dm_deliveries, m)
    if checkpoint:
        history = S.materialize(history, "history")
    _phase(spark, "fact and ledger")
    fact = final_fact(history, state.dm_deliveries, dim, m)
    names = C.name_history(objects)
    produced = block_ledger(history, state.dm_deliveries, state.dm_couriers, dim, names, runs_idx, m)
    if state.dm_courier_ledger is None:
        ledger = number_rows(produced, L.LEDGER_KEY)
    else:
        ledger = upsert(state.dm_courier_ledger, produced, L.LEDGER_KEY)

    _phase(spark, "revisions")
    last = None if state.run_totals is None else state.run_totals.orderBy(F.desc("run_ts")).first()
    new_names = names if last is None else names.filter(F.col("valid_from") > _at(last.run_ts))
    revisions = RV.ledger_revisions(history, state.dm_deliveries, state.dm_courier_ledger, state.ledger_revisions, new_names, names, runs_idx, m)
    if checkpoint:
        revisions = S.materialize(revisions, "revisions")
    totals = RV.run_totals(first_seen, first_named, versions, history, state.dm_deliveries, revisions, last and last.asDict(), runs_idx)

    staging_quarantine = step.records.filter(F.col("rule").isNotNull()).select(
        F.col("u").alias("run_ts"), F.lit("deliveries").alias("table"), "rule",
        F.concat_ws("/", *[F.col(c).cast("string") for c in ("slice_id", "page_offset", "page_pos")]).alias("key"))
    quarantine = _union(state.quarantine, staging_quarantine.unionByName(invalid))
    counts = _union(state.load_counts, SG.run_counts(feed_block, step, runs_idx))
    applied, changed = landed(feed_block, visible), None
    if state.applied is not None:
        applied = applied.join(state.applied, ["kind", "at"], "left_anti")
        left = state.dm_deliveries.join(history.select("order_id").distinct(), "order_id", "left_semi")
        changed = changed_parts({
            "stg_deliveries": versions.filter(F.col("u").isNotNull() | F.col("end_at").isNotNull()),
            "dm_deliveries": history.select("order_ts").union(left.select("order_ts")), "dm_courier_ledger": revisions, "applied": applied,
            **{name: runs_idx for name, time in PART_TIMES.items() if time == "run_ts"}})
        applied = state.applied.unionByName(applied)
    return State(changed=changed, stg_couriers=stg_couriers, dm_couriers=dim, stg_deliveries=step.staged, dm_deliveries=fact,
                 dm_courier_ledger=ledger, quarantine=quarantine, load_counts=counts,
                 ledger_revisions=_union(state.ledger_revisions, revisions), run_totals=_union(state.run_totals, totals), applied=applied)


def commits(spark: SparkSession, warehouse: str) -> dict[int, Row]:
    """The stored versions, one small row per applied block; none for a new warehouse."""
    try:
        rows = spark.read.schema(COMMIT).parquet(f"{warehouse.rstrip('/')}/commits").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = []
    return {row.version: row for row in rows}


def save(spark: SparkSession, state: State, warehouse: str, version: int, base: int) -> State:
    """Store every layer as ``version``, which continues ``base``, and return the state read back.

    Parts that the state didn't change stay where ``base`` has them. Each attempt writes to a folder
    of its own, recorded last. A crash at any point leaves the previous version current and
    nothing in the way of the next attempt.
    """
    warehouse, folder = warehouse.rstrip("/"), f"v{version:06d}-{uuid.uuid4().hex}"
    kept = manifest(spark, warehouse, commits(spark, warehouse)[base].folder) if base else []
    listed = []
    for name in TABLES:
        _phase(spark, f"write {name}")
        table, path = getattr(state, name), f"{warehouse}/{folder}/{name}"
        parts = table.withColumn("part", part_of(name))
        changed = (state.changed or {}).get(name) if base else None
        if changed is not None:
            parts = parts.filter(F.col("part").isin(changed))
            listed += [tuple(row) for row in kept if row["name"] == name and row.part is not None and row.part not in changed]
        write_table(parts.hint("rebalance", "part"), path, partition_by=["part"])
        written = spark.read.schema(parts.schema).parquet(path).select("part").distinct().collect()
        listed += [(name, None, None, table.schema.json()), *((name, row.part, folder, None) for row in written)]
    write_table(spark.createDataFrame(listed, MANIFEST).coalesce(1), f"{warehouse}/{folder}/manifest")
    stored = _read(spark, warehouse, folder)
    last_run = stored.applied.where("kind = 'run'").agg(F.max("at")).first()[0]
    commit = spark.createDataFrame([(version, base, last_run, folder)], COMMIT)
    write_table(commit.coalesce(1), f"{warehouse}/commits", mode="append")
    return stored


def manifest(spark: SparkSession, warehouse: str, folder: str) -> list[Row]:
    """Where a version has each part of its tables: one small row per table and month."""
    return spark.read.schema(MANIFEST).parquet(f"{warehouse.rstrip('/')}/{folder}/manifest").collect()


def _read(spark: SparkSession, warehouse: str, folder: str) -> State:
    warehouse, rows = warehouse.rstrip("/"), manifest(spark, warehouse, folder)
    tables = {}
    for name, columns in ((row["name"], row["columns"]) for row in rows if row["columns"]):
        schema = StructType.fromJson(json.loads(columns))
        paths = [f"{warehouse}/{row.folder}/{name}/part={row.part}" for row in rows if row["name"] == name and row.folder]
        tables[name] = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    return State(**tables)


def load(spark: SparkSession, warehouse: str) -> tuple[State, int]:
    """The current stored state and its version (an empty state and 0 for a new warehouse)."""
    done = commits(spark, warehouse)
    if not done:
        return State(), 0
    version = max(done)
    return _read(spark, warehouse, done[version].folder), version


def run_batch(spark: SparkSession, feed: DataFrame, pages: DataFrame, warehouse: str,
              since: dt.datetime | None = None, until: dt.datetime | None = None) -> State:
    """Bring the stored tables up to date with everything that has landed.

    ``feed`` and ``pages`` hold all landed rows. Runs that are new, late or changed are found
    by comparing them with what the current version covers; with no such run nothing is
    written. ``since`` limits that comparison to runs from then on, and ``until`` leaves
    new runs after it for a later call.
    """
    S.configure(spark)
    S.checkpoint_dir(spark)
    done = commits(spark, warehouse)
    state, version = load(spark, warehouse)
    if until is not None:
        feed = feed.where(F.col("run_ts") <= _at(max(until, done[version].last_run) if version else until))
    changes = landed(feed if since is None else feed.where(F.col("run_ts") >= _at(since)), pages)
    if version:
        changes = changes.join(state.applied, ["kind", "at", "rows", "digest"], "left_anti").where(
            (F.col("kind") == "run") | (F.col("at") <= _at(done[version].last_run)))
    first = changes.agg(F.min("at")).first()[0]
    if first is None:
        return state
    base = version
    while base and done[base].last_run >= first:
        base = done[base].base
    before = _read(spark, warehouse, done[base].folder) if base else State()
    after = apply_block(spark, before, feed.where(F.col("run_ts") > _at(done[base].last_run)) if base else feed, pages)
    return state if after is before else save(spark, after, warehouse, version + 1, base)


def revisions_output(state: State) -> DataFrame:
    """Every change of the stored ledger, with its values before and after."""
    return state.ledger_revisions.select(*RV.REVISION_COLUMNS)


def ledger_output(state: State) -> DataFrame:
    """The stored ledger in the report's columns."""
    return state.dm_courier_ledger.select(*L.LEDGER_COLUMNS)
