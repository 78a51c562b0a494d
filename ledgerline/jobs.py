"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

Every function reads the declared Parquet inputs (``{data_dir}/{table}.parquet``) and
returns a DataFrame; nothing is collected. The folder is always an argument. Jobs that
store tables write them to a new folder under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline import session as S
from ledgerline.functions import json as J
from ledgerline.functions import money as M
from ledgerline.functions.timestamps import minutes_between
from ledgerline.operators import quality as Q
from ledgerline.operators import records as R
from ledgerline.operators.keys import assign_ids, number_rows
from ledgerline.operators.merge import upsert
from ledgerline.plans import couriers as C
from ledgerline.plans import deliveries as D
from ledgerline.plans import feed as FD
from ledgerline.plans import ledger as L
from ledgerline.plans import refresh as RF
from ledgerline.plans import settlement as ST
from ledgerline.plans import staging as SG
from ledgerline.plans.demand import bought_together, order_forecast as forecast_orders
from ledgerline.plans.payroll import VERSION_COLUMNS, delivery_versions, ledger_rewards, month_number, order_versions, payroll
from ledgerline.plans.requests import page_faults
from ledgerline.plans.runs import first_covering_run, indexed_runs, max_window_days
from ledgerline.plans.tracing import undelivered_orders as trace_orders
from ledgerline.plans.workload import peak_load
from ledgerline.sources.tables import read_table, write_checked, write_table
from ledgerline.streaming import flow

# Cut-over dates of the incremental jobs: state built from runs (and fetches) before it.
SPLIT_TS = dt.datetime(2025, 7, 1)
KEYS_SPLIT_TS = dt.datetime(2025, 1, 1)
# Closed delivery-time range of the range filter (whole seconds).
RANGE_LO, RANGE_HI = "2025-02-01 00:00:00", "2025-02-28 23:59:59"
# Files that the rows of one order month are spread over when the fact is stored.
FILES_PER_MONTH = 16
# First day of the order forecast.
FORECAST_START = dt.date(2025, 12, 4)
# Months refreshed by the settlement refresh, first and last.
REFRESH_FIRST, REFRESH_LAST = dt.date(2024, 1, 1), dt.date(2025, 12, 1)


class Inputs:
    """Inputs of one job and the derived plans shared between jobs."""

    def __init__(self, spark: SparkSession, data_dir: str, feed_before=None, pages_before=None):
        self.spark = S.configure(spark)
        self.data_dir = data_dir
        self.feed_before = feed_before
        self.pages_before = pages_before

    def table(self, name: str, optional=()) -> DataFrame:
        return read_table(self.spark, self.data_dir, name, optional=optional)

    def feed(self) -> DataFrame:
        f = self.table("delivery_feed")
        return f if self.feed_before is None else f.filter(F.col("run_ts") < F.lit(self.feed_before))

    def pages(self) -> DataFrame:
        p = self.table("courier_pages")
        return p if self.pages_before is None else p.filter(F.col("fetched_at") < F.lit(self.pages_before))

    @cached_property
    def _objects(self) -> DataFrame:
        return C.land_objects(self.pages())

    def objects(self) -> DataFrame:
        return self._objects

    def first_seen(self) -> DataFrame:
        return C.courier_first_seen(self.objects())

    @cached_property
    def _dim(self) -> DataFrame:
        return C.dim_couriers(self.objects())

    def dim(self) -> DataFrame:
        """Courier dimension (built once per job; its ids are materialized)."""
        return self._dim

    def typed(self, keep_raw: bool = False, dedup: bool = True) -> DataFrame:
        return R.typed_records(self.feed(), keep_raw=keep_raw, dedup=dedup)

    def statused(self) -> DataFrame:
        return SG.with_status(self.typed(keep_raw=True), self.first_seen())

    def current(self) -> DataFrame:
        return D.current_deliveries(self.typed(dedup=False), self.first_seen())

    @cached_property
    def _fact(self) -> DataFrame:
        return D.build_fact(self.current(), self.dim())

    def fact(self) -> DataFrame:
        """Delivery fact (built once per job; its ids are materialized)."""
        return self._fact

    def ledger_groups(self) -> DataFrame:
        return L.group_totals(L.attach_names(self.fact(), self.dim()))

    def ledger(self) -> DataFrame:
        return L.ledger_values(self.ledger_groups()).select(*L.LEDGER_COLUMNS)

    def settlement_inputs(self):
        return (self.table("fct_product_sales"), self.table("dm_orders"), self.table("dm_restaurants"),
                self.table("dm_timestamps"))

    def lines(self, closed_only: bool = True) -> DataFrame:
        return ST.sales_lines(*self.settlement_inputs(), closed_only=closed_only)


def _stored(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint folder and return it read back."""
    path = S.work_dir(spark, name) + "/table"
    write_table(df, path, partition_by)
    return spark.read.schema(df.schema).parquet(path) if not partition_by else spark.read.parquet(path)


# ---------------------------------------------------------------- sources and landing

def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery feed read with its declared schema (checked before reading), unchanged."""
    return Inputs(spark, data_dir).table("delivery_feed").select(*[f.name for f in schemas.DELIVERY_FEED.fields])


def source_deliveries_paged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run's records in API order per slice; repeated pages dropped."""
    return FD.paged_records(Inputs(spark, data_dir).feed())


def slice_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests each slice needed: floor(N / 50) + 1 pages, the last empty or short."""
    return FD.requests_per_slice(Inputs(spark, data_dir).feed())


def source_couriers(spark: SparkSession, data_dir: str, as_of=None, first_page_only: bool = False) -> DataFrame:
    """The courier list of the latest fetch at or before ``as_of`` (default: the latest fetch)."""
    pages = Inputs(spark, data_dir).pages()
    if as_of is not None:
        pages = pages.filter(F.col("fetched_at") <= F.lit(as_of))
    latest = pages.agg(F.max("fetched_at").alias("_latest"))
    chosen = pages.join(F.broadcast(latest), pages["fetched_at"] == latest["_latest"]).drop("_latest")
    if first_page_only:
        chosen = chosen.filter(F.col("page_offset") == 0)
    return C.land_objects(chosen).select("seq", "_id", "name")


def source_couriers_unparseable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Courier pages whose body is not a valid JSON array."""
    return C.bad_pages(Inputs(spark, data_dir).pages())


def land_raw_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw record per object of every parseable courier page."""
    return Inputs(spark, data_dir).objects().select("fetch_id", "fetched_at", "pos", "seq", "_id", "data")


def project_couriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw courier object reduced to (_id, name)."""
    return Inputs(spark, data_dir).objects().select("fetch_id", "pos", "_id", "name")


def write_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery fact stored partitioned by order year and month, then read back and compared."""
    fact = Inputs(spark, data_dir).fact()
    staged = fact.withColumn("order_year", F.year("order_ts")).withColumn("order_month", F.month("order_ts"))
    path = S.work_dir(spark, "dm_deliveries") + "/table"
    # One month's rows may fill many files, but a task writes to few months.
    spread = staged.repartition("order_year", "order_month", F.pmod(F.xxhash64("order_id"), F.lit(FILES_PER_MONTH)))
    back = write_checked(spread, path, ["order_year", "order_month"])
    return back.select(*[F.col(f.name).cast(f.dataType) for f in schemas.DM_DELIVERIES.fields])


# ---------------------------------------------------------------- record typing and filters

def project_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct landed record typed into the nine declared fields."""
    t = Inputs(spark, data_dir).typed()
    return t.select("slice_id", "page_offset", "page_pos", "run_ts", *R.PAYLOAD_FIELDS, "corrupt")


def dedup_last_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last landed record per delivery id."""
    return FD.last_landed(Inputs(spark, data_dir).feed())


def json_get_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payload's delivery_ts field as untyped text."""
    return FD.field_text(Inputs(spark, data_dir).feed(), "delivery_ts")


def json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records encoded as JSON and decoded back, with an equality flag."""
    return FD.encode_records(Inputs(spark, data_dir).typed())


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw timestamp texts beside their zoneless values."""
    t = Inputs(spark, data_dir).typed(keep_raw=True)
    return t.select("slice_id", "page_offset", "page_pos", F.col("raw_order_ts").alias("order_ts_text"), "order_ts",
                    F.col("raw_delivery_ts").alias("delivery_ts_text"), "delivery_ts")


def extract_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settlement year and month of each record's order time."""
    t = Inputs(spark, data_dir).typed().filter(F.col("order_ts").isNotNull())
    return L.with_period(t).select("slice_id", "page_offset", "page_pos", "settlement_year", "settlement_month")


def filter_json_time_range(spark: SparkSession, data_dir: str, lo: str = RANGE_LO, hi: str = RANGE_HI) -> DataFrame:
    """Records whose payload delivery time lies in [lo, hi]."""
    t = FD.in_range(Inputs(spark, data_dir).typed(), lo, hi)
    return t.select("slice_id", "page_offset", "page_pos", "delivery_id", "delivery_ts")


def filter_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose delivery time lies in their own run's seven-day window."""
    t = FD.in_own_window(Inputs(spark, data_dir).typed())
    return t.select("slice_id", "page_offset", "page_pos", "run_ts", "delivery_id", "delivery_ts")


def format_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's window bounds as whole-second text."""
    return FD.window_texts(Inputs(spark, data_dir).feed())


def ordered_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second page of fifty records of every run, in delivery-time order."""
    return FD.page_of_run(Inputs(spark, data_dir).typed())


# ---------------------------------------------------------------- couriers

def upsert_stg_couriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged couriers after applying every fetch in order."""
    return flow.stage_couriers_by_fetch(Inputs(spark, data_dir).objects()).select("id", "_id", "data")


def load_dim_couriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-1 courier dimension."""
    return Inputs(spark, data_dir).dim()


def dim_couriers_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Couriers never given a string name, which the dimension leaves out."""
    return C.unnamed_couriers(Inputs(spark, data_dir).objects()).select(
        F.lit("couriers").alias("table"), F.lit("not_null:name").alias("rule"), F.col("_id").alias("key"))


def assign_surrogate_keys(spark: SparkSession, data_dir: str, split=KEYS_SPLIT_TS) -> DataFrame:
    """Stable courier ids: couriers known before ``split`` first, newcomers after them."""
    objects = Inputs(spark, data_dir).objects().filter(F.col("_id").isNotNull())
    existing = number_rows(objects.filter(F.col("fetched_at") < F.lit(split)).select("_id").distinct(), ["_id"])
    return assign_ids(objects.select("_id"), existing, ["_id"]).select("_id", F.col("id").cast("int").alias("id"))


def courier_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of courier names, stored as a table."""
    return _stored(spark, C.name_history(Inputs(spark, data_dir).objects()), "courier_name_history")


# ---------------------------------------------------------------- staging loads

def semi_join_known_couriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose courier was listed at or before their run."""
    st = Inputs(spark, data_dir).statused().filter(~F.col("corrupt") & F.col("courier_id").isNotNull() & F.col("known"))
    return st.select("slice_id", "page_offset", "page_pos", "delivery_id", "courier_id")


def unknown_courier_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records skipped because their courier was not yet listed (the complement of the semi join)."""
    st = Inputs(spark, data_dir).statused().filter(~F.col("corrupt") & F.col("courier_id").isNotNull() & ~F.col("known"))
    return st.select("slice_id", "page_offset", "page_pos", "run_ts", "delivery_id", "courier_id")


def upsert_stg_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging after every run's upserts, with no window delete."""
    return SG.upsert_without_deletes(Inputs(spark, data_dir).statused())


def _reload(spark: SparkSession, data_dir: str):
    inputs = Inputs(spark, data_dir)
    feed = inputs.feed()
    statused = SG.with_status(inputs.typed(dedup=False), S.materialize(inputs.first_seen(), "couriers"))
    runs = indexed_runs(FD.runs(feed)).select("run_ts", "window_from")
    step = SG.apply_runs(None, statused, runs)
    return feed, step, runs


def reload_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging after each run's window delete and upsert, run by run."""
    _feed, step, _runs = _reload(spark, data_dir)
    return step.staged.select("id", "delivery_id", "data")


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: records fetched, repeated, quarantined, skipped, deleted, upserted and inserted."""
    feed, step, runs = _reload(spark, data_dir)
    return SG.run_counts(feed, step, runs)


def lookup_courier_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with the courier's dimension id in place of its external id."""
    inputs = Inputs(spark, data_dir)
    t = inputs.typed().filter(~F.col("corrupt") & F.col("courier_id").isNotNull())
    return D.resolve_courier(t, inputs.dim()).select("slice_id", "page_offset", "page_pos", "delivery_id", "courier_key",
                                                     F.col("courier_id").cast("int").alias("courier_id"))


def quarantine_bad_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record that cannot load, with all broken rules, stored as a table."""
    st = Inputs(spark, data_dir).statused()
    rules = F.array(
        *[F.when(F.col(c).isNull(), F.lit(f"missing:{c}")) for c in R.PAYLOAD_FIELDS],
        F.when(F.col("sum") < 0, F.lit("negative:sum")),
        F.when(F.col("tip_sum") < 0, F.lit("negative:tip_sum")),
        F.when(F.col("courier_id").isNotNull() & ~F.col("known"), F.lit("unknown_courier")),
        F.when(~F.col("rate").between(1, 5), F.lit("rate_out_of_range")),
    )
    reasons = F.when(F.col("corrupt"), F.array(F.lit("corrupt"))).otherwise(
        F.array_sort(F.array_distinct(F.filter(rules, lambda x: x.isNotNull()))))
    out = st.select("slice_id", "page_offset", "page_pos", "run_ts", "data", reasons.alias("reasons")).filter(
        F.size("reasons") > 0)
    return _stored(spark, out, "quarantine")


# ---------------------------------------------------------------- fact and ledger

def load_fact_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed delivery fact, one row per order."""
    return Inputs(spark, data_dir).fact()


def load_fact_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records the fact load leaves out, with each rule they break, stored as a table."""
    inputs = Inputs(spark, data_dir)
    return _stored(spark, D.fact_quarantine(inputs.typed(), inputs.first_seen()), "fact_quarantine")


def join_courier_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with the dimension's courier name."""
    inputs = Inputs(spark, data_dir)
    return L.attach_names(inputs.fact(), inputs.dim()).select("order_id", "courier_id", "courier_name", "order_ts", "rate",
                                                              "sum", "tip_sum")


def group_courier_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current deliveries per courier and order month."""
    fact = L.with_period(Inputs(spark, data_dir).fact())
    return fact.groupBy(*L.LEDGER_KEY).agg(F.count(F.lit(1)).cast("int").alias("deliveries"))


def avg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per courier-month, rounded once from the exact fraction."""
    g = Inputs(spark, data_dir).ledger_groups()
    return g.select(*L.LEDGER_KEY, M.mean_rating(F.col("_rate_sum"), F.col("_rate_n")).alias("rate_avg"),
                    F.col("_rate_n").cast("int").alias("rated"))


def processing_fee(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25% fee on each courier-month total, rounded once."""
    g = Inputs(spark, data_dir).ledger_groups()
    return g.select(*L.LEDGER_KEY, M.to_money(F.col("_total"), 10).alias("orders_total_sum"),
                    M.to_money(M.fee(F.col("_total")), 10).alias("order_processing_fee"))


def tiered_reward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating band and reward per courier-month."""
    g = Inputs(spark, data_dir).ledger_groups()
    band = M.band(F.col("_rate_sum"), F.col("_rate_n"))
    return g.select(*L.LEDGER_KEY, band.cast("int").alias("band"),
                    M.to_money(M.reward(F.col("_total"), band), 10).alias("courier_reward_sum"))


def courier_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly payout ledger per courier over the current deliveries."""
    return Inputs(spark, data_dir).ledger()


def band_edge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Courier-months whose rounded mean suggests another band than the exact mean earns."""
    g = Inputs(spark, data_dir).ledger_groups()
    rate_avg = M.mean_rating(F.col("_rate_sum"), F.col("_rate_n"))
    out = g.select(*L.LEDGER_KEY, rate_avg.alias("rate_avg"), M.band_of_value(rate_avg).cast("int").alias("shown_band"),
                   M.band(F.col("_rate_sum"), F.col("_rate_n")).cast("int").alias("band"))
    return out.filter(F.col("shown_band") != F.col("band"))


def top_couriers_by_reward(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best-paid couriers of every month (a top-k report)."""
    led = Inputs(spark, data_dir).ledger()
    w = Window.partitionBy("settlement_year", "settlement_month").orderBy(
        F.col("courier_reward_sum").desc(), F.col("orders_total_sum").desc(), F.col("courier_key").asc())
    ranked = led.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("settlement_year", "settlement_month", "rank", "courier_key", "courier_name",
                         "courier_reward_sum", "orders_total_sum")


def tip_share_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tips against order value per month and rating band."""
    g = Inputs(spark, data_dir).ledger_groups()
    rows = L.ledger_values(g.withColumn("band", M.band(F.col("_rate_sum"), F.col("_rate_n")).cast("int")), ["band"])
    agg = rows.groupBy("settlement_year", "settlement_month", "band").agg(
        F.count(F.lit(1)).cast("int").alias("couriers"),
        F.sum("courier_tips_sum").cast("decimal(20,2)").alias("tips_sum"),
        F.sum("orders_total_sum").cast("decimal(20,2)").alias("orders_sum"),
    )
    share = F.when(F.col("orders_sum") != 0, F.col("tips_sum").cast("double") / F.col("orders_sum").cast("double"))
    return agg.withColumn("tip_share", share)


def courier_activity_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active, new and lapsed couriers per month of order time."""
    fact = L.with_period(Inputs(spark, data_dir).fact())
    active = fact.select("courier_key", (F.col("settlement_year") * 12 + F.col("settlement_month") - 1).alias("ym")).distinct()
    first = active.groupBy("courier_key").agg(F.min("ym").alias("ym"))
    nxt = active.select("courier_key", (F.col("ym") + 1).alias("ym"))
    lapsed = nxt.join(active, ["courier_key", "ym"], "left_anti")
    bounds = active.agg(F.min("ym").alias("lo"), F.max("ym").alias("hi"))
    months = bounds.select(F.explode(F.sequence("lo", "hi")).alias("ym"))
    counts = (
        months.join(active.groupBy("ym").agg(F.count(F.lit(1)).alias("active")), "ym", "left")
        .join(first.groupBy("ym").agg(F.count(F.lit(1)).alias("new")), "ym", "left")
        .join(lapsed.groupBy("ym").agg(F.count(F.lit(1)).alias("lapsed")), "ym", "left")
    )
    z = [F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in ("active", "new", "lapsed")]
    return counts.select((F.floor(F.col("ym") / 12)).cast("int").alias("settlement_year"),
                         (F.pmod(F.col("ym"), F.lit(12)) + 1).cast("int").alias("settlement_month"), *z)


def delivery_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean, median and 90th-percentile delivery minutes per courier-month.

    Percentiles are nearest-rank (the ceil(p * n)-th smallest value), selected without
    sorting any courier-month in a single task, so the busiest courier's months are
    spread like any other data; the mean is a partial aggregation.
    """
    from ledgerline.operators.quantiles import exact_percentiles

    fact = L.with_period(Inputs(spark, data_dir).fact()).withColumn(
        "minutes", minutes_between(F.col("order_ts"), F.col("delivery_ts")))
    key = L.LEDGER_KEY
    pct = exact_percentiles(fact, key, "minutes", "order_id", {"median_minutes": 0.5, "p90_minutes": 0.9})
    means = fact.groupBy(*key).agg(F.avg("minutes").alias("mean_minutes"))
    return pct.join(means, key).select(*key, F.col("n").cast("int").alias("deliveries"), "mean_minutes",
                                       "median_minutes", "p90_minutes")


def courier_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many orders each courier had open at once on the busiest moment of every day."""
    return peak_load(Inputs(spark, data_dir).fact())


def courier_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each monthly payroll pays couriers: the new month's reward and corrections of other months."""
    inputs = Inputs(spark, data_dir)
    last = inputs.feed().agg(F.max(month_number("run_ts"))).first()[0] or 0
    versions = delivery_versions(inputs.typed(dedup=False), inputs.first_seen(), C.courier_first_named(inputs.objects()))
    versions = S.materialize(versions.select(*VERSION_COLUMNS), "delivery_versions")  # the steps below read them several times
    return payroll(ledger_rewards(order_versions(versions)), last)


def undelivered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed orders missing from the delivery fact, each with the step that lost it."""
    inputs = Inputs(spark, data_dir)
    return trace_orders(inputs.table("dm_orders"), inputs.typed(), inputs.first_seen(), C.latest_names(inputs.objects()))


def ledger_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, fact totals against ledger totals."""
    inputs = Inputs(spark, data_dir)
    fact = L.with_period(inputs.fact())
    period = ["settlement_year", "settlement_month"]
    f = fact.groupBy(*period).agg(F.count(F.lit(1)).cast("long").alias("fact_orders"),
                                  F.sum("sum").cast("decimal(24,2)").alias("fact_sum"),
                                  F.sum("tip_sum").cast("decimal(24,2)").alias("fact_tips"))
    led = L.ledger_values(L.group_totals(L.attach_names(inputs.fact(), inputs.dim())))
    lg = led.groupBy(*period).agg(F.sum("orders_count").cast("long").alias("ledger_orders"),
                                  F.sum("orders_total_sum").cast("decimal(24,2)").alias("ledger_sum"),
                                  F.sum("courier_tips_sum").cast("decimal(24,2)").alias("ledger_tips"))
    j = f.join(lg, period, "full")
    balanced = (F.col("fact_orders").eqNullSafe(F.col("ledger_orders")) & F.col("fact_sum").eqNullSafe(F.col("ledger_sum"))
                & F.col("fact_tips").eqNullSafe(F.col("ledger_tips")))
    return j.select(*period, "fact_orders", "ledger_orders", "fact_sum", "ledger_sum", "fact_tips", "ledger_tips",
                    balanced.alias("balanced"))


def restaurant_courier_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries and order value per restaurant, courier and order month."""
    inputs = Inputs(spark, data_dir)
    fact = L.with_period(inputs.fact())
    orders = inputs.table("dm_orders").select("order_key", "restaurant_id")
    j = fact.join(orders, fact["order_id"] == orders["order_key"], "inner")
    return j.groupBy("restaurant_id", *L.LEDGER_KEY).agg(F.count(F.lit(1)).alias("deliveries"),
                                                          F.sum("sum").cast("decimal(24,2)").alias("delivered_sum"))


def order_delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact order's delivered amount against its sales total in the order system."""
    inputs = Inputs(spark, data_dir)
    fact = inputs.fact().select("order_id", F.col("sum").alias("delivery_sum"))
    orders = inputs.table("dm_orders").select("id", "order_key", "order_status")
    lines = inputs.table("fct_product_sales").groupBy("order_id").agg(F.sum("total_sum").alias("_lines_total"))
    per_key = (
        orders.join(lines, orders["id"] == lines["order_id"], "left")
        .groupBy("order_key")
        .agg(F.min_by("order_status", "id").alias("order_status"), F.sum("_lines_total").alias("sales_total"),
             F.count(F.lit(1)).alias("_orders"))
    )
    j = fact.join(per_key, fact["order_id"] == per_key["order_key"], "left")
    sales = F.col("sales_total").cast("decimal(24,2)")
    status = (F.when(F.col("_orders").isNull(), F.lit("no_order")).when(sales.isNull(), F.lit("no_lines"))
              .when(sales == F.col("delivery_sum"), F.lit("match")).otherwise(F.lit("mismatch")))
    return j.select("order_id", "order_status", "delivery_sum", sales.alias("sales_total"),
                    (F.col("delivery_sum") - sales).cast("decimal(25,2)").alias("difference"), status.alias("status"))


def approx_delivery_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile delivery minutes per restaurant and month.

    ``percentile_approx`` keeps a mergeable quantile summary, so a restaurant with a large
    share of all orders is combined from per-task partial summaries.
    """
    inputs = Inputs(spark, data_dir)
    fact = L.with_period(inputs.fact()).withColumn("minutes", minutes_between(F.col("order_ts"), F.col("delivery_ts")))
    orders = inputs.table("dm_orders").select("order_key", "restaurant_id")
    j = fact.join(orders, fact["order_id"] == orders["order_key"], "inner")
    q = F.percentile_approx("minutes", [0.5, 0.9], 10000)
    agg = j.groupBy("restaurant_id", "settlement_year", "settlement_month").agg(F.count(F.lit(1)).alias("deliveries"), q.alias("_q"))
    return agg.select("restaurant_id", "settlement_year", "settlement_month", "deliveries",
                      F.col("_q")[0].alias("median_minutes"), F.col("_q")[1].alias("p90_minutes"))


def upsert_courier_ledger(spark: SparkSession, data_dir: str, split=SPLIT_TS) -> DataFrame:
    """Ledger before ``split`` merged with the full ledger; keys never deleted."""
    earlier = Inputs(spark, data_dir, feed_before=split, pages_before=split).ledger()
    stored = number_rows(earlier, L.LEDGER_KEY)
    merged = upsert(stored, Inputs(spark, data_dir).ledger(), L.LEDGER_KEY)
    return merged.select(F.col("id").cast("int").alias("id"), *L.LEDGER_COLUMNS)


def incremental_ledger_refresh(spark: SparkSession, data_dir: str, split=SPLIT_TS) -> DataFrame:
    """Earlier ledger refreshed only on the courier-months the newer runs touch.

    Touched: the groups of every order whose fact row changed (both its old and its new
    group) and every month of a courier whose dimension id or name changed. Only those
    groups are re-aggregated; a touched group with no orders left is removed.
    """
    before = Inputs(spark, data_dir, feed_before=split, pages_before=split)
    after = Inputs(spark, data_dir)
    earlier = before.ledger()
    old_fact, new_fact = L.with_period(before.fact()), L.with_period(after.fact())
    old_dim, new_dim = before.dim(), after.dim()
    cols = ["order_id", "courier_key", "settlement_year", "settlement_month", "order_ts", "delivery_id", "address",
            "delivery_ts", "rate", "sum", "tip_sum"]
    changed_old = old_fact.select(*cols).exceptAll(new_fact.select(*cols))
    changed_new = new_fact.select(*cols).exceptAll(old_fact.select(*cols))
    moved = changed_old.select(*L.LEDGER_KEY).unionByName(changed_new.select(*L.LEDGER_KEY))
    renamed = (
        new_dim.join(old_dim.select("_id", F.col("id").alias("_oid"), F.col("name").alias("_oname")), "_id", "left")
        .filter(~F.col("id").eqNullSafe(F.col("_oid")) | ~F.col("name").eqNullSafe(F.col("_oname")))
        .select(F.col("_id").alias("courier_key"))
    )
    renamed_months = earlier.select(*L.LEDGER_KEY).join(renamed, "courier_key", "left_semi").unionByName(
        new_fact.select(*L.LEDGER_KEY).join(renamed, "courier_key", "left_semi"))
    touched = moved.unionByName(renamed_months).distinct()
    touched_fact = new_fact.join(touched, L.LEDGER_KEY, "left_semi").drop("settlement_year", "settlement_month")
    recomputed = L.ledger_values(L.group_totals(L.attach_names(touched_fact, new_dim))).select(*L.LEDGER_COLUMNS)
    kept = earlier.join(touched, L.LEDGER_KEY, "left_anti").select(*L.LEDGER_COLUMNS)
    return _stored(spark, kept.unionByName(recomputed).select(*L.LEDGER_COLUMNS), "dm_courier_ledger")


# ---------------------------------------------------------------- settlement

def filter_closed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose status is exactly CLOSED."""
    return ST.closed_orders(Inputs(spark, data_dir).table("dm_orders"))


def join_sales_snowflake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale lines with order, restaurant and date; every status kept."""
    lines = Inputs(spark, data_dir).lines(closed_only=False)
    return lines.select("id", "order_id", "order_status", "restaurant_id", "restaurant_name", "settlement_date",
                        "total_sum", "bonus_payment", "bonus_grant")


def group_restaurant_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed-order sale lines per restaurant and date."""
    lines = Inputs(spark, data_dir).lines()
    return lines.groupBy("restaurant_id", "settlement_date", "restaurant_name").agg(F.count(F.lit(1)).cast("int").alias("lines"))


def count_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct closed orders per restaurant and date."""
    lines = Inputs(spark, data_dir).lines()
    return lines.groupBy("restaurant_id", "settlement_date").agg(F.count_distinct("order_id").cast("int").alias("orders_count"))


def sum_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact sums of order value, bonus paid and bonus granted per restaurant and date."""
    lines = Inputs(spark, data_dir).lines()
    return lines.groupBy("restaurant_id", "settlement_date").agg(
        F.sum("total_sum").cast("decimal(24,2)").alias("total_sum"),
        F.sum("bonus_payment").cast("decimal(24,2)").alias("bonus_payment_sum"),
        F.sum("bonus_grant").cast("decimal(24,2)").alias("bonus_grant_sum"))


def restaurant_reward(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each restaurant is owed per day."""
    g = ST.sums(Inputs(spark, data_dir).lines(), ["restaurant_id", "settlement_date"])
    return g.select("restaurant_id", "settlement_date",
                    M.to_money(ST.reward(F.col("_total"), F.col("_bonus_paid"))).alias("restaurant_reward_sum"))


def settlement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily settlement per restaurant over closed orders."""
    return ST.settlement_report(*Inputs(spark, data_dir).settlement_inputs())


def restaurant_monthly_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily settlement rolled up to calendar months."""
    lines = Inputs(spark, data_dir).lines().filter(F.col("settlement_date").isNotNull())
    lines = lines.withColumn("settlement_year", F.year("settlement_date").cast("int")).withColumn(
        "settlement_month", F.month("settlement_date").cast("int"))
    keys = ["restaurant_id", "settlement_year", "settlement_month"]
    return ST.settlement_values(ST.sums(lines, keys), keys)


def settlement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settlement totals per restaurant and day, per restaurant, per day and overall, in one aggregation."""
    lines = Inputs(spark, data_dir).lines()
    g = lines.groupingSets(
        [["restaurant_id", "settlement_date"], ["restaurant_id"], ["settlement_date"], []], "restaurant_id", "settlement_date"
    ).agg(F.count_distinct("order_id").alias("orders_count"), F.sum("total_sum").alias("_total"), F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, F.lit("restaurant_day")).when(F.col("_gid") == 1, F.lit("restaurant"))
             .when(F.col("_gid") == 2, F.lit("day")).otherwise(F.lit("total")))
    return g.select(level.alias("level"), "restaurant_id", "settlement_date", F.col("orders_count").cast("long"),
                    F.col("_total").cast("decimal(24,2)").alias("orders_total_sum"))


def approx_distinct_orders_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct closed orders per settlement date."""
    lines = Inputs(spark, data_dir).lines()
    return lines.groupBy("settlement_date").agg(F.approx_count_distinct("order_id", 0.01).cast("double").alias("orders_estimate"))


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and closed orders by weekday (1 = Monday) and hour of the order time."""
    inputs = Inputs(spark, data_dir)
    o = inputs.table("dm_orders").select("timestamp_id", "order_status")
    t = inputs.table("dm_timestamps").select("id", "ts")
    j = o.join(t, o["timestamp_id"] == t["id"], "inner")
    return j.groupBy((F.weekday("ts") + 1).cast("int").alias("weekday"), F.hour("ts").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("order_status") == ST.CLOSED).alias("closed"))


def order_forecast(spark: SparkSession, data_dir: str, start: dt.date = FORECAST_START) -> DataFrame:
    """Orders to expect in each hour of the four weeks from ``start`` on."""
    inputs = Inputs(spark, data_dir)
    return forecast_orders(inputs.table("dm_orders"), inputs.table("dm_timestamps"), start)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that closed orders hold together, and how much more often than by chance."""
    inputs = Inputs(spark, data_dir)
    return bought_together(inputs.table("fct_product_sales"), inputs.table("dm_orders"))


def restaurant_name_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurants whose names collide once case, padding and Unicode form are ignored."""
    from ledgerline.functions.text import normalize_name

    r = Inputs(spark, data_dir).table("dm_restaurants").withColumn("normalized_name", normalize_name(F.col("restaurant_name")))
    g = r.groupBy("normalized_name").agg(F.array_sort(F.collect_set("id")).alias("ids"),
                                         F.array_sort(F.collect_set("restaurant_name")).alias("names"))
    return g.filter(F.size("ids") > 1)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loyalty ranks cast to their declared columns."""
    ranks = Inputs(spark, data_dir).table("bonus_ranks", optional=schemas.BONUS_RANKS_DEFAULTS)
    return schemas.conform(ranks, schemas.BONUS_RANKS, schemas.BONUS_RANKS_DEFAULTS)


def settlement_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored settlement report after monthly refreshes with stable row ids, stored as a table."""
    stored = RF.settlement_after_refreshes(*Inputs(spark, data_dir).settlement_inputs(), REFRESH_FIRST, REFRESH_LAST)
    return _stored(spark, stored, "dm_settlement_report")


def settlement_refresh_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole stored settlement report after each monthly refresh."""
    return RF.monthly_states(*Inputs(spark, data_dir).settlement_inputs(), REFRESH_FIRST, REFRESH_LAST)


def upsert_settlement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored settlement report refreshed from all sales and stored as the next refresh's input."""
    inputs = Inputs(spark, data_dir)
    fresh = ST.settlement_report(*inputs.settlement_inputs())
    return _stored(spark, RF.merge_stored(inputs.table("stored_settlement_report"), fresh), "dm_settlement_report")


def settlement_upsert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows a refresh of the stored settlement report inserts, updates and leaves as they are."""
    return RF.merge_counts(Inputs(spark, data_dir).table("stored_settlement_report"), upsert_settlement_report(spark, data_dir))


def settlement_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """What restaurants are still owed or must return for days already settled."""
    inputs = Inputs(spark, data_dir)
    return RF.corrections(inputs.table("stored_settlement_report"), ST.settlement_report(*inputs.settlement_inputs()))


def double_posted_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """What sale lines posted more than once add to each restaurant's day."""
    return ST.repeated_postings(*Inputs(spark, data_dir).settlement_inputs())


def unsettled_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale line that the settlement leaves out, and why."""
    return ST.unsettled_lines(*Inputs(spark, data_dir).settlement_inputs())


def monthly_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurants' processing fees less couriers' rewards, per month."""
    inputs = Inputs(spark, data_dir)
    fees = ST.settlement_report(*inputs.settlement_inputs()).select(
        F.year("settlement_date").alias("settlement_year"), F.month("settlement_date").alias("settlement_month"),
        F.col("order_processing_fee").alias("fees"), F.lit(0).cast("decimal(14,2)").alias("rewards"))
    rewards = inputs.ledger().select("settlement_year", "settlement_month", F.lit(0).cast("decimal(14,2)"), "courier_reward_sum")
    sums = fees.union(rewards).groupBy("settlement_year", "settlement_month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(24,2)").alias(name) for c, name in (("fees", "restaurant_fees"), ("rewards", "courier_rewards"))])
    return sums.withColumn("margin", (F.col("restaurant_fees") - F.col("courier_rewards")).cast("decimal(25,2)"))


# ---------------------------------------------------------------- feed audits

def retried_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """API pages landed more than once."""
    return FD.retried_pages(Inputs(spark, data_dir).feed())


def page_request_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """API pages that weren't asked for with the right window or didn't land whole."""
    inputs = Inputs(spark, data_dir)
    return page_faults(inputs.table("api_requests"), inputs.feed(), inputs.pages())


def run_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily view of the extraction: missing run days and volumes per run day."""
    return FD.run_coverage(Inputs(spark, data_dir).feed())


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload keys outside the declared nine and declared keys absent, per landing month."""
    return FD.schema_drift(Inputs(spark, data_dir).feed())


def record_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries sent in more than one version, with the fields that changed."""
    return FD.version_changes(Inputs(spark, data_dir).typed())


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries under several orders and orders with several deliveries."""
    return FD.key_collisions(Inputs(spark, data_dir).typed())


def identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of delivery and order ids."""
    S.checkpoint_dir(spark)
    return FD.identity_groups(Inputs(spark, data_dir).typed())


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries first landed after their run window had passed them."""
    return FD.late_arrivals(Inputs(spark, data_dir).typed())


def withdrawn_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries later runs stopped returning although their windows still covered them."""
    inputs = Inputs(spark, data_dir)
    feed = inputs.feed()
    t = inputs.typed().filter(~F.col("corrupt") & F.col("delivery_id").isNotNull() & F.col("delivery_ts").isNotNull())
    last = R.last_per_key(t, ["delivery_id"], R.FEED_ORDER).select("delivery_id", "delivery_ts", F.col("run_ts").alias("last_run_ts"))
    runs = FD.runs(feed)
    hit = first_covering_run(last, ["delivery_id"], "delivery_ts", "last_run_ts", runs, max_window_days(runs),
                             out="_first", count_out="missed_runs", require_ts_before_run=False)
    return hit.filter(F.col("missed_runs") > 0).select("delivery_id", "delivery_ts", "last_run_ts",
                                                        F.col("missed_runs").cast("int"))


def heavy_hitter_couriers(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Couriers carrying at least ``share`` of all parseable records (counts are exact).

    A grouped count with map-side combining: a courier with a third of the records sends
    one partial count per task, so the skew this report looks for never lands in one task.
    """
    t = Inputs(spark, data_dir).typed().filter(~F.col("corrupt") & F.col("courier_id").isNotNull())
    per = t.groupBy("courier_id").agg(F.count(F.lit(1)).alias("_c"))
    total = per.agg(F.sum("_c")).first()[0] or 0
    return per.filter(F.col("_c") >= F.lit(share * total)).select(
        "courier_id", F.col("_c").cast("double").alias("records_estimate"),
        (F.col("_c") / F.lit(float(total) if total else 1.0)).alias("share_estimate"))


def lagging_courier_skips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries every record of which was skipped, although their courier was listed later."""
    inputs = Inputs(spark, data_dir)
    st = inputs.statused().filter(~F.col("corrupt") & F.col("delivery_id").isNotNull() & F.col("courier_id").isNotNull())
    per = st.groupBy("delivery_id").agg(
        F.count(F.lit(1)).cast("int").alias("records"),
        F.count_if(F.col("known")).alias("_known"),
        F.max_by("courier_id", F.struct(*[F.col(c) for c in R.FEED_ORDER])).alias("courier_id"),
    )
    seen = inputs.first_seen().select(F.col("_id").alias("courier_id"), F.col("first_seen").alias("first_seen_at"))
    return per.filter(F.col("_known") == 0).join(seen, "courier_id", "inner").select(
        "delivery_id", "courier_id", F.col("first_seen_at").cast("timestamp_ntz"), "records")


# ---------------------------------------------------------------- checks

def _staged_typed(inputs: Inputs) -> DataFrame:
    staged = SG.upsert_without_deletes(inputs.statused())
    return R.type_payload(staged.withColumnRenamed("delivery_id", "_key"), keep_raw=True).withColumnRenamed("_key", "_staged_id")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing required values in staged deliveries and in staged couriers' names."""
    inputs = Inputs(spark, data_dir)
    deliveries = Q.not_null(_staged_typed(inputs), "deliveries", R.PAYLOAD_FIELDS, F.col("_staged_id"))
    staged = flow.stage_couriers_by_fetch(inputs.objects())
    v = J.parse(F.col("data"))
    couriers = Q.violations(staged, "couriers", "not_null:name", ~J.is_string(v, "name"), F.col("_id"))
    return deliveries.unionByName(couriers)


def _ledger_rows(inputs: Inputs) -> DataFrame:
    g = S.materialize(inputs.ledger_groups(), "ledger-groups")  # each rule below reads it
    band = M.band(F.col("_rate_sum"), F.col("_rate_n"))
    return g.select(*L.LEDGER_KEY, F.col("_orders").alias("orders_count"), F.col("_total").alias("orders_total_sum"),
                    F.col("_total").alias("courier_order_sum"), M.fee(F.col("_total")).alias("order_processing_fee"),
                    F.col("_tips").alias("courier_tips_sum"), M.reward(F.col("_total"), band).alias("courier_reward_sum"),
                    M.mean_rating(F.col("_rate_sum"), F.col("_rate_n")).alias("rate_avg"),
                    "_rate_sum", "_rate_n", F.concat_ws("/", "courier_key", "settlement_year", "settlement_month").alias("_lkey"))


LEDGER_MONEY_COLUMNS = ["orders_total_sum", "order_processing_fee", "courier_order_sum", "courier_tips_sum", "courier_reward_sum"]


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative money in staged deliveries, negative rank values, ledger values out of range."""
    inputs = Inputs(spark, data_dir)
    deliveries = Q.non_negative(_staged_typed(inputs), "deliveries", ["sum", "tip_sum"], F.col("_staged_id"))
    ranks = Q.non_negative(inputs.table("bonus_ranks"), "bonus_ranks", ["bonus_percent", "min_payment_threshold"], F.col("id"))
    led = _ledger_rows(inputs)
    k = F.col("_lkey")
    # A mean that rounds to more than 5.00 may not fit the ledger's column, so sums are compared.
    # A mean just below 0 rounds to 0.00 and is in range.
    rate_outside = (1000 * F.col("_rate_sum") <= -5 * F.col("_rate_n")) | (1000 * F.col("_rate_sum") >= 5005 * F.col("_rate_n"))
    ledger = Q.union_all([
        Q.violations(led, "ledger", "range:settlement_year", F.col("settlement_year") < 2000, k),
        Q.violations(led, "ledger", "range:settlement_month", ~F.col("settlement_month").between(1, 12), k),
        Q.violations(led, "ledger", "range:rate_avg", rate_outside, k),
        Q.non_negative(led, "ledger", ["orders_count", *LEDGER_MONEY_COLUMNS], k),
    ])
    return Q.union_all([deliveries, ranks, ledger])


def check_numeric_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values too wide for their declared decimals: staged amounts and exact ledger totals."""
    inputs = Inputs(spark, data_dir)
    staged = _staged_typed(inputs).withColumnRenamed("sum", "_s").withColumnRenamed("tip_sum", "_t").withColumnRenamed(
        "raw_sum", "sum").withColumnRenamed("raw_tip_sum", "tip_sum")
    deliveries = Q.too_wide(staged, "deliveries", ["sum", "tip_sum"], 10 ** 12, F.col("_staged_id"))
    ledger = Q.too_wide(_ledger_rows(inputs), "ledger", LEDGER_MONEY_COLUMNS, 10 ** 8, F.col("_lkey"))
    return deliveries.unionByName(ledger)


def check_rating_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact deliveries rated outside 1-5 (reported, not blocked)."""
    fact = Inputs(spark, data_dir).fact()
    return Q.violations(fact, "dm_deliveries", "rate_1_5", ~F.col("rate").between(1, 5), F.col("order_id"))


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """References that match no row."""
    inputs = Inputs(spark, data_dir)
    sales, orders, restaurants, timestamps = inputs.settlement_inputs()
    return Q.union_all([
        Q.orphans(inputs.fact(), inputs.dim(), "courier_id", "id", "dm_deliveries", "order_id"),
        Q.orphans(orders, restaurants, "restaurant_id", "id", "dm_orders", "id"),
        Q.orphans(orders, timestamps, "timestamp_id", "id", "dm_orders", "id"),
        Q.orphans(sales, orders, "order_id", "id", "fct_product_sales", "id"),
    ])


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated keys in the stored delivery fact of the batch flow and in the settlement inputs."""
    inputs = Inputs(spark, data_dir)
    state = _batch_state(spark, data_dir)
    fact = state.dm_deliveries
    sales, orders, restaurants, timestamps = inputs.settlement_inputs()
    return Q.union_all([
        Q.duplicates(fact, "dm_deliveries", "delivery_id"),
        Q.duplicates(fact, "dm_deliveries", "order_id"),
        *[Q.duplicates(df, name, "id") for name, df in (("dm_orders", orders), ("dm_restaurants", restaurants),
                                                      ("dm_timestamps", timestamps), ("fct_product_sales", sales))],
    ])


# ---------------------------------------------------------------- the courier flow

# One warehouse folder per (application, input folder): the flow is rerunnable, so a later
# job over the same inputs finds every run applied and reads the stored layers, and runs
# landed since are applied on top.
_WAREHOUSES: dict[tuple[str, str], str] = {}


def _default_warehouse(spark: SparkSession, data_dir: str) -> str:
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"))
    if key not in _WAREHOUSES:
        _WAREHOUSES[key] = S.work_dir(spark, "warehouse")
    return _WAREHOUSES[key]


def _batch_state(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> flow.State:
    inputs = Inputs(spark, data_dir)
    warehouse = warehouse or _default_warehouse(spark, data_dir)
    return flow.run_batch(spark, inputs.feed(), inputs.pages(), warehouse)


def courier_batch_run(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The courier flow over every landed run; the stored ledger afterwards."""
    return flow.ledger_output(_batch_state(spark, data_dir, warehouse))


def stale_ledger_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored ledger rows a clean recomputation no longer has, or has with other counts or totals."""
    stored = flow.ledger_output(_batch_state(spark, data_dir))
    clean = Inputs(spark, data_dir).ledger().select(*L.LEDGER_KEY, F.col("orders_count").alias("_c"),
                                                    F.col("orders_total_sum").alias("_t"))
    j = stored.join(clean, L.LEDGER_KEY, "left")
    status = F.when(F.col("_c").isNull(), F.lit("absent")).when(
        (F.col("_c") != F.col("orders_count")) | (F.col("_t") != F.col("orders_total_sum")), F.lit("differs"))
    cols = [c for c in L.LEDGER_COLUMNS if c != "courier_id"]
    return j.withColumn("status", status).filter(F.col("status").isNotNull()).select("status", *cols)


def courier_flow_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records the courier flow quarantined, with run, table, rule and key, as stored."""
    return _batch_state(spark, data_dir).quarantine.select("run_ts", "table", "rule", "key")


def courier_flow_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-run load counts recorded by the courier flow, as stored."""
    return _batch_state(spark, data_dir).load_counts


def payout_revisions(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Every change of the stored courier ledger, with old and new values and the run that made it."""
    return flow.revisions_output(_batch_state(spark, data_dir, warehouse))


def daily_warehouse_refresh(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """What each run left stored in every layer of the warehouse.

    Runs not yet applied to ``warehouse`` are applied first, on top of what earlier calls stored there. One
    call may bring one run, as every day, or all of history; the stored figures are the same.
    """
    return _batch_state(spark, data_dir, warehouse).run_totals
