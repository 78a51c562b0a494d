"""Plans over the landed delivery feed: paging, typing, filters and extraction audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import session as S
from ledgerline.functions import json as J
from ledgerline.functions.timestamps import whole_seconds_text
from ledgerline.operators.components import connected_components
from ledgerline.operators.records import FEED_ORDER, PAYLOAD_FIELDS, RECORD_KEY, distinct_records, first_per_key, last_per_key

PAGE_SIZE = 50


def paged_records(feed: DataFrame) -> DataFrame:
    """Records in API order per slice: seq = page_offset + page_pos; pages landed twice count once."""
    return distinct_records(feed).select(
        "run_ts", "slice_id", (F.col("page_offset").cast("long") + F.col("page_pos")).alias("seq"), "delivery_id", "data"
    )


def requests_per_slice(feed: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """(slice_id, run_ts, records, requests): paging stops at an empty or short page, so floor(N/size) + 1."""
    per = distinct_records(feed).groupBy("slice_id", "run_ts").agg(F.count(F.lit(1)).alias("records"))
    return per.withColumn("requests", (F.floor(F.col("records") / page_size) + 1).cast("long"))


def last_landed(feed: DataFrame) -> DataFrame:
    """Per landed delivery_id, the record with the greatest (run_ts, slice_id, page_offset, page_pos)."""
    keyed = feed.filter(F.col("delivery_id").isNotNull())
    return last_per_key(keyed, ["delivery_id"], FEED_ORDER).select(
        "delivery_id", "run_ts", "slice_id", "page_offset", "page_pos", "data"
    )


def field_text(feed: DataFrame, name: str) -> DataFrame:
    """One payload field as untyped text per distinct record (null when absent or not an object)."""
    rec = distinct_records(feed)
    v = J.parse(F.col("data"))
    ok = v.isNotNull() & J.is_object_text(F.col("data"))
    return rec.select(*RECORD_KEY, F.when(ok, J.text(v, name)).alias(f"{name}_text"))


def in_range(typed: DataFrame, lo, hi, ts: str = "delivery_ts") -> DataFrame:
    """Records whose typed timestamp lies in the closed range [lo, hi]; null never matches."""
    return typed.filter(F.col(ts).between(F.lit(lo).cast("timestamp_ntz"), F.lit(hi).cast("timestamp_ntz")))


def in_own_window(typed: DataFrame, ts: str = "delivery_ts") -> DataFrame:
    """Records whose timestamp lies in their own run's closed window [window_from, run_ts]."""
    return typed.filter(F.col(ts).between(F.col("window_from"), F.col("run_ts")))


def window_texts(feed: DataFrame) -> DataFrame:
    """Each run's window bounds as whole-second text, as sent to the API."""
    runs = feed.groupBy("run_ts").agg(F.min("window_from").alias("window_from"))
    return runs.select("run_ts", whole_seconds_text(F.col("window_from")).alias("from_text"),
                       whole_seconds_text(F.col("run_ts")).alias("to_text"))


def page_of_run(typed: DataFrame, offset: int = PAGE_SIZE, limit: int = PAGE_SIZE) -> DataFrame:
    """Ranks [offset, offset + limit) of each run's records in (delivery_ts, delivery_id) order.

    A delivery repeated within a run keeps its last record in feed order. Ranking is a
    window partitioned by run, so each run is ordered in its own task.
    """
    usable = typed.filter(F.col("delivery_ts").isNotNull() & F.col("delivery_id").isNotNull())
    per_run = last_per_key(usable, ["run_ts", "delivery_id"], FEED_ORDER)
    w = Window.partitionBy("run_ts").orderBy("delivery_ts", "delivery_id")
    # Filtering on the row number itself lets Spark keep only the first offset + limit rows
    # per run in each task before the shuffle (a partial per-group limit).
    ranked = per_run.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= offset + limit)
    return ranked.filter(F.col("_rn") > offset).select(
        "run_ts", (F.col("_rn") - 1).cast("int").alias("rank"), "delivery_id", "delivery_ts"
    )


def encode_records(typed: DataFrame) -> DataFrame:
    """Nine typed fields as JSON text (nulls written, six fraction digits, two-place money) and back.

    ``same`` is true when decoding the text with the declared types returns the input values.
    """
    ok = typed.filter(~F.col("corrupt"))
    ts_fmt = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    payload = F.struct(*[F.col(c) for c in PAYLOAD_FIELDS])
    encoded = ok.withColumn(
        "json",
        F.to_json(payload, {"ignoreNullFields": "false", "timestampNTZFormat": ts_fmt}),
    )
    schema = "order_id string, order_ts timestamp_ntz, delivery_id string, courier_id string, address string, " \
             "delivery_ts timestamp_ntz, rate int, sum decimal(14,2), tip_sum decimal(14,2)"
    decoded = F.from_json(F.col("json"), schema, {"timestampNTZFormat": ts_fmt})
    same = F.lit(True)
    for c in PAYLOAD_FIELDS:
        same = same & F.col(c).eqNullSafe(decoded[c])
    return encoded.select(*RECORD_KEY, "json", same.alias("same"))


def retried_pages(feed: DataFrame) -> DataFrame:
    """Pages (slice_id, page_offset) with some position landed more than once."""
    per_pos = feed.groupBy("slice_id", "run_ts", "page_offset", "page_pos").agg(F.count(F.lit(1)).alias("_copies"))
    pages = per_pos.groupBy("slice_id", "run_ts", "page_offset").agg(
        F.max("_copies").cast("int").alias("copies"), F.count(F.lit(1)).cast("int").alias("records")
    )
    return pages.filter(F.col("copies") > 1)


def run_coverage(feed: DataFrame) -> DataFrame:
    """One row per calendar day between the first and last run: whether it had a run, and volumes."""
    rec = distinct_records(feed).withColumn("run_date", F.to_date("run_ts"))
    per_day = rec.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("delivery_id").alias("deliveries"),
        F.count_distinct("slice_id", "page_offset").alias("pages"),
    )
    bounds = per_day.agg(F.min("run_date").alias("lo"), F.max("run_date").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("run_date"))
    return days.join(per_day, "run_date", "left").select(
        "run_date",
        F.col("records").isNotNull().alias("has_run"),
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        F.coalesce("deliveries", F.lit(0)).cast("long").alias("deliveries"),
        F.coalesce("pages", F.lit(0)).cast("long").alias("pages"),
    )


def schema_drift(feed: DataFrame) -> DataFrame:
    """Per landing month, payload keys outside the declared nine ('extra') and declared keys absent ('absent')."""
    rec = distinct_records(feed)
    v = J.parse(F.col("data"))
    objs = rec.filter(v.isNotNull() & J.is_object_text(F.col("data"))).select(
        F.year("run_ts").cast("int").alias("landing_year"),
        F.month("run_ts").cast("int").alias("landing_month"),
        F.map_keys(F.try_variant_get(v, "$", "map<string,variant>")).alias("keys"),
    )
    declared = F.array(*[F.lit(c) for c in PAYLOAD_FIELDS])
    extra = objs.select("landing_year", "landing_month", F.explode(F.array_except("keys", declared)).alias("field"),
                        F.lit("extra").alias("kind"))
    absent = objs.select("landing_year", "landing_month", F.explode(F.array_except(declared, "keys")).alias("field"),
                         F.lit("absent").alias("kind"))
    return extra.unionByName(absent).groupBy("landing_year", "landing_month", "field", "kind").agg(
        F.count(F.lit(1)).alias("records")
    )


def version_changes(typed: DataFrame) -> DataFrame:
    """Per delivery with more than one distinct typed version: count, changed fields and run bounds.

    Rows are hash-partitioned by delivery_id once; both aggregations (collapse identical
    versions, then summarise each delivery) reuse that partitioning.
    """
    fields = [c for c in PAYLOAD_FIELDS if c != "delivery_id"]
    ok = typed.filter(~F.col("corrupt") & F.col("delivery_id").isNotNull())
    # Values as text with a marker for null, so that nulls equal each other.
    texts = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")).alias(c) for c in fields]
    flat = ok.select("delivery_id", "run_ts", *texts).repartition("delivery_id")
    versions = flat.groupBy("delivery_id", *fields).agg(F.min("run_ts").alias("_first"), F.max("run_ts").alias("_last"))
    per = versions.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("_first").alias("first_run_ts"),
        F.max("_last").alias("last_run_ts"),
        *[F.size(F.collect_set(c)).alias(f"_n_{c}") for c in fields],
    )
    changed = F.filter(F.array(*[F.when(F.col(f"_n_{c}") > 1, F.lit(c)) for c in sorted(fields)]), lambda x: x.isNotNull())
    return per.filter(F.col("versions") > 1).select(
        "delivery_id", F.col("versions").cast("int"), changed.alias("changed_fields"), "first_run_ts", "last_run_ts"
    )


def linked_pairs(typed: DataFrame) -> DataFrame:
    """Distinct (delivery_id, order_id) pairs of parseable records."""
    return typed.filter(~F.col("corrupt") & F.col("delivery_id").isNotNull() & F.col("order_id").isNotNull()).select(
        "delivery_id", "order_id"
    ).distinct()


def key_collisions(typed: DataFrame) -> DataFrame:
    """Deliveries seen under several orders, and orders served by several deliveries."""
    pairs = linked_pairs(typed)
    by_delivery = pairs.groupBy("delivery_id").agg(F.array_sort(F.collect_set("order_id")).alias("others"))
    by_order = pairs.groupBy("order_id").agg(F.array_sort(F.collect_set("delivery_id")).alias("others"))
    return by_delivery.filter(F.size("others") > 1).select(
        F.lit("delivery_many_orders").alias("kind"), F.col("delivery_id").alias("id"), "others"
    ).unionByName(
        by_order.filter(F.size("others") > 1).select(
            F.lit("order_many_deliveries").alias("kind"), F.col("order_id").alias("id"), "others"
        )
    )


def identity_groups(typed: DataFrame) -> DataFrame:
    """Connected components of the delivery-order graph, named after their least delivery.

    Deliveries and orders are nodes of one graph; a leading digit keeps their ids apart and
    sorts deliveries first.
    """
    edges = S.materialize(linked_pairs(typed), "edges")
    nodes = connected_components(edges.select(F.concat(F.lit("0"), "delivery_id").alias("a"), F.concat(F.lit("1"), "order_id").alias("b")))
    labels = nodes.filter(F.startswith("node", F.lit("0"))).select(
        F.expr("substring(node, 2)").alias("delivery_id"), F.expr("substring(component, 2)").alias("label"))
    order_groups = edges.join(labels, "delivery_id").select("order_id", "label").distinct()
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("int").alias("deliveries")).join(
        order_groups.groupBy("label").agg(F.count(F.lit(1)).cast("int").alias("orders")), "label"
    )
    return labels.join(sizes, "label").select("delivery_id", F.col("label").alias("group_id"), "deliveries", "orders")


def late_arrivals(typed: DataFrame) -> DataFrame:
    """Deliveries whose first landed record came after its run window had passed it by."""
    ok = typed.filter(~F.col("corrupt") & F.col("delivery_id").isNotNull() & F.col("delivery_ts").isNotNull())
    first = first_per_key(ok, ["delivery_id"], FEED_ORDER)
    late = first.filter(F.col("delivery_ts") < F.col("window_from"))
    micros = F.unix_micros(F.col("run_ts").cast("timestamp")) - F.unix_micros(F.col("delivery_ts").cast("timestamp"))
    return late.select(
        "delivery_id", "delivery_ts", F.col("run_ts").alias("first_run_ts"),
        F.floor(micros / F.lit(86_400_000_000)).cast("int").alias("days_late"),
    )


def runs(feed: DataFrame) -> DataFrame:
    """Distinct runs with their window: (run_ts, window_from). Small: one row per run."""
    return feed.groupBy("run_ts").agg(F.min("window_from").alias("window_from"))
