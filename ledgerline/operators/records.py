"""Landed delivery records: one row per record, typed into the nine declared fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import json as J
from ledgerline.functions.timestamps import parse_ntz

RECORD_KEY = ["slice_id", "page_offset", "page_pos"]
FEED_ORDER = ["run_ts", "slice_id", "page_offset", "page_pos"]
PAYLOAD_FIELDS = ["order_id", "order_ts", "delivery_id", "courier_id", "address", "delivery_ts", "rate", "sum", "tip_sum"]


def distinct_records(feed: DataFrame) -> DataFrame:
    """One row per record: rows sharing (slice_id, page_offset, page_pos) are one page landed twice."""
    return feed.dropDuplicates(RECORD_KEY)


def type_payload(df: DataFrame, data_col: str = "data", keep_raw: bool = False) -> DataFrame:
    """Add the nine typed payload fields and a ``corrupt`` flag to ``df``.

    Text fields are kept exactly; timestamps keep their wall-clock value and ignore a zone
    suffix; ``rate`` accepts an integer or integer text; money accepts a number or numeric
    text and is rounded once, half away from zero, to ``decimal(14,2)``. A field that is
    missing, null or not convertible is null; when the payload is not a JSON object every
    field is null and ``corrupt`` is true. With ``keep_raw`` the unrounded amounts and the
    raw timestamp texts are kept as ``raw_*`` columns.

    Each payload is decoded once per row. Catalyst pushes a filter below a deterministic projection by
    copying each column's expression into the filter, so a filter on typed fields would decode the
    payload again per field. It leaves a nondeterministic projection where it is, so every
    field names the task's partition id; a column beside them would be pruned where nothing reads it.
    """
    v = J.parse(F.col(data_col))
    parsed = df.withColumn("_v", v)
    corrupt = F.col("_v").isNull() | ~J.is_object_text(F.col(data_col))
    pv = F.col("_v")
    ok = ~F.col("corrupt") & (F.spark_partition_id() >= 0)
    order_ts_text = J.string(pv, "order_ts")
    delivery_ts_text = J.string(pv, "delivery_ts")
    typed = {
        "order_id": J.string(pv, "order_id"),
        "order_ts": parse_ntz(order_ts_text),
        "delivery_id": J.string(pv, "delivery_id"),
        "courier_id": J.string(pv, "courier_id"),
        "address": J.string(pv, "address"),
        "delivery_ts": parse_ntz(delivery_ts_text),
        "rate": J.integer(pv, "rate"),
        "sum": J.decimal(pv, "sum", "decimal(14,2)"),
        "tip_sum": J.decimal(pv, "tip_sum", "decimal(14,2)"),
    }
    out = parsed.withColumn("corrupt", corrupt)
    cols = [F.col(c) for c in df.columns if c not in typed and c != "corrupt"]
    extra = []
    if keep_raw:
        extra = [
            F.when(ok, order_ts_text).alias("raw_order_ts"),
            F.when(ok, delivery_ts_text).alias("raw_delivery_ts"),
            F.when(ok, J.wide_decimal(pv, "sum")).alias("raw_sum"),
            F.when(ok, J.wide_decimal(pv, "tip_sum")).alias("raw_tip_sum"),
        ]
    return out.select(*cols, *[F.when(ok, e).alias(name) for name, e in typed.items()], F.col("corrupt"), *extra)


def typed_records(feed: DataFrame, keep_raw: bool = False, dedup: bool = True) -> DataFrame:
    """Distinct landed records with their typed payload (the landed delivery_id column is replaced).

    Copies of a record are identical rows, so a consumer that keeps one row per key in a
    landing order (last write wins) may pass ``dedup=False`` and save a shuffle.
    """
    records = (distinct_records(feed) if dedup else spread(feed)).drop("delivery_id")
    return type_payload(records, keep_raw=keep_raw)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster when its scan has fewer tasks than cores.

    Decoding payloads is CPU work done in the scan's tasks. A large feed already has far
    more scan tasks than cores and is left as it is; a feed stored in a few large row
    groups would otherwise be decoded by a handful of tasks.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def all_present(cols: list[str] = PAYLOAD_FIELDS):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def is_loadable():
    """Whether a record may enter the fact; never null."""
    return ~F.col("corrupt") & all_present() & F.coalesce((F.col("sum") >= 0) & (F.col("tip_sum") >= 0), F.lit(False))


def loadable(df: DataFrame) -> DataFrame:
    """Records that may enter the fact: parsed, all nine fields present, money non-negative."""
    return df.filter(is_loadable())


def last_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep, per key, the row that sorts last by ``order`` (the last write wins).

    A window partitioned by the key: one shuffle on the key, no global ordering.
    Rows may tie on ``order`` only when they are copies of one record (identical rows).
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def first_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep, per key, the row that sorts first by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
