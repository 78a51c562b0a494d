"""The log of page requests against the pages that landed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.merge import join_null_safe

DELIVERIES, COURIERS = "/deliveries", "/couriers"
LISTING = ["endpoint", "slice_id", "fetched_at"]
PAGE = [*LISTING, "page_offset"]
OUTPUT = [*PAGE, "fault", "missing"]
#: Days before a run from which its window reaches, and how its bounds are sent.
WINDOW_DAYS, SENT = 7, "yyyy-MM-dd HH:mm:ss"


def page_faults(requests: DataFrame, feed: DataFrame, courier_pages: DataFrame) -> DataFrame:
    """Each page that wasn't asked for or landed as it should, with the first fault that holds.

    failed: no request for it succeeded; lost: fewer records landed than were returned; wrong_window: no successful
    request sent the run's window; not_requested: the page before it was full, yet nobody asked for it.
    """
    known = requests.filter(F.col("endpoint").isin(DELIVERIES, COURIERS))
    ok = F.col("status") == 200
    window = ((F.col("from_sent") == F.date_format(F.col("run_ts") - F.expr(f"interval {WINDOW_DAYS} days"), SENT))
              & (F.col("to_sent") == F.date_format("run_ts", SENT)))
    pages = known.groupBy(*PAGE).agg(
        F.coalesce(F.max(ok), F.lit(False)).alias("succeeded"), F.coalesce(F.max(F.when(ok, F.col("records"))), F.lit(0)).alias("returned"),
        F.coalesce(F.max(ok & window), F.lit(False)).alias("right_window"))
    records = feed.groupBy("slice_id", "page_offset").agg(F.count_distinct("page_pos").alias("records")).withColumn("endpoint", F.lit(DELIVERIES))
    fetched = courier_pages.select("fetched_at", "page_offset").distinct().withColumns({"endpoint": F.lit(COURIERS), "fetched": F.lit(True)})
    landed = F.when(F.col("endpoint") == DELIVERIES, F.coalesce("records", F.lit(0))).otherwise(F.when(F.col("fetched"), F.col("returned")).otherwise(0))
    fault = (F.when(~F.col("succeeded"), "failed").when(F.col("landed") < F.col("returned"), "lost")
             .when((F.col("endpoint") == DELIVERIES) & ~F.col("right_window"), "wrong_window"))
    faulty = (pages.join(records, ["endpoint", "slice_id", "page_offset"], "left").join(fetched, ["endpoint", "fetched_at", "page_offset"], "left")
              .withColumn("landed", landed).withColumn("fault", fault).filter(F.col("fault").isNotNull())
              .withColumn("missing", F.when(F.col("fault") == "lost", F.col("returned") - F.col("landed")).cast("int")))
    following = (known.filter(ok & (F.col("records") >= F.col("page_limit")))
                 .select(*LISTING, (F.col("page_offset") + F.col("page_limit")).alias("page_offset")).distinct())
    unasked = join_null_safe(following, pages.select(*PAGE), PAGE, "left_anti").select(*PAGE, F.lit("not_requested"), F.lit(None).cast("int"))
    return faulty.select(*OUTPUT).union(unasked)
