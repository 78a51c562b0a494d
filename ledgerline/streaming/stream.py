"""Streaming form of the courier flow: landed feed files applied block by block.

The feed is read with Structured Streaming from a landing folder. Each micro-batch says
which runs got new rows; ``flow.run_batch`` then brings the stored tables up to date with
the landed files up to the latest of them. A run may thus be spread over files and
micro-batches or land late, and a micro-batch replayed after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline import session as S
from ledgerline.streaming import flow


def apply_micro_batch(landing: str, pages: DataFrame, warehouse: str):
    """A ``foreachBatch`` function applying the runs of each micro-batch to the stored tables."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        since, until = batch.agg(F.min("run_ts"), F.max("run_ts")).first()
        if since is not None:
            feed = spark.read.schema(schemas.DELIVERY_FEED).parquet(landing)
            flow.run_batch(spark, feed, pages, warehouse, since, until)

    return apply


def run_stream(spark: SparkSession, landing: str, pages: DataFrame, warehouse: str, checkpoint: str,
               files_per_trigger: int | None = None, bytes_per_trigger: int = 1 << 30) -> flow.State:
    """Consume every file of ``landing`` (oldest first) and return the stored state.

    The query runs with an available-now trigger: it processes what has landed and stops;
    a later call resumes from ``checkpoint``. Every micro-batch has a fixed cost and reads the stored
    tables, so by default a backlog is divided by its size, however many files it lies in.
    """
    S.configure(spark)
    S.checkpoint_dir(spark)
    limit = ("maxBytesPerTrigger", bytes_per_trigger) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    feed = spark.readStream.schema(schemas.DELIVERY_FEED).option(*limit).parquet(landing)
    query = (
        feed.writeStream.foreachBatch(apply_micro_batch(landing, pages, warehouse))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return flow.load(spark, warehouse)[0]
