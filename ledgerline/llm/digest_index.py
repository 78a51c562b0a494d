"""Exact duplicates, against a stored index of the digests of all texts seen so far.

Two texts are equal when they are the same after white space is taken out. The index is a table
bucketed and sorted by digest, which stays where it is from one delivery of documents to the next.
New documents are first reduced to one row per text; those rows alone are moved to the index's
buckets, meet it in a sort-merge anti-join, and the texts it lacks are appended. Its own rows are
never shuffled, so a delivery costs what it holds itself.

Of equal texts in one delivery the row with the most characters stays, then the one with the
smallest ``doc_id``; a text that an earlier delivery brought stays there. Each entry names its
delivery, so adding one again, say after a failure, gives the same answer and appends nothing.

Defined results: a null text is empty, and empty texts equal each other; rows repeated with their
``doc_id`` are returned as often as given, and one of them stays; null ids sort first; an empty table gives no
rows and leaves the index as it is; other columns are ignored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import materialize, work_dir

ENTRY = "digest binary, keep_id bigint, delivery string"
#: What the comparison of texts leaves out.
SPACE = " \t\n\x0b\x0c\r"


class DigestIndex:
    """The digests stored in ``folder``; a new folder starts an empty index.

    ``buckets`` belongs to the stored files and must not change once there are any. Choose it
    so that a bucket of the expected index fits a task.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int) -> None:
        self.spark, self.buckets = spark, buckets
        self.table = f"digests_{uuid.uuid5(uuid.NAMESPACE_URL, folder).hex}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} ({ENTRY}) USING parquet OPTIONS (path '{folder}') "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS")

    def entries(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def add(self, docs: DataFrame, delivery: str) -> DataFrame:
        """Append the texts that are new and say of every row whether it stays.

        Returns ``doc_id, keep_id, group_size, kept, text_sha256``; ``group_size`` counts the equal texts
        of this delivery.
        """
        text = F.coalesce("text", F.lit(""))
        rows = materialize(docs.select(
            "doc_id", F.unhex(F.sha2(F.translate(text, SPACE, ""), 256)).alias("digest"), F.length(text).alias("characters"),
            F.monotonically_increasing_id().alias("row")), "digests")
        best = F.struct((-F.col("characters")).alias("fewest"), F.col("doc_id").alias("own_id"), F.col("row").alias("own_row"))
        texts = materialize(rows.groupBy("digest").agg(F.min(best).alias("best"), F.count("*").alias("group_size")).select(
            "digest", "best.own_id", "best.own_row", "group_size"), "texts")
        fresh = texts.join(self.entries().select("digest").hint("merge"), "digest", "left_anti")
        (fresh.select("digest", F.col("own_id").alias("keep_id"), F.lit(delivery).alias("delivery"))
         .repartition(self.buckets, "digest").write.mode("append").format("parquet")
         .bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.table))
        earlier = self.entries().where(F.col("delivery") != delivery).select("digest", "keep_id", F.lit(True).alias("known"))
        # Stored, so that the last join moves both sides itself and can split a text with very many copies.
        verdicts = materialize(texts.join(earlier.hint("merge"), "digest", "left"), "verdicts")
        return rows.join(verdicts, "digest").select(
            "doc_id", F.when(F.col("known"), F.col("keep_id")).otherwise(F.col("own_id")).alias("keep_id"), "group_size",
            (F.col("known").isNull() & (F.col("row") == F.col("own_row"))).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the one that stays of those equal to it, by way of a new index."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    index = DigestIndex(spark, work_dir(spark, "digest-index"), int(spark.conf.get("spark.sql.shuffle.partitions")))
    return index.add(docs, "documents")
