"""Draws from a corpus the documents that look most like a target collection.

Words and pairs of words are hashed into buckets. Their frequencies in the corpus and in the target give each
bucket a gain, and a document's weight is the mean gain of its features. To every weight a random
number from a Gumbel distribution is added, made from the document's id: the highest sums are then a
draw without replacement in proportion to the exponential of the weights. A distributed
radix sort ranks them.

Only the bucket totals, as many numbers as there are buckets, pass through the driver.

Defined results: a null or empty text has no features and weight 0; repeated rows have equal scores and each takes a
rank; a row without ``doc_id`` can't be scored or drawn; an empty corpus gives no rows, and an empty target
counts as one without features; other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.radix_sort import rank_rows
from ledgerline.session import materialize

BUCKETS = 10_000
#: Lowers A-Z and makes a space of all other ASCII characters than letters and digits.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def features(text: str | None) -> tuple[int, np.ndarray]:
    """How many words the text has, and the buckets of its words and pairs of neighbouring words."""
    words = (text or "").encode().translate(PLAIN).split()
    single = [crc32(word) for word in words]
    pairs = [crc32(word, crc32(b" ", before)) for word, before in zip(words[1:], single)]
    return len(words), np.array(single + pairs, np.uint32) % BUCKETS


def bucket_totals(texts: DataFrame) -> np.ndarray:
    """How many features of all ``text`` lie in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(features(text.as_py())[1], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(range(BUCKETS), pa.int32()), pa.array(total)], ["bucket", "times"])

    out = np.zeros(BUCKETS, np.int64)
    for bucket, times in texts.select("text").mapInArrow(count, "bucket int, times long").groupBy("bucket").agg(F.sum("times")).collect():
        out[bucket] = times
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much likelier each bucket is in the target, as 1000 times a natural logarithm, rounded down."""
    corpus_size, target_size = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * corpus_size / ((s + 1.0) * target_size)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every document."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                n_words, found = features(text.as_py())
                rows.append((n_words, len(found), int(gain[found].sum()) // max(len(found), 1)))
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, pa.int64()) for x in zip(*rows))],
                                                 ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every document; ``rank`` is null for those not drawn.

    Drawn are ``percent`` of 100 of the documents with ``least_words`` words, rounded down.
    """
    gain = gains(bucket_totals(docs), bucket_totals(target))
    chance = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    scored = materialize(weigh(docs, gain).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))), "scored")
    able = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
    columns = ["doc_id", "n_features", "weight", "score"]
    ranked = rank_rows(scored.where(able).select(*columns), [("score", True), ("doc_id", False)])
    drawn = scored.where(able).count() * percent // 100
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(
        scored.where(~able).select(*columns, F.lit(None).cast("long").alias("rank")))


def resampled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by how much they look like the benchmark's texts."""
    docs, benchmark = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return resample(docs, benchmark)
