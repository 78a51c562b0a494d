"""Packing documents into fixed-length sequences with a steady mixture of sources.

Sources are queues of tokens served by deficit round-robin. The stream is divided into
windows of ``window`` sequences; in each, a source is owed its share of the corpus, a
fraction of tokens that seldom is whole. What it gets is whole, and the rest stays owed to
it in the next window. The debt after any number of windows is a rounding error known in
advance, so no window has to wait for the one before: every document finds its windows,
sequences and offsets by arithmetic on its position in its queue, in parallel. A queue runs
through all partitions, whose token counts are summed first.

Sequences are full but for the last one. Documents are cut where a window or a sequence
ends. Sources owed less than one token a window share the last queue.

Defined results: a null or empty text is its end token alone; documents without a source
share the queue of the empty name; repeated rows are all packed; an empty table gives no
pieces; other columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.tokenizing import encoder, tokenizer_path
from ledgerline.session import materialize

LENGTH = 2048
WINDOW = 64
ENCODED = "doc_id long, source string, part int, before long, n long, ids binary"


def encode_queues(docs: DataFrame, tokenizer: str, end_id: int = 1) -> DataFrame:
    """Ids of every document (little-endian, four bytes each) and the tokens queued before
    it from the same source in the same partition. Stored, as they are read twice."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, queued, part = encoder(tokenizer), Counter(), TaskContext.get().partitionId()
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                doc_ids, texts, sources = batch.slice(start, 512).columns
                sources, before = sources.to_pylist(), []
                ids = [np.append(np.frombuffer(x, encode.dtype), end_id).astype("<u4") for x in encode.encode(texts.to_pylist())]
                for source, x in zip(sources, ids):
                    before.append(queued[source])
                    queued[source] += len(x)
                yield pa.RecordBatch.from_arrays([
                    doc_ids, pa.array(sources, pa.string()), pa.array([part] * len(ids), pa.int32()), pa.array(before, pa.int64()),
                    pa.array([len(x) for x in ids], pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary())],
                    ["doc_id", "source", "part", "before", "n", "ids"])

    queued = docs.select("doc_id", "text", F.coalesce("source", F.lit("")).alias("source"))
    return materialize(queued.mapInArrow(encode, ENCODED), "encoded", compression="zstd")


def pack(encoded: DataFrame, length: int = LENGTH, window: int = WINDOW) -> DataFrame:
    """Cut encoded documents into pieces with their place: ``sequence_id`` and ``offset``."""
    parts = encoded.groupBy("source", "part").agg(F.sum("n").alias("n"))
    # One row per source: small enough for one task.
    sources = (parts.groupBy("source").agg(F.sum("n").alias("tokens"))
               .withColumn("total", F.sum("tokens").over(Window.partitionBy()))
               .withColumn("windows", F.expr(f"(total + {length * window - 1}) div {length * window}"))
               .withColumn("rank", F.row_number().over(Window.orderBy(F.desc("tokens"), "source")))
               .withColumn("own", F.sum(F.expr("int(tokens >= windows)")).over(Window.partitionBy()))
               .withColumn("queue", F.expr("least(rank, greatest(own, 1))")))
    queues = (sources.groupBy("queue").agg(F.sum("tokens").alias("tokens"), F.first("total").alias("total"), F.first("windows").alias("windows"))
              .withColumn("below", F.sum("tokens").over(Window.orderBy("queue")) - F.col("tokens")))
    ahead = Window.partitionBy("queue").orderBy("part", "source").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (parts.join(sources.select("source", "queue"), "source")
               .withColumn("ahead", F.coalesce(F.sum("n").over(ahead), F.lit(0))).drop("n").join(queues, "queue"))
    # Stored, so that Spark knows how small it is and leaves the ids where they are.
    offsets = materialize(offsets, "offsets")

    size = length * window

    def share(count: str, tokens: str) -> str:  # what is due of so many tokens after count windows
        return f"(cast(least({count} * {size}L, total) as decimal(19, 0)) * cast({tokens} as decimal(19, 0)) div total)"

    def sent(count: str) -> str:  # tokens of the queue in the windows before this one
        return f"({share(count, '(below + tokens)')} - {share(count, 'below')})"

    def window_of(position: str) -> str:  # last window that starts at or before the position
        near = f"bigint({position} / tokens * total / {size})"
        return (f"array_max(filter(sequence(greatest({near} - 3, 0L), least({near} + 3, windows - 1)), "
                f"w -> {sent('w')} <= {position}))")

    return (encoded.join(offsets, ["source", "part"])
            .withColumn("first", F.expr("before + ahead"))
            .withColumn("w", F.expr(f"explode(sequence({window_of('first')}, {window_of('(first + n - 1)')}))"))
            .withColumn("from", F.expr(f"greatest(first, {sent('w')})"))
            .withColumn("to", F.expr(f"least(first + n, {sent('(w + 1)')})"))
            .where("from < to")
            .withColumn("at", F.expr(f"{share('w', 'total')} + {share('(w + 1)', 'below')} - {share('w', 'below')} + from - {sent('w')}"))
            .withColumn("sequence_id", F.expr(f"explode(sequence(at div {length}, (at + to - from - 1) div {length}))"))
            .withColumn("skipped", F.expr(f"greatest(sequence_id * {length} - at, 0L)"))
            .withColumn("offset", F.expr(f"at + skipped - sequence_id * {length}"))
            .withColumn("start", F.expr("from + skipped - first"))
            .withColumn("length", F.expr(f"least({length} - offset, to - from - skipped)"))
            .selectExpr("doc_id", "source", "start", "length", "n as doc_tokens", "sequence_id", "offset",
                        "substring(ids, int(4 * start + 1), int(4 * length)) as ids"))


def packed_documents(docs: DataFrame) -> DataFrame:
    """Where each piece of the documents lies, with a checksum of its ids."""
    pieces = pack(encode_queues(docs, tokenizer_path("byte_bpe_50k.json")))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences; one row per piece."""
    return packed_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
