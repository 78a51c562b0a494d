"""Token sequences in Arrow files that readers address at random without copying.

A shard is an Arrow IPC file whose batches hold rows of one fixed length: ``ids`` (a
fixed-size list of token ids) and ``mask`` (false where the last row is padded). The
documents of a shard follow each other in ascending ``doc_id``, so a token's position gives
its row and column by division, and a memory-mapped reader touches only the rows it needs.
A second file beside it holds where each document starts. Shards cover ascending ranges of
``doc_id``.

Tasks name their files after their attempt, and only the files of tasks that succeeded are
listed in the manifest, which is stored: a lost executor costs the shards it was writing.

Defined results: a null or empty text is its end token alone; documents with the same
``doc_id`` are all written, in the order of their texts; an empty table gives no shards;
other columns are ignored.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.tokenizing import encoder, tokenizer_path
from ledgerline.session import checkpoint_dir, materialize

LENGTH = 2048
ROWS_PER_BATCH = 256
MANIFEST = "shard long, path string, documents long, n_ids long"
DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


class ShardWriter:
    """Writes one shard: rows of ``length`` ids and the documents' starts."""

    def __init__(self, path: str, dtype: np.dtype, length: int) -> None:
        store, name = fs.FileSystem.from_uri(path)
        self.length, self.dtype = length, dtype
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(dtype), length)), ("mask", pa.list_(pa.bool_(), length))])
        self.streams = [store.open_output_stream(name), store.open_output_stream(f"{name}.documents")]
        self.rows, self.starts = ipc.new_file(self.streams[0], self.schema), ipc.new_file(self.streams[1], DOCUMENTS)
        self.waiting: list[np.ndarray] = []
        self.held = self.written = 0

    def add(self, doc_ids: list[int | None], ids: list[np.ndarray]) -> None:
        sizes = np.array([len(x) for x in ids], np.int64)
        starts = self.written + self.held + np.cumsum(sizes) - sizes
        self.starts.write_batch(pa.record_batch([pa.array(doc_ids, pa.int64()), pa.array(starts), pa.array(sizes)], schema=DOCUMENTS))
        self.waiting += ids
        self.held += int(sizes.sum())
        full = self.length * ROWS_PER_BATCH
        if self.held >= full:
            tokens = np.concatenate(self.waiting)
            for at in range(0, len(tokens) - full + 1, full):
                self._write(tokens[at:at + full])
            self.waiting = [tokens[len(tokens) // full * full:].copy()]
            self.held = len(self.waiting[0])

    def _write(self, tokens: np.ndarray) -> None:
        padded = np.zeros(-(-len(tokens) // self.length) * self.length, self.dtype)
        padded[:len(tokens)] = tokens
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(values), self.length)
                   for values in (padded, np.arange(len(padded)) < len(tokens))]
        self.rows.write_batch(pa.record_batch(columns, schema=self.schema))
        self.written += len(tokens)

    def close(self) -> int:
        """Write what is left and return the shard's number of ids."""
        if self.held:
            self._write(np.concatenate(self.waiting))
        for part in (self.rows, self.starts, *self.streams):
            part.close()
        return self.written


class Shard:
    """Random access to the tokens of one shard."""

    def __init__(self, path: str) -> None:
        store, name = fs.FileSystem.from_uri(path)
        mapped = isinstance(store, fs.LocalFileSystem)
        self.file = ipc.open_file(pa.memory_map(name) if mapped else store.open_input_file(name))
        self.documents = ipc.open_file(store.open_input_file(f"{name}.documents"))
        self.length = self.file.schema.field("ids").type.list_size
        self.batch = lru_cache(maxsize=2)(lambda k: self.file.get_batch(k).column("ids").flatten().to_numpy())

    def tokens(self, start: int, count: int) -> list[np.ndarray]:
        """Views of the ids from ``start`` on, one for each batch they lie in."""
        full, views = self.length * ROWS_PER_BATCH, []
        while count > 0:
            part = self.batch(start // full)[start % full:][:count]
            views.append(part)
            start, count = start + len(part), count - len(part)
        return views


def write_shards(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, length: int = LENGTH) -> DataFrame:
    """Encode ``docs`` into shards under ``folder``; returns the stored manifest."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context, encode = TaskContext.get(), encoder(tokenizer)
        path, writer, documents = f"{folder}/shard-{context.partitionId():06d}-{context.taskAttemptId()}.arrow", None, 0
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                doc_ids, texts = (column.to_pylist() for column in batch.slice(start, 512).columns)
                writer = writer or ShardWriter(path, encode.dtype, length)
                writer.add(doc_ids, [np.append(np.frombuffer(ids, encode.dtype), encode.dtype.type(end_id))
                                     for ids in encode.encode(texts)])
                documents += len(doc_ids)
        if writer:
            yield pa.RecordBatch.from_pydict({"shard": [context.partitionId()], "path": [path], "documents": [documents],
                                              "n_ids": [writer.close()]})

    store, name = fs.FileSystem.from_uri(folder)
    store.create_dir(name, recursive=True)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return materialize(ordered.mapInArrow(write, MANIFEST), "token-manifest")


def read_documents(manifest: DataFrame) -> DataFrame:
    """Every document read back from the shards: position over all shards, size, checksum."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(*(column.to_pylist() for column in batch.columns)):
                shard = Shard(path)
                for k in range(shard.documents.num_record_batches):
                    doc_ids, starts, sizes = shard.documents.get_batch(k).columns
                    sums = []
                    for start, size in zip(starts.to_pylist(), sizes.to_pylist()):
                        checksum = 0
                        for ids in shard.tokens(start, size):
                            checksum = zlib.crc32(ids.astype("<u4").tobytes(), checksum)
                        sums.append(checksum)
                    yield pa.RecordBatch.from_arrays(
                        [doc_ids, pa.array(starts.to_numpy() + base), sizes, pa.array(sums, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row per shard, so one task can add them up.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    based = manifest.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))
    shards = max(1, manifest.count())
    return based.repartition(shards).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token shards and report each one as read back from them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{checkpoint_dir(spark).rstrip('/')}/tokens-{uuid.uuid4().hex}"
    return read_documents(write_shards(docs, folder, tokenizer_path("byte_bpe_50k.json")))
