"""A hidden Markov language model over words, trained on all training documents.

A hidden state, such as a language or a part of speech, stands behind each word and may change
with the next. In a state, a word is drawn in two steps: its ending (a class from a fixed
number of them) by the state, then the word among those with this ending by its frequency
in the corpus, with one unit for words never seen. So what the states learn has a bounded
size, while the word counts grow with the corpus and stay distributed.

Baum-Welch training sums expected counts over all partitions in each round; a scaled forward
recursion over the words gives the exact likelihood of a text.

Counts of rare words meet their documents in hashed buckets, packed; the most frequent
words, at most ``FREQUENT``, are sent to every task instead, so none makes a bucket large.

Defined results: a null or empty text is its end token alone; without training documents every word is
unknown; repeated rows are scored alike; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.words import word_classes, word_values
from ledgerline.session import materialize

STATES = 8
ROUNDS = 5
CLASSES = 4096
FREQUENT = 100_000
#: Words a task holds at once.
HELD = 1_500_000


def _buckets(docs: DataFrame) -> int:
    return int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _bucket(codes: np.ndarray, buckets: int) -> np.ndarray:
    return ((codes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _held(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list, list[np.ndarray]]]:
    """Ids, texts and word values of the documents, about ``HELD`` words at a time."""
    ids, texts, words, held = [], [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
            ids.append(doc_id.as_py())
            texts.append(text.as_py() or "")
            words.append(word_values(texts[-1]))
            held += len(words[-1]) + 1
            if held >= HELD:
                yield ids, texts, words
                ids, texts, words, held = [], [], [], 0
    if ids:
        yield ids, texts, words


def count_words(docs: DataFrame) -> DataFrame:
    """One stored row per bucket: its words' values, classes and exact counts, packed."""
    buckets = _buckets(docs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts, words in _held(batches):
            codes, first, times = np.unique(np.concatenate(words), return_index=True, return_counts=True)
            classes = np.concatenate([word_classes(text, CLASSES) for text in texts])[first].astype(np.uint16)
            ends = np.searchsorted(_bucket(codes, buckets), np.arange(buckets + 1))
            yield pa.RecordBatch.from_pydict({"bucket": pa.array(range(buckets), pa.int32()), **{
                name: pa.array([x[ends[k]:ends[k + 1]].tobytes() for k in range(buckets)], pa.binary())
                for name, x in (("codes", codes), ("classes", classes), ("times", times.astype(np.int64)))}})

    def add(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        codes, classes, times = (np.frombuffer(b"".join(rows[x]), kind) for x, kind in (("codes", np.uint64), ("classes", np.uint16), ("times", np.int64)))
        codes, first, place = np.unique(codes, return_index=True, return_inverse=True)
        total = np.bincount(place, times, len(codes)).astype(np.int64)
        return pd.DataFrame({"bucket": [key[0]], "codes": [codes.tobytes()], "classes": [classes[first].tobytes()], "times": [total.tobytes()]})

    schema = "bucket int, codes binary, classes binary, times binary"
    return materialize(docs.select("doc_id", "text").mapInArrow(count, schema).groupBy("bucket").applyInPandas(add, schema), "word-counts")


def class_totals(counts: DataFrame) -> np.ndarray:
    """Tokens and distinct words of each class."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, words = np.zeros(CLASSES, np.int64), np.zeros(CLASSES, np.int64)
        for batch in batches:
            for classes, times in zip(*(batch.column(k).to_pylist() for k in (0, 1))):
                classes = np.frombuffer(classes, np.uint16)
                tokens += np.bincount(classes, np.frombuffer(times, np.int64), CLASSES).astype(np.int64)
                words += np.bincount(classes, minlength=CLASSES)
        yield pa.RecordBatch.from_arrays([pa.array(range(CLASSES), pa.int32()), pa.array(tokens), pa.array(words)], ["class", "tokens", "words"])

    out = np.zeros((2, CLASSES), np.int64)
    rows = counts.select("classes", "times").mapInArrow(total, "class int, tokens long, words long").groupBy("class").agg(F.sum("tokens"), F.sum("words"))
    for at, tokens, words in rows.collect():  # one row per class
        out[:, at] = tokens, words
    return out


def _frequent(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    def top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for codes, times in zip(*(batch.column(k).to_pylist() for k in (0, 1))):
                times = np.frombuffer(times, np.int64)
                some = np.argsort(-times, kind="stable")[:FREQUENT]
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(codes, np.int64)[some]), pa.array(times[some])], ["code", "times"])

    rows = (counts.select("codes", "times").mapInArrow(top, "code long, times long").where("times > 1")
            .orderBy(F.desc("times"), "code").limit(FREQUENT).toPandas())
    codes, times = rows.code.to_numpy(np.int64).view(np.uint64), rows.times.to_numpy(np.int64)
    order = np.argsort(codes)
    return codes[order], times[order]


def known_words(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_known, log_counts``: over a document's words, how many were counted,
    and the sum of ``log10(count + 1)``."""
    buckets, frequent = _buckets(docs), docs.sparkSession.sparkContext.broadcast(_frequent(counts))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, (known, known_times) = TaskContext.get().partitionId() << 32, frequent.value
        for ids, _, words in _held(batches):
            sizes = np.array([len(x) for x in words])
            codes, owners = np.concatenate(words), np.repeat(np.arange(len(ids)), sizes)
            place = np.minimum(np.searchsorted(known, codes), max(len(known) - 1, 0))
            found = known[place] == codes if len(known) else np.zeros(len(codes), bool)
            times = known_times[place[found]] if len(known) else np.zeros(0, np.int64)
            sums = np.array([np.bincount(owners[found], minlength=len(ids)), np.bincount(owners[found], np.log10(times + 1.0), len(ids))], np.float64)
            codes, owners = codes[~found], owners[~found].astype(np.uint32)
            order = np.argsort(codes)
            codes, owners = codes[order], owners[order]
            ends = np.searchsorted(_bucket(codes, buckets), np.arange(buckets + 1))
            rows = [{"bucket": k, "part": part, "size": len(ids), "codes": codes[ends[k]:ends[k + 1]].tobytes(),
                     "other": owners[ends[k]:ends[k + 1]].tobytes(), "doc_ids": None} for k in range(buckets)]
            rows.append({"bucket": buckets + part % buckets, "part": part, "size": len(ids), "codes": sums.tobytes(),
                         "other": sizes.astype(np.int64).tobytes(), "doc_ids": np.array(ids, np.int64).tobytes()})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("bucket", pa.int32()), ("part", pa.int64()), ("size", pa.int64()),
                                                              ("codes", pa.binary()), ("other", pa.binary()), ("doc_ids", pa.binary())]))
            part += 1

    def look_up(rows: pd.DataFrame) -> pd.DataFrame:
        if rows.doc_ids.notna().any():
            return rows[["part", "codes", "other", "doc_ids"]].rename(columns={"codes": "sums"})
        counted, out = rows[rows.part < 0], []
        codes = np.frombuffer(b"".join(counted.codes), np.uint64)
        times = np.frombuffer(b"".join(counted.other), np.int64)
        for row in rows[rows.part >= 0].itertuples():
            own, owners = np.frombuffer(row.codes, np.uint64), np.frombuffer(row.other, np.uint32)
            place = np.minimum(np.searchsorted(codes, own), max(len(codes) - 1, 0))
            found = codes[place] == own if len(codes) else np.zeros(len(own), bool)
            logs = np.log10(times[place[found]] + 1.0) if len(codes) else np.zeros(0)
            out.append((row.part, np.array([np.bincount(owners[found], minlength=row.size), np.bincount(owners[found], logs, row.size)], np.float64).tobytes(), None, None))
        return pd.DataFrame(out, columns=["part", "sums", "other", "doc_ids"])

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        own = rows[rows.doc_ids.notna()].iloc[0]
        known, logs = sum(np.frombuffer(x, np.float64) for x in rows.sums).reshape(2, -1)
        return pd.DataFrame({"doc_id": np.frombuffer(own.doc_ids, np.int64), "n_words": np.frombuffer(own.other, np.int64),
                             "n_known": known.astype(np.int64), "log_counts": logs})

    schema = "bucket int, part long, size long, codes binary, other binary, doc_ids binary"
    counted = counts.selectExpr("bucket", "-1L as part", "0L as size", "codes", "times as other", "cast(null as binary) as doc_ids")
    met = docs.select("doc_id", "text").mapInArrow(spread, schema).union(counted).groupBy("bucket").applyInPandas(
        look_up, "part long, sums binary, other binary, doc_ids binary")
    return met.groupBy("part").applyInPandas(gather, "doc_id long, n_words long, n_known long, log_counts double")


def class_sequences(docs: DataFrame) -> DataFrame:
    """Stored classes of each document's words and its end."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.append(word_classes(text.as_py(), CLASSES), CLASSES).astype(np.uint16).tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(rows, pa.binary())], ["doc_id", "held_out", "classes"])

    return materialize(docs.select("doc_id", "held_out", "text").mapInArrow(read, "doc_id long, held_out boolean, classes binary"), "class-sequences")


class Model:
    """First-state, transition and class probabilities."""

    def __init__(self, start: np.ndarray, change: np.ndarray, emit: np.ndarray) -> None:
        self.start, self.change, self.emit = (x / x.sum(-1, keepdims=True) for x in (start, change, emit))

    @classmethod
    def guess(cls) -> Model:
        chance = np.random.default_rng(1)
        return cls(np.ones(STATES), np.ones((STATES, STATES)) + 4 * np.eye(STATES), np.exp(chance.normal(0, 1, (STATES, CLASSES + 1))))

    def run(self, texts: list[np.ndarray], learn: bool) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        """Natural log likelihood of each text and, if asked, the expected counts."""
        sizes = np.array([len(x) for x in texts])
        order = np.argsort(-sizes, kind="stable")
        # Tokens lie by their place in the text, then from the longest text to the shortest: each step is one slice.
        alive = len(texts) - np.cumsum(np.bincount(sizes))[:-1]
        begins = np.append(0, np.cumsum(alive))
        places = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        tokens = np.empty(len(places), np.int64)
        tokens[begins[places] + np.repeat(np.argsort(order), sizes)] = np.concatenate(texts)
        del places
        emitted = np.ascontiguousarray(self.emit.T)[tokens]
        forward, scale = np.empty_like(emitted), np.empty(len(tokens))
        ones, likelihood = np.ones(STATES), np.zeros(len(texts))
        for t, count in enumerate(alive):
            here = slice(begins[t], begins[t] + count)
            step = (forward[begins[t - 1]:begins[t - 1] + count] @ self.change if t else self.start) * emitted[here]
            scale[here] = total = step @ ones
            np.divide(step, total[:, None], out=forward[here])
            likelihood[order[:count]] += np.log(total)
        if not learn:
            return likelihood, ()
        # From here on, ``forward`` turns into the chance of each state at each token.
        change, backward = np.zeros((STATES, STATES)), np.ones((len(texts), STATES))
        for t in range(len(alive) - 1, 0, -1):
            count, before = alive[t], begins[t - 1]
            here = slice(begins[t], begins[t] + count)
            after = emitted[here] * backward[:count] / scale[here, None]
            forward[here] *= backward[:count]
            change += forward[before:before + count].T @ after
            backward[:count] = after @ self.change.T
        forward[:len(texts)] *= backward
        emit = np.array([np.bincount(tokens, forward[:, k], CLASSES + 1) for k in range(STATES)])
        return likelihood, (forward[:len(texts)].sum(0), self.change * change, emit)


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, int, list[np.ndarray]]]:
    """Runs of a batch's documents with about ``HELD`` words."""
    rows, start, held = [np.frombuffer(x, np.uint16) for x in batch.column("classes").to_pylist()], 0, 0
    for end, row in enumerate(rows, 1):
        held += len(row)
        if held >= HELD or end == len(rows):
            yield start, end, rows[start:end]
            start, held = end, 0


def train(texts: DataFrame, rounds: int = ROUNDS) -> Model:
    """Baum-Welch over stored ``class_sequences``; each round reads all of them."""
    model, shapes = Model.guess(), ((STATES,), (STATES, STATES), (STATES, CLASSES + 1))
    ends = np.cumsum([int(np.prod(shape)) for shape in shapes])
    for _ in range(rounds):
        def expect(batches: Iterator[pa.RecordBatch], model: Model = model) -> Iterator[pa.RecordBatch]:
            total = np.zeros(ends[-1])
            for batch in batches:
                for _, _, some in _texts(batch):
                    total += np.concatenate([x.ravel() for x in model.run(some, True)[1]])
            yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId() % 16], pa.int32()), "counts": [total.tobytes()]})

        def add(rows: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({"counts": [sum(np.frombuffer(x) for x in rows.counts).tobytes()]})

        sums = texts.mapInArrow(expect, "part int, counts binary").groupBy("part").applyInPandas(add, "counts binary").collect()  # 16 rows
        total = sum((np.frombuffer(row.counts) for row in sums), np.zeros(ends[-1]))
        start, change, emit = (x.reshape(shape) for x, shape in zip(np.split(total, ends[:-1]), shapes))
        model = Model(start + 1, change + 1, emit + 0.01)
    return model


def score_documents(docs: DataFrame) -> DataFrame:
    """Score ``doc_id, text, held_out`` with a unigram base and with the hidden Markov model."""
    spark = docs.sparkSession
    counts = count_words(docs.where("not held_out"))
    totals, ends = class_totals(counts), docs.where("not held_out").count()
    train_tokens, distinct = int(totals[0].sum()) + ends, int(totals[1].sum()) + (ends > 0)
    texts = class_sequences(docs)
    model = spark.sparkContext.broadcast(train(texts.where("not held_out")))
    within = np.append(np.log10(totals.sum(0) + 1.0), 0)

    def likelihood(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, some in _texts(batch):
                logs = model.value.run(some, False)[0] / np.log(10) - [within[x].sum() for x in some]
                yield pa.RecordBatch.from_arrays([*[batch.column(k).slice(start, end - start) for k in (0, 1)], pa.array(logs)], ["doc_id", "held_out", "log_classes"])

    scored = texts.mapInArrow(likelihood, "doc_id long, held_out boolean, log_classes double").dropDuplicates(["doc_id"])
    return known_words(docs, counts).join(scored, "doc_id").selectExpr(
        "doc_id", "held_out", "n_words + 1 as n_tokens", f"n_known + {int(ends > 0)} as n_known", f"{train_tokens}L as train_tokens",
        f"log_counts + log10({ends} + 1.0D) - (n_words + 1) * log10({train_tokens + distinct + 1}.0D) as base_score", "log_classes + log_counts as score")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_documents(docs.select("doc_id", "text", F.expr("crc32(cast(doc_id as string)) % 7 = 2").alias("held_out")))
