"""Language identification with string kernels.

Two texts are alike as far as they share character n-grams of one to three letters, each
counted once (a blended-spectrum presence kernel, normalised by the texts' sizes). A few
labelled texts of each language serve as landmarks; kernel ridge regression on the
similarities to them, one language against the rest, gives each language a function. All of
them are linear in the n-grams present, so scoring a batch of texts is one product of its
sparse presence matrix with a small table.

``fit`` uses a sample of at most about ``SAMPLE`` texts per language, chosen by a hash of
their ids; its size does not grow with the corpus. ``fit_all`` learns from every labelled text.
Every whole text is scored.

Defined results: ``und`` with score 0 for a null text, one without letters, or if no
labelled text exists; repeated rows are scored alike; other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

UNKNOWN = "und"
SAMPLE = 200
LANDMARKS = 60
#: Landmarks of all languages together where every labelled text is learned from.
ALL_LANDMARKS = 128
RIDGE = 0.1
#: Letters, and the digits that ``\d`` leaves out.
LETTER_LIKE = re.compile(r"[^\W\d_]")

#: Small alphabet: 0 for what is no letter, 1-26 for a-z in either case, then the low bits of other bytes.
SYMBOLS = np.zeros(256, np.int32)
SYMBOLS[97:123] = SYMBOLS[65:91] = np.arange(1, 27)
SYMBOLS[128:] = 27 + np.arange(128) % 32
GRAMS = 64 + 64 ** 2 + 64 ** 3


def has_letter(text: str) -> bool:
    return any(found[0].isalpha() for found in LETTER_LIKE.finditer(text))


class Presence:
    """Distinct n-grams of texts; reuses one table that remembers where each was last seen."""

    def __init__(self) -> None:
        self.last, self.at = np.full(GRAMS, -1, np.int64), 0

    def grams(self, text: str) -> np.ndarray:
        one = SYMBOLS[np.frombuffer(f" {text} ".encode(), np.uint8)]
        two = one[:-1] * 64 + one[1:]
        grams = np.concatenate([one, two + 64, two[:-1] * 64 + one[2:] + (64 + 64 ** 2)])
        places = np.arange(self.at, self.at + len(grams))
        self.last[grams] = places
        self.at += len(grams)
        return grams[self.last[grams] == places]


def sample_labelled(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """About ``sample`` labelled texts of each language, evenly spread by a hash of the id."""
    labelled = docs.select("doc_id", "lang", "text").where("lang is not null and text is not null")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("size"))
    chance = "pmod(xxhash64(doc_id, 'language sample'), 1000000007) / 1000000007"
    return labelled.join(F.broadcast(sizes), "lang").where(f"{chance} < {sample} / size").select("lang", "text")


def present_grams(sample: DataFrame) -> list[tuple[str, bytes]]:
    """Language and distinct n-grams of each text of a bounded ``sample``, in a fixed order."""

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        presence = Presence()
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([presence.grams(text).astype(np.int32).tobytes() for text in batch.column(1).to_pylist()], pa.binary())],
                ["lang", "grams"])

    return sorted((row.lang, bytes(row.grams)) for row in sample.mapInArrow(present, "lang string, grams binary").collect())


def fit(sample: DataFrame, landmarks: int = LANDMARKS, ridge: float = RIDGE) -> tuple[list[str], np.ndarray]:
    """The languages, and each n-gram's weight for each of them."""
    rows = present_grams(sample)
    languages = sorted({lang for lang, _ in rows})
    if not rows:
        return [], np.zeros((GRAMS, 0), np.float32)
    grams = [np.frombuffer(x, np.int32) for _, x in rows]
    known, column = np.unique(np.concatenate(grams), return_inverse=True)
    sizes = np.array([len(x) for x in grams])
    texts = np.zeros((len(rows), len(known)), np.float32)
    texts[np.repeat(np.arange(len(rows)), sizes), column] = np.repeat(1 / np.sqrt(sizes), sizes)
    labels = np.array([languages.index(lang) for lang, _ in rows])
    chosen = np.concatenate([np.flatnonzero(labels == k)[:landmarks] for k in range(len(languages))])
    to_landmarks = (texts @ texts[chosen].T).astype(np.float64)
    between = to_landmarks[chosen]
    targets = np.where(labels[:, None] == np.arange(len(languages)), 1.0, -1.0)
    balance = (1 / np.bincount(labels))[labels][:, None]
    inner = to_landmarks.T @ (balance * to_landmarks) + ridge / len(rows) * between + 1e-9 * np.eye(len(chosen))
    weights = np.zeros((GRAMS, len(languages)), np.float32)
    weights[known] = texts[chosen].T @ np.linalg.solve(inner, to_landmarks.T @ (balance * targets))
    return languages, weights


def fit_all(docs: DataFrame, landmarks: int = ALL_LANDMARKS, ridge: float = RIDGE) -> tuple[list[str], np.ndarray]:
    """As ``fit``, from every labelled text of ``docs``: only the landmarks, ``landmarks`` in all, are a sample.

    The regression needs no more of the texts than sums of products of their similarities to the
    landmarks. Each task adds up those of its texts, and Spark adds up the tasks' sums row by row.
    """
    labelled = docs.where("lang is not null and text is not null")
    sizes = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages, weights = sorted(sizes), np.zeros((GRAMS, len(sizes)), np.float32)
    if not languages:
        return languages, weights
    each = max(landmarks // len(languages), 1)
    rows = present_grams(sample_labelled(labelled))
    chosen = [np.frombuffer(x, np.int32) for lang in languages for x in [grams for own, grams in rows if own == lang][:each]]
    known = np.unique(np.concatenate(chosen))
    place = np.full(GRAMS, len(known), np.int32)  # n-grams of no landmark share a last row of zeros
    place[known] = np.arange(len(known))
    table = np.zeros((len(known) + 1, len(chosen)), np.float32)
    for k, grams in enumerate(chosen):
        table[place[grams], k] = 1 / np.sqrt(len(grams))
    shared = docs.sparkSession.sparkContext.broadcast((place, table))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        presence, (place, table) = Presence(), shared.value
        total = np.zeros((table.shape[1], table.shape[1] + len(languages)))
        for batch in batches:
            langs, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            near = np.zeros((len(texts), table.shape[1]))
            for k, text in enumerate(texts):
                grams = presence.grams(text)
                near[k] = table[place[grams]].sum(0) / np.sqrt(len(grams))
            targets = np.where(np.array(langs)[:, None] == np.array(languages), 1.0, -1.0)
            total += near.T @ (np.hstack([near, targets]) / np.array([sizes[lang] for lang in langs])[:, None])
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array([row.tobytes() for row in total], pa.binary())], ["at", "sums"])

    def added(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"at": rows["at"].iloc[:1], "sums": [np.sum([np.frombuffer(x) for x in rows["sums"]], axis=0).tobytes()]})

    parts = labelled.select("lang", "text").mapInArrow(sums, "at int, sums binary").groupBy("at").applyInPandas(added, "at int, sums binary")
    total = np.array([np.frombuffer(row.sums) for row in sorted(parts.collect())])  # one row per landmark
    inner, right = total[:, :len(chosen)], total[:, len(chosen):]
    between = table.T.astype(np.float64) @ table
    weights[known] = table[:-1] @ np.linalg.solve(inner + ridge / sum(sizes.values()) * between + 1e-9 * np.eye(len(chosen)), right)
    return languages, weights


def predict(docs: DataFrame, languages: list[str], weights: np.ndarray, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, which replace columns of these names."""
    docs = docs.drop("lang_pred", "score")
    kept = [field for field in docs.schema.fields if keep_text or field.name != "text"]
    model = docs.sparkSession.sparkContext.broadcast(weights)  # its size depends on the number of languages alone

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        presence = Presence()
        for batch in batches:
            found, scores = [], []
            for text in batch.column("text").to_pylist():
                best, value = UNKNOWN, 0.0
                if languages and text and has_letter(text):
                    grams = presence.grams(text)
                    values = model.value[grams].sum(0) / np.sqrt(len(grams))
                    best, value = languages[int(values.argmax())], float(np.clip((values.max() + 1) / 2, 0, 1))
                found.append(best)
                scores.append(value)
            yield pa.RecordBatch.from_arrays([*[batch.column(name) for name in names[:-2]], pa.array(found, pa.string()), pa.array(scores, pa.float64())], names)

    schema = StructType([*kept, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    names = schema.names
    return docs.mapInArrow(score, schema)


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").withColumn("held_out", F.expr("crc32(cast(doc_id as string)) % 4 = 2"))
    model = fit(sample_labelled(docs.where("not held_out")))
    return predict(docs.select("doc_id", "held_out", "text"), *model, keep_text=False).select("doc_id", "held_out", "lang_pred", "score")
