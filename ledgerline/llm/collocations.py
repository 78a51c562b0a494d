"""Phrases of two to four words that occur together far more often than their parts do.

Texts are cut at punctuation and line ends into pieces, and a phrase never crosses a piece.
Counting needs no table of all phrases:

1. Each task turns its words into numbers and takes prefix sums of a polynomial over them, so
   the difference of two sums is the fingerprint of any run of words. Per block of texts, equal
   fingerprints become one entry: how often it occurs, and one place where it does.
2. Entries meet by fingerprint. Those of too rare phrases, nearly all, end here; each of the others
   goes on as one entry, however many blocks hold it.
3. Longer phrases are counted after pairs, and only where all their pairs may be frequent. A bitmap of
   fixed size says so: the fuller it gets, the fewer phrases it spares, but it never hides one.
4. The words of the rest are looked up in the texts, at one place for each phrase.

The phrase of no words is counted like any other; it occurs once for each word, which gives the
size of each language. Within one block, phrases are told apart by 64-bit fingerprints alone: two
of its few million differ in text but not in value with a chance of about one in a million. Across
blocks, where billions may meet, 16 bits of a second, independent fingerprint must agree as well.

Defined results: a null text is empty; a null language is ``und``; repeated rows count as often as
given, also when they share a ``doc_id`` or have none; an empty table gives no rows; other columns
are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.words import FACTORS, POWERS, VALUES, mix
from ledgerline.session import materialize

LONGEST = 4
#: Words a task holds before it hands their phrases on.
HELD = 3_000_000
#: Bytes of a text that are turned into words at once.
PART = 1_000_000
#: Bytes of text whose phrases one bucket takes.
BUCKET_BYTES = 32_000_000
#: Characters that end a piece; spaces and tabs only part its words.
BREAKS = b".,;:!?\n\x0b\x0c\r"
#: Lowers A-Z and makes a space of all that parts words.
PLAIN = bytes(32 if c in BREAKS + b"\t" else c + 32 if 65 <= c <= 90 else c for c in range(256))
PARTING = re.compile(b"[ \t%b]" % BREAKS)
#: The first bits of a pair's fingerprint, by which the bitmap of frequent pairs knows it.
MAP_BITS = 27
ENTRIES = "slot long, size long, codes binary, checks binary, times binary, doc_ids binary, places binary"

_LETTERS = VALUES.copy()
_LETTERS[list(BREAKS)] = 0
_ENDS_PIECE = np.isin(np.arange(256), list(BREAKS))
#: Values of each byte for the second fingerprint, again the same for both cases of a letter.
_SECOND = np.random.default_rng(20240301).integers(0, 1 << 64, 256, dtype=np.uint64)
_SECOND[65:91] = _SECOND[97:123]


def pack(values: np.ndarray) -> bytes:
    """The array's bytes, compressed with bytes of equal weight side by side."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, size: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, size * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(kind).ravel()


def _runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of the values between ``starts`` and ``ends``, from prefix sums of one polynomial."""
    powers = POWERS.reach(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers.up[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers.down[starts])


def _words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Both values of each word, how many pieces end before it, and how many end in all."""
    data = np.frombuffer(text, np.uint8)
    values, ended = _LETTERS[data], np.cumsum(_ENDS_PIECE[data])
    edges = np.diff(np.concatenate([[False], values != 0, [False]]).astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_SECOND[data], out=sums[1:])
    return _runs(values, starts, ends), (sums[ends] - sums[starts]).astype(np.uint32), ended[starts], int(ended[-1]) if len(ended) else 0


def _parts(text: str | None) -> Iterator[bytes]:
    """The text in parts of about ``PART`` bytes, none of which ends within a word."""
    data, at = (text or "").encode(), 0
    while at < len(data):
        parting = PARTING.search(data, at + PART)
        end = parting.end() if parting else len(data)
        yield data[at:end]
        at = end


class _Block:
    """Words of consecutive texts, with the language, text and place of each."""

    def __init__(self) -> None:
        self.values: list[np.ndarray] = []
        self.seconds: list[np.ndarray] = []
        self.pieces: list[np.ndarray] = []
        self.texts: list[tuple[int, int, np.uint64]] = []
        self.held = self.ended = 0

    def add(self, doc_id: int, language: np.uint64, text: str | None) -> None:
        count = 0
        for part in _parts(text):
            values, seconds, pieces, ended = _words(part)
            self.values.append(values)
            self.seconds.append(seconds)
            self.pieces.append(pieces + self.ended)
            self.ended += ended
            count += len(values)
        self.ended += 1
        self.texts.append((doc_id, count, language))
        self.held += count

    def entries(self, buckets: int, lengths: range, pairs: np.ndarray | None) -> Iterator[list[dict]]:
        """Packed entries of the phrases of each length, by bucket; ``pairs`` is the bitmap for longer ones."""

        def joined(parts: list[np.ndarray]) -> np.ndarray:
            whole = np.concatenate(parts)
            parts.clear()
            return whole

        values, seconds, pieces = map(joined, (self.values, self.seconds, self.pieces))
        doc_ids, counts, languages = (np.array(x, kind) for x, kind in zip(zip(*self.texts), (np.int64, np.int64, np.uint64)))
        text = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        first_word = np.cumsum(counts) - counts

        def whole(length: int) -> np.ndarray:
            starts = np.arange(max(len(values) - max(length, 1) + 1, 0), dtype=np.int32)
            return starts[pieces[length - 1:] == pieces[:len(starts)]] if length > 1 else starts

        def fingerprints(starts: np.ndarray, length: int) -> np.ndarray:
            return mix(_runs(values, starts, starts + length) + languages[text[starts]])

        if pairs is not None:
            likely, starts = np.zeros(len(values) + LONGEST, bool), whole(2)
            known = fingerprints(starts, 2) >> np.uint64(64 - MAP_BITS)
            likely[starts] = pairs[known >> np.uint64(3)] >> (known & np.uint64(7)).astype(np.uint8) & 1
        for length in lengths:
            starts = whole(length)
            if pairs is not None:
                starts = starts[np.logical_and.reduce([likely[starts + k] for k in range(length - 1)])]
            codes = fingerprints(starts, length)
            order = np.argsort(codes)
            codes = codes[order]
            first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])[:len(codes)])
            times = np.diff(np.append(first, len(codes))).astype(np.uint32)
            codes, places = codes[first], starts[order[first]]
            of_text = text[places]
            checks = languages[of_text]
            for k in range(length):
                checks = checks + seconds[places + k] * FACTORS[k]
            checks = (mix(checks) >> np.uint64(48)).astype(np.uint16)
            ends = np.searchsorted((codes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), np.arange(buckets + 1))
            found = []
            for k in np.flatnonzero(np.diff(ends)):
                own = slice(ends[k], ends[k + 1])
                steps = np.diff(codes[own], prepend=np.uint64(0))
                found.append({"slot": length * buckets + int(k), "size": len(steps), "codes": pack(steps), "checks": pack(checks[own]), "times": pack(times[own]),
                              "doc_ids": pack(doc_ids[of_text[own]]), "places": pack((places[own] - first_word[of_text[own]]).astype(np.uint32))})
            yield found


def _entries(docs: DataFrame, buckets: int, lengths: range, pairs: np.ndarray | None = None) -> DataFrame:
    schema = pa.schema([("slot", pa.int64()), ("size", pa.int64()), *[(x, pa.binary()) for x in ("codes", "checks", "times", "doc_ids", "places")]])
    shared = docs.sparkSession.sparkContext.broadcast(pairs)  # of fixed size

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _Block()
        for batch in batches:
            for doc_id, language, text in zip(*(batch.column(k) for k in range(3))):
                block.add(doc_id.as_py(), np.int64(language.as_py()).view(np.uint64), text.as_py())
                if block.held >= HELD:
                    yield from (pa.RecordBatch.from_pylist(found, schema) for found in block.entries(buckets, lengths, shared.value))
                    block = _Block()
        if block.held:
            yield from (pa.RecordBatch.from_pylist(found, schema) for found in block.entries(buckets, lengths, shared.value))

    return docs.select("doc_id", F.xxhash64("lang"), "text").mapInArrow(count, ENTRIES)


def _places(entries: DataFrame, buckets: int, least: int) -> DataFrame:
    """One place of each phrase found ``least`` times in all, with its count.

    Rows with ``bits`` instead hold a part of the bitmap of frequent pairs, from byte ``place`` on.
    """

    def often(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        codes, checks, times = (np.concatenate([unpack(x, n, kind) for x, n in zip(rows[name], rows["size"])])
                                for name, kind in (("codes", np.uint64), ("checks", np.uint16), ("times", np.uint32)))
        at = 0
        for n in rows["size"]:
            np.cumsum(codes[at:at + n], out=codes[at:at + n])
            at += n
        order = np.lexsort((checks, codes))
        first = np.append(0, np.flatnonzero((np.diff(codes[order]) != 0) | (np.diff(checks[order]) != 0)) + 1)
        total = np.zeros(len(codes), np.int64)
        total[order[first]] = np.add.reduceat(times[order].astype(np.int64), first)
        kept = total >= max(least, 1)
        length = int(key[0] // buckets)
        at, found = 0, [pd.DataFrame({"doc_id": [], "place": [], "words": [], "times": []}, dtype=np.int64)]
        if length == 2 and kept.any():
            known = (codes[kept] >> np.uint64(64 - MAP_BITS)).astype(np.int64)
            low = int(known.min()) // 8
            bits = np.zeros(int(known.max()) + 1 - 8 * low, bool)
            bits[known - 8 * low] = True
            found.append(pd.DataFrame({"doc_id": 0, "place": low, "words": 2, "times": 0, "bits": [np.packbits(bits, bitorder="little").tobytes()]}))
        for doc_ids, places, n in zip(rows.doc_ids, rows.places, rows["size"]):
            own = kept[at:at + n]
            if own.any():
                found.append(pd.DataFrame({"doc_id": unpack(doc_ids, n, np.int64)[own], "place": unpack(places, n, np.uint32)[own].astype(np.int64),
                                           "words": length, "times": total[at:at + n][own]}))
            at += n
        return pd.concat(found).reindex(columns=["doc_id", "place", "words", "times", "bits"]).astype({"bits": object})

    return materialize(entries.groupBy("slot").applyInPandas(often, "doc_id long, place long, words long, times long, bits binary"), "places")


def _bitmap(places: DataFrame) -> np.ndarray:
    out = np.zeros(1 << (MAP_BITS - 3), np.uint8)
    for row in places.where("bits is not null").select("place", "bits").collect():  # as large as the map at most
        out[row.place:row.place + len(row.bits)] |= np.frombuffer(row.bits, np.uint8)
    return out


def frequent_phrases(docs: DataFrame, least: int) -> DataFrame:
    """``lang, words, phrase, times`` of all phrases of up to four words found ``least`` times in a language.

    The phrase of no words has the language's number of words.
    """
    docs = docs.select("doc_id", F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text")), F.count("*") == F.count_distinct("doc_id")).first()
    if not size[1]:
        # Places name texts by id, so texts that share one, or have none, are numbered first.
        docs = materialize(docs.withColumn("doc_id", F.monotonically_increasing_id()), "numbered-texts")
    buckets = (size[0] or 0) // BUCKET_BYTES + 1
    short = _places(_entries(docs, buckets, range(3)), buckets, least)
    long = _places(_entries(docs, buckets, range(3, LONGEST + 1), _bitmap(short)), buckets, least)
    places = (short.where("bits is null").union(long).groupBy("doc_id")
              .agg(F.collect_list(F.struct("place", "words", "times")).alias("found")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                langs, texts, found = batch.slice(at, 256).columns
                place, length, times = found.flatten().flatten()
                runs, phrases = zip(place.to_pylist(), length.to_pylist()), []
                for text, count in zip(texts.to_pylist(), found.value_lengths().to_pylist()):
                    words = [word for word in text.encode().translate(PLAIN).split(b" ") if word]
                    phrases += [b" ".join(words[first:first + n]) for first, n in islice(runs, count)]
                owners = np.repeat(np.arange(len(langs)), found.value_lengths())
                yield pa.RecordBatch.from_arrays([langs.take(pa.array(owners)), length, pa.array(phrases, pa.binary()).cast(pa.string()), times],
                                                 ["lang", "words", "phrase", "times"])

    phrases = docs.join(places, "doc_id").select("lang", "text", "found").mapInArrow(read, "lang string, words long, phrase string, times long")
    return materialize(phrases, "phrases")


def collocations(docs: DataFrame, least: int = 30, inside: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much they hold together.

    A phrase of ``a`` occurrences scores 2,000,000 a / (l + r), rounded down, where l and r count the
    two parts of the cut that gives the least. Phrases that occur within a longer one in at
    least ``inside`` of 100 cases are left out.
    """
    phrases = frequent_phrases(docs, least)
    long = phrases.where("words >= 2").withColumnRenamed("times", "a")
    part = phrases.where("words >= 1").select("lang", F.col("phrase").alias("part"), "times")
    cuts = (long.select("lang", "phrase", "a", F.explode(F.expr("sequence(1L, words - 1)")).alias("k"))
            .withColumn("first", F.expr("substring_index(phrase, ' ', int(k))")).withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
            .join(part.select("lang", F.col("part").alias("first"), F.col("times").alias("l")), ["lang", "first"])
            .join(part.select("lang", F.col("part").alias("rest"), F.col("times").alias("r")), ["lang", "rest"])
            .withColumn("score", F.expr("(2000000 * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + r)"))
            .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    within = (long.where("words >= 3").withColumn("all", F.split("phrase", " "))
              .select("lang", "a", F.explode(F.expr(
                  "flatten(transform(sequence(2L, words - 1), n -> transform(sequence(1L, words - n + 1), i -> array_join(slice(all, int(i), int(n)), ' '))))"))
                  .alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = cuts.join(within, ["lang", "phrase"], "left").where(
        f"longer is null or 100 * cast(longer as decimal(20, 0)) < {int(inside)} * cast(a as decimal(20, 0))")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    sizes = phrases.where("words = 0").select("lang", F.col("times").alias("n"))
    return (kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(sizes, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def corpus_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language in the documents."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
