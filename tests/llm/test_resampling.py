"""Resampling against a plain version, and the radix sort against a plain sort."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from ledgerline.llm import radix_sort, resampling


def feature_list(text):
    lowered = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [crc32(x.encode()) % 10000 for x in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain(docs, target):
    corpus, wanted = (Counter(b for text in texts for b in feature_list(text)[1]) for texts in ([t for _, t in docs], target))
    size, wanted_size = sum(corpus.values()), sum(wanted.values())
    out, able = {}, []
    for doc_id, text in docs:
        n_words, found = feature_list(text)
        gain = [math.floor(1000 * math.log((wanted[b] + 1) * (size + 10000) / ((corpus[b] + 1) * (wanted_size + 10000)))) for b in found]
        weight = sum(gain) // len(gain) if gain else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[doc_id] = (len(found), weight, score)
        if n_words >= 20:
            able.append((-score, doc_id))
    ranks = {doc_id: k for k, (_, doc_id) in enumerate(sorted(able)[:25 * len(able) // 100], 1)}
    return {(i, *x, ranks.get(i)) for i, x in out.items()}


def made_up():
    chance = np.random.default_rng(8)
    words = ["alpha", "Beta", "né", "x2", "-", "it's", "of", "the", "a_b", "日本"]
    return [(int(i) * 977 - 5000, " ".join(chance.choice(words, chance.integers(0, 60)))) for i in range(400)] + [(10 ** 15, None), (2, ""), (3, "--")]


def test_equals_the_plain_version(spark, monkeypatch):
    monkeypatch.setattr(radix_sort, "BLOCK", 50)
    docs, target = made_up(), ["alpha beta x2 x2", "Alpha, beta!", None]
    frame = spark.createDataFrame([(*x, 0.5, 1) for x in docs], "doc_id long, text string, score double, rank int").repartition(4)
    found = resampling.resample(frame, spark.createDataFrame([(x,) for x in target], "text string"))
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {tuple(x) for x in found.collect()} == plain(docs, target)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    text = "word " * 30
    docs = spark.createDataFrame([(1, text)] * 8 + [(None, text)], "doc_id long, text string")
    nothing = docs.where("false")
    found = resampling.resample(docs, nothing).collect()
    assert sorted(x["rank"] for x in found if x["rank"]) == [1, 2] and len(found) == 9
    assert [x.score for x in found if x.doc_id is None] == [None]
    assert resampling.resample(nothing, docs).count() == 0


@pytest.mark.parametrize("descending", [False, True])
def test_radix_sort_orders_any_keys(spark, monkeypatch, descending):
    monkeypatch.setattr(radix_sort, "BLOCK", 64)
    chance = np.random.default_rng(1)
    rows = [(int(a), int(b), k) for k, (a, b) in enumerate(zip(chance.integers(-3, 3, 500), chance.integers(-2 ** 62, 2 ** 62, 500)))]
    rows += [(1, 5, k) for k in range(500, 800)]
    frame = spark.createDataFrame(rows, "a long, b long, payload long").repartition(5)
    found = sorted(radix_sort.rank_rows(frame, [("a", descending), ("b", False)]).collect(), key=lambda x: x["rank"])
    assert [x["rank"] for x in found] == list(range(1, 801))
    assert sorted(x[:3] for x in found) == sorted(rows)
    assert [(x.a, x.b) for x in found] == sorted([x[:2] for x in rows], key=lambda x: (-x[0] if descending else x[0], x[1]))
