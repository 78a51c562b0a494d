"""Collocations against counts of every phrase in plain Python."""

import re
from collections import Counter

import numpy as np

from ledgerline.llm import collocations


def plain(rows, least, inside, top):
    """Every phrase counted by its words, then scored and ranked as described."""
    found, sizes = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            found.update((lang, *words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    often = {k: a for k, a in found.items() if len(k) > 2 and a >= least}
    out = {}
    for (lang, *words), a in often.items():
        longer = [b for (other, *more), b in often.items() if other == lang and len(more) > len(words)
                  and any(more[i:i + len(words)] == words for i in range(len(more)))]
        if any(100 * b >= inside * a for b in longer):
            continue
        cuts = [(found[lang, *words[:k]], found[lang, *words[k:]], k) for k in range(1, len(words))]
        score, _, left, right = min((2000000 * a // (x + y), k, x, y) for x, y, k in cuts)
        out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return {(lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score) for lang, rows in out.items()
            for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1)}


def made_up(size=300):
    chance = np.random.default_rng(3)
    words = ["a", "B", "b", "été", "new york", "new  York", "in\tspite of", "x-y", "of", "(so", "the end.", "the end", "1,5", "a b\nc d"]
    texts = [" ".join(chance.choice(words, 40)) for _ in range(size)]
    return [(i, ("en", "de", None)[i % 3], text) for i, text in enumerate(texts)]


def result(spark, rows, schema="doc_id long, lang string, text string", **limits):
    docs = spark.createDataFrame(rows, schema).repartition(3)
    return {tuple(x) for x in collocations.collocations(docs, **limits).collect()}


def test_equals_counting_every_phrase(spark, monkeypatch):
    rows = [*made_up(), (900, "en", None), (901, "und", "a b " * 50), (902, "de", ""), (903, "en", " .,\n\t"), (904, "en", "x" * 5000 + " a b")]
    monkeypatch.setattr(collocations, "BUCKET_BYTES", 10_000)
    limits = {"least": 12, "inside": 80, "top": 25}
    expected = plain([x[1:] for x in rows], **limits)
    assert len(expected) == 75
    assert result(spark, rows, **limits) == expected


def test_repeated_and_missing_ids_count(spark):
    rows = [(None if i % 2 else 7, lang, text) for i, lang, text in made_up(90)]
    limits = {"least": 5, "inside": 80, "top": 500}
    assert result(spark, rows, **limits) == plain([x[1:] for x in rows], **limits)


def test_words_of_a_long_text_stay_whole():
    text = "one two. " * 10 + "w" * 100 + " three four, five"
    whole = collocations._Block()
    whole.add(1, np.uint64(5), text)
    size, collocations.PART = collocations.PART, 7
    try:
        parts = collocations._Block()
        parts.add(1, np.uint64(5), text)
    finally:
        collocations.PART = size
    assert list(whole.entries(3, range(5), None)) == list(parts.entries(3, range(5), None))


def test_an_empty_table_and_clashing_columns(spark):
    assert result(spark, []) == set()
    rows = [(*x, "odd", 1, 2) for x in made_up(60)]
    schema = "doc_id long, lang string, text string, phrase string, words int, times int"
    assert result(spark, rows, schema, least=5) == plain([x[1:3] for x in rows], 5, 80, 2000)


def test_a_phrase_is_looked_up_once_however_many_blocks_hold_it(spark):
    docs = spark.createDataFrame([(i, "en", "so it goes") for i in range(40)], "doc_id long, lang string, text string").repartition(8, "doc_id")
    places = collocations._places(collocations._entries(docs, 1, range(3)), 1, 30).where("bits is null")
    assert sorted((x.words, x.times) for x in places.collect()) == [(0, 120), (1, 40), (1, 40), (1, 40), (2, 40), (2, 40)]


def test_phrases_that_share_one_fingerprint_are_counted_apart(spark):
    def entry(check, times, doc_id):
        arrays = (np.array([9], np.uint64), np.array([check], np.uint16), np.array([times], np.uint32), np.array([doc_id]), np.array([0], np.uint32))
        return (1, 1, *(bytearray(collocations.pack(x)) for x in arrays))

    entries = spark.createDataFrame([entry(1, 3, 10), entry(2, 4, 20), entry(1, 1, 30), entry(2, 2, 40)], collocations.ENTRIES)
    assert [(x.words, x.times) for x in collocations._places(entries, 1, 5).collect()] == [(1, 6)]
