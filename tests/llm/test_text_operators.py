"""Every operator on small made-up rows against a plain version of what it computes."""

import itertools
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from ledgerline.llm import language_id, licences, markov, near_duplicates, neighbours, packing, pieces, prefix_counts, quality, token_files
from ledgerline.llm.tokenizing import tokenizer_path

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
SCHEMA = "doc_id long, text string, lang string, source string, score double"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: ordinary, near copies, odd characters, special tokens, empty and null ones."""
    chance = np.random.default_rng(5)
    words = ["".join(chance.choice(list("aeioustrnl"), 5)) for _ in range(400)]
    long = [" ".join(chance.choice(words, 120)) + "." for _ in range(30)]
    near = [long[0].replace(long[0].split()[60], "other"), long[0], long[1] + " more"]
    return [*long, *near, "it's  a\n\n b<|endoftext|>c 'rest ²3 x_-y", "नमस्ते é\x1c!", "", None, " \t\n", "one two", "One TWO", "so so " * 60, "1234 --"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, ("en", "fr", None)[i % 3], ("a", "a", "b", None)[i % 4], 0.5) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id")


@pytest.fixture(scope="module")
def ids(texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    return [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_prefix_counts_equal_encoding_each_prefix(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    for row in prefix_counts.count_prefixes(docs, tokenizer_path("byte_bpe_50k.json")).collect():
        text, steps = (texts[row.doc_id] or "")[:150], bytes(row.prefix_steps)
        counts = [len(tokenizer.encode(text[:end], add_special_tokens=False).ids) for end in range(len(text) + 1)]
        assert [prefix_counts.tokens_before(steps, end) for end in range(len(text) + 1)] == counts
        assert prefix_counts.longest_prefix(steps[:len(text)], 5) == max(end for end, count in enumerate(counts) if count <= 5)


def test_packing_keeps_every_id_and_fills_sequences(docs, ids):
    encoded = packing.encode_queues(docs, tokenizer_path("byte_bpe_50k.json"))
    pieces_ = packing.pack(encoded, length=64, window=4).collect()
    whole, sequences, shares = {}, {}, Counter()
    for piece in sorted(pieces_, key=lambda piece: piece.start):
        whole.setdefault(piece.doc_id, []).extend(np.frombuffer(bytes(piece.ids), "<u4").tolist())
        sequences.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
        shares[piece.sequence_id // 4, piece.source] += piece.length
    assert whole == {i: [*x, 1] for i, x in enumerate(ids)}
    for number, parts in sequences.items():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] == 64 or number == max(sequences)
    windows = max(window for window, _ in shares) + 1
    for source in {source for _, source in shares}:
        of_source = [shares[window, source] for window in range(windows - 1)]
        assert max(of_source) - min(of_source) <= 2


def test_token_files_return_what_was_encoded(spark, docs, ids, tmp_path):
    manifest = token_files.write_shards(docs, f"file://{tmp_path}/shards", tokenizer_path("byte_bpe_50k.json"), length=32)
    start = 0
    for row, own in zip(token_files.read_documents(manifest).orderBy("doc_id").collect(), ids, strict=True):
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(own) + 1, checksum([*own, 0]))
        start += row.n_tokens


def test_quality_counts_and_outliers(docs, texts):
    for row in quality.judge(docs).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert row.kept == (not row.base_failed)


def test_sources_full_of_junk_do_not_set_their_own_limit(spark):
    chance = np.random.default_rng(7)
    rows = []
    for source, junk in (("clean", 0.0), ("some", 0.3), ("most", 0.6)):
        for k in range(250):
            mark = "###" if k < 250 * junk else ""  # junk made up for the test
            rows.append((len(rows), " ".join(f"w{x}{mark}" for x in chance.permutation(1000)[:60]), "en", source, 0.5))
    for row in quality.judge(spark.createDataFrame(rows, SCHEMA)).collect():
        assert row.kept == (row.n_symbols == 0)


def test_near_duplicates_equal_comparing_all_pairs(docs, texts):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(sets)))
    for _ in sets:
        for a in range(len(sets)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    rows = near_duplicates.near_duplicates(docs).orderBy("doc_id").collect()
    assert [(row.n_shingles, row.component_id) for row in rows] == [(len(x), c) for x, c in zip(sets, component)]


def test_recursions_equal_summing_over_all_state_paths():
    model = markov.Model.guess()
    text, other = np.array([3, 7, 5, markov.CLASSES]), np.array([1, markov.CLASSES])
    likelihoods, start, change = [], np.zeros(markov.STATES), np.zeros((markov.STATES, markov.STATES))
    for tokens in (other, text):
        chances = {}
        for path in itertools.product(range(markov.STATES), repeat=len(tokens)):
            chances[path] = model.start[path[0]] * math.prod(model.emit[k, x] for k, x in zip(path, tokens)) * math.prod(model.change[a, b] for a, b in zip(path, path[1:]))
        likelihoods.append(math.log(sum(chances.values())))
        for path, chance in chances.items():
            start[path[0]] += chance / math.exp(likelihoods[-1])
            for a, b in zip(path, path[1:]):
                change[a, b] += chance / math.exp(likelihoods[-1])
    found, counts = model.run([other, text], True)
    assert found == pytest.approx(likelihoods)
    assert counts[0] == pytest.approx(start) and counts[1] == pytest.approx(change)
    assert counts[2].sum() == pytest.approx(6)
    assert model.run([text[[1, 0, 2, 3]]], False)[0][0] != pytest.approx(likelihoods[1], abs=1e-9)


def test_language_model_base_counts(docs, texts):
    rows = markov.score_documents(docs.selectExpr("doc_id", "text", "doc_id % 7 = 2 as held_out")).collect()
    words = [[*(text or "").encode().lower().split(), None] for text in texts]
    counts = Counter(word for i, own in enumerate(words) if i % 7 != 2 for word in own)
    total, distinct = sum(counts.values()), len(counts)
    assert len(rows) == len(texts)
    for row in rows:
        own = words[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(word in counts for word in own), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[word] + 1) / (total + distinct + 1)) for word in own))


def test_language_identification_on_held_out_texts(spark):
    sounds = {"en": "the and ing tion with", "fr": "eau les ique é ou", "de": "sch ung über ein ß"}
    chance = np.random.default_rng(2)
    rows = [(i, " ".join("".join(chance.choice(sounds[lang].split(), 2)) for _ in range(30)), lang)
            for i, lang in enumerate(np.resize(list(sounds), 120).tolist())]
    docs = spark.createDataFrame([*rows, (998, None, "en"), (999, "12 --", "fr")], "doc_id long, text string, lang string")
    found = language_id.predict(docs, *language_id.fit(language_id.sample_labelled(docs.where("doc_id < 60")))).collect()
    assert all(row.lang_pred == (row.lang if row.doc_id < 900 else "und") and 0 <= row.score <= 1 for row in found)


def test_neighbours_recall_and_ties(spark):
    vectors = np.random.default_rng(3).normal(size=(1500, 16)).astype(np.float32)
    vectors[100:140] = vectors[0]
    rows = spark.createDataFrame([(i, x.tolist(), 16) for i, x in enumerate(vectors)], "vec_id long, embedding array<float>, dims int")
    index, shards = neighbours.build_index(rows, shard_size=800)
    found = neighbours.search_index(index, shards, rows.where("vec_id % 50 = 0"), 10).collect()
    hits = 0
    for query in range(0, 1500, 50):
        scores = vectors.astype(np.float64) @ vectors[query].astype(np.float64)
        best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != query][:10]
        own = [row.vec_id for row in sorted(found, key=lambda row: row.rank) if row.query_id == query]
        hits += len(set(best) & set(own))
        assert query or own == list(range(100, 110))
    assert hits >= 0.9 * 300


def test_pieces_equal_encoding_whole_texts(docs, texts):
    import sentencepiece

    model = tokenizer_path("piece_bpe_32k.model")
    processor = sentencepiece.SentencePieceProcessor(model_file=model)
    whole = {}
    for row in pieces.encode(docs, model, size=50).orderBy("doc_id", "chunk").collect():
        whole.setdefault(row.doc_id, []).extend(row.ids)
    assert whole == {i: processor.encode(text or "") for i, text in enumerate(texts)}


def test_licence_notices_are_found(spark, docs):
    notices = spark.createDataFrame([(900, "some text\nReleased under the MIT License."), (901, "All rights reserved.\nmore text"), (902, None)],
                                    "doc_id long, text string")
    found = {row.doc_id: row.licences for row in licences.find_licences(docs.select("doc_id", "text").union(notices)).collect()}
    assert {doc_id: x for doc_id, x in found.items() if x} == {900: ["mit"], 901: ["reserved"]}


def test_notices_of_other_families_are_unknown(spark, docs):
    texts = {900: "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", 901: "Released under the ISC License.",
             902: "Released under the Foobar License.", 903: "She has a license to drive."}  # the third licence is made up for the test
    found = licences.find_licences(docs.select("doc_id", "text").union(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    assert {row.doc_id: row.licences for row in found.collect() if row.licences} == {900: ["mpl"], 901: ["isc"], 902: ["unknown"]}


def test_notices_are_compared_with_the_names_and_texts_of_families(spark, docs):
    texts = {900: "Dual licensed under MIT or Apache-2.0.", 901: "GPL-2.0-only", 902: "CC BY-SA 4.0", 903: "Copyright 2021 Jane Roe, all rights reserved.",
             904: "Redistribution and use in source and binary forms, with or without modification, are permitted"}  # made up for the test
    found = licences.find_licences(docs.select("doc_id", "text").union(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    assert {row.doc_id: row.licences for row in found.collect() if row.licences} == {
        900: ["apache", "mit"], 901: ["gpl"], 902: ["cc-by-sa"], 903: ["reserved"], 904: ["bsd"]}


def test_names_within_longer_names_and_words_of_other_languages_do_not_count(spark):
    sentences = ["Under CC BY-SA 4.0", "CC BY 4.0 and CC BY-SA 4.0", "Lizenz mit Auflagen", "the MIT or the zlib license", "GNU Lesser General Public License"]
    rows = spark.createDataFrame([(x,) for x in sentences], "sentence string").select(
        licences.names_standing().alias("named"), licences.bare_name().alias("bare")).collect()
    assert [(sorted(row.named), row.bare) for row in rows] == [
        (["cc-by-sa"], False), (["cc-by", "cc-by-sa"], False), ([], False), (["mit", "zlib"], False), (["lgpl"], True)]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert packing.packed_documents(empty).count() == 0
    assert quality.judge(empty).count() == 0
    assert markov.score_documents(empty.selectExpr("doc_id", "text", "false as held_out")).count() == 0
    assert language_id.predict(empty, *language_id.fit(language_id.sample_labelled(empty))).count() == 0
    assert licences.find_licences(empty).count() == 0


def test_separators_and_many_special_tokens_are_counted_quickly():
    from tokenizers import Tokenizer

    tokenizer, counter = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json")), prefix_counts.PrefixCounter(tokenizer_path("byte_bpe_50k.json"))
    for text in ("a\x1c b  \x1d\x1e c'll\x1f  d \x1f", "one \x1c<|endoftext|> two<|endoftext|><|endoftext|>\x1f 3"):
        steps = counter.steps(text)
        counts = [len(tokenizer.encode(text[:end], add_special_tokens=False).ids) for end in range(len(text) + 1)]
        assert [prefix_counts.tokens_before(steps, end) for end in range(len(text) + 1)] == counts
    for text in ("some words\x1f and more " * 20_000, "so<|endoftext|>" * 3000):
        assert prefix_counts.tokens_before(counter.steps(text), len(text)) == len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_digits_alone_have_no_letters():
    assert not language_id.has_letter("12 \u00b2 \u00bd --") and language_id.has_letter("12 \u00b2 \u00e9")
