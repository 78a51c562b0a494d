"""SentencePiece chunks against the library's encoding of whole texts, and back. All texts are made up for the tests."""

import random

import pytest
import sentencepiece

from ledgerline.llm import pieces
from ledgerline.llm.tokenizing import tokenizer_path

SCHEMA = "doc_id long, text string, chunk string, ids int, digest string, start string"
ALPHABETS = ["ab", "aeinorst", "abcdefghij.,_²{}()\\ ", "的一是不了人我在有他", "aA0 ▁\n\té😀\0", " e"]


@pytest.fixture(scope="module")
def model():
    return tokenizer_path("piece_bpe_32k.model")


def encoded(spark, model, texts, size):
    docs = spark.createDataFrame([(i, text, "x", 1, "y", "z") for i, text in enumerate(texts)], SCHEMA)
    return pieces.encode(docs, model, size)


@pytest.mark.parametrize("size", [20, 64])
def test_chunks_join_to_the_encoding_of_whole_texts(spark, model, size):
    numbers = random.Random(3)
    texts = ["".join(numbers.choice(alphabet) for _ in range(numbers.randint(0, 400))) for alphabet in ALPHABETS for _ in range(12)]
    texts += [None, "", " ", "a" * size, "a" * (size - 1), "b" * (size + 1), " " * 300, "internationalization" * 30, "some plain words " * 40]
    processor = sentencepiece.SentencePieceProcessor(model_file=model)
    ids, parts = {}, {}
    for row in encoded(spark, model, texts, size).orderBy("doc_id", "chunk").collect():
        ids.setdefault(row.doc_id, []).extend(row.ids)
        parts.setdefault(row.doc_id, []).append(row.text)
    assert ids == {i: processor.encode(text or "") for i, text in enumerate(texts)}
    assert {i: "".join(x) for i, x in parts.items()} == {i: text or "" for i, text in enumerate(texts)}
    assert len(parts[len(texts) - 2]) > 5


def test_decoding_gives_the_texts_again(spark, model):
    texts = ["unbroken" * 50, "two  words\n" * 20, "的一是" * 40, "", None, "a mark ▁ that turns into a space"]
    done = pieces.decode(encoded(spark, model, texts, 40), model).groupBy("doc_id").agg({"same": "min", "n_pieces": "sum"}).collect()
    processor = sentencepiece.SentencePieceProcessor(model_file=model)
    assert {row.doc_id: row["min(same)"] for row in done} == {0: True, 1: True, 2: True, 3: True, 4: True, 5: False}
    assert {row.doc_id: row["sum(n_pieces)"] for row in done} == {i: len(processor.encode(text or "")) for i, text in enumerate(texts)}


def test_repeated_rows_and_an_empty_table(spark, model):
    docs = spark.createDataFrame([(1, "abc" * 30), (1, "abc" * 30), (1, "xyz" * 30), (2, "a"), (2, "a")], "doc_id long, text string")
    once = pieces.encode(docs.distinct(), model, 40).count()
    rows = pieces.encode(docs, model, 40)
    assert rows.count() == once + 3 + 1 and rows.where("false").count() == 0
    assert pieces.encode(docs.where("false"), model, 40).count() == 0


def test_matrices_combine_in_any_grouping(model):
    """Transfer over two chunks equals the product of both, with and without a word's end between them."""
    encoder = pieces.PieceEncoder(model)
    for text in ("internationalization" * 12, "words with ends between " * 10):
        text = pieces.marked(text)
        (entries, middle, left), (again, exits, right) = encoder.transfer(text, 40, 110), encoder.transfer(text, 110, 190)
        assert middle == again
        assert (pieces.product(left, right) == encoder.scores(text, 40, entries, 190, exits)).all()
