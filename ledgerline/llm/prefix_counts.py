"""Exact token counts of every prefix of a text, by dynamic programming.

The tokens of a byte-pair encoding that ends at position ``j`` end with the one token that
(a) reaches ``j``, (b) may follow the last token of the encoding of what lies before it.
So ``count[j] = count[i] + 1`` with that token's start ``i``, and one pass over a word
gives the token count of each of its prefixes. A text's counts are those of its words,
one after the other. They are stored as one signed byte per character (the change of the
count), which answers "how many tokens are the first k characters" and "how many
characters fit into a budget" without encoding anything again.

Defined results: a null or empty text has no tokens and an empty table; repeated rows give
repeated rows; other columns of the input are ignored, whatever their names.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from operator import sub

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tokenizing import MEMORY, SEPARATORS, Encoder, pieces, tokenizer_path

#: Between a word and the space after it.
WORD_ENDS = re.compile(r"(?<=\S)(?= )")
SCHEMA = "doc_id long, n_bytes long, n_tokens long, prefix_steps binary"


class PrefixCounter(dict):
    """Token counts of the prefixes of texts; the mapping remembers those of pieces."""

    def __init__(self, path: str) -> None:
        super().__init__()
        self.encoder = Encoder(path)
        if not self.encoder.by_word:
            raise ValueError("prefix counts need a byte-level BPE tokenizer")
        self.merge = self.encoder.tokenizer.model.tokenize
        vocabulary = self.encoder.tokenizer.get_vocab(with_added_tokens=False)
        self.tokens = {token for token in vocabulary if len(self.merge(token)) == 1}
        self.longest = max(map(len, self.tokens), default=1)
        self.follows: dict[tuple[str, str], bool] = {}

    def may_follow(self, left: str, right: str) -> bool:
        """Whether the two tokens stay as they are when merged side by side."""
        if len(self.follows) >= MEMORY:
            self.follows.clear()
        known = self.follows[left, right] = [token.value for token in self.merge(left + right)] == [left, right]
        return known

    def word_counts(self, word: str) -> list[int]:
        """Token counts of the prefixes of one word in the byte alphabet, the empty one first."""
        counts, last, tokens, follows = [0], [""], self.tokens, self.follows
        for end in range(1, len(word) + 1):
            for start in range(end - 1, max(0, end - self.longest) - 1, -1):
                token = word[start:end]
                if token in tokens:
                    pair = last[start], token
                    known = follows.get(pair) if start else True
                    if known or known is None and self.may_follow(*pair):
                        counts.append(counts[start] + 1)
                        last.append(token)
                        break
            else:
                raise ValueError("the tokenizer's words have no unique last token")
        return counts

    def _word(self, text: str) -> list[int]:
        """Counts after each character of a text that is one word at every prefix."""
        counts = self.word_counts(self.encoder.units(text))
        if text.isascii():
            return counts[1:]
        return [counts[end] for end in accumulate(len(character.encode()) for character in text)]

    def _piece(self, piece: str) -> list[int]:
        """Counts after each character of white space, signs, letters and digits.

        White space gives its last character to what follows it, and a short form such as
        ``'re`` is one word only when complete; the counts before that are those of the
        text as it stands there.
        """
        if piece.isalpha() or piece[0] == " " and piece[1:].isalpha():
            return self._word(piece)
        space = len(piece) - len(piece.lstrip())
        counts = self._word(piece[:space]) if space else []
        done, at = 0, 0
        for word, (start, end) in self.encoder.tokenizer.pre_tokenizer.pre_tokenize_str(piece):
            own = self._word(piece[start:end])
            if word[0] == "'" and end - start == 3:
                own[1] = self._word("'")[-1] + self._word(piece[start + 1])[-1]
            counts += [done + count for count in own[max(at, len(counts)) - start:]] if end > len(counts) else []
            done, at = done + own[-1], end
        return counts

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= MEMORY:
            self.clear()
        steps = self[piece] = _steps(self._piece(piece)) if piece else b""
        return steps

    def steps(self, text: str | None) -> bytes:
        """Changes of the token count, one signed byte for each character of the text."""
        found, text = [], text or ""
        while text:
            # The first special token of the text, so that none lies before it.
            special = min((token for token in self.encoder.added if token in text), key=text.find, default=None)
            if special is None:
                found.append(self._ordinary(text))
                break
            # Up to its last character a special token is ordinary text; complete, it is one token.
            before, _, text = text.partition(special)
            ordinary = np.frombuffer(self._ordinary(before + special[:-1]), np.int8)
            complete = int(np.frombuffer(self._ordinary(before), np.int8).sum(dtype=np.int64)) + 1
            found += [ordinary.tobytes(), _steps([complete - int(ordinary.sum(dtype=np.int64))])]
        return b"".join(found)

    def _ordinary(self, text: str) -> bytes:
        """Steps of a text without special tokens. Words with separator characters are encoded prefix by prefix.

        No word of the tokenizer goes on after a space, so each stretch up to the next space stands by itself.
        """
        if not SEPARATORS(text):
            return b"".join(map(self.__getitem__, pieces(text)))
        return b"".join(self._encoded(part) if SEPARATORS(part) else self._ordinary(part) for part in WORD_ENDS.split(text))

    def _encoded(self, text: str) -> bytes:
        return _steps([len(ids) // self.encoder.dtype.itemsize for ids in
                       self.encoder.encode(text[:end] for end in range(1, len(text) + 1))])


def _steps(counts: list[int]) -> bytes:
    """Differences of the counts as signed bytes; a larger one is an error."""
    return array("b", map(sub, counts, [0, *counts])).tobytes()


@lru_cache(maxsize=1)
def _counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def tokens_before(steps: bytes, characters: int) -> int:
    """Tokens of the first ``characters`` characters."""
    return int(np.frombuffer(steps, np.int8)[:characters].sum(dtype=np.int64))


def longest_prefix(steps: bytes, budget: int) -> int:
    """Characters of the longest prefix with at most ``budget`` tokens."""
    within = np.flatnonzero(np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64) <= budget)
    return int(within[-1]) + 1 if within.size else 0


def count_prefixes(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, prefix_steps`` of every text of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer)
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                ids, texts = batch.slice(start, 512).columns
                texts = texts.to_pylist()
                steps = [counter.steps(text) for text in texts]
                yield pa.RecordBatch.from_arrays([
                    ids, pa.array([len((text or "").encode()) for text in texts], pa.int64()),
                    pa.array([int(np.frombuffer(step, np.int8).sum(dtype=np.int64)) for step in steps], pa.int64()),
                    pa.array(steps, pa.binary())], ["doc_id", "n_bytes", "n_tokens", "prefix_steps"])

    return docs.select("doc_id", "text").mapInArrow(count, SCHEMA)


def token_budget(spark: SparkSession, sf_dir: str, limit: int = 1024) -> DataFrame:
    """Size and token count of every document, and whether it exceeds ``limit`` tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return (count_prefixes(docs, tokenizer_path("byte_bpe_50k.json"))
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
