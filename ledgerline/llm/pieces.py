"""SentencePiece encoding and decoding of texts of any length, as a max-plus scan over chunks.

The pieces of a byte-pair encoding are the one path through a text on which every piece may follow
the one before it, that is, both stay as they are when encoded side by side. Allowed pairs score 0, others minus infinity.

A long text is cut into chunks of equal length, wherever that falls. The pieces that may lie across a cut are its states.
Each chunk yields the scores from the states at its start to those at its end; these transfer matrices are combined
in order by max-plus products, which gives the piece that lies across each cut. Each chunk is then encoded from
the end of one such piece to the end of the next, apart from the others and as a row of its own.
No task needs to encode more than one chunk at a time, also where a text has no spaces.

Defined results: a null or empty text is one chunk without pieces; repeated rows are encoded each; an empty table gives
an empty table; other columns are ignored, whatever their names.
"""

from __future__ import annotations

import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tokenizing import MEMORY, tokenizer_path

#: Characters of a chunk. Shorter texts are encoded where they are read, since moving them would cost more.
CHUNK = 50_000
#: Rows encoded at once, so that a batch of long texts stays small.
ROWS = 128
SPACE = "▁"
#: Spaces, then either letters and digits or signs: no piece reaches from one such word into the next.
WORDS = re.compile(f"{SPACE}*(?:[^\\W_²]+|(?:[^\\w{SPACE}]|[_²])+)|{SPACE}+")
IMPOSSIBLE = -np.inf
#: A state is a piece across a cut: its characters before and after the cut.
State = tuple[int, int]
ENCODED = "doc_id long, chunk int, text string, ids array<int>"


def product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Max-plus product: the best score from each row of ``left`` to each column of ``right``."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1, initial=IMPOSSIBLE)


class PieceEncoder(dict):
    """Pieces of texts; the mapping remembers the ids of words as 32-bit integers."""

    def __init__(self, path: str) -> None:
        super().__init__()
        import sentencepiece

        self.model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        ordinary = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        names = model.id_to_piece(ordinary)
        if model.normalize(" a  b ") != f"{SPACE * 2}a{SPACE * 2}b{SPACE}" or not all(map(WORDS.fullmatch, names)):
            raise ValueError("the model must keep texts as they are, and its pieces must not join words")
        self.before = model.encode("\0")
        if model.unk_id() in self.before:
            raise ValueError("the model must spell unknown characters in bytes")
        encoded = model.encode([f"\0{name}" for name in names])
        self.ids = {name: [i] for i, name, own in zip(ordinary, names, encoded) if own == [*self.before, i]}
        self.longest = max(map(len, self.ids))
        self.follows: dict[tuple[str, str], bool] = {}

    def piece(self, text: str) -> list[int] | None:
        """Ids of one piece; a character outside the vocabulary is a piece of several bytes. None if ``text`` isn't one piece."""
        ids = self.ids.get(text)
        if ids is None and len(text) == 1:
            ids = self.ids[text] = self.model.encode(f"\0{text}")[len(self.before):]
        return ids

    def may_follow(self, left: str, right: str) -> bool:
        """Whether two pieces stay as they are side by side."""
        if len(self.follows) >= MEMORY:
            self.follows.clear()
        known = self.follows[left, right] = (
            not left or self.model.encode(f"\0{left}{right}")[len(self.before):] == self.piece(left) + self.piece(right))
        return known

    def __missing__(self, word: str) -> bytes:
        """Ids of a word: long pieces are tried first, and a place from which no piece may go on is left for good.

        That is safe because only one path of pieces leads to each place.
        """
        ids, follows, found, dead = self.ids, self.follows, [""], set()
        at, stop = 0, min(len(word), self.longest)
        while at < len(word):
            for end in range(stop, at, -1):
                piece = word[at:end]
                if (piece in ids or end == at + 1 and self.piece(piece)) and end not in dead:
                    known = follows.get((found[-1], piece))
                    if known or known is None and self.may_follow(found[-1], piece):
                        found.append(piece)
                        at, stop = end, min(len(word), end + self.longest)
                        break
            else:
                if not at:
                    raise ValueError("no path of pieces through a word")
                dead.add(at)
                at, stop = at - len(found.pop()), at - 1
        if len(self) >= MEMORY:
            self.clear()
        own = self[word] = array("i", [i for piece in found[1:] for i in ids[piece]]).tobytes()
        return own

    def encode(self, text: str) -> bytes:
        """Ids of a text that begins and ends where a piece does; spaces are marked."""
        return b"".join(map(self.__getitem__, WORDS.findall(text)))

    def states(self, text: str, cut: int) -> list[State]:
        """Pieces that end at a cut or lie across it."""
        return [(before, after) for before in range(1, min(cut, self.longest) + 1) for after in range(min(len(text) - cut, self.longest - before) + 1)
                if self.piece(text[cut - before:cut + after]) is not None]

    def scores(self, text: str, start: int, entries: list[State], end: int, exits: list[State]) -> np.ndarray:
        """Scores from the states at ``start`` to those at ``end``, along all paths of pieces between them."""
        arrived: dict[int, dict[int, np.ndarray]] = defaultdict(dict)
        for own, (before, after) in zip(np.where(np.eye(len(entries)), 0.0, IMPOSSIBLE), entries):
            arrived[start + after][start - before] = own
        for at in range(start, end):
            pieces = arrived.pop(at, None)
            for stop in range(at + 1, min(len(text), at + self.longest) + 1) if pieces else ():
                piece = text[at:stop]
                if self.piece(piece) is not None:
                    pairs = ((scores, (text[begin:at], piece)) for begin, scores in pieces.items())
                    allowed = [scores for scores, pair in pairs if self.follows.get(pair) or pair not in self.follows and self.may_follow(*pair)]
                    if allowed:
                        arrived[stop][at] = np.maximum.reduce(allowed)
        nothing = np.full(len(entries), IMPOSSIBLE)
        return np.array([arrived.get(end + after, {}).get(end - before, nothing) for before, after in exits]).reshape(len(exits), len(entries)).T

    def transfer(self, text: str, start: int, end: int) -> tuple[list[State], list[State], np.ndarray]:
        """States at both ends of a chunk and the scores between them. ``text`` reaches beyond the chunk, or ends with it.

        All paths meet where a word ends, so only the words at the chunk's ends are searched.
        """
        entries = self.states(text, start) if start else [(0, 0)]
        exits = self.states(text, end) if end < len(text) else [(before, 0) for before, after in self.states(text, end) if not after]
        meets = [found.end() for found in WORDS.finditer(text, max(0, start - self.longest)) if start + self.longest < found.end() < end - self.longest]
        if not meets:
            return entries, exits, self.scores(text, start, entries, end, exits)
        first, last = self.ends(text, meets[0]), self.ends(text, meets[-1])
        head, tail = self.scores(text, start, entries, meets[0], first), self.scores(text, meets[-1], last, end, exits)
        return entries, exits, product(head.max(axis=1, keepdims=True, initial=IMPOSSIBLE), tail.max(axis=0, keepdims=True, initial=IMPOSSIBLE))

    def ends(self, text: str, cut: int) -> list[State]:
        """Pieces that end at the end of a word."""
        return [(before, 0) for before, after in self.states(text, cut) if not after]


@lru_cache(maxsize=1)
def _encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def marked(text: str) -> str:
    """A text with its spaces as pieces have them, and the one that the model puts before it."""
    return f"{SPACE}{text}".replace(" ", SPACE) if text else ""


def id_lists(encoded: list[bytes]) -> pa.ListArray:
    """Ids of several texts as one Arrow column."""
    ends = np.cumsum([0, *map(len, encoded)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), np.int32)))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(start, ROWS) for batch in batches for start in range(0, batch.num_rows, ROWS))


def sections(docs: DataFrame, longest: int, size: int) -> DataFrame:
    """Chunks of long texts, spread over the cluster, each with ``longest`` characters around it.

    ``start`` and ``stop`` say where the chunk lies in its ``text``; the first one begins with the model's own space.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, digest, text in zip(*(column.to_pylist() for column in batch.columns)):
                text = f" {text}"
                for first in range(0, len(text), size * ROWS):
                    starts = range(first, min(first + size * ROWS, len(text)), size)
                    rows = [(doc_id, digest, start // size, text[max(0, start - longest):start + size + longest], min(start, longest),
                             min(start, longest) + min(size, len(text) - start)) for start in starts]
                    yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                        zip(*rows), (pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.int32(), pa.int32()))],
                        ["doc_id", "digest", "chunk", "text", "start", "stop"])

    parts = docs.select("doc_id", F.xxhash64("text").alias("digest"), "text").mapInArrow(
        cut, "doc_id long, digest long, chunk int, text string, start int, stop int")
    return parts.repartition("doc_id", "digest", "chunk")


def borders(parts: DataFrame, model: str) -> DataFrame:
    """``doc_id, digest, chunk, head, tail``: how far the pieces across a chunk's two ends reach beyond them.

    Only the transfer matrices meet by document; they hold a few hundred bytes a chunk.
    """

    def transfers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in _slices(batches):
            texts, starts, stops = (batch.column(name).to_pylist() for name in ("text", "start", "stop"))
            found = [encoder.transfer(text.replace(" ", SPACE), start, stop) for text, start, stop in zip(texts, starts, stops)]
            yield pa.RecordBatch.from_arrays([
                *(batch.column(name) for name in ("doc_id", "digest", "chunk")), pa.array([[after for _, after in exits] for _, exits, _ in found], pa.list_(pa.int32())),
                pa.array([scores.astype("<f4").tobytes() for *_, scores in found], pa.binary())], ["doc_id", "digest", "chunk", "reach", "scores"])

    def combine(chunks: pd.DataFrame) -> pd.DataFrame:
        chunks = chunks.drop_duplicates("chunk").sort_values("chunk", ignore_index=True)
        matrices = [np.frombuffer(scores, "<f4").reshape(-1, len(reach)) for scores, reach in zip(chunks.scores, chunks.reach)]
        best = [np.zeros((1, 1), "<f4")]
        for matrix in matrices:
            best.append(product(best[-1], matrix))
        if best[-1].max(initial=IMPOSSIBLE) == IMPOSSIBLE:
            raise ValueError("no path of pieces through a document")
        state, tails, heads = int(best[-1].argmax()), [], []
        for k in range(len(matrices) - 1, -1, -1):
            tails.append(chunks.reach[k][state])
            state = int((best[k][0] + matrices[k][:, state]).argmax())
            heads.append(chunks.reach[k - 1][state] if k else 0)
        return chunks[["doc_id", "digest", "chunk"]].assign(head=heads[::-1], tail=tails[::-1])

    scored = parts.mapInArrow(transfers, "doc_id long, digest long, chunk int, reach array<int>, scores binary")
    return scored.groupBy("doc_id", "digest").applyInPandas(combine, "doc_id long, digest long, chunk int, head int, tail int")


def encode(docs: DataFrame, model: str, size: int = CHUNK) -> DataFrame:
    """``doc_id, chunk, text, ids`` of every chunk of every text; the chunks' texts and ids in order are the document's."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in _slices(batches):
            doc_ids, texts = batch.columns
            ids = id_lists([encoder.encode(marked(text)) for text in texts.to_pylist()])
            yield pa.RecordBatch.from_arrays([doc_ids, pa.array(np.zeros(len(ids), np.int32)), texts, ids], ["doc_id", "chunk", "text", "ids"])

    def between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in _slices(batches):
            doc_ids, chunks, *columns = batch.columns
            texts = [text[start + head:stop + tail] for text, start, stop, head, tail in zip(*(column.to_pylist() for column in columns))]
            ids = id_lists([encoder.encode(text.replace(" ", SPACE)) for text in texts])
            own = [text if chunk else text[1:] for chunk, text in zip(chunks.to_pylist(), texts)]
            yield pa.RecordBatch.from_arrays([doc_ids, chunks, pa.array(own, pa.string()), ids], ["doc_id", "chunk", "text", "ids"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    parts = sections(texts.filter(F.length("text") >= size), _encoder(model).longest, size)
    placed = parts.join(borders(parts, model), ["doc_id", "digest", "chunk"]).select("doc_id", "chunk", "text", "start", "stop", "head", "tail")
    return texts.filter(F.length("text") < size).mapInArrow(whole, ENCODED).union(placed.mapInArrow(between, ENCODED))


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """``doc_id, chunk, n_pieces, same`` with each chunk decoded from its ids and compared."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = _encoder(model).model
        # Decoding drops the first space of a document; before a later chunk, this piece is dropped instead.
        space = processor.piece_to_id(SPACE)
        for batch in _slices(batches):
            doc_ids, chunks, texts, ids = batch.columns
            ids = ids.to_pylist()
            decoded = processor.decode([[space, *own] if chunk else own for chunk, own in zip(chunks.to_pylist(), ids)])
            same = [own == text for own, text in zip(decoded, texts.to_pylist())]
            yield pa.RecordBatch.from_arrays([doc_ids, chunks, pa.array([len(x) for x in ids], pa.int64()), pa.array(same)],
                                             ["doc_id", "chunk", "n_pieces", "same"])

    return encoded.mapInArrow(join, "doc_id long, chunk int, n_pieces long, same boolean")


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pieces of every document, and whether decoding them gives its text again."""
    model = tokenizer_path("piece_bpe_32k.model")
    done = decode(encode(spark.read.parquet(f"{sf_dir}/documents.parquet"), model), model)
    return done.groupBy("doc_id").agg(F.sum("n_pieces").alias("n_pieces"), F.count("*").alias("n_chunks"), F.min("same").alias("round_trip"))
