"""Encoding with a ``tokenizers`` file, one distinct word at a time.

A byte-level BPE tokenizer splits a text into words before it merges bytes, so a corpus
costs one encoding per distinct word and task instead of one per occurrence. ``Encoder``
cuts texts only where such a tokenizer cuts them too; any other kind of tokenizer file
gets whole texts.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

#: White space, then signs, then letters and digits: every piece ends where a byte-level
#: tokenizer's own words end. The first pattern is the quicker one, for texts without "_".
_PIECES = re.compile(r"\s*[^\w\s]*\w*").findall
_PIECES_WITH_UNDERSCORES = re.compile(r"\s*(?:[^\w\s]|_)*[^\W_]*").findall
#: White space to Python but not to the tokenizer; texts with these are encoded whole.
SEPARATORS = re.compile("[\x1c-\x1f]").search
#: Distinct pieces remembered per task (about 200 bytes each).
MEMORY = 400_000


def pieces(text: str) -> list[str]:
    """Parts of a text that a byte-level tokenizer encodes apart from each other."""
    return _PIECES_WITH_UNDERSCORES(text) if "_" in text else _PIECES(text)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("pass the tokenizers' folder or set TOKENIZER_DIR")
    return os.path.join(folder, name)


class Encoder(dict):
    """Token ids of texts as little-endian bytes of ``dtype`` (the narrowest that fits).

    The mapping itself is the memory: pieces of text and their ids.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        before = config.get("pre_tokenizer") or {}
        self.by_word = (before.get("type") == "ByteLevel" and before.get("use_regex", True)
                        and not before.get("add_prefix_space") and not config.get("normalizer"))
        self.alphabet: dict[int, str] = {}
        self.added = [token["content"] for token in config.get("added_tokens", [])]
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        some = [*range(0x800), *range(0x800, 0xD800, 0x800), *range(0xE000, 0x110000, 0x1000)]
        self.alphabet = {byte: unit for character in map(chr, some)
                         for byte, unit in zip(character.encode(), "".join(self.words(character)))} if self.by_word else {}

    def plain(self, text: str) -> bool:
        """Whether the text may be cut into pieces."""
        return self.by_word and not SEPARATORS(text) and not any(token in text for token in self.added)

    def units(self, word: str) -> str:
        """One word in the tokenizer's byte alphabet."""
        return word.encode().decode("latin-1").translate(self.alphabet)

    def words(self, text: str) -> list[str]:
        """The tokenizer's own words of a text, in its byte alphabet."""
        if self.alphabet and (text.isalpha() or text[:1] == " " and text[1:].isalpha()):
            return [text.replace(" ", self.alphabet[32]) if text.isascii() else self.units(text)]
        return [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= MEMORY:
            self.clear()
        merge = self.tokenizer.model.tokenize
        ids = self[piece] = array(self.dtype.char, [token.id for word in self.words(piece) for token in merge(word)]).tobytes()
        return ids

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each text, in order; a null text counts as empty."""
        for text in texts:
            if not text:
                yield b""
            elif self.plain(text):
                yield b"".join(map(self.__getitem__, pieces(text)))
            else:
                ids = self.tokenizer.encode(text, add_special_tokens=False).ids
                yield np.array(ids, self.dtype).tobytes()


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a file, kept with its memory for the later tasks of a Python worker."""
    return Encoder(path)
