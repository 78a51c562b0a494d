"""Words and word sequences of texts as 64-bit values, computed for a whole text at once.

Words are runs of characters other than space and the control characters 9 to 13, with A-Z
lowered. A word's value is a polynomial of random byte values modulo 2^64, so two different
words share one with a chance of about 2^-55.
"""

from __future__ import annotations

import numpy as np

_CHANCE = np.random.default_rng(20240229)
#: Random odd value of each byte; zero for white space, and the same for both cases of a letter.
VALUES = _CHANCE.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
VALUES[65:91] = VALUES[97:123]
VALUES[[32, *range(9, 14)]] = 0
BASE = 0x9E3779B97F4A7C15
FACTORS = _CHANCE.integers(1, 1 << 63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Powers:
    """Powers of the base and of its inverse, as many as the longest text so far needs."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, count: int) -> Powers:
        if len(self.up) < count:
            size = 1 << count.bit_length()
            factors = np.ones((2, size), np.uint64)
            factors[0, 1:], factors[1, 1:] = BASE, pow(BASE, -1, 1 << 64)
            self.up, self.down = np.multiply.accumulate(factors, axis=1)
        return self


POWERS = Powers()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the values' bits evenly."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


def _bounds(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = np.zeros(len(values) + 2, np.int8)
    inside[1:-1] = values != 0
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def word_values(text: str | None) -> np.ndarray:
    """The value of each word of the text, in order."""
    values = VALUES[np.frombuffer((text or "").encode(), np.uint8)]
    POWERS.reach(len(values) + 1)
    starts, ends = _bounds(values)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * POWERS.up[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * POWERS.down[starts])


def word_classes(text: str | None, classes: int, ending: int = 4) -> np.ndarray:
    """For each word, a class given by its last bytes."""
    values = VALUES[np.frombuffer((text or "").encode(), np.uint8)]
    starts, ends = _bounds(values)
    total = np.zeros(len(ends), np.uint64)
    for k in range(ending):
        place = ends - 1 - k
        total += np.where(place >= starts, values[np.maximum(place, 0)] if len(values) else 0, 0).astype(np.uint64) * FACTORS[k]
    return (mix(total) % np.uint64(classes)).astype(np.int64)


def shingles(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct values of all ``size`` words in a row; a shorter text is one sequence."""
    words = word_values(text)
    if not len(words):
        return words
    width = min(size, len(words))
    count = len(words) - width + 1
    total = np.full(count, width, np.uint64)
    for k in range(width):
        total += words[k:k + count] * FACTORS[k]
    return np.unique(mix(total))
