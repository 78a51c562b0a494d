"""Ranks of all rows of a table by a distributed radix sort.

Rows lie in blocks of one size. A pass looks at a few bits of the sort key, the lowest first:

1. every block counts how many of its rows have each digit;
2. prefix sums over these counts, by digit and then by block, say where the rows of each digit
   and block begin in the new order;
3. a counting sort within the block gives each row its place from there, and the rows go
   to the block that holds that place.

Rows with equal digits keep their order, so after the highest bits the whole key is sorted. No rows are
compared or sampled, and every block is full but the last, however often a key repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import materialize

#: Rows of a block.
BLOCK = 1 << 18
#: Bits of a key that one pass looks at.
BITS = 11
PIECE = "block long, source long, places binary, rows binary"


def _digits(rows: np.ndarray, keys: list[tuple[int, int, int, bool]], low: int) -> np.ndarray:
    """``BITS`` bits from bit ``low`` of the key that ``keys`` (column, least, most, descending) form, last key lowest."""
    out, at = np.zeros(len(rows), np.uint64), 0
    for column, least, most, descending in reversed(keys):
        width = (most - least).bit_length()
        if at < low + BITS and low < at + width:
            value = (np.int64(most) - rows[:, column] if descending else rows[:, column] - np.int64(least)).view(np.uint64)
            out |= value >> np.uint64(low - at) if low > at else value << np.uint64(at - low)
        at += width
    return (out & np.uint64((1 << BITS) - 1)).astype(np.int64)


def _unpacked(data: bytes, width: int) -> np.ndarray:
    return np.frombuffer(data, np.int64).reshape(-1, width)


def _place(pieces: pd.DataFrame, width: int) -> bytes:
    """The rows of a block's pieces, each at its place."""
    places = np.concatenate([np.frombuffer(x, np.int64) for x in pieces.places])
    rows = np.concatenate([_unpacked(x, width) for x in pieces.rows])
    out = np.empty_like(rows)
    out[places - places.min()] = rows
    return out.tobytes()


def rank_rows(rows: DataFrame, order: list[tuple[str, bool]]) -> DataFrame:
    """``rows``, all of whose columns are longs without nulls, with their ``rank`` from 1 by ``order``.

    ``order`` lists columns and whether they descend. Rows that are equal in all of them get consecutive
    ranks in any order. An empty table gives an empty one.
    """
    columns, width = rows.columns, len(rows.columns)
    rows = materialize(rows, "unsorted")
    bounds = rows.agg(*[f(c) for c, _ in order for f in (F.min, F.max)]).first()
    if bounds[0] is None:
        return rows.withColumn("rank", F.lit(None).cast("long"))
    keys = [(columns.index(c), bounds[2 * k], bounds[2 * k + 1], down) for k, (c, down) in enumerate(order)]
    total_bits = sum((most - least).bit_length() for _, least, most, _ in keys)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                values = np.column_stack([x.to_numpy() for x in batch.slice(at, BLOCK).columns])
                yield pa.RecordBatch.from_arrays([pa.array([values.astype(np.int64).tobytes()])], ["rows"])

    # The first blocks have any size; from the first pass on, all are full.
    blocks = materialize(rows.mapInArrow(cut, "rows binary").select(F.monotonically_increasing_id().alias("block"), "rows"), "blocks")
    for low in range(0, max(total_bits, 1), BITS):
        blocks = materialize(_pass(blocks, keys, low, width), "blocks")

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data in zip(*(x.to_pylist() for x in batch.columns)):
                values = _unpacked(data, width)
                ranks = block * BLOCK + 1 + np.arange(len(values))
                yield pa.RecordBatch.from_arrays([*(pa.array(x) for x in values.T), pa.array(ranks)], [*columns, "rank"])

    return blocks.mapInArrow(ranked, ", ".join(f"`{c}` long" for c in [*columns, "rank"]))


def _pass(blocks: DataFrame, keys: list, low: int, width: int) -> DataFrame:
    """The blocks with their rows in the order of one digit."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data in zip(*(x.to_pylist() for x in batch.columns)):
                times = np.bincount(_digits(_unpacked(data, width), keys, low))
                found = np.flatnonzero(times)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), block)), pa.array(found), pa.array(times[found])],
                                                 ["block", "digit", "times"])

    counts = materialize(blocks.mapInArrow(count, "block long, digit long, times long"), "digit-counts")
    by_digit = np.zeros(1 << BITS, np.int64)
    for digit, times in counts.groupBy("digit").agg(F.sum("times")).collect():  # one row per digit
        by_digit[digit] = times
    begin = np.cumsum(by_digit) - by_digit
    earlier = Window.partitionBy("digit").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (counts.withColumn("before", F.coalesce(F.sum("times").over(earlier), F.lit(0)))
              .groupBy("block").agg(F.collect_list(F.struct("digit", "before")).alias("starts")))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data, starts in zip(*(x.to_pylist() for x in batch.columns)):
                rows, offsets = _unpacked(data, width), begin.copy()
                for start in starts:
                    offsets[start["digit"]] += start["before"]
                digits = _digits(rows, keys, low)
                order = np.argsort(digits.astype(np.uint16), kind="stable")
                times = np.bincount(digits, minlength=len(offsets))
                places = np.arange(len(rows)) + np.repeat(offsets - (np.cumsum(times) - times), times)
                targets = places // BLOCK
                edges = np.append(np.flatnonzero(np.append(True, targets[1:] != targets[:-1])), len(rows))
                for first, end in zip(edges[:-1], edges[1:]):
                    yield pa.RecordBatch.from_pylist([{"block": int(targets[first]), "source": block, "places": places[first:end].tobytes(),
                                                       "rows": rows[order[first:end]].tobytes()}])

    def gather(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"block": [key[0]], "rows": [_place(pieces, width)]})

    return blocks.join(starts, "block").mapInArrow(send, PIECE).groupBy("block").applyInPandas(gather, "block long, rows binary")
