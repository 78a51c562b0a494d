"""Near-duplicate documents: an exact join of word-shingle sets by Jaccard similarity.

Documents link when their sets of five-word shingles overlap by 75 % of their union. The
join finds every link's component without comparing all pairs:

1. A document can only have a partner if three quarters of its shingles occur elsewhere.
   Packed shingles meet in buckets, one entry for each and group of documents, and only the
   number of shared shingles per document returns. Few documents remain.
2. The remaining sets are put into one global order, frequent shingles last. Linked sets share
   one of the first quarter, so sets without such a common start fall apart into candidate groups.
3. Each group's sets form a prefix tree. A set walks it, sharing the overlap counted so far
   among all sets below a node, and leaves out subtrees whose remaining lengths can't reach
   the threshold. Sets already linked leave the tree. Large groups are split into blocks that
   meet pairwise.

Equal sets are joined once. Defined results: a null or empty text has no shingles and is a
component of its own; a text of fewer than five words is one sequence; repeated rows are
returned as often as given; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.words import mix, shingles
from ledgerline.operators.components import connected_components
from ledgerline.session import materialize

#: Shingles a task holds before it hands them on.
HELD = 2_000_000
#: Sets of one prefix tree; larger groups are split.
BLOCK = 2000
EXCHANGED = "bucket int, part long, sizes binary, codes binary, doc_ids binary, keys binary"


def _required(size: np.ndarray | int) -> np.ndarray | int:
    """Least overlap with any set that reaches the similarity: three quarters, rounded up."""
    return (3 * size + 3) // 4


def _spread(docs: DataFrame, buckets: int) -> DataFrame:
    """Packed shingles by bucket, and the documents they belong to as buckets of their own."""

    def hand_on(part: int, doc_ids: list[int], sets: list[np.ndarray]) -> Iterator[dict]:
        sizes = np.array([len(x) for x in sets], np.int64)
        codes, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        keys = np.array([int(mix(x * np.uint64(3)).sum()) & 0x7FFFFFFFFFFFFFFF if len(x) else 0 for x in sets], np.int64)
        order = np.argsort(codes, kind="stable")
        codes, owners = codes[order], owners[order]
        first = np.append(True, codes[1:] != codes[:-1]) if len(codes) else np.zeros(0, bool)
        again = ~first | np.append(~first[1:], False)[:len(first)]
        shared = np.bincount(owners[again], minlength=len(sets))
        # Shingles repeated here are known to be shared; others need to hear of them once.
        owners = np.where(again, len(sets), owners)[first]
        codes = codes[first]
        bucket = ((codes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
        ends = np.searchsorted(bucket, np.arange(buckets + 1))
        for k in range(buckets):
            own = owners[ends[k]:ends[k + 1]]
            by_owner = np.argsort(own, kind="stable")
            yield {"bucket": k, "part": part, "sizes": np.bincount(own, minlength=len(sets) + 1).astype(np.uint32).tobytes(),
                   "codes": codes[ends[k]:ends[k + 1]][by_owner].astype(np.uint32).tobytes(), "doc_ids": None, "keys": None}
        yield {"bucket": buckets + part % buckets, "part": part, "sizes": sizes.tobytes(), "codes": shared.astype(np.int64).tobytes(),
               "doc_ids": np.array(doc_ids, np.int64).tobytes(), "keys": keys.tobytes()}

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, doc_ids, sets, held = TaskContext.get().partitionId() << 32, [], [], 0
        schema = pa.schema([("bucket", pa.int32()), ("part", pa.int64()), *[(x, pa.binary()) for x in ("sizes", "codes", "doc_ids", "keys")]])
        for batch in batches:
            for doc_id, text in zip(*(batch.column(k) for k in (0, 1))):
                doc_ids.append(doc_id.as_py())
                sets.append(shingles(text.as_py()))
                held += len(sets[-1])
                if held >= HELD:
                    yield pa.RecordBatch.from_pylist(list(hand_on(part, doc_ids, sets)), schema)
                    part, doc_ids, sets, held = part + 1, [], [], 0
        if sets:
            yield pa.RecordBatch.from_pylist(list(hand_on(part, doc_ids, sets)), schema)

    return docs.select("doc_id", "text").mapInArrow(spread, EXCHANGED)


def _count_shared(rows: pd.DataFrame) -> pd.DataFrame:
    """Of one bucket: for each group of documents, how many single shingles occur in others too."""
    if rows.doc_ids.notna().any():
        return rows.rename(columns={"codes": "shared"})[["part", "sizes", "shared", "doc_ids", "keys"]]
    codes = [np.frombuffer(x, np.uint32) for x in rows.codes]
    known, place, times = np.unique(np.concatenate(codes), return_inverse=True, return_counts=True)
    met, at, shared = times[place] > 1, 0, []
    for sizes, own in zip(rows.sizes, codes):
        sizes = np.frombuffer(sizes, np.uint32)
        total = np.append(0, np.cumsum(met[at:at + len(own)]))
        ends = np.cumsum(sizes, dtype=np.int64)
        shared.append((total[ends] - total[ends - sizes])[:-1].astype(np.int64).tobytes())
        at += len(own)
    return pd.DataFrame({"part": rows.part, "sizes": None, "shared": shared, "doc_ids": None, "keys": None})


def _gather(rows: pd.DataFrame) -> pd.DataFrame:
    """Of one group of documents: each one's number of shingles, set key and shared shingles."""
    own = rows[rows.doc_ids.notna()].iloc[0]
    shared = sum(np.frombuffer(x, np.int64) for x in rows.shared)
    return pd.DataFrame({"doc_id": np.frombuffer(own.doc_ids, np.int64), "n_shingles": np.frombuffer(own.sizes, np.int64),
                         "set_key": np.frombuffer(own["keys"], np.int64), "shared": shared})


def shingle_counts(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_key, shared`` of every document; ``shared`` is never too low."""
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = _spread(docs, buckets).groupBy("bucket").applyInPandas(
        _count_shared, "part long, sizes binary, shared binary, doc_ids binary, keys binary")
    return materialize(materialize(counted, "shared").groupBy("part").applyInPandas(
        _gather, "doc_id long, n_shingles long, set_key long, shared long"), "shingle-counts")


def _set_blocks(docs: DataFrame) -> DataFrame:
    """The documents' shingles, stored in blocks of many sets: ``part, doc_ids, sizes, codes``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, doc_ids, sets, held = TaskContext.get().partitionId() << 32, [], [], 0

        def block() -> pa.RecordBatch:
            sizes = np.array([len(x) for x in sets], np.int64)
            return pa.RecordBatch.from_pylist([{"part": part, "doc_ids": np.array(doc_ids, np.int64).tobytes(), "sizes": sizes.tobytes(),
                                                "codes": np.concatenate(sets).tobytes()}])

        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                doc_ids.append(doc_id.as_py())
                sets.append(shingles(text.as_py()))
                held += len(sets[-1])
                if held >= HELD:
                    yield block()
                    part, doc_ids, sets, held = part + 1, [], [], 0
        if sets:
            yield block()

    return materialize(docs.select("doc_id", "text").mapInArrow(build, "part long, doc_ids binary, sizes binary, codes binary"), "shingle-sets")


def _unpacked(doc_ids: bytes, sizes: bytes, codes: bytes) -> Iterator[tuple[int, np.ndarray]]:
    ends = np.cumsum(np.frombuffer(sizes, np.int64))
    yield from zip(np.frombuffer(doc_ids, np.int64).tolist(), np.split(np.frombuffer(codes, np.uint64), ends[:-1]))


def _sets(blocks: DataFrame) -> DataFrame:
    """``doc_id, codes`` of every stored set."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in zip(*(column.to_pylist() for column in batch.columns)):
                doc_ids, sets = zip(*_unpacked(*block))
                yield pa.RecordBatch.from_arrays([pa.array(doc_ids), pa.array([x.tobytes() for x in sets], pa.binary())], ["doc_id", "codes"])

    return blocks.select("doc_ids", "sizes", "codes").mapInArrow(unpack, "doc_id long, codes binary")


def _frequencies(blocks: DataFrame, buckets: int) -> DataFrame:
    """For each block, in how many sets each of its distinct shingles occurs, 255 at most: ``part, times`` by bucket."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, codes in zip(*(column.to_pylist() for column in batch.columns)):
                codes, times = np.unique(np.frombuffer(codes, np.uint64), return_counts=True)
                ends = np.searchsorted((codes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), np.arange(buckets + 1))
                yield pa.RecordBatch.from_pylist([
                    {"bucket": k, "part": part, "codes": codes[first:end].astype(np.uint32).tobytes(), "times": times[first:end].astype(np.uint32).tobytes()}
                    for k, (first, end) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist()))])

    def add(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        codes, times = (np.frombuffer(b"".join(rows[x]), np.uint32) for x in ("codes", "times"))
        _, place = np.unique(codes, return_inverse=True)
        total = np.minimum(np.bincount(place, times), 255).astype(np.uint8)[place] if len(codes) else np.zeros(0, np.uint8)
        ends = np.cumsum([len(x) // 4 for x in rows.codes])
        return pd.DataFrame({"part": rows.part, "bucket": key[0], "times": [x.tobytes() for x in np.split(total, ends[:-1])]})

    return (blocks.select("part", "codes").mapInArrow(send, "bucket long, part long, codes binary, times binary")
            .groupBy("bucket").applyInPandas(add, "part long, bucket long, times binary"))


def _candidate_groups(blocks: DataFrame) -> DataFrame:
    """``node, component`` of the sets that share a shingle at the start of the global order.

    The order goes by how many sets hold a shingle, so a passage that many documents quote comes last and doesn't
    join those that have little else in common.
    """
    buckets = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = _frequencies(blocks, buckets).groupBy("part").agg(F.collect_list(F.struct("bucket", "times")).alias("counted"))

    def starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, sizes, codes, counted in zip(*(column.to_pylist() for column in batch.columns)):
                known = np.unique(np.frombuffer(codes, np.uint64))
                times = np.frombuffer(b"".join(x["times"] for x in sorted(counted, key=lambda x: x["bucket"])), np.uint8)
                found = [(np.zeros(0, np.uint64), 0)]
                for doc_id, own in _unpacked(doc_ids, sizes, codes):
                    often = times[np.searchsorted(known, own)]
                    first = np.lexsort((own, often))[:len(own) - _required(len(own)) + 1]
                    found.append((own[first[often[first] > 1]], doc_id))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([x for x, _ in found]).view(np.int64)),
                                                  pa.array(np.repeat([x for _, x in found], [len(x) for x, _ in found]))], ["code", "doc_id"])

    sets = blocks.join(counted, "part").select("doc_ids", "sizes", "codes", "counted")
    rows = materialize(sets.mapInArrow(starts, "code long, doc_id long"), "starts")
    hubs = rows.groupBy("code").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    return connected_components(rows.join(hubs, "code").where("doc_id <> hub").selectExpr("doc_id as a", "hub as b"))


class PrefixTree:
    """Sorted sets in a tree whose nodes hold the run of elements that the sets below share."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sets, self.start, self.end, self.owner, self.up = sets, [0], [0], [0], [-1]
        self.below: list[list[int]] = [[]]
        self.here: list[list[int]] = [[]]
        self.home = [0] * len(sets)
        path, last = [0], np.zeros(0, np.int64)
        for k in sorted(range(len(sets)), key=lambda k: sets[k].astype(">u4").tobytes()):
            own = sets[k]
            width = min(len(own), len(last))
            differs = np.flatnonzero(own[:width] != last[:width])
            common = int(differs[0]) if len(differs) else width
            while len(path) > 1 and self.start[path[-1]] >= common:
                path.pop()
            if self.end[path[-1]] > common:
                self._split(path[-1], common)
            if len(own) > common:
                path.append(self._node(common, len(own), k, path[-1]))
            self.here[path[-1]].append(k)
            last = own
        self.live, self.least, self.most = [0] * len(self.up), [1 << 62] * len(self.up), [0] * len(self.up)
        for node, sets_here in enumerate(self.here):
            for k in sets_here:
                self.home[k] = node
            if sets_here:
                at, size = node, self.end[node]
                while at >= 0:
                    self.live[at] += len(sets_here)
                    self.least[at], self.most[at] = min(self.least[at], size), max(self.most[at], size)
                    at = self.up[at]

    def _node(self, start: int, end: int, owner: int, up: int) -> int:
        for column, value in ((self.start, start), (self.end, end), (self.owner, owner), (self.up, up), (self.below, []), (self.here, [])):
            column.append(value)
        self.below[up].append(len(self.up) - 1)
        return len(self.up) - 1

    def _split(self, node: int, at: int) -> None:
        below, self.below[node] = self.below[node], []
        lower = self._node(at, self.end[node], self.owner[node], node)
        self.below[lower], self.here[lower], self.here[node], self.end[node] = below, self.here[node], [], at
        for child in below:
            self.up[child] = lower

    def remove(self, k: int) -> None:
        at = self.home[k]
        while at >= 0:
            self.live[at] -= 1
            at = self.up[at]

    def partners(self, own: np.ndarray, marked: np.ndarray) -> list[int]:
        """Sets still in the tree that reach the similarity with ``own`` (also ``marked``)."""
        found, size, open_ = [], len(own), [(0, 0)]
        while open_:
            node, overlap = open_.pop()
            if not self.live[node]:
                continue
            end, left = self.end[node], size
            if end > self.start[node]:
                run = self.sets[self.owner[node]][self.start[node]:end]
                overlap += int(np.count_nonzero(marked[run]))
                left = size - int(np.searchsorted(own, run[-1], "right"))
            best = min(max(end + left, self.least[node]), self.most[node])
            if 7 * (overlap + min(left, best - end)) < 3 * (size + best):
                continue
            if self.here[node] and 7 * overlap >= 3 * (size + end):
                found += self.here[node]
            open_ += [(child, overlap) for child in self.below[node]]
        return found


def join_sets(doc_ids: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect the same sets as all links among these would."""
    _, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(times), np.int64)
    rank[np.argsort(-times, kind="stable")] = np.arange(len(times))
    ranked = [np.sort(x) for x in np.split(rank[place], np.cumsum([len(x) for x in sets])[:-1])]
    tree, waiting, links, marked = PrefixTree(ranked), set(range(len(sets))), [], np.zeros(len(times), bool)
    while waiting:
        reached = [waiting.pop()]
        tree.remove(reached[0])
        while reached:
            k = reached.pop()
            marked[ranked[k]] = True
            for other in tree.partners(ranked[k], marked):
                if other in waiting:
                    waiting.remove(other)
                    tree.remove(other)
                    links.append((int(doc_ids[k]), int(doc_ids[other])))
                    reached.append(other)
            marked[ranked[k]] = False
    return links


def _join_group(rows: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame(join_sets(rows.doc_id.to_numpy(), [np.frombuffer(x, np.int64) for x in rows.codes]), columns=["a", "b"]).astype("int64")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id``: the least document reachable over links."""
    counts = shingle_counts(docs)
    first = materialize(counts.where("n_shingles > 0").groupBy("n_shingles", "set_key")
                        .agg(F.min("doc_id").alias("first"), F.max("shared").alias("shared")), "distinct-sets")
    able = first.where("4 * shared >= 3 * n_shingles").select(F.col("first").alias("doc_id"))
    stored = _set_blocks(docs.select("doc_id", "text").join(able, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    groups = materialize(_candidate_groups(stored), "candidate-groups")
    blocks = groups.groupBy("component").agg(F.expr(f"int(ceil(count(*) / {BLOCK}))").alias("blocks"))
    placed = (groups.join(blocks, "component").withColumn("block", F.expr("int(pmod(xxhash64(node), blocks))"))
              .withColumn("other", F.expr("explode(sequence(0, blocks - 1))"))
              .selectExpr("node as doc_id", "component", "least(block, other) as i", "greatest(block, other) as j"))
    links = _sets(stored).join(placed, "doc_id").groupBy("component", "i", "j").applyInPandas(_join_group, "a long, b long")
    components = connected_components(links)
    known = first.join(components, F.col("first") == F.col("node"), "left").selectExpr(
        "n_shingles", "set_key", "coalesce(component, first) as component")
    return (counts.join(known, ["n_shingles", "set_key"], "left")
            .selectExpr("doc_id", "n_shingles", "coalesce(component, doc_id) as component_id"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
