"""Approximate nearest neighbours by largest inner product, on pruned graphs.

Vectors are dealt into shards of bounded size, and each shard gets a directed graph. For
every vector a greedy search over the graph so far proposes neighbours; relaxed distance
pruning then drops a neighbour if another kept one is clearly closer to it, which leaves
edges in diverse directions. A query walks each shard's graph with a beam of candidates, and the
shards' best are ranked together.

Inner products become distances by one more component that gives all vectors of a shard the
same norm. Copies of a vector are one node with all their ids, so ties come out whole.

Defined results: vectors that are null, zero or hold null or non-finite components take no
part; vectors meet only those of their own length; repeated ids count once each row; an
empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.session import materialize

SHARD = 8192
BLOCK = 1024
DEGREE = 28
BEAM = 96
RELAX = 1.2
STEP = 256


class Graph:
    """Nodes' vectors and up to ``DEGREE`` outgoing edges each (-1: none)."""

    def __init__(self, nodes: np.ndarray, edges: np.ndarray, entry: int) -> None:
        self.nodes, self.edges, self.entry = nodes, edges, entry

    @classmethod
    def build(cls, nodes: np.ndarray) -> Graph:
        count, chance = len(nodes), np.random.default_rng(0)
        edges = chance.integers(0, count, (count, min(DEGREE, count))).astype(np.int32)
        edges[edges == np.arange(count)[:, None]] = -1
        graph = cls(nodes, edges, int(np.argmin(((nodes - nodes.mean(0)) ** 2).sum(1))))
        order = chance.permutation(count)
        for start in range(0, count, STEP):
            points = order[start:start + STEP]
            found, _ = graph.search(nodes[points], BEAM)
            graph.edges[points] = graph._prune(points, np.hstack([found, graph.edges[points]]))
            graph._reverse(points)
        return graph

    def _reverse(self, points: np.ndarray) -> None:
        """Offer every new edge to its other end, pruning there as well."""
        ends, starts = self.edges[points].ravel(), np.repeat(points, self.edges.shape[1])
        starts, ends = starts[ends >= 0], ends[ends >= 0]
        order = np.argsort(ends, kind="stable")
        starts, ends = starts[order], ends[order]
        targets, first, sizes = np.unique(ends, return_index=True, return_counts=True)
        offered = np.full((len(targets), sizes.max(initial=0)), -1, np.int64)
        rows = np.repeat(np.arange(len(targets)), sizes)
        offered[rows, np.arange(len(ends)) - np.repeat(first, sizes)] = starts
        for at in range(0, len(targets), STEP):
            some = targets[at:at + STEP]
            self.edges[some] = self._prune(some, np.hstack([self.edges[some], offered[at:at + STEP]]))

    def _prune(self, points: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Keep close candidates of each point unless a kept one is closer to them by ``RELAX``."""
        candidates = np.sort(candidates, axis=1)
        candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
        candidates[candidates == points[:, None]] = -1
        vectors = self.nodes[candidates]
        norms = np.einsum("bkd,bkd->bk", vectors, vectors)
        own = self.nodes[points]
        far = norms + (own ** 2).sum(1)[:, None] - 2 * np.einsum("bkd,bd->bk", vectors, own)
        between = norms[:, :, None] + norms[:, None, :] - 2 * vectors @ vectors.transpose(0, 2, 1)
        left = np.where(candidates < 0, np.inf, far)
        rows, kept = np.arange(len(points)), np.full((len(points), self.edges.shape[1]), -1, np.int32)
        for k in range(kept.shape[1]):
            best = left.argmin(1)
            some = np.isfinite(left[rows, best])
            if not some.any():
                break
            kept[some, k] = candidates[rows, best][some]
            left[RELAX ** 2 * between[rows, best] <= far] = np.inf
            left[rows, best] = np.inf
        return kept

    def search(self, queries: np.ndarray, beam: int, expand: int = 4) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest nodes that a greedy walk finds for each query, -1 where fewer."""
        count, rows = len(queries), np.arange(len(queries))[:, None]
        found = np.full((count, beam), -1, np.int64)
        far, open_ = np.full((count, beam), np.inf, np.float32), np.zeros((count, beam), bool)
        found[:, 0], far[:, 0], open_[:, 0] = self.entry, ((queries - self.nodes[self.entry]) ** 2).sum(1), True
        seen = np.zeros((count, len(self.nodes) + 1), bool)  # the last column stands for no node
        seen[:, self.entry] = seen[:, -1] = True
        squares = (self.nodes ** 2).sum(1)
        own = (queries ** 2).sum(1)[:, None]
        while open_.any():
            nearest = np.argsort(np.where(open_, far, np.inf), axis=1)[:, :expand]
            chosen = np.where(open_[rows, nearest], found[rows, nearest], -1)
            open_[rows, nearest] = False
            new = np.where(chosen[:, :, None] >= 0, self.edges[chosen], -1).reshape(count, -1)
            new.sort(axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            new[seen[rows, new]] = -1
            seen[rows, new] = True
            distance = own + squares[new] - 2 * np.einsum("bkd,bd->bk", self.nodes[new], queries)
            far = np.hstack([far, np.where(new < 0, np.inf, distance)])
            found, open_ = np.hstack([found, new]), np.hstack([open_, new >= 0])
            best = np.argpartition(far, beam - 1, axis=1)[:, :beam]
            found, far, open_ = found[rows, best], far[rows, best], open_[rows, best]
        return found, far


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), np.float32)


def build_index(vectors: DataFrame, shard_size: int = SHARD) -> tuple[DataFrame, int]:
    """One stored row per shard of ``vec_id, embedding, dims``, and the number of shards."""
    shards = max(1, -(-vectors.count() // shard_size))

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        unique, node = np.unique(_matrix(rows.embedding), axis=0, return_inverse=True)
        squares = (unique.astype(np.float64) ** 2).sum(1)
        level = np.hstack([unique, np.sqrt(squares.max() - squares)[:, None]]).astype(np.float32)
        graph, order = Graph.build(level), np.argsort(node.ravel(), kind="stable")
        return pd.DataFrame({"dims": [key[0]], "shard": [key[1]], "nodes": [level.tobytes()], "edges": [graph.edges.tobytes()],
                             "entry": [graph.entry], "ids": [rows.vec_id.to_numpy(np.int64)[order].tobytes()],
                             "sizes": [np.bincount(node.ravel()).astype(np.int64).tobytes()]})

    index = (vectors.withColumn("shard", F.expr(f"int(pmod(xxhash64(vec_id), {shards}))")).groupBy("dims", "shard")
             .applyInPandas(build, "dims int, shard int, nodes binary, edges binary, entry int, ids binary, sizes binary"))
    return materialize(index, "graphs"), shards


def search_index(index: DataFrame, shards: int, queries: DataFrame, top: int, beam: int = BEAM) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``top`` neighbours found for each query."""
    blocks = max(1, -(-queries.count() // BLOCK))

    def block(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"dims": [key[0]], "block": [key[1]], "query_ids": [rows.vec_id.to_numpy(np.int64).tobytes()],
                             "queries": [_matrix(rows.embedding).tobytes()]})

    def search(pair: pd.DataFrame) -> pd.DataFrame:
        row = pair.iloc[0]
        nodes = np.frombuffer(row.nodes, np.float32).reshape(-1, row.dims + 1)
        graph = Graph(nodes, np.frombuffer(row.edges, np.int32).reshape(len(nodes), -1), row.entry)
        ids, sizes = np.frombuffer(row.ids, np.int64), np.frombuffer(row.sizes, np.int64)
        first = np.cumsum(sizes) - sizes
        queries, out = np.frombuffer(row.queries, np.float32).reshape(-1, row.dims), []
        query_ids = np.frombuffer(row.query_ids, np.int64)
        for start in range(0, len(queries), STEP):
            some = queries[start:start + STEP]
            for query_id, query, near in zip(query_ids[start:], some, graph.search(np.pad(some, ((0, 0), (0, 1))), max(beam, 2 * top))[0]):
                near = near[near >= 0]
                scores = nodes[near, :-1].astype(np.float64) @ query.astype(np.float64)
                # More copies of one vector than places are never needed, and one may be the query itself.
                members = [(score, vec_id) for score, node in zip(scores.tolist(), near)
                           for vec_id in ids[first[node]:first[node] + min(sizes[node], top + 1)].tolist() if vec_id != query_id]
                members.sort(key=lambda member: (-member[0], member[1]))
                out += [(query_id, vec_id, score) for score, vec_id in members[:top]]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    packed = (queries.withColumn("block", F.expr(f"int(pmod(xxhash64(vec_id), {blocks}))")).groupBy("dims", "block")
              .applyInPandas(block, "dims int, block int, query_ids binary, queries binary"))
    pairs = packed.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).join(index, ["dims", "shard"])
    found = pairs.groupBy("dims", "shard", "block").applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(spark: SparkSession, sf_dir: str, every: int = 20, top: int = 20) -> DataFrame:
    """The nearest vectors of each query, the queries being the ids divisible by ``every``."""
    sound = "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = float('inf')) and exists(embedding, x -> x <> 0)"
    vectors = (spark.read.parquet(f"{sf_dir}/embeddings.parquet").where("vec_id is not null").where(sound)
               .selectExpr("vec_id", "embedding", "size(embedding) as dims"))
    index, shards = build_index(vectors)
    return search_index(index, shards, vectors.where(F.col("vec_id") % every == 0), top)
