"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b``; the component is its least node.

    Alternates two steps until nothing changes: every node links its larger neighbours to
    its least one, then itself and its smaller neighbours to their least. The number of
    rounds grows with the logarithm of the longest path, not with its length. Neighbourhoods are never gathered: a
    node with very many edges costs a partial minimum per task and a join that can be split.
    """
    links = materialize(edges.selectExpr("greatest(a, b) as a", "least(a, b) as b").where("a <> b").distinct(), "edges")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).selectExpr("a", "least(a, least) as least")
        large = both.join(least, "a").where("b > a").selectExpr("b as a", "least as b").distinct()
        large = materialize(large, "edges")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b <> least").selectExpr("b as a", "least as b").union(least)
        links = materialize(small.distinct(), "edges")
    return links.selectExpr("a as node", "b as component").union(links.selectExpr("b", "b").distinct())
