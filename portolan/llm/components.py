"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from portolan.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected ``edges`` (a, b).

    A component is named by its smallest node. Alternates two steps until nothing
    changes: every node links its larger neighbours to its smallest neighbour, then
    its smaller neighbours. No node's neighbours are gathered; a node with very many
    of them only needs their minimum. Links of a node to itself and nulls are ignored.
    """
    links = stored(edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                   .filter("a is not null and b is not null and high > low").distinct(), "links")
    before = None
    while (now := _digest(links)) != before:
        before = now
        both = links.union(links.select("low", "high")).toDF("node", "near")
        least = both.groupBy("node").agg(F.min("near").alias("least"))
        outer = (both.join(least, "node").filter("near > node")
                 .select(F.col("near").alias("high"), F.least("node", "least").alias("low")).distinct())
        least = outer.groupBy("high").agg(F.min("low").alias("least"))
        inner = outer.join(least, "high").filter("low > least").select("low", "least")
        links = stored(inner.union(least).toDF("high", "low").distinct(), "links")
    return links.toDF("node", "component").union(links.select("low", "low").distinct())


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())
