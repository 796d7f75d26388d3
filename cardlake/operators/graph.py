"""Connected components of member links, with the large-star / small-star
rounds of Kiveris et al., "Connected Components in MapReduce and Beyond"
(SoCC 2014).

Edges are kept as (larger id, smaller id). A large-star round links every
neighbour above a node to the smallest id of that node's neighbourhood; a
small-star round links a node and its smaller neighbours to the smallest of
them. Alternating them converges in a logarithmic number of rounds to one
star per component centred on its smallest id. Every round is a grouped
minimum (combined map-side, so a hub with millions of links is still cheap)
and a join; the edge table is checkpointed each round to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _normalized(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).where(F.col("a") != F.col("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    sym = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    mins = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    # The hash beside the key makes Spark shuffle for the join itself, so that it can split a hub.
    spread = F.xxhash64("u").alias("spread")
    above = sym.where(F.col("v") > F.col("u")).select("*", spread).join(mins.select("*", spread), ["u", "spread"])
    return above.select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    # every edge (a, b) has b < a: b is a smaller neighbour of a
    mins = edges.groupBy("a").agg(F.min("b").alias("m"))
    j = edges.join(mins, "a")
    to_min = j.select(F.col("b").alias("a"), F.col("m").alias("b"))
    self_to_min = mins.select("a", F.col("m").alias("b"))
    return _normalized(to_min.unionByName(self_to_min))


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges(a, b)`` of an undirected graph -> ``(node, component_id)`` for
    every node on an edge, component_id being the smallest node id.

    Rounds repeat until the edge set stops changing, which the algorithm
    guarantees; each round checks that with one job.
    """
    current = _normalized(edges).checkpoint()
    while True:
        nxt = _small_star(_large_star(current)).checkpoint()
        same = nxt.subtract(current).unionByName(current.subtract(nxt)).isEmpty()
        current = nxt
        if same:
            break
    members = current.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component_id"))
    return members.unionByName(roots).distinct()


def holder_owner_links(cards: DataFrame, accounts: DataFrame) -> DataFrame:
    """One link per card whose holder and account owner are both known ids and differ."""
    c = cards.select(F.col("id_conta"), F.col("id_associado").alias("a"))
    o = accounts.select(F.col("id").alias("id_conta"), F.col("id_associado").alias("b"))
    return c.join(o, "id_conta").where(
        F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b"))
    ).select("a", "b")


def shared_access_components(cards: DataFrame, accounts: DataFrame) -> DataFrame:
    comps = connected_components(holder_owner_links(cards, accounts))
    sizes = comps.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component_id").select(
        F.col("node").alias("id_associado"), "component_id", "component_size"
    )
