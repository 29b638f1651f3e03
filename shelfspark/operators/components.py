"""Connected components of a link table, by alternating star contraction.

Every pass rewires links so that each node points at the smallest node it
has seen: the large-star step moves a node's larger neighbours to its
smallest neighbour, the small-star step does the same for the smaller ones.
Chains shorten by about half per pass, so the number of passes follows the
logarithm of the longest chain, whatever order its ids come in. The loop
ends when a pass changes no link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.session import checkpoint_dir


def _star_pass(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step over links (u, v) with u > v."""
    both = links.select(F.col("u").alias("n"), F.col("v").alias("m")).unionByName(
        links.select(F.col("v").alias("n"), F.col("u").alias("m")))
    least = both.groupBy("n").agg(F.min("m").alias("lo")).select("n", F.least("n", "lo").alias("lo"))
    large = (both.where(F.col("m") > F.col("n")).join(least, "n")
             .select(F.col("m").alias("u"), F.col("lo").alias("v")).distinct())
    least = large.groupBy("u").agg(F.min("v").alias("lo"))
    moved = (large.join(least, "u").where(F.col("v") != F.col("lo"))
             .select(F.col("v").alias("u"), F.col("lo").alias("v")))
    return moved.unionByName(least.select("u", F.col("lo").alias("v"))).distinct()


def _state(links: DataFrame) -> tuple:
    """Number of links and an order-free digest of them."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, a: str = "node_a", b: str = "node_b") -> DataFrame:
    """(node, component) for every node that a link joins to another one; the
    component is its smallest node.

    Links with a NULL end and links of a node to itself join nothing and are
    left out; repeated links count once.
    """
    checkpoint_dir(edges.sparkSession)
    links = (edges.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint())
    state = _state(links)
    while state[0]:
        links = _star_pass(links).checkpoint()
        before, state = state, _state(links)
        if state == before:
            break
    return (links.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))
