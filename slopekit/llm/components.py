"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopekit.llm.tables import join_each, settled


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Name each linked node's component by the component's smallest node.

    Alternates between hanging the larger neighbours of every node on its
    smallest neighbour and hanging the smaller ones there, which ends with one
    star for each component after about log(n) rounds. Neighbourhoods are only
    aggregated and joined, never gathered, and nodes with a great share of the
    links are joined without a shuffle, so a node may have any number of links. Links with a null end and links of a node to itself are ignored.

    Returns ``node, component`` for every node with a link to another one.
    """
    edges = settled(
        links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"), F.col(left), F.col(right))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("u") != F.col("v")))
        .select("u", "v")
        .distinct()
    )
    seen = None
    while True:
        state = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
        if state == seen or not state[0]:
            return edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        seen = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n")).select("u", F.least("u", "m").alias("m"), "n")
        large = join_each(both, least, "u", 2 * state[0]).where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n"))
        small = join_each(large, least, "u", 2 * state[0]).where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = settled(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct())
