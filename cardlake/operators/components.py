"""Connected components of linked ids.

Links are rewritten round by round into stars around the smallest id of each
component (alternating "large star" and "small star" steps): first every node
hands its smallest neighbour to its larger neighbours, then to its smaller
ones.  Chains shorten by half each round, so the rounds grow with the
logarithm of the longest chain.  A node with very many links is
pre-aggregated for its minimum, and the join that hands it out has plain
shuffles on both sides, which adaptive execution splits.  Links are
checkpointed to the cluster's shared folder each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def linked_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(node, component) for every id in a link between two different ids.

    ``component`` is the smallest id that the node reaches.  NULL ends and
    links of an id to itself are ignored; no links give an empty result.
    """
    ends = links.select(F.col(left).alias("x"), F.col(right).alias("y"))
    current = (
        ends.where("x != y").select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct().checkpoint()
    )
    before = _signature(current)
    while before[0]:
        turned = current.select(F.col("b").alias("a"), F.col("a").alias("b"))
        smallest = (
            current.unionByName(turned).groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("at"), F.least("a", "b").alias("m")).checkpoint()
        )
        large = current.join(smallest, F.col("b") == F.col("at")).select("a", F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        current = small.unionByName(low.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        after = _signature(current)
        if after == before:
            break
        before = after
    centres = current.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)


def connected_components(links: DataFrame, id_col: str = "id", key_col: str = "key") -> DataFrame:
    """(id, component) where component is the smallest id connected to it through shared keys.

    ``links`` holds (id, key) pairs; ids without any key belong to their own
    component and must be present with a NULL key.  Each key links its ids to
    the smallest of them, so a key shared by very many ids stays a star.
    """
    pairs = links.select(F.col(id_col).alias("id"), F.col(key_col).alias("key")).distinct().checkpoint()
    first = pairs.where("key IS NOT NULL").groupBy("key").agg(F.min("id").alias("first")).checkpoint()
    found = linked_components(pairs.join(first, "key").select("id", "first"), "id", "first")
    return (
        pairs.select("id").distinct().join(found, F.col("id") == F.col("node"), "left")
        .select(F.col("id").alias(id_col), F.coalesce("component", "id").alias("component"))
    )
