"""Connected components by contraction."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph given as ``a, b`` links.

    Returns ``node, component`` for every linked node, where a component is
    named by one of its nodes. Each round, every node moves to the neighbour (or
    itself) whose hash is least, with a new hash per round, and links between
    moved nodes go on to the next round. The number of nodes falls by a constant
    factor a round, so long chains take logarithmically many rounds and all
    rounds together handle little more than the first. Nodes may have any type
    that can be compared. Links to null and from a node to itself are ignored.
    """
    checkpoint_root(links.sparkSession)
    links = links.where("a is not null and b is not null and a != b").select("a", "b").distinct().checkpoint()
    moves: list[DataFrame] = []
    while not links.isEmpty():
        turn = F.lit(len(moves))
        ranked = lambda c: F.struct(F.xxhash64(c, turn).alias("rank"), F.col(c).alias("node"))
        both = links.select("a", ranked("b").alias("to")).union(links.select(F.col("b"), ranked("a")))
        moved = (both.groupBy(F.col("a").alias("node")).agg(F.min("to").alias("to"))
                 .select("node", F.least("to", ranked("node"))["node"].alias("next")).checkpoint())
        moves.append(moved)
        to_a = moved.select(F.col("node").alias("a"), F.col("next").alias("next_a"))
        to_b = moved.select(F.col("node").alias("b"), F.col("next").alias("next_b"))
        links = (links.join(to_a, "a").join(to_b, "b").where("next_a != next_b")
                 .select(F.least("next_a", "next_b").alias("a"), F.greatest("next_a", "next_b").alias("b"))
                 .distinct().checkpoint())
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))

    def follow(later: DataFrame, earlier: DataFrame) -> DataFrame:
        ends = later.select(F.col("node").alias("next"), "component")
        return earlier.join(ends, "next", "left").select("node", F.coalesce("component", "next").alias("component"))

    last = moves[-1].select("node", F.col("next").alias("component"))
    return reduce(follow, reversed(moves[:-1]), last)
