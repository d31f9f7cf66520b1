"""Connected components of a large undirected graph held as an edge DataFrame.

The alternating large-star / small-star algorithm (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) rewires every edge toward the
smallest node id of its neighbourhood; after O(log n) rounds each component is
a star around its smallest node.  Every round is a pair of joins and
aggregations, so the graph never has to fit on one machine.  Only the round
loop and a count per round run on the driver.  The edge set is checkpointed to
the session's checkpoint folder every round, so the lineage stays short and a
lost executor costs one round, not the whole job.

A star's centre may hold most edges of the graph.  Such hubs are few, whatever
the graph's size, so their minima are broadcast to wherever the edges lie, and
only the edges of other nodes are shuffled by node.  The other minima grow with the
graph and are never broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoframe.session import checkpoint_dir


# A node is a hub when it holds more than this share of all edge ends, so there are fewer hubs than its inverse.
HUB_SHARE = 1e-4


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))


def with_smallest(ends: DataFrame, n_edges: int) -> DataFrame:
    """Add m, the smallest v of each u, without bringing a hub's rows together."""
    smallest = ends.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n"))
    is_hub = F.col("n") > 2 * n_edges * HUB_SHARE
    hubs = F.broadcast(smallest.where(is_hub).select("u", "m"))
    others = ends.join(hubs.select("u"), "u", "left_anti").join(smallest.where(~is_hub).select("u", "m").hint("merge"), "u")
    return ends.join(hubs, "u").unionByName(others)


def _large_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node around u."""
    return (
        with_smallest(_both_ways(edges), n_edges).where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("a"), F.least("m", "u").alias("b")).distinct()
    )


def _small_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    e = with_smallest(edges.select(F.col("a").alias("u"), F.col("b").alias("v")), n_edges)
    return (
        e.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(e.select(F.col("u").alias("a"), F.col("m").alias("b")))
        .where(F.col("a") != F.col("b")).distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): component is the smallest node id connected to node.

    `edges` has columns a and b of one orderable type (self-loops and repeats
    are allowed).  Only nodes that appear in some edge are returned; callers add
    isolated nodes as their own components.
    """
    checkpoint_dir(edges.sparkSession)
    current = edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        # Every step keeps the larger node of an edge in `a`.
        larger = _large_star(current, current.count()).checkpoint()
        step = _small_star(larger, larger.count()).checkpoint()
        changed = step.exceptAll(current).limit(1).count() + current.exceptAll(step).limit(1).count()
        current = step
        if changed == 0:
            break
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    centres = current.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(centres).groupBy("node").agg(F.min("component").alias("component"))
