"""Collaboration graph of artists: connected components.

Two artists are linked when one catalog row credits both. Instead of the
clique of all pairs on a row, each credited artist is linked to the row's
smallest artist id (a star): the components are the same and the edge count
is linear in the credits, however many artists one row lists.

Components are found by star contraction: each round replaces links by links to
the smallest neighbour, first for every larger neighbour of a node, then for
every smaller one. The links shrink to one star around each component's smallest
node in about log^2 rounds, whatever the shape of the graph, and no task ever
holds a component. The links are checkpointed each round to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def star_edges(track_artists: DataFrame) -> DataFrame:
    """Undirected star edges (src, dst), both directions, self-loops dropped."""
    hub = track_artists.groupBy("track_id").agg(F.min("artist_id").alias("_hub"))
    spokes = track_artists.join(hub, "track_id").where(F.col("artist_id") != F.col("_hub"))
    one = spokes.select(F.col("artist_id").alias("src"), F.col("_hub").alias("dst"))
    return one.unionByName(one.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("a", "b").union(links.select("b", "a")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return (both.join(least, "node").where("other > node")
            .select(F.col("other").alias("a"), F.col("least").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    least = down.groupBy("node").agg(F.min("other").alias("least"))
    hung = down.join(least, "node").where("other <> least").select(F.col("other").alias("a"), F.col("least").alias("b"))
    return hung.union(least.select(F.col("node").alias("a"), F.col("least").alias("b"))).distinct()


def star_links(links: DataFrame) -> DataFrame:
    """(a, b): every node `a` that is not the smallest of its component, with
    that smallest node `b`. `links` has the columns a and b of one orderable
    type; loops and repeated links do not matter."""
    checkpoint_root(links.sparkSession)
    links = links.where("a <> b").distinct().checkpoint()
    before = None
    while True:
        links = _small_star(_large_star(links)).checkpoint()
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links
        before = state


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component) with component the smallest id of the node's component."""
    stars = star_links(edges.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    return nodes.select("id").join(stars.toDF("id", "component"), "id", "left").withColumn(
        "component", F.coalesce("component", "id"))


def collaboration_components(artists: DataFrame, track_artists: DataFrame) -> DataFrame:
    """One row per artist: (artist_id, component_id, component_size)."""
    nodes = artists.select(F.col("artist_id").alias("id"))
    comp = connected_components(nodes, star_edges(track_artists))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("id").alias("artist_id"), F.col("component").alias("component_id"), "component_size")
