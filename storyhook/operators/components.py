"""Connected components of a graph that fits on no single machine.

Two steps alternate until neither changes an edge. The large-star step links
the larger neighbours of every node to its smallest neighbour, the small-star
step does the same with the smaller ones. Both keep the components as they
are, and together they turn each into a star around its smallest node in a
number of steps that grows with the logarithm of a chain's length, whatever
the order of its ids.

Every round is written to the shared folder and read back, so plans and size
estimates start afresh and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyhook.session import run_dir


def connected_components(membership: DataFrame) -> DataFrame:
    """``(event_id, cluster_id)`` for every event of ``membership``
    ``(event_id, url)``: events that share a URL are connected.
    ``cluster_id`` is the smallest event id of the component."""
    # A URL links its events to the smallest of them, not to each other.
    smallest = membership.groupBy("url").agg(F.min("event_id").alias("first"))
    edges = membership.join(smallest, "url").select(F.col("event_id").alias("a"), F.col("first").alias("b"))
    return edge_components(edges).select(F.col("node").alias("event_id"), F.col("component").alias("cluster_id"))


def edge_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` ``(a, b)``, which may
    repeat, be in either order or join a node with itself. ``component`` is
    the smallest node that can be reached."""
    folder = run_dir(edges.sparkSession, "components")
    current = _stored(edges.select("a", "b").distinct(), f"{folder}/edges")
    nodes = current.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    state, step = None, 0
    links = current.where("a != b")
    while (now := _fingerprint(links)) != state:
        state, step = now, step + 1
        links = _stored(_small_star(_large_star(links)), f"{folder}/round-{step}")
    parents = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent"))
    return nodes.join(parents, "node", "left").select("node", F.coalesce("parent", "node").alias("component"))


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fingerprint(links: DataFrame) -> tuple:
    """Equal for equal sets of edges, whatever their order."""
    total = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(links.agg(F.count("*"), total).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a")).toDF("node", "other")
    smallest = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("smallest"))
    return both.where("other > node").join(smallest, "node").select(F.col("other").alias("a"), F.col("smallest").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    smallest = down.groupBy("node").agg(F.min("other").alias("smallest"))
    moved = down.join(smallest, "node").where("other != smallest").select(F.col("other").alias("a"), F.col("smallest").alias("b"))
    return moved.union(smallest.select("node", "smallest")).distinct()
