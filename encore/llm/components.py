"""Connected components by alternating large-star and small-star.

Each step hangs the neighbours of every node on the smallest node it knows
(large-star: the larger neighbours, small-star: the smaller ones), until every
component is a star around its smallest node.  Only edges and one minimum per
node are shuffled, so a hub with millions of neighbours is no group of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import ensure_checkpoint_dir


def _hang(edges: DataFrame) -> DataFrame:
    """Edges (node, other) with ``least``: the node's smallest neighbour."""
    least = edges.groupBy(F.col("node").alias("_node")).agg(F.min("other").alias("least")).checkpoint()
    return edges.join(least, F.col("node") == F.col("_node"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    hung = _hang(both).where("other > node")
    return hung.select(F.col("other").alias("node"), F.least("node", "least").alias("other"))


def _small_star(edges: DataFrame) -> DataFrame:
    hung = _hang(edges)
    return hung.select(
        F.explode(
            F.array(F.struct(F.col("node"), F.col("least").alias("other")), F.struct(F.col("other").alias("node"), F.col("least").alias("other")))
        ).alias("edge")
    ).select("edge.*").where("node <> other")


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every node of an edge; ``component`` is the smallest node reachable.

    Repeated edges, loops and edges with a null end are allowed and change
    nothing; nodes without an edge to another node are left out.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    now = (
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        found = now.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if found == state or found[0] == 0:
            return now.select("node", F.col("other").alias("component"))
        state = found
        large = _large_star(now).distinct().checkpoint()
        now = _small_star(large).distinct().checkpoint()
