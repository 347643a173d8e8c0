"""Distributed connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). No step increases
the edge count, and the number of iterations grows only logarithmically with component size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tablefeed.llm.stages import stage
from tablefeed.plans import lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the ``root`` (smallest node) of its component. Roots themselves have no row.

    ``edges`` has the integer columns left and right. Self-loops and duplicate edges are ignored. Neighbours
    are aggregated to their minimum and never collected, so high-degree nodes are not a bottleneck.
    """
    links = edges.select(
        F.greatest("left", "right").alias("node"),
        F.least("left", "right").alias("root"),
    )
    links = stage(links.filter(F.col("node") != F.col("root")).distinct())
    while True:
        links, large_star_changes = _run_star_step(_symmetrize_edges(links), large=True)
        links, small_star_changes = _run_star_step(links, large=False)
        if not large_star_changes and not small_star_changes:
            return links


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(
        edges.select(F.col("root").alias("node"), F.col("node").alias("root"))
    )


def _run_star_step(edges: DataFrame, large: bool) -> tuple[DataFrame, int]:
    """Connect each node's larger (large-star) or smaller (small-star) neighbours to its neighbourhood's minimum.

    Returns the new edges and the number of them that changed.
    """
    node = F.col("node")
    neighbour = F.col("root")
    min_node = F.col("least")
    minima = edges.groupBy(node).agg(F.least(F.min(neighbour), node).alias("least"))
    if large:
        joined = lookup(edges.filter(neighbour > node), minima, ["node"])
        is_changed = min_node != node
        child = neighbour
    else:
        joined = lookup(edges, minima, ["node"])
        is_changed = min_node != neighbour
        child = F.when(is_changed, neighbour).otherwise(node)
    observation = Observation()
    new_edges = joined.groupBy(child.alias("node"), min_node.alias("root")).agg(
        F.max(is_changed).alias("moved")
    )
    staged = stage(
        new_edges.observe(observation, F.count_if("moved").alias("moved")).drop("moved")
    )
    return staged, observation.get["moved"]
