"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of steps grows
logarithmically with path length, and no step needs a whole component in a single partition.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlift.runtime import Stager, stage


def find_connected_components(
    edges: DataFrame, stager: Stager = partial(stage, purpose="links")
) -> DataFrame:
    """Given edges between `a` and `b`, map each `node` to `root`, the smallest node in its component.

    Root nodes have no row of their own. `stager` writes the result of each step.
    """
    directed_edges = edges.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    directed_edges = stager(directed_edges.distinct())
    while not _is_star_forest(directed_edges):
        directed_edges = stager(_small_star(_large_star(directed_edges, stager)))
    return directed_edges


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame, stager: Stager) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour.

    All edges of a large component point to one root, which skews the join key. Spark splits a skewed key
    only if neither side is an aggregate, so the minimum neighbours are staged first.
    """
    min_neighbours = stager(
        _get_min_neighbours(edges).withColumnRenamed("node", "root")
    )
    return edges.join(min_neighbours, "root", "left").select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    updated_edges = edges.join(_get_min_neighbours(edges), "node").select(
        F.when(F.col("root") == F.col("least"), F.col("node"))
        .otherwise(F.col("root"))
        .alias("node"),
        F.col("least").alias("root"),
    )
    return updated_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node points to exactly one root and no root has an outgoing edge."""
    endpoints = edges.unpivot([], ["node", "root"], "end", "id")
    degrees = endpoints.groupBy("id").agg(
        F.count_if(F.col("end") == "node").alias("as_node"),
        F.count("*").alias("in_all"),
    )
    return degrees.filter((F.col("as_node") > 0) & (F.col("in_all") > 1)).isEmpty()
