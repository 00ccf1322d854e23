"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.llm.frames import settle
from courtcast.operators.joins import join_lookup
from courtcast.sources.folders import scratch_scope


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two node columns. The number of iterations is logarithmic in component size.
    Neighbours are only aggregated and joined, so a high-degree node's adjacency list is never
    collected in one task.
    """
    src, dst = edges.columns
    oriented_cols = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    with scratch_scope() as retain:
        edges = settle(edges.select(*oriented_cols).where("node > root").distinct())
        while not _is_star_forest(edges):
            edges = settle(_small_star(settle(_large_star(edges))))
        return retain(edges)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    joined = join_lookup(edges, _min_neighbours(edges).toDF("root", "lowest"), ["root"])
    return joined.select("node", F.coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    star_edges = join_lookup(edges, _min_neighbours(edges), ["node"])
    star_edges = star_edges.select(F.explode(F.array("node", "root")), "lowest").toDF(
        "node", "root"
    )
    return star_edges.where("node > root").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_upper", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_upper").alias("is_upper"), F.count("*").alias("n")
    )
    return degrees.where("is_upper = 1 AND n > 1").count() == 0
