"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.core.frames import join_lookup
from rowtide.core.scratch import iterate_materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (``high``, ``low``) with high > low, link every node to the minimum node of its component.

    Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014), so the number of iterations is logarithmic in the path length. Each step is a min
    aggregation and a join, so a node's neighbours are never collected in a single task.
    """

    def contract_edges(edges: DataFrame) -> DataFrame:
        min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
        large_star = join_lookup(edges, min_neighbours, "low").selectExpr(
            "high", "coalesce(least, low) AS low"
        )
        min_neighbours = large_star.groupBy("high").agg(F.min("low").alias("least"))
        small_star = join_lookup(large_star, min_neighbours, "high").selectExpr(
            "if(low = least, high, low) AS high", "least AS low"
        )
        return small_star.distinct()

    def has_converged(edges: DataFrame) -> bool:
        endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, points_down)")
        degrees = endpoints.groupBy("node").agg(
            F.max("points_down").alias("points_down"), F.count("*").alias("links")
        )
        return degrees.where("points_down = 1 AND links > 1").isEmpty()

    return next(
        filter(
            has_converged,
            iterate_materialized(
                edges.select("high", "low").distinct(), contract_edges
            ),
        )
    )
