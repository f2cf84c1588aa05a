"""Connected components by alternating large-star and small-star passes.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of passes is logarithmic in
path length, the edge count never increases, and a node's neighbours are never collected into a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_skewed
from tillhouse.scratch import materialize


def connected_components(
    input_edges: DataFrame, coalesce_threshold: int = 0
) -> DataFrame:
    """Return ``node, component`` for each node connected to another. A component's id is its minimum node id.

    ``input_edges`` has two columns of non-null node ids, in either order. A pass over at most ``coalesce_threshold``
    edges runs in a single partition, which avoids about a dozen shuffles.
    """

    def materialize_edges(edges: DataFrame) -> DataFrame:
        materialized = materialize(edges)
        return (
            materialized.frame.coalesce(1)
            if materialized.rows <= coalesce_threshold
            else materialized.frame
        )

    node_columns = input_edges.columns
    pairs = input_edges.select(
        F.greatest(*node_columns).alias("high"), F.least(*node_columns).alias("low")
    )
    edges = materialize_edges(pairs.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges):
        edges = materialize_edges(_small_star(materialize_edges(_large_star(edges))))
    node = F.explode(F.array("high", "low")).alias("node")
    return edges.select(node, F.col("low").alias("component")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_min_neighbour = _add_min_neighbour(edges, "low")
    return with_min_neighbour.select(
        "high", F.coalesce("least", "low").alias("low")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return (
        _add_min_neighbour(edges, "high")
        .select(high.alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _add_min_neighbour(edges: DataFrame, join_key: str) -> DataFrame:
    min_neighbours = edges.groupBy(F.col("high").alias(join_key)).agg(
        F.min("low").alias("least")
    )
    return join_skewed(edges, min_neighbours, [join_key], "left")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("is_high").alias("lesser"), F.count("*").alias("all")
    )
    return degrees.filter((F.col("lesser") > 0) & (F.col("all") > 1)).isEmpty()
