"""Connected components using the large-star/small-star algorithm (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.operators.joins import lookup_join
from salescope.sources.storage import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the minimum of its component.

    Root nodes are omitted. Each iteration preserves the components, never increases the edge
    count, salts high-degree nodes, and is materialized to shared storage.
    """
    edges = _materialize_edges(edge_list)
    while not _is_star_forest(edges):
        edges = _materialize_edges(_small_star(_large_star(edges), edges))
    return edges.toDF("node", "root")


def _materialize_edges(edge_list: DataFrame) -> DataFrame:
    edges = edge_list.toDF("one", "other").filter(F.col("one") != F.col("other"))
    canonical_edges = edges.select(
        F.greatest("one", "other"), F.least("one", "other")
    ).toDF("high", "low")
    return materialize(canonical_edges.distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbors = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    joined_df = lookup_join(edges, min_neighbors, ["low"], "left", ["high"])
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame, sample_source_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    joined_df = lookup_join(
        edges, min_neighbors, ["high"], "inner", ["low"], sample_from=sample_source_df
    )
    source_node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined_df.select(source_node, "lowest")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbor has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("n") > 1)).isEmpty()
