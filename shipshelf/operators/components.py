"""Connected components of a graph given as a table of edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from shipshelf.operators.joins import lookup_join
from shipshelf.sources.folders import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its component. Roots themselves get no row.

    ``edges`` has two columns, in either order. The large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), alternate until every component is a star. The edge
    count never grows, long paths shrink geometrically, and adjacency lists are never collected.
    """
    oriented_edges = edges.select(
        greatest(*edges.columns).alias("high"), least(*edges.columns).alias("low")
    )
    oriented_edges = materialize(
        oriented_edges.filter(col("high") != col("low")).distinct()
    )
    while not _has_converged(oriented_edges):
        oriented_edges = materialize(_small_star(_large_star(oriented_edges)))
    return oriented_edges.select(col("high").alias("node"), col("low").alias("root"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour, if that is smaller than the node."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, ["low"]).select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    edges_with_min = lookup_join(edges, _min_neighbours(edges), ["high"], "inner")
    return edges_with_min.select(
        new_high.alias("high"), col("least").alias("low")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every component is a star, i.e. every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("has_lesser"), count("*").alias("degree")
    )
    return degrees.filter((col("has_lesser") == 1) & (col("degree") > 1)).isEmpty()
