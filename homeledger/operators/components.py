"""Compute the connected components of a graph from its edge list.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). Each iteration merges every vertex into a nearby vertex with a low pseudo-random
rank. The graph shrinks by a constant factor each time, so even long chains converge in a logarithmic
number of iterations. High-degree vertices are handled by partial aggregation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger.operators.skew import join_summary
from homeledger.sources.scratch import ScratchSpace, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``vertex`` of the ``(source, target)`` edges to a ``component``, identified by a member vertex.

    Self-loops are ignored.
    """
    spark, mappings = edges.sparkSession, []
    scratch = ScratchSpace(spark)
    edges = scratch.keep(_normalize_edges(edges))
    while not mappings or not edges.isEmpty():
        mappings.append(materialize(_find_merge_targets(edges, seed=len(mappings))))
        previous_scratch = scratch
        scratch = ScratchSpace(spark)
        edges = scratch.keep(_contract(edges, mappings[-1]))
        previous_scratch.clear()
    scratch.clear()

    # Compose the mappings in reverse, smallest first, so the largest is joined only once.
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = _relabel(mapping, "component", components)
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    low = F.least("source", "target")
    high = F.greatest("source", "target")
    return (
        edges.filter(low < high)
        .select(low.alias("source"), high.alias("target"))
        .distinct()
    )


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each vertex to its min-rank neighbour, or to that one's min-rank neighbour if it ranks lower still.

    The second hop collapses a star of any size in a single iteration.
    """

    def rank(vertex: str) -> Column:
        return F.struct(
            F.xxhash64(vertex, F.lit(seed)).alias("order"), F.col(vertex).alias("id")
        )

    adjacency = edges.select(
        F.stack(F.lit(2), "source", "target", "target", "source").alias(
            "vertex", "neighbour"
        )
    )
    min_neighbours = adjacency.groupBy("vertex").agg(
        F.min(rank("neighbour"))["id"].alias("neighbour")
    )
    two_hops = join_summary(
        min_neighbours, min_neighbours.toDF("neighbour", "beyond"), ["neighbour"]
    )
    return two_hops.select(
        "vertex", F.least(rank("neighbour"), rank("beyond"))["id"].alias("component")
    )


def _contract(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return _normalize_edges(
        _relabel(_relabel(edges, "source", mapping), "target", mapping)
    )


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    labels = mapping.select(
        F.col("vertex").alias(column), F.col("component").alias("_renamed")
    )
    relabeled = df.join(labels, column, "left").withColumn(
        column, F.coalesce("_renamed", column)
    )
    return relabeled.select(df.columns)
