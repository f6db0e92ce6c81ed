"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipledger.llm.rows import salted_join
from clipledger.llm.scratch import materialize


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``raw_edges`` must have two columns of the same orderable type. Duplicate edges, self-loops and edges with a null
    endpoint are ignored. The number of iterations is logarithmic in component size, and each one is materialized.
    Neighbours are never collected into lists, so there is no limit on node degree.
    """
    edges = _to_canonical_edges(raw_edges)
    steps = cycle((_large_star, _small_star))
    while not _is_star_forest(nodes := _compute_neighbour_stats(edges)):
        edges = _to_canonical_edges(next(steps)(edges, nodes))
    return edges.toDF("node", "root")


def _to_canonical_edges(raw_edges: DataFrame) -> DataFrame:
    edges = raw_edges.select(
        F.greatest(*raw_edges.columns).alias("high"),
        F.least(*raw_edges.columns).alias("low"),
    )
    return materialize(edges.filter(F.col("high") != F.col("low")).distinct(), "edges")


def _compute_neighbour_stats(edges: DataFrame) -> DataFrame:
    """Count each node's ``smaller`` and ``larger`` neighbours. ``least`` is the minimum of them and the node itself."""
    endpoints = edges.select("low", F.explode(F.array("low", "high")).alias("node"))
    is_high = F.col("node") != F.col("low")
    counts = F.count_if(is_high).alias("smaller"), F.count_if(~is_high).alias("larger")
    return materialize(
        endpoints.groupBy("node").agg(F.min("low").alias("least"), *counts), "nodes"
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood, which may be the node itself."""
    min_neighbours = (
        nodes.filter(F.col("larger") > 0)
        .select("node", "least", "larger")
        .toDF("low", "least", "count")
    )
    return salted_join(
        edges, min_neighbours, "low", spread_by="high", counted=True
    ).select("high", "least")


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = (
        nodes.filter(F.col("smaller") > 0)
        .select("node", "least", "smaller")
        .toDF("high", "least", "count")
    )
    rewired_edges = salted_join(
        edges, min_neighbours, "high", spread_by="low", counted=True
    ).select("low", "least")
    return rewired_edges.union(min_neighbours.select("high", "least"))


def _is_star_forest(nodes: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    return nodes.filter(
        (F.col("smaller") > 0) & (F.col("smaller") + F.col("larger") > 1)
    ).isEmpty()
