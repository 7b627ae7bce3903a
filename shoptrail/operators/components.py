"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in chain length, the edge count never grows, and no step collects a node's
adjacency list, so high-degree nodes do not cause skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least

from shoptrail.operators.joins import join_dimension
from shoptrail.workspace import materialize

# The paper takes one hop per large-star step. Extra hops preserve the components and reduce the iteration count.
_HOPS = 3


def _lowest_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with its lowest neighbour, for up to ``_HOPS`` hops."""
    neighbours = _lowest_neighbours(edges, "low")
    for _ in range(_HOPS):
        edges = join_dimension(edges, neighbours, "low", "left").select(
            "high", coalesce("lowest", "low").alias("low")
        )
    return edges.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its lower neighbours to its lowest neighbour."""
    joined = join_dimension(edges, _lowest_neighbours(edges, "high"), "high")
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    node_status = endpoints.groupBy("node").agg(
        expr("bool_or(is_high) AND count(*) > 1").alias("unsettled")
    )
    return node_status.filter("unsettled").isEmpty()


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, identified by the component's lowest node.

    The lowest node of each component and isolated nodes are omitted from the result.
    """
    ordered = pairs.select(
        greatest(*pairs.columns).alias("high"), least(*pairs.columns).alias("low")
    )
    edges = materialize(ordered.filter("high > low").distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialize(_large_star(edges), "links")
        edges = materialize(_small_star(edges), "links")
    return edges.selectExpr("high AS node", "low AS component")
