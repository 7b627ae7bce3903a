"""Weighted PageRank: the stationary distribution of a random walk with restarts."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, lit

from shoptrail.operators.joins import join_dimension
from shoptrail.runtime import get_shuffle_partitions, shuffling_into
from shoptrail.workspace import materialize, materialize_bucketed

CHECKPOINT_INTERVAL = 6
# Nodes with more outgoing edges than this are salted (the ``lane`` column) to spread their edges across buckets.
LINKS_PER_LANE = 100_000
# Each task keeps one partial sum per target node. Smaller tasks would shuffle more partial sums in every iteration.
LINKS_PER_TASK = 4_000_000

_SALTED_SOURCE_KEY = ["source", "lane"]


def _build_transitions(edges: DataFrame, outflows: DataFrame) -> DataFrame:
    """Compute each edge's transition probability (``share``), bucketed so that iterations never shuffle the edges.

    Every node also gets a zero-probability self-loop, which is its only edge with ``outflow`` and ``lanes`` set.
    The self-loop keeps the node in each iteration's output, so an iteration needs only one join.
    """
    weighted = join_dimension(edges, outflows, "source").selectExpr(
        "source",
        "pmod(xxhash64(target), lanes) AS lane",
        "target",
        "weight / outflow AS share",
    )
    self_loops = outflows.selectExpr(
        "source", "0L AS lane", "source AS target", "0D AS share", "outflow", "lanes"
    )
    transitions = weighted.unionByName(self_loops, allowMissingColumns=True)
    return materialize_bucketed(
        transitions,
        "transitions",
        _SALTED_SOURCE_KEY,
        get_shuffle_partitions(edges.sparkSession),
    )


def _propagate_scores(
    transitions: DataFrame, scores: DataFrame, restart: float, damping: float
) -> DataFrame:
    """Propagate scores along the edges for one iteration, keeping the old scores in ``previous``."""
    salted_scores = scores.selectExpr(
        "source", "explode(sequence(0, lanes - 1)) AS lane", "score"
    )
    contributions = transitions.join(
        salted_scores.hint("shuffle_hash"), _SALTED_SOURCE_KEY
    )
    return contributions.groupBy(col("target").alias("source")).agg(
        expr(f"{restart!r}D + {damping!r}D * sum(score * share) AS score"),
        expr("max(score) FILTER (WHERE outflow IS NOT NULL) AS previous"),
        expr("max(outflow) AS outflow"),
        expr("max(lanes) AS lanes"),
    )


def _iterate_until_converged(
    transitions: DataFrame, outflows: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Run power iteration from uniform scores until they converge to within ``tolerance``."""
    scores = outflows.selectExpr("*", "1D AS score", "0D AS previous")
    restart = 0.0
    while True:
        stats = scores.selectExpr(
            "count(*) AS nodes",
            "sum(score) AS total",
            "sum(if(outflow > 0, score, 0)) AS movable",
            "max(abs(score - previous)) AS change",
        ).first()
        if stats.nodes == 0 or stats.change <= restart * tolerance / (2 + tolerance):
            return scores.select(
                col("source").alias("node"),
                (col("score") / lit(stats.total)).alias("score"),
            )
        restart = (stats.total - damping * stats.movable) / stats.nodes
        for _ in range(CHECKPOINT_INTERVAL):
            scores = _propagate_scores(transitions, scores, restart, damping)
        scores = materialize(scores, "walk")


def compute_pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the PageRank ``score`` of every ``node``, given edges with ``source``, ``target`` and ``weight``.

    With probability ``damping``, the walk follows an edge chosen in proportion to its weight. Otherwise, and
    always at a dangling node, it restarts at a uniformly random node. The scores sum to 1, and each has a
    relative error of at most ``tolerance``. This is guaranteed: if an iteration changes no score by more than a
    fraction e of the restart term, every score is within that fraction of the fixed point for this term, and
    normalising at most doubles the error. The partition count scales with the graph to keep task size bounded.
    """
    weights = nodes.selectExpr("node AS source", "0 AS weight").unionByName(
        edges.select("source", "weight")
    )
    n_salts = ceil(count("*") / LINKS_PER_LANE).alias("lanes")
    spark = edges.sparkSession
    with shuffling_into(
        spark,
        max(get_shuffle_partitions(spark), math.ceil(weights.count() / LINKS_PER_TASK)),
    ):
        outflows = materialize(
            weights.groupBy("source").agg(F.sum("weight").alias("outflow"), n_salts),
            "outflows",
        )
        return _iterate_until_converged(
            _build_transitions(edges, outflows), outflows, damping, tolerance
        )
