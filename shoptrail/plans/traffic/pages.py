"""Page transition, conversion and navigation path metrics.

A *view* is a session action with ``second`` and ``page_id`` columns. Views are ordered by time, then by page.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, expr, size, try_divide

from shoptrail.jobs import job
from shoptrail.operators.paths import frequent_paths
from shoptrail.operators.sequences import consecutive_steps
from shoptrail.sources.actions import SESSION_KEY, read_actions, session_actions
from shoptrail.sources.tasks import DEFAULT_TASK, SessionTask, InvalidTaskError


def count_page_transitions(views: DataFrame) -> DataFrame:
    """Aggregate ``move_count`` and total ``seconds`` by ``from_page`` and ``to_page`` (null for exits)."""
    steps = consecutive_steps(views, SESSION_KEY, "page_id")
    # Every duplicate of a step except the last counts as a zero-duration self-transition.
    transitions = steps.selectExpr(
        "item AS from_page",
        "stack(2, next_item, 1L, seconds_to_next, item, copies - 1, 0L) AS (to_page, moves, seconds)",
    )
    return (
        transitions.filter("moves > 0")
        .groupBy("from_page", "to_page")
        .agg(F.sum("moves").alias("move_count"), F.sum("seconds").alias("seconds"))
    )


def flow_conversion(views: DataFrame, page_flow: Sequence[int]) -> DataFrame:
    """For each consecutive page pair, compute the share of source views that lead directly to the target."""
    pair_literals = dict.fromkeys(
        f"({source}L, {target}L)" for source, target in pairwise(page_flow)
    )
    if not pair_literals:
        raise InvalidTaskError(
            "targetPageFlow needs at least two pages, and every page must be a number"
        )
    page_pairs = views.sparkSession.sql(
        f"VALUES {', '.join(pair_literals)} AS flow(from_page, to_page)"
    )
    transitions = count_page_transitions(views).withColumnRenamed("to_page", "reached")
    counts = (
        page_pairs.join(transitions, "from_page", "left")
        .groupBy("from_page", "to_page")
        .agg(
            expr("coalesce(sum(move_count), 0)").alias("from_views"),
            expr("sum(if(reached = to_page, move_count, 0))").alias("jump_count"),
        )
    )
    return counts.withColumn("conversion_rate", try_divide("jump_count", "from_views"))


@job
def page_flow_conversion(
    spark: SparkSession, data_dir: str, *, task: str = DEFAULT_TASK
) -> DataFrame:
    """Compute single-step conversion rates along the JSON task's ``targetPageFlow``, over all sessions."""
    return flow_conversion(
        session_actions(read_actions(spark, data_dir)),
        SessionTask.from_json(task).page_flow,
    )


@job
def page_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page transition's count, probability and average duration. A null ``to_page`` is an exit."""
    transition_count = col("move_count")
    return count_page_transitions(
        session_actions(read_actions(spark, data_dir))
    ).select(
        "from_page",
        "to_page",
        "move_count",
        (
            transition_count
            / F.sum(transition_count).over(Window.partitionBy("from_page"))
        ).alias("share"),
        (col("seconds") / transition_count).alias("avg_seconds"),
    )


@job
def frequent_page_paths(
    spark: SparkSession, data_dir: str, *, percent: int = 1
) -> DataFrame:
    """Find contiguous page sequences that occur in at least ``percent`` percent of sessions (minimum two sessions)."""
    paths = frequent_paths(
        session_actions(read_actions(spark, data_dir)), SESSION_KEY, "page_id", percent
    )
    return paths.select(
        array_join(col("path").cast("array<string>"), ",").alias("page_flow"),
        size("path").alias("page_count"),
        col("support").alias("session_count"),
    )
