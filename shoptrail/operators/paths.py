"""Mine frequent contiguous subsequences (paths), with no limit on path or sequence length.

Events are assigned a global row number and packed into segments of bounded size, so even a very long sequence is
distributed across tasks. Each pass doubles the maximum path length and extends only those occurrences whose
prefix is frequent.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    flatten,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from shoptrail.operators.joins import join_dimension
from shoptrail.operators.ranking import with_global_row_number
from shoptrail.operators.sets import union_all
from shoptrail.runtime import get_shuffle_partitions
from shoptrail.workspace import materialize, materialize_bucketed

SEGMENT_EVENTS = 1024

_INITIAL_PATH_LENGTH = 3


def _build_segments(events: DataFrame, key: Sequence[str], item_col: str) -> DataFrame:
    """Collect each key's ``items`` per ``block`` of the global order, flagging the block boundaries they touch."""
    numbered = with_global_row_number(
        events.select(*key, "second", item_col), [*key, "second", item_col], "place"
    )
    offset = col("place") % SEGMENT_EVENTS
    return numbered.groupBy(
        *key, expr(f"place div {SEGMENT_EVENTS}").alias("block")
    ).agg(
        sort_array(collect_list(struct("place", item_col)))[item_col].alias("items"),
        (F.min(offset) == 0).alias("opens"),
        (F.max(offset) == SEGMENT_EVENTS - 1).alias("closes"),
    )


def _runs(segments: DataFrame, key: Sequence[str], max_length: int) -> DataFrame:
    """Return the sliding window (``run``) of up to ``max_length`` items that starts at each event, within its key."""
    prev_blocks = expr(
        f"explode(sequence(block - {math.ceil(max_length / SEGMENT_EVENTS)}, block - 1))"
    )
    lookahead = segments.filter("opens").select(
        *key, struct("block", "items").alias("part"), prev_blocks.alias("block")
    )
    lookahead = lookahead.groupBy(*key, "block").agg(
        flatten(sort_array(collect_list("part"))["items"]).alias("onward")
    )
    extended = segments.join(
        lookahead.hint("shuffle_hash"), [*key, "block"], "left"
    ).selectExpr(
        *key,
        "block",
        "opens OR closes AS cut",
        "concat(items, nvl(onward, array())) AS items",
        "size(items) AS own",
    )
    starts = extended.withColumn("start", explode(sequence(lit(1), "own")))
    return starts.select(
        *key, "block", "cut", F.slice("items", "start", max_length).alias("run")
    )


def _count_support(paths: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count the distinct keys per ``path``. Only keys that may span segments (``cut``) need a shuffle by key."""
    segment_paths = paths.select(*key, "block", "cut", "path").distinct()
    partial_counts = segment_paths.groupBy(
        "path", when(col("cut"), struct(*key)).alias("cut_key")
    ).count()
    return partial_counts.groupBy("path").agg(
        expr("sum(if(cut_key IS NULL, count, 1))").alias("support")
    )


def frequent_paths(
    events: DataFrame, key: Sequence[str], item_col: str, percent: int
) -> DataFrame:
    """Return each frequent ``path`` of two or more consecutive items, with its ``support``.

    A path is frequent if it occurs in at least ``percent`` percent of the keys, and in at least two keys.
    Each key's events are ordered by ``second`` and then by item.
    """
    n_buckets = get_shuffle_partitions(events.sparkSession)
    segments = materialize_bucketed(
        _build_segments(events, key, item_col), "segments", [*key, "block"], n_buckets
    )
    min_support = max(2, -(-segments.select(*key).distinct().count() * percent // 100))
    results = []
    prefix_length = 1
    max_length = _INITIAL_PATH_LENGTH
    frontier = None
    while frontier is None or not frontier.isEmpty():
        runs = _runs(segments, key, max_length).filter(size("run") > prefix_length)
        if frontier is not None:
            runs = join_dimension(
                runs.withColumn("path", F.slice("run", 1, prefix_length)),
                frontier,
                "path",
                "left_semi",
            )
        paths = runs.withColumn(
            "length", explode(sequence(lit(prefix_length + 1), size("run")))
        )
        support_counts = _count_support(
            paths.withColumn("path", F.slice("run", 1, "length")), key
        )
        results.append(
            materialize(support_counts.filter(col("support") >= min_support), "paths")
        )
        prefix_length, max_length, frontier = (
            max_length,
            2 * max_length,
            results[-1].filter(size("path") == max_length).select("path"),
        )
    return union_all(results)
