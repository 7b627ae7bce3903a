"""Skew-tolerant operators for ordered events within a key, such as a session.

A window partitioned by key would sort all rows of a hot key in one task. These operators pre-aggregate
duplicates, process each key by time slice, and then combine the slices using one or two rows from each.
All of them read the event time from the ``second`` column.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    lead,
    lit,
    sort_array,
    struct,
    when,
)

from shoptrail.functions.times import HOUR, to_period_index
from shoptrail.operators.joins import join_dimension
from shoptrail.operators.partitions import partitions_for_scan


def _time_slice(slice_seconds: int = HOUR) -> Column:
    return to_period_index(col("second"), slice_seconds).alias("_slice")


def consecutive_steps(
    events: DataFrame, key_cols: Sequence[str], item_col: str, slice_seconds: int = HOUR
) -> DataFrame:
    """Pair each distinct step of a key with the next step, ordered by time and then item.

    Returns ``item``, ``copies`` (the number of events with the same key, time and item), ``next_item`` and
    ``seconds_to_next``; the last two are null for a key's final step. A slice holds at most one step per second
    and item, so use short slices for high-cardinality items. Task count grows with the input; task size does not.
    """
    num_partitions = partitions_for_scan(events)
    slice_key = [*key_cols, "_slice"]
    sliced = events.select(
        *key_cols, "second", col(item_col).alias("item"), _time_slice(slice_seconds)
    )
    # Shuffle the events only once: the counts, the window and the slice boundaries all reuse this partitioning.
    repartitioned = sliced.repartition(num_partitions, *slice_key)
    steps = repartitioned.groupBy(*slice_key, "second", "item").agg(
        count("*").alias("copies")
    )
    step = struct("second", "item", "copies")

    next_step = lead(step).over(
        Window.partitionBy(*slice_key).orderBy("second", "item")
    )
    within_slices = steps.select(step.alias("step"), next_step.alias("next")).filter(
        "next IS NOT NULL"
    )
    boundaries = steps.groupBy(*slice_key).agg(
        F.min(step).alias("first"), F.max(step).alias("step")
    )
    next_slice_first = lead("first").over(
        Window.partitionBy(*key_cols).orderBy("_slice")
    )
    across_slices = boundaries.repartition(num_partitions, *key_cols).select(
        "step", next_slice_first
    )
    return within_slices.union(across_slices).selectExpr(
        "step.item",
        "step.copies",
        "next.item AS next_item",
        "next.second - step.second AS seconds_to_next",
    )


def attribute_to_latest_label(
    events: DataFrame,
    key_cols: Sequence[str],
    label: Column,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Attribute each event to its key's latest non-null label at or before the event time.

    Ties within a second resolve to the greatest label. Returns ``label`` and a partial count for each entry in
    ``conditions``, to be summed per label. Events before the key's first label are excluded.
    """
    counts = [count_if(condition).alias(name) for name, condition in conditions.items()]
    # Aggregating to one row per second bounds the slice size regardless of label cardinality.
    per_second = (
        events.groupBy(*key_cols, "second")
        .agg(F.max(label).alias("label"), *counts)
        .select("*", _time_slice())
    )
    timestamped_label = when(isnotnull("label"), struct("second", "label"))
    labelled = per_second.withColumn(
        "_latest",
        F.max(timestamped_label).over(
            Window.partitionBy(*key_cols, "_slice").orderBy("second")
        ),
    )

    unattributed_counts = [
        F.sum(when(isnull("_latest"), col(name))).alias(name) for name in conditions
    ]
    slices = labelled.groupBy(*key_cols, "_slice").agg(
        F.max("_latest").alias("_latest"), *unattributed_counts
    )
    preceding_window = (
        Window.partitionBy(*key_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    forward_filled = slices.withColumn(
        "_latest", F.max("_latest").over(preceding_window)
    )

    attributed = labelled.select("_latest.label", *conditions).unionByName(
        forward_filled.select("_latest.label", *conditions)
    )
    return attributed.filter("label IS NOT NULL")


def count_funnel_stages(
    events: DataFrame, key_cols: Sequence[str], stages: Sequence[Column]
) -> DataFrame:
    """Count the funnel stages each key completes in order, each at or after the time of the previous stage.

    Returns the key, ``first_second`` and ``reached``. Each slice is reduced to a transition table from entry
    stage to exit stage; applying these tables in time order gives the key's result.
    """
    num_stages = len(stages)
    # Encode events as second * num_stages + stage to sort by time and then stage. A slice has at most one
    # code per second and stage, which bounds the size of the collected sets.
    codes = [
        collect_set(when(condition, col("second") * num_stages + stage))
        for stage, condition in enumerate(stages)
    ]
    slices = events.groupBy(*key_cols, _time_slice()).agg(
        F.min("second").alias("first_second"), sort_array(concat(*codes)).alias("codes")
    )
    exit_stages = expr(
        f"transform(sequence(0, {num_stages}), entered -> "
        f"aggregate(codes, entered, (stage, code) -> stage + int(pmod(code, {num_stages}) = stage)))"
    )
    transitions = sort_array(collect_list(struct("_slice", exit_stages.alias("exits"))))
    stages_reached = aggregate(
        transitions, lit(0), lambda stage, transition: transition.exits[stage]
    )
    return slices.groupBy(*key_cols).agg(
        F.min("first_second").alias("first_second"), stages_reached.alias("reached")
    )


def activity_spans(
    events: DataFrame, key_cols: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Aggregate events into one span per key and slice of ``gap_seconds``, so gaps within a span are always shorter.

    Returns the key, ``first_second``, ``last_second`` and ``step_length`` as input for ``merge_spans``.
    """
    spans = events.groupBy(*key_cols, _time_slice(gap_seconds)).agg(
        F.min("second").alias("first_second"),
        F.max("second").alias("last_second"),
        count("*").alias("step_length"),
    )
    return spans.drop("_slice")


def merge_spans(
    spans: DataFrame, key_cols: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Merge spans of the same key that overlap or are less than ``gap_seconds`` apart."""
    window = Window.partitionBy(*key_cols).orderBy("first_second")
    max_prior_end = F.max("last_second").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_span_start = when(
        max_prior_end.isNull() | (col("first_second") - max_prior_end >= gap_seconds),
        col("first_second"),
    )
    grouped = spans.withColumn("_opened", new_span_start).withColumn(
        "first_second", F.max("_opened").over(window)
    )
    return grouped.groupBy(*key_cols, "first_second").agg(
        F.max("last_second").alias("last_second"),
        F.sum("step_length").alias("step_length"),
    )


def with_next_event(
    probes: DataFrame, events: DataFrame, key_col: str, tolerance: int
) -> DataFrame:
    """Return the probes that have a same-key event 0 to ``tolerance`` seconds later, adding ``event_second``.

    This is a forward as-of join. It is computed once per distinct key and second, in slices of ``tolerance``
    seconds that also include the next slice's events, which avoids a many-to-many join of probes and events.
    """
    slice_index = to_period_index(col("second"), tolerance)
    probe_times = probes.select(
        key_col, "second", slice_index.alias("_slice"), lit(False).alias("_is_event")
    )
    target_slices = explode(array(slice_index, slice_index - 1)).alias("_slice")
    event_times = events.select(
        key_col, "second", target_slices, lit(True).alias("_is_event")
    )

    lookahead_window = Window.partitionBy(key_col, "_slice").orderBy(desc("second"))
    next_second = F.min(when(col("_is_event"), col("second"))).over(lookahead_window)
    timeline = (
        probe_times.unionByName(event_times)
        .distinct()
        .withColumn("event_second", next_second)
    )
    matches = timeline.filter(
        f"NOT _is_event AND event_second - second <= {tolerance}"
    ).drop("_slice", "_is_event")
    return join_dimension(probes, matches, [key_col, "second"])
