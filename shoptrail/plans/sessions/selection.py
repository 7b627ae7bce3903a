"""Select the sessions that match analysis tasks.

Tasks are query parameters, so they are compiled to column expressions instead of being joined to the log. Multiple
tasks then share one scan and one shuffle, and their date filters are pushed down. The log is always read once:
when there are more than ``TASKS_PER_SCAN`` tasks, they are matched against a materialized daily session rollup.
"""

from collections.abc import Collection, Iterable, Mapping
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, lit, posexplode, struct, when

from shoptrail.functions.conditions import all_of, any_of, equal_to, one_of, within
from shoptrail.jobs import job
from shoptrail.operators.joins import join_dimension, join_summary_to_dimension
from shoptrail.operators.partitions import partitions_for_scan
from shoptrail.operators.sets import union_all
from shoptrail.plans.sessions.rollup import (
    PROFILE_COLUMNS,
    aggregate_sessions,
    with_profiles,
)
from shoptrail.sources.actions import (
    SESSION_KEY,
    nullable_id,
    read_actions,
    session_actions,
)
from shoptrail.sources.tables import read_table
from shoptrail.sources.tasks import SessionTask, parse_valid_tasks
from shoptrail.workspace import materialize

# Keeps the aggregation narrow enough for whole-stage codegen; each additional batch of tasks rescans the rollup.
TASKS_PER_SCAN = 16

_SELECTED_SCHEMA = """task_id bigint, session_id string, user_id bigint,
    first_second bigint, visit_length bigint, step_length bigint"""


def _user_filter(task: SessionTask) -> Column:
    return (
        within(col("age"), task.ages)
        & equal_to(col("sex"), task.sex)
        & one_of(col("professional"), task.professionals)
        & one_of(col("city"), task.cities)
    )


def _click_category_id() -> Column:
    return nullable_id("click_category_id").cast("string")


def _required_action_filters(task: SessionTask) -> list[Column]:
    """Return predicates that must each match at least one action in a session."""
    filters = [
        (col("search_keyword"), task.keywords),
        (_click_category_id(), task.category_ids),
    ]
    return [
        one_of(column, allowed_values)
        for column, allowed_values in filters
        if allowed_values is not None
    ]


def _date_range_filter(*tasks: SessionTask) -> Column:
    return any_of(
        col("action_date").between(*dates)
        for dates in sorted({task.dates for task in tasks})
    )


def _session_metrics(in_range: Column) -> Column:
    """Merge a session's partial aggregates within a date range into a metrics struct, or null if there are none."""
    first, last, steps = (
        when(in_range, col(name))
        for name in ("first_second", "last_second", "step_length")
    )
    lengths = (F.max(last) - F.min(first)).alias("visit_length"), F.sum(steps).alias(
        "step_length"
    )
    return when(
        F.min(first).isNotNull(), struct(F.min(first).alias("first_second"), *lengths)
    )


def _metrics_per_task(tasks: Collection[SessionTask]) -> Column:
    """Aggregate session metrics into one array element per task, null where its action filters don't match."""
    matches = (
        all_of(
            bool_or(_date_range_filter(task) & predicate)
            for predicate in _required_action_filters(task)
        )
        for task in tasks
    )
    metrics = {
        task.dates: _session_metrics(_date_range_filter(task))
        for task in {task.dates: task for task in tasks}.values()
    }
    return array(
        *(when(is_match, metrics[task.dates]) for task, is_match in zip(tasks, matches))
    ).alias("per_task")


def _user_match_flags(tasks: Collection[SessionTask]) -> Column:
    return array(*map(_user_filter, tasks)).alias("suits")


def _explode_task_matches(sessions: DataFrame, task_ids: Iterable[int]) -> DataFrame:
    id_literals = ", ".join(f"{task_id}L" for task_id in task_ids)
    return (
        sessions.select(
            *SESSION_KEY, "suits", posexplode("per_task").alias("position", "measures")
        )
        .filter("measures IS NOT NULL AND suits[position]")
        .selectExpr(
            f"array({id_literals})[position] AS task_id", *SESSION_KEY, "measures.*"
        )
    )


def _select_from_log(
    actions: DataFrame, users: DataFrame, tasks: Mapping[int, SessionTask]
) -> DataFrame:
    partial_cols = {
        "first_second": col("second"),
        "last_second": col("second"),
        "step_length": lit(1),
    }
    partials = session_actions(
        actions.filter(_date_range_filter(*tasks.values()))
    ).withColumns(partial_cols)
    sessions = partials.groupBy(*SESSION_KEY).agg(_metrics_per_task(tasks.values()))
    matching_users = users.filter(any_of(map(_user_filter, tasks.values()))).select(
        "user_id", _user_match_flags(tasks.values())
    )
    return _explode_task_matches(
        join_summary_to_dimension(sessions, matching_users, "user_id"), tasks
    )


def _select_from_daily_sessions(
    days: DataFrame, tasks: Mapping[int, SessionTask]
) -> DataFrame:
    sessions = days.filter(_date_range_filter(*tasks.values())).groupBy(
        *SESSION_KEY, *PROFILE_COLUMNS
    )
    return _explode_task_matches(
        sessions.agg(
            _metrics_per_task(tasks.values()), _user_match_flags(tasks.values())
        ),
        tasks,
    )


def _aggregate_daily_sessions(
    actions: DataFrame, users: DataFrame, tasks: Collection[SessionTask]
) -> DataFrame:
    """Pre-aggregate known users' sessions by log date and by any keyword or category used in a task filter."""
    keywords = sorted({keyword for task in tasks for keyword in task.keywords or ()})
    categories = sorted(
        {category for task in tasks for category in task.category_ids or ()}
    )
    filter_cols = {
        "search_keyword": when(
            one_of(col("search_keyword"), keywords), col("search_keyword")
        ),
        "click_category_id": when(
            one_of(_click_category_id(), categories), col("click_category_id")
        ),
    }
    start_dates, end_dates = zip(*(task.dates for task in tasks))
    actions_in_range = actions.filter(
        col("action_date").between(min(start_dates), max(end_dates))
    ).withColumns(filter_cols)
    daily_sessions = aggregate_sessions(
        actions_in_range, per=("action_date", *filter_cols)
    )
    return materialize(with_profiles(daily_sessions, users, "inner"), "session-days")


def select_sessions(
    actions: DataFrame, users: DataFrame, tasks: Iterable[tuple[int, SessionTask]]
) -> DataFrame:
    """Return one row per task and matching session of a known user, with metrics for the task's date range."""
    tasks = dict(tasks)
    if not tasks:
        return actions.sparkSession.createDataFrame([], _SELECTED_SCHEMA)
    if len(tasks) <= TASKS_PER_SCAN:
        return _select_from_log(actions, users, tasks)
    daily_sessions = _aggregate_daily_sessions(actions, users, tasks.values())
    return union_all(
        _select_from_daily_sessions(daily_sessions, dict(batch))
        for batch in batched(tasks.items(), TASKS_PER_SCAN)
    )


def task_sessions(actions: DataFrame, users: DataFrame, task: SessionTask) -> DataFrame:
    """Return the sessions that match a single task."""
    return select_sessions(actions, users, [(0, task)]).drop("task_id")


def select_task_actions(
    actions: DataFrame, users: DataFrame, task: SessionTask, *columns: str
) -> DataFrame:
    """Select the session key and ``columns`` from matching sessions' actions within the task's date range."""
    actions_in_range = actions.filter(_date_range_filter(task))
    projected = session_actions(actions_in_range).select(*SESSION_KEY, *columns)
    num_partitions = partitions_for_scan(actions_in_range)
    if not _required_action_filters(task):
        matching_users = users.filter(_user_filter(task)).select("user_id")
        return join_dimension(
            projected,
            matching_users,
            "user_id",
            "left_semi",
            keys_from=actions_in_range,
            tasks=num_partitions,
        )
    sessions = materialize(
        task_sessions(actions, users, task).select(*SESSION_KEY, "step_length"),
        "task-sessions",
    )
    return join_dimension(
        projected,
        sessions,
        SESSION_KEY,
        "left_semi",
        keys_from=sessions,
        key_weight="step_length",
        tasks=num_partitions,
    )


@job
def session_filter_by_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions that match each stored task. Invalid tasks are logged and skipped."""
    tasks = parse_valid_tasks(read_table(spark, data_dir, "analysis_task"))
    selected = select_sessions(
        read_actions(spark, data_dir), read_table(spark, data_dir, "user_info"), tasks
    )
    return selected.drop("first_second")
