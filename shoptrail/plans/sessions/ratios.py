"""Reports on the distribution of sessions by visit length, step length and hour of day."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, lit

from shoptrail.functions.buckets import DAILY_BUCKETS, TASK_BUCKETS, Buckets
from shoptrail.functions.conditions import equal_to
from shoptrail.functions.numbers import rounded_ratio
from shoptrail.functions.sql_functions import register_time_functions
from shoptrail.functions.times import HOUR, format_time, to_period_index
from shoptrail.jobs import job
from shoptrail.plans.sessions.rollup import aggregate_sessions
from shoptrail.plans.sessions.selection import select_sessions, task_sessions
from shoptrail.sources.actions import read_actions
from shoptrail.sources.database import Database
from shoptrail.sources.reports import FileReportStore, get_report_store
from shoptrail.sources.tables import register_table, read_table
from shoptrail.sources.tasks import DEFAULT_TASK, SessionTask, parse_valid_tasks
from shoptrail.workspace import checkpoint_rows

REPORT_TABLE = "session_ratio"
TAG_TABLES = {"visit": "visit_length_ratio", "step": "step_length_ratio"}


def count_sessions_by_bucket(
    sessions: DataFrame, bucket_specs: Sequence[Buckets], *group_cols: str
) -> DataFrame:
    """Return ``session_count`` by ``group_cols``, ``measure`` and ``bucket``, omitting empty buckets."""
    labels = [spec.label().alias(spec.measure) for spec in bucket_specs]
    counts = sessions.groupBy(*group_cols, *labels).count()
    by_measure = counts.unpivot(
        [*group_cols, "count"],
        [spec.measure for spec in bucket_specs],
        "measure",
        "bucket",
    )
    return by_measure.groupBy(*group_cols, "measure", "bucket").agg(
        F.sum("count").alias("session_count")
    )


def _with_ratio(counts: DataFrame, ratio_col: str, *group_cols: str) -> DataFrame:
    """Add each ``session_count``'s rounded share of its ``group_cols`` total. Assumes groups are small."""
    with_total = counts.withColumn(
        "total", F.sum("session_count").over(Window.partitionBy(*group_cols))
    )
    return with_total.withColumn(
        ratio_col, rounded_ratio("session_count", "total")
    ).drop("total")


def build_ratio_row(sessions: DataFrame, taskid: str) -> DataFrame:
    """Return one wide row with each bucket's share. Zero-second sessions have no visit length column."""
    ratios = [
        rounded_ratio(f"count_if({spec.measure} = '{label}')", "count(*)").alias(
            f"{spec.measure}_length_{label}_ratio"
        )
        for spec in TASK_BUCKETS
        for label, lower_bound in spec.lowest.items()
        if lower_bound > 0
    ]
    labelled = sessions.select(
        *(spec.label().alias(spec.measure) for spec in TASK_BUCKETS)
    )
    return labelled.agg(
        lit(taskid).alias("taskid"), count("*").alias("session_count"), *ratios
    )


def daily_tag_ratios(actions: DataFrame) -> DataFrame:
    """Return each log date's share of sessions per tag. A session spanning several dates counts in each."""
    counts = count_sessions_by_bucket(
        aggregate_sessions(actions, per=("action_date",)), DAILY_BUCKETS, "action_date"
    )
    return _with_ratio(counts, "ratio", "action_date", "measure").withColumnRenamed(
        "bucket", "tag"
    )


def publish_tag_ratios(report: DataFrame, store: Database | FileReportStore) -> None:
    """Append each measure's rows to its own table, replacing any existing rows for the same dates."""
    days = [day for (day,) in report.select("action_date").distinct().collect()]
    for measure, table in TAG_TABLES.items():
        store.append_once(
            table,
            report.filter(report.measure == measure).drop("measure"),
            "action_date",
            days,
        )


@job
def session_ratio_report(
    spark: SparkSession,
    data_dir: str,
    *,
    task: str = DEFAULT_TASK,
    taskid: str | None = None,
) -> DataFrame:
    """Compute a JSON task's session shares by visit and step length, and append them to the result table.

    The row is keyed by ``taskid``, which defaults to a deterministic UUID of ``data_dir`` and the task,
    so reruns are idempotent.
    """
    actions, users = (
        register_table(spark, data_dir, name)
        for name in ("user_visit_action", "user_info")
    )
    taskid = taskid or str(uuid.uuid5(uuid.NAMESPACE_URL, f"{data_dir} {task}"))
    report = checkpoint_rows(
        build_ratio_row(
            task_sessions(actions, users, SessionTask.from_json(task)), taskid
        )
    )
    get_report_store(spark).append_once(REPORT_TABLE, report, "taskid", [taskid])
    return report


@job
def session_ratio_by_tag(
    spark: SparkSession, data_dir: str, *, day: str | None = None
) -> DataFrame:
    """Append the long-format session length report for one ``day``, or all days, to two result tables."""
    actions = read_actions(spark, data_dir).filter(equal_to(col("action_date"), day))
    report = checkpoint_rows(daily_tag_ratios(actions))
    publish_tag_ratios(report, get_report_store(spark))
    return report


@job
def session_ratio_all_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session count and share per bucket for each stored task, including empty buckets."""
    task_table = read_table(spark, data_dir, "analysis_task")
    tasks = dict(parse_valid_tasks(task_table))
    sessions = select_sessions(
        read_actions(spark, data_dir),
        read_table(spark, data_dir, "user_info"),
        tasks.items(),
    )

    labels = [
        f"'{spec.measure}', '{label}'" for spec in TASK_BUCKETS for label in spec.lowest
    ]
    zero_counts = task_table.filter(col("task_id").isin(list(tasks))).selectExpr(
        "task_id",
        f"stack({len(labels)}, {', '.join(labels)}) AS (measure, bucket)",
        "0L AS session_count",
    )
    counts = (
        count_sessions_by_bucket(sessions, TASK_BUCKETS, "task_id")
        .unionByName(zero_counts)
        .groupBy("task_id", "measure", "bucket")
        .agg(F.sum("session_count").alias("session_count"))
    )
    return _with_ratio(counts, "ratio", "task_id", "measure")


@job
def session_hour_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of sessions by start hour for each log date."""
    register_time_functions(spark)
    sessions = aggregate_sessions(read_actions(spark, data_dir), per=("action_date",))
    hourly_counts = sessions.groupBy(
        "action_date", to_period_index(col("first_second"), HOUR).alias("clock_hour")
    ).count()
    start_hour = call_function("hour_of", format_time(col("clock_hour") * HOUR))
    counts = (
        hourly_counts.withColumn("start_hour", start_hour)
        .groupBy("action_date", "start_hour")
        .agg(F.sum("count").alias("session_count"))
    )
    return _with_ratio(counts, "hour_ratio", "action_date")
