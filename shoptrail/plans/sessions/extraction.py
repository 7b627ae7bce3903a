"""Session sampling for manual review."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, timestamp_seconds

from shoptrail.functions.text import non_empty, two_digits
from shoptrail.functions.times import epoch_seconds_to_date, hour_of
from shoptrail.jobs import job
from shoptrail.operators.sampling import stratified_sample, sample_by_key
from shoptrail.plans.sessions.selection import task_sessions
from shoptrail.sources.actions import SESSION_KEY, read_actions
from shoptrail.sources.tables import read_table
from shoptrail.sources.tasks import DEFAULT_TASK, SessionTask
from shoptrail.workspace import materialize


def session_starts(
    actions: DataFrame, users: DataFrame, task: SessionTask
) -> DataFrame:
    """Return the sessions matching the task, with ``start_time``, ``start_date`` and ``start_hour``."""
    start = col("first_second")
    return task_sessions(actions, users, task).select(
        *SESSION_KEY,
        timestamp_seconds(start).alias("start_time"),
        epoch_seconds_to_date(start).alias("start_date"),
        hour_of(start).alias("start_hour"),
    )


def _read_session_starts(spark: SparkSession, data_dir: str, task: str) -> DataFrame:
    users = read_table(spark, data_dir, "user_info")
    return session_starts(
        read_actions(spark, data_dir), users, SessionTask.from_json(task)
    )


@job
def session_date_hour_counts(
    spark: SparkSession, data_dir: str, *, task: str = DEFAULT_TASK
) -> DataFrame:
    """Count a task's sessions by start date and hour, giving the stratum sizes for proportional sampling."""
    hourly_counts = (
        _read_session_starts(spark, data_dir, task)
        .groupBy("start_date", "start_hour")
        .count()
    )
    return hourly_counts.select(
        concat_ws("_", "start_date", two_digits(col("start_hour"))).alias("date_hour"),
        col("count").alias("session_count"),
        F.sum("count").over(Window.partitionBy("start_date")).alias("day_sessions"),
    )


@job
def session_random_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    task: str = DEFAULT_TASK,
    size: int = 100,
    seed: int = 1
) -> DataFrame:
    """Sample up to ``size`` of a task's sessions, evenly across days and in proportion to each day's hourly traffic."""
    starts = materialize(_read_session_starts(spark, data_dir, task), "session-starts")
    sampled = stratified_sample(
        starts, SESSION_KEY, "start_date", "start_hour", size, seed
    )
    return sampled.withColumnRenamed("stratum_rows", "hour_sessions").select(
        "start_date",
        "start_hour",
        "pick_no",
        "hour_sessions",
        *SESSION_KEY,
        "start_time",
    )


@job
def session_sample_actions(
    spark: SparkSession, data_dir: str, *, fraction: float = 0.01, seed: int = 1
) -> DataFrame:
    """Downsample the log to a random ``fraction`` of sessions, keeping all actions of each sampled session."""
    actions = read_actions(spark, data_dir).filter(non_empty(col("session_id")))
    return sample_by_key(actions, SESSION_KEY, fraction, seed)
