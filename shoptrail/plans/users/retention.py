"""Cohort retention analysis."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff

from shoptrail.functions.times import epoch_seconds_to_date
from shoptrail.jobs import job
from shoptrail.sources.actions import read_actions, parse_action_times


@job
def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention rates for cohorts defined by the date of each user's first action.

    Dates are based on event time. Actions are deduplicated to one row per user and day before the
    window shuffles each user's rows into a single task.
    """
    actions = parse_action_times(read_actions(spark, data_dir))
    user_days = actions.select(
        "user_id", epoch_seconds_to_date(col("second")).alias("day")
    ).distinct()
    with_cohort = user_days.withColumn(
        "cohort_date", F.min("day").over(Window.partitionBy("user_id"))
    )
    active_counts = with_cohort.groupBy(
        "cohort_date", datediff("day", "cohort_date").alias("day_offset")
    ).count()
    # Every user is active on day 0, so the maximum daily count is the cohort size.
    with_cohort_size = active_counts.withColumn(
        "cohort_size", F.max("count").over(Window.partitionBy("cohort_date"))
    )
    return with_cohort_size.selectExpr(
        "cohort_date",
        "day_offset",
        "cohort_size",
        "count AS active_users",
        "count / cohort_size AS retention_rate",
    )
