"""User profiles, demographics and behavioural segmentation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    log1p,
    min_by,
    struct,
    timestamp_seconds,
)

from shoptrail.functions.average import ExactAverage
from shoptrail.functions.times import DAY, to_period_index
from shoptrail.jobs import job
from shoptrail.operators.clustering import with_clusters
from shoptrail.sources.actions import (
    NO_ID,
    behaviour_counts,
    read_actions,
    session_actions,
)
from shoptrail.sources.tables import read_table
from shoptrail.workspace import materialize

_BEHAVIOUR_COUNTS = ("search_count", "click_count", "order_count", "pay_count")
_ACTIVITY_COUNTS = ("session_count", "active_days", *_BEHAVIOUR_COUNTS)


def _aggregate_user_activity(actions: DataFrame) -> DataFrame:
    """Aggregate activity per user, pre-aggregating by session and day to reduce skew from highly active users."""
    session_days = actions.groupBy(
        "user_id", "session_id", to_period_index(col("second"), DAY).alias("day")
    ).agg(F.max("second").alias("last_second"), *behaviour_counts())
    return session_days.groupBy("user_id").agg(
        countDistinct("session_id").alias("session_count"),
        countDistinct("day").alias("active_days"),
        *(F.sum(name).alias(name) for name in _BEHAVIOUR_COUNTS),
        timestamp_seconds(F.max("last_second")).alias("last_time"),
    )


def _favourite_categories(actions: DataFrame) -> DataFrame:
    click_counts = (
        actions.filter(col("click_category_id") != NO_ID)
        .groupBy("user_id", "click_category_id")
        .count()
    )
    top_category = min_by(
        "click_category_id", struct(-col("count"), "click_category_id")
    )
    return click_counts.groupBy("user_id").agg(top_category.alias("top_category_id"))


@job
def user_behaviour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered user's session, active day and action counts, top category and last action time."""
    actions = session_actions(read_actions(spark, data_dir))
    return (
        read_table(spark, data_dir, "user_info")
        .join(_aggregate_user_activity(actions), "user_id", "left")
        .join(_favourite_categories(actions), "user_id", "left")
        .select("user_id", *_ACTIVITY_COUNTS, "top_category_id", "last_time")
        .fillna(0, list(_ACTIVITY_COUNTS))
    )


@job
def user_segments(
    spark: SparkSession, data_dir: str, *, segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster users by search, click, order and payment counts, numbering segments from least to most active."""
    user_counts = materialize(
        read_actions(spark, data_dir).groupBy("user_id").agg(*behaviour_counts()),
        "user-counts",
    )
    features = [log1p(name) for name in _BEHAVIOUR_COUNTS]
    return with_clusters(user_counts, features, segments, seed).withColumnRenamed(
        "cluster", "segment"
    )


@job
def average_age_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact average user age by home city and sex."""
    age_average = ExactAverage("age")
    return (
        read_table(spark, data_dir, "user_info")
        .groupBy("city", "sex")
        .agg(
            count("*").alias("user_count"),
            age_average.count().alias("age_count"),
            age_average.mean().alias("avg_age"),
        )
    )
