"""Batch reports on the ad-click log, alone and combined with the visit log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    timestamp_millis,
    timestamp_seconds,
    when,
)

from shoptrail.functions.text import empty_to_null
from shoptrail.functions.times import (
    HOUR,
    epoch_seconds_to_date,
    to_period_index,
    period_start,
    to_epoch_seconds,
)
from shoptrail.jobs import job
from shoptrail.operators.joins import join_summary_to_dimension
from shoptrail.operators.sets import common_rows
from shoptrail.sources.actions import (
    behaviour_conditions,
    read_actions,
    parse_action_times,
)
from shoptrail.sources.ad_clicks import (
    DAILY_CLICK_LIMIT,
    click_second,
    has_plausible_time,
    read_ad_clicks,
    valid_clicks,
)
from shoptrail.sources.tables import read_table

PROFILE_ATTRIBUTES = ("age", "professional", "sex", "city")


def _to_click_events(clicks: DataFrame, channel: str, target_col: str) -> DataFrame:
    return clicks.select(
        lit(channel).alias("channel"),
        "user_id",
        col(target_col).alias("target_id"),
        timestamp_seconds("second").alias("click_time"),
    )


@job
def click_feed_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union product clicks and ad clicks into one feed with a common schema, keeping duplicates."""
    site_clicks = parse_action_times(
        read_actions(spark, data_dir).filter(behaviour_conditions()["click"])
    )
    ad_clicks = valid_clicks(read_ad_clicks(spark, data_dir))
    return _to_click_events(site_clicks, "site", "click_product_id").unionByName(
        _to_click_events(ad_clicks, "ad", "adid")
    )


@job
def ad_clickers_who_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (user, date) pairs with both an ad click and a payment."""
    clicks = valid_clicks(read_ad_clicks(spark, data_dir))
    payments = parse_action_times(
        read_actions(spark, data_dir).filter(behaviour_conditions()["pay"])
    )
    user_date_cols = [
        "user_id",
        epoch_seconds_to_date(col("second")).alias("active_date"),
    ]
    return common_rows(clicks.select(user_date_cols), payments.select(user_date_cols))


@job
def ad_click_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the signed delay from event time to arrival time per hour, to help choose a streaming watermark."""
    arrivals = read_ad_clicks(spark, data_dir).filter(has_plausible_time())
    arrivals = arrivals.withColumn("arrival", to_epoch_seconds(col("arrived_at")))
    delay = col("arrival") - click_second()
    return arrivals.groupBy(
        period_start(to_period_index(col("arrival"), HOUR), HOUR).alias("arrival_hour"),
        when(delay > 0, "before")
        .when(delay < 0, "after")
        .otherwise("same")
        .alias("timing"),
    ).agg(
        count("*").alias("click_count"),
        F.min(delay).alias("min_delay"),
        F.max(delay).alias("max_delay"),
        F.sum(delay).alias("total_delay"),
    )


@job
def ad_click_offences(
    spark: SparkSession, data_dir: str, *, limit: int = DAILY_CLICK_LIMIT
) -> DataFrame:
    """Return the violations that trigger blacklisting: each (user, ad, date) with more than ``limit`` clicks."""
    grouped_clicks = valid_clicks(read_ad_clicks(spark, data_dir)).groupBy(
        "user_id", "adid", "click_date"
    )
    return grouped_clicks.agg(
        count("*").alias("click_count"),
        timestamp_millis(F.min("click_ms")).alias("first_click"),
        timestamp_millis(F.max("click_ms")).alias("last_click"),
    ).filter(col("click_count") > limit)


def _count_by_attribute(
    users: DataFrame, count_col: str, *group_cols: str
) -> DataFrame:
    values = [
        coalesce(empty_to_null(col(attr).cast("string")), lit("unknown")).alias(attr)
        for attr in PROFILE_ATTRIBUTES
    ]
    unpivoted = users.select(*group_cols, *values).unpivot(
        list(group_cols), list(PROFILE_ATTRIBUTES), "trait", "trait_value"
    )
    return unpivoted.groupBy(*group_cols, "trait", "trait_value").agg(
        count("*").alias(count_col)
    )


@job
def ad_audience_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each ad's registered clickers by age, profession, sex and city, with ``lift`` relative to all users."""
    users = read_table(spark, data_dir, "user_info").select(
        "user_id", *PROFILE_ATTRIBUTES
    )
    clickers = (
        valid_clicks(read_ad_clicks(spark, data_dir))
        .select("adid", "user_id")
        .distinct()
    )
    audiences = _count_by_attribute(
        join_summary_to_dimension(clickers, users, "user_id"), "user_count", "adid"
    )
    share = col("user_count") / F.sum("user_count").over(
        Window.partitionBy("adid", "trait")
    )
    with_baseline = audiences.withColumn("audience_share", share).join(
        _count_by_attribute(users, "all"), ["trait", "trait_value"]
    )
    lift = col("audience_share") / (col("all") / users.count())
    return with_baseline.select(
        "adid",
        "trait",
        "trait_value",
        "user_count",
        "audience_share",
        lift.alias("lift"),
    )
