"""Traffic volume metrics and visit log sampling."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hll_sketch_estimate, hll_union_agg

from shoptrail.functions import times
from shoptrail.functions.sketches import distinct_sketch
from shoptrail.functions.text import empty_to_null, two_digits
from shoptrail.jobs import job
from shoptrail.sources.actions import read_actions, parse_action_times


@job
def action_time_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actions per clock minute and add the minute, hour and date join keys used by reports."""
    minute_counts = (
        parse_action_times(read_actions(spark, data_dir))
        .groupBy(times.to_period_index(col("second"), times.MINUTE))
        .agg(F.min("second").alias("first_second"), count("*").alias("action_count"))
    )
    first_second = col("first_second")
    return minute_counts.select(
        times.minute_key(first_second).alias("minute_key"),
        times.date_hour_key(first_second).alias("date_hour_key"),
        times.date_key(first_second).alias("date_key"),
        two_digits(times.hour_of(first_second)).alias("hour_text"),
        times.format_date(first_second - times.DAY).alias("previous_date"),
        times.format_time(first_second).alias("first_time"),
        "action_count",
    )


@job
def daily_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors, sessions and cumulative visitors per log date from daily HyperLogLog sketches."""
    daily_sketches = (
        read_actions(spark, data_dir)
        .groupBy("action_date")
        .agg(
            count("*").alias("action_count"),
            distinct_sketch(col("user_id")).alias("users"),
            distinct_sketch(empty_to_null(col("session_id"))).alias("sessions"),
        )
    )
    users_to_date = hll_union_agg("users").over(Window.orderBy("action_date"))
    return daily_sketches.select(
        "action_date",
        "action_count",
        hll_sketch_estimate("users").alias("user_count"),
        hll_sketch_estimate("sessions").alias("session_count"),
        hll_sketch_estimate(users_to_date).alias("users_to_date"),
    )


@job
def action_random_sample(
    spark: SparkSession, data_dir: str, *, fraction: float = 0.01, seed: int = 1
) -> DataFrame:
    """Sample each row of the visit log independently with probability ``fraction``."""
    return read_actions(spark, data_dir).sample(fraction, seed)
