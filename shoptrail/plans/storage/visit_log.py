"""Storage layouts for the visit log: partitioned by day (typed or raw), sharded by user, and sorted for replay."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    countDistinct,
    lit,
    pmod,
    timestamp_seconds,
    when,
)

from shoptrail.functions.text import empty_to_null, is_empty, listed_ids_or_empty
from shoptrail.functions.times import epoch_seconds_to_date, day_before, is_valid_time
from shoptrail.jobs import job
from shoptrail.operators.partitions import partition_profile, resize_partitions
from shoptrail.operators.ranking import with_global_row_number
from shoptrail.sources.actions import (
    LIST_COLUMNS,
    SESSION_KEY,
    nullable_id,
    read_actions,
    session_actions,
)
from shoptrail.sources.files import (
    read_files,
    overwrite_partitions,
    write_partitioned,
    write_files,
)
from shoptrail.workspace import unique_folder_path

SALE_DAY = date(2019, 11, 11)


def parse_actions(actions: DataFrame) -> DataFrame:
    """Return valid actions with parsed timestamps, nulls for sentinel values, and arrays for comma-separated lists."""
    return session_actions(actions).select(
        epoch_seconds_to_date(col("second")).alias("action_day"),
        "user_id",
        "session_id",
        "page_id",
        timestamp_seconds("second").alias("action_time"),
        empty_to_null(col("search_keyword")).alias("search_keyword"),
        nullable_id("click_category_id").alias("click_category_id"),
        nullable_id("click_product_id").alias("click_product_id"),
        *(listed_ids_or_empty(col(name)).alias(name) for name in LIST_COLUMNS),
        nullable_id("city_id").alias("city_id"),
    )


def get_rejected_actions(actions: DataFrame) -> DataFrame:
    """Return invalid actions in raw form, with the first failed check in ``reason``."""
    reason = when(is_empty(col("session_id")), "no_session").when(
        ~is_valid_time(col("action_time")), "bad_time"
    )
    return actions.withColumn("reason", reason).filter("reason IS NOT NULL")


@job
def action_log_ingest(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Ingest the raw log into a typed table partitioned by day, and quarantine invalid rows with a reason.

    Writes to ``<output>/actions`` and ``<output>/rejected``. A rerun overwrites both.
    """
    actions = read_actions(spark, data_dir)
    path = output or unique_folder_path(spark, "typed-log")
    parsed = parse_actions(actions)
    write_partitioned(parsed, f"{path}/actions", "action_day", mode="overwrite")
    write_files(get_rejected_actions(actions), f"{path}/rejected", mode="overwrite")
    return read_files(spark, f"{path}/actions", parsed.schema).select(parsed.columns)


def reload_previous_day(
    actions: DataFrame, path: str, run_date: date | None = None
) -> str:
    """Overwrite the partition for the day before ``run_date`` (default: today) with deduplicated rows.

    Other partitions are left untouched. Returns the reloaded date.
    """
    day = day_before(run_date).isoformat()
    overwrite_partitions(
        actions.filter(col("action_date") == day).distinct(), path, "action_date"
    )
    return day


@job
def action_day_reload(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run the nightly reload: deduplicate the day before ``run_date`` (default: today) and return daily counts.

    If ``output`` doesn't exist yet, the full log is first written there, partitioned by day.
    """
    actions = read_actions(spark, data_dir)
    path = output or unique_folder_path(spark, "daily-log")
    write_partitioned(actions, path, "action_date", mode="ignore")
    day = reload_previous_day(actions, path, run_date)
    # Empty partition values are read back as null. This column is never null, so restore the empty string.
    stored = read_files(spark, path, actions.schema).fillna({"action_date": ""})
    daily_counts = stored.groupBy("action_date").agg(
        count("*").alias("row_count"),
        countDistinct(empty_to_null(col("session_id"))).alias("session_count"),
    )
    return daily_counts.withColumn("reloaded", col("action_date") == day)


@job
def sale_day_reload(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Run the nightly reload for the 2019 sale day."""
    return action_day_reload(
        spark, data_dir, run_date=SALE_DAY + timedelta(days=1), output=output
    )


@job
def actions_sharded_by_user(
    spark: SparkSession, data_dir: str, *, shards: int = 16, output: str | None = None
) -> DataFrame:
    """Write the log partitioned by user shard, and report each shard's size and largest per-user row count."""
    sharded = read_actions(spark, data_dir).withColumn(
        "shard", pmod("user_id", lit(shards)).cast("int")
    )
    path = output or unique_folder_path(spark, "sharded-log")
    write_partitioned(sharded, path, "shard")
    rows_per_user = (
        read_files(spark, path, sharded.schema).groupBy("shard", "user_id").count()
    )
    return rows_per_user.groupBy("shard").agg(
        F.sum("count").alias("row_count"),
        count("*").alias("user_count"),
        F.min("user_id").alias("min_user_id"),
        F.max("user_id").alias("max_user_id"),
        F.max("count").alias("top_user_rows"),
    )


@job
def actions_sorted_export(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Number all valid actions chronologically and write them to files whose names sort in the same order."""
    actions = session_actions(read_actions(spark, data_dir))
    events = actions.select(
        timestamp_seconds("second").alias("action_time"), *SESSION_KEY, "page_id"
    )
    sorted_events = with_global_row_number(events, events.columns, "seq_no")
    path = output or unique_folder_path(spark, "sorted-log")
    write_files(sorted_events, path)
    return read_files(spark, path, sorted_events.schema)


@job
def action_partition_profile(
    spark: SparkSession, data_dir: str, *, partitions: int | None = None
) -> DataFrame:
    """Profile the rows and log dates in each Spark partition, as read or after resizing to ``partitions``."""
    action_dates = read_actions(spark, data_dir).select("action_date")
    return partition_profile(
        resize_partitions(action_dates, partitions) if partitions else action_dates,
        "action_date",
    )
