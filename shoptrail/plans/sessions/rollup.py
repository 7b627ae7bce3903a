"""Aggregate the visit log to one row per session, keyed by session ID and user ID."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    desc,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    sort_array,
    timestamp_seconds,
)

from shoptrail.functions.packed import pack_fields
from shoptrail.functions.sql_functions import register_time_functions
from shoptrail.functions.text import empty_to_null
from shoptrail.functions.times import epoch_seconds_to_date, format_time
from shoptrail.jobs import job
from shoptrail.operators.joins import join_summary_to_dimension
from shoptrail.operators.ranking import top_rows
from shoptrail.sources.actions import (
    SESSION_KEY,
    nullable_id,
    read_actions,
    session_actions,
)
from shoptrail.sources.files import write_files
from shoptrail.sources.tables import read_table
from shoptrail.workspace import materialize, unique_folder_path

PROFILE_COLUMNS = ("age", "professional", "sex", "city")
REPORTED_PERCENTS = (50, 90, 99)

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def aggregate_sessions(
    actions: DataFrame, *extra_aggs: Column, per: tuple[str, ...] = ()
) -> DataFrame:
    """Aggregate actions by session and any additional grouping columns in ``per``.

    Computes ``first_second``, ``last_second``, ``visit_length``, ``step_length`` and ``extra_aggs``.
    All are partially aggregated before the shuffle, so large sessions don't cause skew.
    """
    first, last = F.min("second"), F.max("second")
    return (
        session_actions(actions)
        .groupBy(*per, *SESSION_KEY)
        .agg(
            first.alias("first_second"),
            last.alias("last_second"),
            (last - first).alias("visit_length"),
            F.count("*").alias("step_length"),
            *extra_aggs,
        )
    )


def sessions_with_interests(actions: DataFrame) -> DataFrame:
    """Aggregate sessions, adding ``start_time`` and sorted arrays of distinct keywords and clicked categories."""
    sessions = aggregate_sessions(
        actions,
        sort_array(collect_set(empty_to_null(col("search_keyword")))).alias(
            "search_keywords"
        ),
        sort_array(collect_set(nullable_id("click_category_id"))).alias(
            "click_category_ids"
        ),
    )
    return sessions.withColumn("start_time", timestamp_seconds("first_second"))


def with_profiles(sessions: DataFrame, users: DataFrame, how: str) -> DataFrame:
    """Join user profiles to sessions. A left join keeps sessions of unknown users; an inner join drops them."""
    return join_summary_to_dimension(
        sessions, users.select("user_id", *PROFILE_COLUMNS), "user_id", how
    )


def _read_profiled_sessions(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    sessions = sessions_with_interests(read_actions(spark, data_dir))
    return with_profiles(sessions, read_table(spark, data_dir, "user_info"), how)


def _join_array(column: str, separator: str) -> Column:
    return array_join(col(column).cast("array<string>"), separator).alias(column)


@job
def session_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's keywords, clicked categories, start time, duration in seconds and action count."""
    return sessions_with_interests(read_actions(spark, data_dir)).select(
        *SESSION_KEY,
        "search_keywords",
        "click_category_ids",
        "start_time",
        "visit_length",
        "step_length",
    )


@job
def session_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions with user profiles, flattened for SQL queries. Profile columns are null for unknown users.

    Also registers the time functions for use in those queries.
    """
    register_time_functions(spark)
    return _read_profiled_sessions(spark, data_dir, "left").select(
        *SESSION_KEY,
        _join_array("search_keywords", "|"),
        _join_array("click_category_ids", "|"),
        "visit_length",
        "step_length",
        "start_time",
        *PROFILE_COLUMNS,
    )


@job
def session_packed_export(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export the sessions of known users as name=value text lines, for systems that read that format."""
    record = pack_fields(
        {
            "sessionid": col("session_id"),
            "searchKeywords": _join_array("search_keywords", ","),
            "clickCategoryIds": _join_array("click_category_ids", ","),
            "visitLength": col("visit_length"),
            "stepLength": col("step_length"),
            "startTime": format_time(col("first_second")),
            **{name: col(name) for name in PROFILE_COLUMNS},
        }
    )
    sessions = _read_profiled_sessions(spark, data_dir, "inner")
    records = materialize(
        sessions.select(*SESSION_KEY, record.alias("packed")), "packed-sessions"
    )
    write_files(
        records.select("packed"),
        output or unique_folder_path(spark, "session-export"),
        "text",
    )
    return records


@job
def longest_sessions(
    spark: SparkSession, data_dir: str, *, count: int = 20
) -> DataFrame:
    """Return the sessions with the most actions, which typically come from kiosks and crawlers."""
    order_by = [desc("step_length"), desc("visit_length"), *SESSION_KEY]
    longest = top_rows(
        aggregate_sessions(read_actions(spark, data_dir)), order_by, count
    )
    return longest.select("place", *SESSION_KEY, "step_length", "visit_length")


@job
def session_length_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily median and tail percentiles of visit and step length, using sketches to avoid a sort."""
    fractions = [percent / 100 for percent in REPORTED_PERCENTS]
    measures = ["visit", "step"]
    daily_quantiles = (
        aggregate_sessions(read_actions(spark, data_dir))
        .groupBy(epoch_seconds_to_date(col("first_second")).alias("start_date"))
        .agg(
            F.count("*").alias("session_count"),
            *(
                percentile_approx(
                    f"{name}_length", fractions, _QUANTILE_ACCURACY
                ).alias(name)
                for name in measures
            ),
        )
    )
    estimates_by_percent = map_from_arrays(lit(list(REPORTED_PERCENTS)), "estimates")
    return (
        daily_quantiles.unpivot(
            ["start_date", "session_count"], measures, "measure", "estimates"
        )
        .select("*", explode(estimates_by_percent).alias("percent", "estimate"))
        .select("start_date", "measure", "percent", "session_count", "estimate")
    )
