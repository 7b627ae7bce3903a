"""Daily data quality metrics for the visit log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring, when

from shoptrail.functions.text import is_empty
from shoptrail.functions.times import is_valid_time
from shoptrail.jobs import job
from shoptrail.operators.combining import make_sum_combiner
from shoptrail.operators.sets import counted_rows, union_all
from shoptrail.sources.actions import NO_ID, read_actions
from shoptrail.sources.tables import read_table


def _count_row_errors(actions: DataFrame) -> DataFrame:
    action_time = col("action_time")
    occurrences = col("count")
    error_conditions = {
        "no_session": is_empty(col("session_id")),
        "bad_time": ~is_valid_time(action_time),
        "late_rows": (substring(action_time, 1, 10) < col("action_date"))
        & is_valid_time(action_time),
    }
    return (
        counted_rows(actions)
        .groupBy("action_date")
        .agg(
            F.sum(occurrences).alias("row_count"),
            F.sum(occurrences - 1).alias("repeated_rows"),
            *(
                F.sum(when(condition, occurrences)).alias(name)
                for name, condition in error_conditions.items()
            ),
        )
    )


def _count_unknown_ids(
    actions: DataFrame, id_column: str, known_ids: DataFrame, metric_name: str
) -> DataFrame:
    """Count rows per day whose id is not in ``known_ids``. Pre-aggregates so a hot key joins only once per day."""
    id_counts = actions.groupBy("action_date", id_column).count()
    unmatched = id_counts.join(known_ids.toDF(id_column), id_column, "left_anti")
    return unmatched.select("action_date", col("count").alias(metric_name))


def build_quality_report(
    actions: DataFrame, users: DataFrame, products: DataFrame, cities: DataFrame
) -> DataFrame:
    """Return the row count and per-check error counts for each log date. A row may fail several checks."""
    clicks = actions.filter(col("click_product_id") != NO_ID)
    metric_dfs = [
        _count_row_errors(actions),
        _count_unknown_ids(actions, "user_id", users.select("user_id"), "unknown_user"),
        _count_unknown_ids(
            clicks, "click_product_id", products.select("product_id"), "unknown_product"
        ),
        _count_unknown_ids(
            actions, "city_id", cities.select("city_id"), "unknown_city"
        ),
    ]
    metrics = union_all(metric_dfs)
    return make_sum_combiner(*metrics.columns[1:])(metrics).fillna(0)


@job
def action_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, invalid timestamps, late rows and unknown ids to validate each log date before use."""
    dimensions = (
        read_table(spark, data_dir, name)
        for name in ("user_info", "product_info", "city_area")
    )
    return build_quality_report(read_actions(spark, data_dir), *dimensions)
