"""Read, validate and classify actions from the visit log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, explode, lit, nullif, when

from shoptrail.functions.text import parse_id_list, non_empty
from shoptrail.functions.times import is_valid_time, parse_valid_time
from shoptrail.sources.tables import read_table

NO_ID = -1
SESSION_KEY = ("session_id", "user_id")
LIST_COLUMNS = (
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
)


def read_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_visit_action")


def parse_action_times(actions: DataFrame) -> DataFrame:
    """Filter to actions with a valid timestamp and add it as ``second``, in epoch seconds."""
    action_time = col("action_time")
    return actions.filter(is_valid_time(action_time)).withColumn(
        "second", parse_valid_time(action_time)
    )


def session_actions(actions: DataFrame) -> DataFrame:
    """Filter to actions with a session id and a valid timestamp, and add ``second``."""
    return parse_action_times(actions.filter(non_empty(col("session_id"))))


def nullable_id(column: str) -> Column:
    """Replace the ``NO_ID`` sentinel in an id column with null."""
    return nullif(col(column), lit(NO_ID))


def behaviour_conditions() -> dict[str, Column]:
    """Return the predicate for each action type, in purchase funnel order. An action may match several."""
    return {
        "search": non_empty(col("search_keyword")),
        "click": col("click_product_id") != NO_ID,
        "order": non_empty(col("order_product_ids")),
        "pay": non_empty(col("pay_product_ids")),
    }


def behaviour_counts() -> list[Column]:
    """Return aggregate expressions for ``search_count``, ``click_count``, ``order_count`` and ``pay_count``."""
    return [
        count_if(condition).alias(f"{name}_count")
        for name, condition in behaviour_conditions().items()
    ]


def explode_interactions(
    actions: DataFrame, entity: str, *keep_columns: str
) -> DataFrame:
    """Return one row per click, order or payment of an ``entity`` ("product" or "category"), in a single scan.

    The output contains ``keep_columns``, ``<entity>_id`` and ``behaviour``.
    """
    clicked_id = col(f"click_{entity}_id")
    id_arrays = actions.select(
        *keep_columns,
        when(clicked_id != NO_ID, array(clicked_id)).alias("click"),
        parse_id_list(col(f"order_{entity}_ids")).alias("order"),
        parse_id_list(col(f"pay_{entity}_ids")).alias("pay"),
    )
    by_behaviour = id_arrays.unpivot(
        list(keep_columns), ["click", "order", "pay"], "behaviour", "ids"
    )
    return by_behaviour.select(
        *keep_columns, explode("ids").alias(f"{entity}_id"), "behaviour"
    )


def count_interactions(actions: DataFrame, entity: str) -> DataFrame:
    """Compute ``click_count``, ``order_count`` and ``pay_count`` for each product or category in ``actions``."""
    counts = [
        count_if(col("behaviour") == name).alias(f"{name}_count")
        for name in ("click", "order", "pay")
    ]
    return explode_interactions(actions, entity).groupBy(f"{entity}_id").agg(*counts)
