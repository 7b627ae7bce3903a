"""Search conversion funnels and keyword attribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from shoptrail.functions.conditions import any_of
from shoptrail.functions.text import empty_to_null
from shoptrail.functions.times import epoch_seconds_to_date
from shoptrail.jobs import job
from shoptrail.operators.sequences import attribute_to_latest_label, count_funnel_stages
from shoptrail.sources.actions import (
    SESSION_KEY,
    behaviour_conditions,
    read_actions,
    session_actions,
)

_STAGE_COLUMNS = ("searched", "clicked", "ordered", "paid")


@job
def session_behaviour_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions reaching each stage of the ordered funnel (search, click, order, pay), by start date."""
    actions = session_actions(read_actions(spark, data_dir))
    sessions = count_funnel_stages(
        actions, SESSION_KEY, list(behaviour_conditions().values())
    )
    return sessions.groupBy(
        epoch_seconds_to_date(col("first_second")).alias("start_date")
    ).agg(
        count("*").alias("session_count"),
        *(
            count_if(col("reached") > stage).alias(name)
            for stage, name in enumerate(_STAGE_COLUMNS)
        ),
    )


@job
def search_keyword_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches, clicks, orders and payments per keyword, using last-touch attribution within each session."""
    behaviours = behaviour_conditions()
    actions = session_actions(
        read_actions(spark, data_dir).filter(any_of(behaviours.values()))
    )
    keyword = empty_to_null(col("search_keyword"))
    outcomes = {f"{name}_count": behaviours[name] for name in ("click", "order", "pay")}

    attributed = attribute_to_latest_label(actions, SESSION_KEY, keyword, outcomes)
    searches = actions.filter(behaviours["search"]).select(
        keyword.alias("label"), lit(1).alias("search_count")
    )
    return (
        searches.unionByName(attributed, allowMissingColumns=True)
        .groupBy(col("label").alias("keyword"))
        .agg(*(F.sum(name).alias(name) for name in ("search_count", *outcomes)))
        .fillna(0)
    )
