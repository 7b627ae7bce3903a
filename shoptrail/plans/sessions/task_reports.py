"""Category and page-flow reports filtered to the sessions that match a single task."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs import job
from shoptrail.plans.products.rankings import get_top_categories
from shoptrail.plans.sessions.selection import select_task_actions
from shoptrail.plans.traffic.pages import flow_conversion
from shoptrail.sources.actions import read_actions
from shoptrail.sources.tables import read_table
from shoptrail.sources.tasks import DEFAULT_TASK, SessionTask


def _read_task_actions(
    spark: SparkSession, data_dir: str, task: SessionTask, *columns: str
) -> DataFrame:
    return select_task_actions(
        read_actions(spark, data_dir),
        read_table(spark, data_dir, "user_info"),
        task,
        *columns
    )


@job
def task_top_categories(
    spark: SparkSession, data_dir: str, *, task: str = DEFAULT_TASK, count: int = 10
) -> DataFrame:
    """Return the top categories in a task's sessions, ranked by clicks, then orders, then payments."""
    columns = ("click_category_id", "order_category_ids", "pay_category_ids")
    return get_top_categories(
        _read_task_actions(spark, data_dir, SessionTask.from_json(task), *columns),
        count,
    )


@job
def task_page_flow(
    spark: SparkSession, data_dir: str, *, task: str = DEFAULT_TASK
) -> DataFrame:
    """Compute page-to-page conversion rates along a task's page flow, using only that task's sessions."""
    parsed_task = SessionTask.from_json(task)
    return flow_conversion(
        _read_task_actions(spark, data_dir, parsed_task, "second", "page_id"),
        parsed_task.page_flow,
    )
