"""A persisted session table that is updated incrementally, without reprocessing old logs."""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, countDistinct

from shoptrail.jobs import job
from shoptrail.operators.combining import make_combiner
from shoptrail.plans.sessions.rollup import aggregate_sessions
from shoptrail.sources.actions import SESSION_KEY, read_actions
from shoptrail.sources.stored_table import VersionedTable, partition_by_week
from shoptrail.workspace import cached, unique_folder_path

_SCHEMA = """session_id string, user_id bigint, first_second bigint, last_second bigint,
    step_length bigint, log_days bigint"""


class SessionTable:
    """Session aggregates built from complete daily logs, which may arrive in any order.

    The table is partitioned by the week in which a session was last seen. Each batch is upserted only into its own
    sessions' partitions, so the cost is independent of the table's history. The rare session that continues into
    another week has a row in each partition, and these rows are merged on read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        combiner = make_combiner(
            first_second=F.min, last_second=F.max, step_length=F.sum, log_days=F.sum
        )
        self._table = VersionedTable(
            spark, folder, _SCHEMA, combiner, partition_by_week(col("last_second"))
        )

    def merged_days(self) -> set[str]:
        return set(self._table.notes().get("days", ()))

    def merge_days(self, actions: DataFrame, days: Iterable[str]) -> None:
        """Upsert sessions for any ``days`` not yet merged. The rows and the list of merged days commit atomically."""
        table = self._table
        merged_days = self.merged_days()
        new_days = set(days) - merged_days
        if not new_days:
            return
        batch = actions.filter(col("action_date").isin(new_days))
        with cached(
            aggregate_sessions(batch, countDistinct("action_date").alias("log_days"))
        ) as partials:
            table.upsert(
                table.next_batch_id(), partials, days=sorted(merged_days | new_days)
            )

    def read(self) -> DataFrame:
        return self._table.read_combined().selectExpr(
            *SESSION_KEY,
            "timestamp_seconds(first_second) AS start_time",
            "timestamp_seconds(last_second) AS end_time",
            "last_second - first_second AS visit_length",
            "step_length",
            "log_days",
        )


@job
def session_table_daily_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    days: str | None = None,
    instalments: int = 3
) -> DataFrame:
    """Merge missing log dates into the session table at ``output``, in batches.

    ``days`` is a comma-separated list of dates to merge. If omitted, the log is scanned for available dates.
    """
    actions = read_actions(spark, data_dir)
    sessions = SessionTable(spark, output or unique_folder_path(spark, "session-table"))
    candidate_days = (
        days.split(",")
        if days
        else (day for (day,) in actions.select("action_date").distinct().collect())
    )
    missing_days = set(candidate_days) - sessions.merged_days()
    for batch_days in np.array_split(
        np.array(sorted(missing_days), dtype=object), instalments
    ):
        sessions.merge_days(actions, batch_days)
    return sessions.read()
