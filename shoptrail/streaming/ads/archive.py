"""Ingestion of the at-least-once ad-click stream into a validated, deduplicated table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shoptrail.jobs import job
from shoptrail.sources.ad_clicks import get_rejected_clicks, valid_clicks
from shoptrail.sources.stored_table import partition_by_column
from shoptrail.sources.tables import SCHEMAS
from shoptrail.streaming.job import StreamJob
from shoptrail.streaming.replay import DEFAULT_BATCHES, ad_click_replay_source, replay

_ARCHIVE_SCHEMA = """msg_id bigint, click_date date, click_time timestamp,
    province string, city string, user_id bigint, adid bigint"""


class ClickArchive(StreamJob):
    """Stores each valid message once, partitioned by date, and quarantines invalid messages with a reason.

    Each batch is deduplicated against the archive itself, so duplicates are caught however late they arrive
    and no streaming state accumulates. A duplicate has the same date and ID as its original, so only the
    batch's date partitions and ID range are scanned.
    """

    inputs = ("ad_click_log",)

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.clicks = self.table(
            "clicks", _ARCHIVE_SCHEMA, slicing=partition_by_column("click_date")
        )
        self.rejected = self.table(
            "rejected", f"{SCHEMAS['ad_click_log']}, reason string"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.rejected.append(batch_id, get_rejected_clicks(batch))
        clicks = valid_clicks(batch).selectExpr(
            "msg_id",
            "click_date",
            "timestamp_millis(click_ms) AS click_time",
            "province",
            "city",
            "user_id",
            "adid",
        )
        partitions, *id_range = clicks.agg(
            self.clicks.slices_aggregate(), F.min("msg_id"), F.max("msg_id")
        ).first()
        if partitions:
            existing_clicks = self.clicks.read(partitions, before=batch_id).filter(
                col("msg_id").between(*id_range)
            )
            self.clicks.append(
                batch_id, clicks.distinct().join(existing_clicks, "msg_id", "left_anti")
            )

    def result(self) -> DataFrame:
        return self.clicks.read()


@job
def ad_click_archive_stream(
    spark: SparkSession, data_dir: str, *, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Archive each valid ad click exactly once and quarantine invalid messages."""
    return replay(
        ClickArchive(spark),
        ad_click_replay_source(data_dir, "msg_id", "province", "city"),
        batches=batches,
    )
