"""Filter a stream of access-log lines in the format ``yyyyMMdd,username``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.functions.text import get_csv_field
from shoptrail.jobs import job
from shoptrail.operators.joins import join_dimension
from shoptrail.sources.tables import read_table
from shoptrail.streaming.job import StreamJob
from shoptrail.streaming.replay import DEFAULT_BATCHES, topic_replay_source, replay


def exclude_blocked_users(lines: DataFrame, blocked_users: DataFrame) -> DataFrame:
    """Drop lines whose second field exactly matches a blocked ``username``. Lines without that field are kept."""
    with_username = lines.withColumn("username", get_csv_field(col("raw_line"), 1))
    return join_dimension(
        with_username,
        blocked_users.select("username").distinct(),
        "username",
        "left_anti",
    ).drop("username")


class AccessFilter(StreamJob):
    """Emits the access-log lines of users who aren't blocked.

    The ``blocked_users`` table is reloaded from ``data_dir`` for each batch, so changes take effect immediately.
    """

    inputs = ("stream_lines",)
    topic = "access"

    def __init__(
        self, spark: SparkSession, folder: str | None = None, *, data_dir: str
    ):
        super().__init__(spark, folder)
        self.data_dir = data_dir
        self.passed = self.table("passed", "msg_id bigint, raw_line string")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        blocked_users = read_table(self.spark, self.data_dir, "blocked_users")
        self.passed.append(batch_id, exclude_blocked_users(batch, blocked_users))

    def result(self) -> DataFrame:
        return self.passed.read()


@job
def access_blacklist_stream(
    spark: SparkSession, data_dir: str, *, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Filter blacklisted users out of the access-log stream."""
    return replay(
        AccessFilter(spark, data_dir=data_dir),
        topic_replay_source(data_dir, "access"),
        batches=batches,
    )
