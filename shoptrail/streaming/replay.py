"""Replay recorded tables through a streaming job, to backfill or rebuild the job's tables."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, percentile_approx, unix_date

from shoptrail.filesystem import FileSystem
from shoptrail.functions.times import to_fractional_epoch_seconds
from shoptrail.operators.partitions import estimate_size_bytes
from shoptrail.sources.tables import CATALOG_PREFIX, SCHEMAS, read_table, table_path
from shoptrail.streaming.feeds import read_file_stream
from shoptrail.streaming.job import StreamJob
from shoptrail.workspace import unique_folder_path, get_shared_root

DEFAULT_BATCHES = 3
# Approximate maximum input size per batch. Large tables are replayed in more batches than requested to stay under it.
BATCH_BYTES = 64 << 30


@dataclass(frozen=True)
class ReplaySource:
    """A stream recorded in a table: ``narrow`` filters and projects it, and ``arrival`` defines the arrival order."""

    data_dir: str
    table: str
    narrow: Callable[[DataFrame], DataFrame]
    arrival: Column

    def rows(self, spark: SparkSession) -> DataFrame:
        return self.narrow(read_table(spark, self.data_dir, self.table))

    def file_count(self, spark: SparkSession) -> int:
        """Return the number of files that can be streamed in place, which is 0 for catalog tables."""
        return (
            0
            if self.data_dir.startswith(CATALOG_PREFIX)
            else len(self.rows(spark).inputFiles())
        )

    def stream_in_place(self, spark: SparkSession, files_per_batch: int) -> DataFrame:
        path = table_path(self.data_dir, self.table)
        return self.narrow(
            read_file_stream(spark, path, SCHEMAS[self.table], files_per_batch)
        )

    def copy_in_batches(self, spark: SparkSession, folder: str, batches: int) -> None:
        """Write the rows to similarly sized partitions ``batch=0``, ``batch=1``, ... in arrival order."""
        df = self.rows(spark).withColumn("arrival", self.arrival.cast("double"))
        quantiles = [index / batches for index in range(1, batches + 1)]
        (upper_bounds,) = df.agg(
            percentile_approx("arrival", quantiles, 100 * batches)
        ).first()
        batch_index = sum(
            (
                (col("arrival") > bound).cast("int")
                for bound in (upper_bounds or [])[:-1]
            ),
            lit(0),
        )
        df.withColumn("batch", coalesce(batch_index, lit(0))).drop(
            "arrival"
        ).write.partitionBy("batch").parquet(folder)


def topic_replay_source(data_dir: str, topic: str) -> ReplaySource:
    """Return a replay source for the lines of one broker topic."""

    def filter_topic(lines: DataFrame) -> DataFrame:
        return lines.filter(lines.topic == topic).drop("topic", "msg_key")

    return ReplaySource(
        data_dir,
        "stream_lines",
        filter_topic,
        to_fractional_epoch_seconds(col("arrived_at")),
    )


def ad_click_replay_source(data_dir: str, *extra_columns: str) -> ReplaySource:
    """Return a replay source for the ad-click log with its time, user and ad columns, plus ``extra_columns``."""
    columns = ("arrived_at", "click_ms", "user_id", "adid", *extra_columns)
    return ReplaySource(
        data_dir,
        "ad_click_log",
        lambda df: df.select(*columns),
        to_fractional_epoch_seconds(col("arrived_at")),
    )


def action_replay_source(data_dir: str, *extra_columns: str) -> ReplaySource:
    """Return a replay source for the visit log with its time and user columns, plus ``extra_columns``.

    Rows arrive in ``action_date`` order.
    """
    columns = ("action_date", "user_id", "action_time", *extra_columns)
    arrival_day = unix_date(col("action_date").try_cast("date"))
    return ReplaySource(
        data_dir, "user_visit_action", lambda df: df.select(*columns), arrival_day
    )


def _batch_count(
    spark: SparkSession, sources: tuple[ReplaySource, ...], min_batches: int
) -> int:
    total_bytes = sum(
        estimate_size_bytes(source.rows(spark))
        for source in sources
        if source.file_count(spark)
    )
    return max(min_batches, math.ceil(total_bytes / BATCH_BYTES))


def replay_in_order(
    job: StreamJob, *sources: ReplaySource, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Replay the sources through a new job in arrival order and return its final result.

    The sources are staged as batches of files, which are moved one by one into the job's input folder.
    The job stops after each batch and resumes from its checkpoint, as it would when run on a schedule.
    """
    spark = job.spark
    fs = FileSystem(job.spark, get_shared_root(job.spark))
    batches = _batch_count(spark, sources, batches)
    replay_dirs = [unique_folder_path(spark, "replay") for _ in sources]
    streams = []
    for replay_dir, source in zip(replay_dirs, sources):
        source.copy_in_batches(spark, f"{replay_dir}/waiting", batches)
        fs.make_folder(f"{replay_dir}/arrived")
        fs.remove_at_exit(replay_dir)
        streams.append(
            read_file_stream(
                spark,
                f"{replay_dir}/arrived",
                source.rows(spark).schema,
                recursiveFileLookup=True,
            )
        )

    for batch_name in (f"batch={index}" for index in range(batches)):
        pending_dirs = [
            replay_dir
            for replay_dir in replay_dirs
            if fs.names(f"{replay_dir}/waiting", batch_name)
        ]
        for replay_dir in pending_dirs:
            fs.rename(
                f"{replay_dir}/waiting/{batch_name}",
                f"{replay_dir}/arrived/{batch_name}",
            )
        if pending_dirs:
            job.run(*streams)
    return job.result()


def replay(
    job: StreamJob, *sources: ReplaySource, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Replay the sources through a new, order-independent job and return its final result.

    If every table has enough files, they are streamed in place, a few files per batch. Otherwise they must be
    copied first, because Spark never splits a file across batches.
    """
    batches = _batch_count(job.spark, sources, batches)
    files_per_batch = [source.file_count(job.spark) // batches for source in sources]
    if not all(files_per_batch):
        return replay_in_order(job, *sources, batches=batches)
    job.run(
        *(
            source.stream_in_place(job.spark, count)
            for source, count in zip(sources, files_per_batch)
        )
    )
    return job.result()
