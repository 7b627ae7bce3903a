"""Maintenance jobs for the stored ad-click log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, unix_date

from shoptrail.jobs import job
from shoptrail.operators.partitions import repartition_groups_evenly
from shoptrail.sources.ad_clicks import read_ad_clicks
from shoptrail.sources.files import read_files
from shoptrail.workspace import unique_folder_path


def compact_by_day(messages: DataFrame, path: str, files_per_day: int) -> DataFrame:
    """Write the messages partitioned by ``arrival_date`` and read the compacted files back."""
    with_date = messages.withColumn("arrival_date", col("arrived_at").cast("date"))
    repartitioned = repartition_groups_evenly(
        with_date, unix_date("arrival_date"), files_per_day
    )
    repartitioned.write.option("maxRecordsPerFile", 0).partitionBy(
        "arrival_date"
    ).parquet(path)
    return read_files(messages.sparkSession, path, with_date.schema)


@job
def ad_log_compaction(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_day: int = 3,
    output: str | None = None
) -> DataFrame:
    """Compact the ad-click log into a few evenly sized files per day and return daily file statistics."""
    compacted = compact_by_day(
        read_ad_clicks(spark, data_dir),
        output or unique_folder_path(spark, "ad-log"),
        files_per_day,
    )
    message_stats = compacted.groupBy("arrival_date").agg(
        count("*").alias("row_count"), countDistinct("msg_id").alias("message_count")
    )
    file_stats = (
        compacted.groupBy("arrival_date", "_metadata.file_name")
        .count()
        .groupBy("arrival_date")
        .agg(
            count("*").cast("int").alias("file_count"),
            F.max("count").alias("largest_file_rows"),
        )
    )
    return message_stats.join(file_stats, "arrival_date")
