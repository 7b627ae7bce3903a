"""Utilities for controlling and inspecting DataFrame partitioning."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

from shoptrail.runtime import get_shuffle_partitions

ROWS_PER_TASK = 250_000
# During a sort or aggregation, rows take tens of times more space than in a compressed columnar file.
FILE_BYTES_PER_TASK = 8 << 20

_ROW_GROUP_BYTES = 32 << 20
_UNKNOWN_SIZE = (1 << 63) - 1


def partition_count(rows: DataFrame) -> int:
    return rows.rdd.getNumPartitions()


def partitions_for_rows(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that bounds task size when sorting or aggregating ``row_count`` rows.

    The result is at least the session's shuffle partition count. Spark coalesces small partitions, but never splits
    those of an aggregation or a window.
    """
    return max(get_shuffle_partitions(spark), math.ceil(row_count / ROWS_PER_TASK))


def resize_partitions(rows: DataFrame, partitions: int, *key: str) -> DataFrame:
    """Repartition to the given count, optionally by key. Shrinking without a key coalesces to avoid a shuffle."""
    if not key and partitions <= partition_count(rows):
        return rows.coalesce(partitions)
    return rows.repartition(partitions, *key)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``, which is derived from the source file sizes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def partitions_for_scan(rows: DataFrame) -> int:
    """Like ``partitions_for_rows``, but based on source table size. Counts rows only if that size is unknown."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    size_bytes = sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )
    if size_bytes >= _UNKNOWN_SIZE:
        return partitions_for_rows(rows.sparkSession, rows.count())
    return max(
        get_shuffle_partitions(rows.sparkSession),
        math.ceil(size_bytes / FILE_BYTES_PER_TASK),
    )


def repartition_small_scan(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan that may be a single row group before expensive per-row work. Larger scans are unchanged."""
    if estimate_size_bytes(scan_df) > _ROW_GROUP_BYTES:
        return scan_df
    return scan_df.repartition(scan_df.sparkSession.sparkContext.defaultParallelism)


def repartition_groups_evenly(
    scan_df: DataFrame, group_number: Column, n_salts: int
) -> DataFrame:
    """Distribute each numbered group's rows, including duplicates, across exactly ``n_salts`` partitions.

    A row's salt is derived from its position in the scan, so it is deterministic across task retries.
    """
    n_buckets = get_shuffle_partitions(scan_df.sparkSession)
    salt = pmod(xxhash64(monotonically_increasing_id()), n_salts)
    salted = scan_df.withColumn(
        "_task", (pmod(group_number, n_buckets) * n_salts + salt).cast("int")
    )
    return salted.repartitionById(n_buckets * n_salts, "_task").drop("_task")


def partition_profile(rows: DataFrame, column: str) -> DataFrame:
    """Return one row per non-empty partition with its index, row count, and the min and max of ``column``."""
    return (
        rows.withColumn("partition_index", spark_partition_id())
        .groupBy("partition_index")
        .agg(
            count("*").alias("row_count"),
            F.min(column).alias("lowest"),
            F.max(column).alias("highest"),
        )
    )
