"""Top-N and row numbering operators that avoid sorting a whole table or group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    split,
)

from shoptrail.workspace import checkpoint_rows

SortOrder = Sequence[Column | str]

# Number of low bits in which monotonically_increasing_id() stores a row's position within its partition.
_POSITION_BITS = 33


def top_rows(df: DataFrame, order_by: SortOrder, n: int) -> DataFrame:
    """Return the top ``n`` rows with a 1-based rank in ``place``. Each task emits only its local top ``n``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_rows_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based rank in ``place``.

    Spark also applies the limit before the shuffle for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, so a large group shuffles only a few rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def max_rows_per_group(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return all rows tied for the maximum ``value_col`` per group. Each task shuffles only its local maxima."""
    rank = F.rank().over(Window.partitionBy(*group_cols).orderBy(desc(value_col)))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def with_global_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str
) -> DataFrame:
    """Sort the rows globally and add a consecutive, 1-based row number as the first column.

    After a distributed sort and a checkpoint, each row's number is its position within its partition plus
    the row count of all preceding partitions. Only the partition sizes are collected to the driver.
    """
    # Use the input partition ID as the last sort key so that many tied rows can be split across tasks.
    sorted_df = (
        df.withColumn("_source", spark_partition_id())
        .orderBy(*order_by, "_source")
        .drop("_source")
    )
    checkpointed = checkpoint_rows(
        sorted_df.withColumn("_id", monotonically_increasing_id())
    )
    partition_id = shiftright("_id", _POSITION_BITS).cast("int")
    sizes = dict(checkpointed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    # A single string literal takes one JVM call regardless of the number of partitions.
    offset = split(lit(",".join(map(str, offsets))), ",").cast("array<bigint>")[
        partition_id
    ]
    position = col("_id") % (1 << _POSITION_BITS)
    return checkpointed.select((offset + position).alias(output_col), *df.columns)


def zip_by_row_number(
    left: DataFrame, left_order: SortOrder, right: DataFrame, right_order: SortOrder
) -> DataFrame:
    """Sort two DataFrames and join them on row number (``place``), padding the shorter one with nulls."""
    return with_global_row_number(left, left_order, "place").join(
        with_global_row_number(right, right_order, "place"), "place", "full"
    )
