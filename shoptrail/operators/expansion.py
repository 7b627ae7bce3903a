"""Explode rows while distributing the work across tasks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from shoptrail.runtime import get_shuffle_partitions

ROWS_PER_CHUNK = 10_000


def expand_range(
    df: DataFrame, start_col: str, end_col: str, output_col: str
) -> DataFrame:
    """Emit one row per integer from ``start_col`` to ``end_col`` inclusive, replacing both with ``output_col``.

    Each range is split into chunks that are repartitioned across the cluster before being exploded. An empty
    range produces no rows.
    """
    chunks = df.filter(col(start_col) <= col(end_col)).withColumn(
        "_piece", explode(sequence(start_col, end_col, lit(ROWS_PER_CHUNK)))
    )
    # Set the partition count explicitly, or AQE would coalesce the small chunk rows into a single partition.
    repartitioned = chunks.repartition(
        get_shuffle_partitions(df.sparkSession), *chunks.columns
    )
    chunk_end = least(col("_piece") + (ROWS_PER_CHUNK - 1), col(end_col))
    return repartitioned.withColumn(
        output_col, explode(sequence("_piece", chunk_end))
    ).drop("_piece", start_col, end_col)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given by ``count_col``, then drop that column."""
    return expand_range(
        df.withColumn("_first", lit(1)), "_first", count_col, "_copy"
    ).drop("_copy")
