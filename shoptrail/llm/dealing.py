"""Hash partitioning of rows into size-limited groups, with salting to handle skew from duplicate rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    nullifzero,
    sequence,
    xxhash64,
)

from shoptrail.runtime import get_shuffle_partitions

ROW_HASH = "_draw"

_CHUNKS_PER_GROUP = 8


def _values(df: DataFrame) -> list[Column]:
    """Return all columns, casting those that contain maps to strings so Spark can hash them."""
    return [
        col(name).cast("string") if "map<" in dtype else col(name)
        for name, dtype in df.dtypes
    ]


def _hash_with_salted_duplicates(df: DataFrame, rows_per_chunk: Column) -> DataFrame:
    """Collapse duplicates into counts before the shuffle, repartition them in salted chunks, then expand them."""
    counts_df = df.groupBy(df.columns).agg(count("*").alias("_copies"))
    chunks_df = counts_df.withColumn(
        "_first", explode(sequence(lit(0), col("_copies") - 1, rows_per_chunk))
    )
    # xxhash64 ignores nulls, so the first chunk keeps the row's unsalted hash.
    chunks_df = chunks_df.withColumn(
        ROW_HASH, xxhash64(*_values(df), nullifzero("_first"))
    )
    copy_indices = sequence(lit(1), least(rows_per_chunk, expr("_copies - _first")))
    repartitioned_df = chunks_df.repartition(
        get_shuffle_partitions(df.sparkSession), ROW_HASH
    )
    return repartitioned_df.withColumn("_copy", explode(copy_indices)).select(
        *df.columns, ROW_HASH
    )


def with_row_hash(
    df: DataFrame, weight: Column, group_weight: int
) -> tuple[DataFrame, int]:
    """Add a 64-bit ``ROW_HASH`` for forming groups of ``group_weight``; return the DataFrame and its total ``weight``.

    The hash is computed from the row's values, so it is deterministic across retries and partitionings. Duplicates
    therefore all land in one group. If they would take up a significant share of it, they are split into chunks
    that are salted separately. The extra shuffle is skipped when no row is duplicated that heavily.
    """
    chunk_weight = group_weight / _CHUNKS_PER_GROUP
    hashed_df = df.withColumn(ROW_HASH, xxhash64(*_values(df)))
    weights_df = hashed_df.groupBy(ROW_HASH).agg(
        F.sum(weight).alias("all"), F.max(weight).alias("one")
    )
    total_weight, max_duplicate_weight = weights_df.agg(
        F.sum("all"), F.max(col("all") - col("one"))
    ).first()
    if total_weight and max_duplicate_weight >= chunk_weight:
        hashed_df = _hash_with_salted_duplicates(df, ceil(chunk_weight / weight))
    return hashed_df, total_weight or 0
