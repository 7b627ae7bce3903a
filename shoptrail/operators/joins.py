"""Joins that handle skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from shoptrail.operators.expansion import repeat_rows
from shoptrail.operators.partitions import estimate_size_bytes
from shoptrail.runtime import get_shuffle_partitions
from shoptrail.workspace import materialize

HOT_KEYS = 64
_HOT_KEY_SAMPLE = 0.02
_GRID_TILE_SIDE = 2000

JoinKey = str | Sequence[str]


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def _build_hot_key_predicate(
    facts: DataFrame, key: list[str], keys_from: DataFrame, key_weight: str | None
) -> Column:
    # Equal keys must have the same hash on both sides, even if one side uses a narrower type.
    dtypes = dict(facts.dtypes)
    key_hash = xxhash64(*(col(name).try_cast(dtypes[name]) for name in key))
    if key_weight:
        key_counts = keys_from.select(key_hash, col(key_weight).alias("count"))
    else:
        key_counts = keys_from.sample(_HOT_KEY_SAMPLE, seed=0).groupBy(key_hash).count()
    hot_keys = key_counts.filter("count > 1").orderBy(desc("count")).take(HOT_KEYS)
    return key_hash.isin([row[0] for row in hot_keys])


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: JoinKey,
    how: str = "inner",
    keys_from: DataFrame | None = None,
    key_weight: str | None = None,
    tasks: int = 0,
) -> DataFrame:
    """Join a fact table to a dimension with one or a few rows per key, avoiding skew from hot keys.

    ``how`` is "inner", "left", "left_semi" or "left_anti". A small enough dimension is broadcast to avoid shuffling
    the facts. Otherwise both sides are shuffled, with hot keys salted across all partitions and their dimension rows
    replicated for each salt. Hot keys are detected by sampling, which affects only the balance, never the result.

    If ``facts`` is expensive to compute, pass ``keys_from``: a table that is cheap to scan and either has the same
    hot keys or holds each key's fact count in the column ``key_weight``. ``tasks`` raises the partition count above
    the session's shuffle partitions, for fact tables too large to sort at that setting.
    """
    key = [key] if isinstance(key, str) else list(key)
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension), key, how)
    is_hot = _build_hot_key_predicate(facts, key, keys_from or facts, key_weight)
    shuffle_partitions = get_shuffle_partitions(facts.sparkSession)
    n_salts = max(tasks, shuffle_partitions)
    # Hashing the input partition id spreads duplicate rows and, unlike a random salt, is deterministic on retry.
    salt = pmod(F.hash(spark_partition_id(), *facts.columns), n_salts)
    salted_facts = facts.withColumn("_salt", when(is_hot, salt).otherwise(0))
    salt_values = sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0))
    salted_dimension = dimension.withColumn("_salt", explode(salt_values))
    salted_key = [*key, "_salt"]
    if tasks > shuffle_partitions:
        salted_facts = salted_facts.repartition(tasks, *salted_key)
        salted_dimension = salted_dimension.repartition(tasks, *salted_key)
    return salted_facts.join(salted_dimension, salted_key, how).drop("_salt")


def join_summary_to_dimension(
    summary: DataFrame, dimension: DataFrame, key: JoinKey, how: str = "inner"
) -> DataFrame:
    """Apply ``join_dimension`` to an aggregate of a much larger table.

    Unless the dimension is broadcast, the aggregate is materialized so that hot key detection does not recompute it.
    """
    return join_dimension(
        summary if fits_broadcast(dimension) else materialize(summary, "summary"),
        dimension,
        key,
        how,
    )


def join_with_duplicates(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join two DataFrames that both contain duplicate rows.

    Each side is aggregated to distinct rows and their counts first, which keeps the join itself small.
    The duplicates are then restored in parallel across tasks.
    """
    left_counted = left.groupBy(*left.columns).agg(count("*").alias("_left"))
    right_counted = right.groupBy(*right.columns).agg(count("*").alias("_right"))
    joined = left_counted.join(right_counted, key)
    counted = joined.withColumn("_copies", col("_left") * col("_right")).drop(
        "_left", "_right"
    )
    return repeat_rows(counted, "_copies")


def build_report_grid(row_labels: DataFrame, column_labels: DataFrame) -> DataFrame:
    """Cross join ``row_labels`` and ``column_labels`` to produce one row per report cell.

    The inputs are axis labels, not fact tables. Column labels are packed into tiles of bounded size, so no
    task generates more than one tile of cells per row label.
    """
    n_tiles = max(1, math.ceil(column_labels.count() / _GRID_TILE_SIDE))
    tile_id = pmod(F.hash(*column_labels.columns), n_tiles).alias("_tile")
    packed = column_labels.groupBy(tile_id).agg(
        collect_list(struct(*column_labels.columns)).alias("_labels")
    )
    per_tile = row_labels.withColumn(
        "_tile", explode(sequence(lit(0), lit(n_tiles - 1)))
    )
    return join_dimension(per_tile, packed, "_tile").select(
        *row_labels.columns, inline("_labels")
    )
