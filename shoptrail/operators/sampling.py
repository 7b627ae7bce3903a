"""Deterministic sampling operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    expr,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from shoptrail.operators.ranking import top_rows_per_group

_HASH_RANGE = 1 << 53


def _lot(key_cols: Sequence[str], seed: int) -> Column:
    """Hash the key and seed to a deterministic pseudorandom number in [0, 1)."""
    return pmod(xxhash64(lit(seed), *key_cols), _HASH_RANGE) / _HASH_RANGE


def sample_by_key(
    df: DataFrame, key_cols: Sequence[str], fraction: float, seed: int
) -> DataFrame:
    """Sample a fraction of the keys and return all their rows, independent of row order and partitioning."""
    return df.filter(_lot(key_cols, seed) < fraction)


def _compute_stratum_quotas(
    df: DataFrame, group_col: str, stratum_col: str, size: int
) -> DataFrame:
    """Compute ``stratum_rows`` and ``quota`` for each stratum. The windows process only one row per stratum."""
    strata = df.groupBy(group_col, stratum_col).agg(count("*").alias("stratum_rows"))
    group_window = Window.partitionBy(group_col)
    remainder_window = group_window.orderBy(
        expr("picks * stratum_rows % group_rows").desc(), stratum_col
    )
    return (
        strata.withColumn("group_no", dense_rank().over(Window.orderBy(group_col)))
        .withColumn("groups", F.max("group_no").over(Window.partitionBy()))
        .withColumn("group_rows", F.sum("stratum_rows").over(group_window))
        .withColumn(
            "picks",
            expr(
                f"least({size} div groups + int(group_no <= {size} % groups), group_rows)"
            ),
        )
        .withColumn("whole", expr("picks * stratum_rows div group_rows"))
        .withColumn("spare", col("picks") - F.sum("whole").over(group_window))
        .withColumn(
            "quota",
            col("whole")
            + (row_number().over(remainder_window) <= col("spare")).cast("int"),
        )
        .select(group_col, stratum_col, "stratum_rows", "quota")
    )


def stratified_sample(
    df: DataFrame,
    key_cols: Sequence[str],
    group_col: str,
    stratum_col: str,
    size: int,
    seed: int,
) -> DataFrame:
    """Sample up to ``size`` rows, allocated evenly across groups and proportionally across each group's strata.

    If ``size`` doesn't divide evenly, the first groups get the remainder. Each group's quota is capped at its
    row count and split across strata by the largest remainder method. Groups and strata should have low
    cardinality, such as days and hours. Adds ``stratum_rows`` and ``pick_no``.
    """
    candidates = top_rows_per_group(
        df.withColumn("_lot", _lot(key_cols, seed)),
        [group_col, stratum_col],
        ["_lot", *key_cols],
        size,
    )
    quotas = _compute_stratum_quotas(df, group_col, stratum_col, size).filter(
        "quota > 0"
    )
    sampled = candidates.join(quotas, [group_col, stratum_col]).filter("place <= quota")
    return sampled.withColumnRenamed("place", "pick_no").drop("_lot", "quota")
