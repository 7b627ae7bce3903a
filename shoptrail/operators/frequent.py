"""Misra-Gries summaries of the most frequent items.

Summaries are merged by summing their counts and pruning again (Agarwal et al., "Mergeable Summaries", 2012).
Regardless of how the input was partitioned, each count is underestimated by at most ``total / (capacity + 1)``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from shoptrail.operators.ranking import top_rows


def prune_counts(
    counts: DataFrame, item_col: str, count_col: str, capacity: int
) -> DataFrame:
    """Subtract the count at rank ``capacity + 1`` from all counts and keep those that remain positive."""
    top_items = top_rows(counts, [desc(count_col), item_col], capacity + 1)
    decrement = F.max(when(col("place") > capacity, col(count_col)).otherwise(0)).over(
        Window.partitionBy()
    )
    return top_items.select(
        item_col, (col(count_col) - decrement).alias(count_col)
    ).filter(col(count_col) > 0)
