"""Combiners that aggregate to one row per key. The grouping key is every column that is not aggregated."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Combiner = Callable[[DataFrame], DataFrame]


def make_combiner(**aggregates: Callable[[str], Column]) -> Combiner:
    """Build a combiner with one aggregate function per column, e.g. ``make_combiner(first=F.min, count=F.sum)``."""

    def combine(df: DataFrame) -> DataFrame:
        key_cols = [column for column in df.columns if column not in aggregates]
        return df.groupBy(*key_cols).agg(
            *(agg_fn(name).alias(name) for name, agg_fn in aggregates.items())
        )

    return combine


def make_sum_combiner(*count_cols: str) -> Combiner:
    """Build a combiner that sums the partial counts in ``count_cols``."""
    return make_combiner(**dict.fromkeys(count_cols, F.sum))
