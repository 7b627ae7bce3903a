"""Mergeable sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg

# 2^14 registers: at most 16 KB per sketch, and a standard error of about 0.8%.
_REGISTER_BITS = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch for ``hll_sketch_estimate`` and ``hll_union_agg``."""
    return hll_sketch_agg(value, _REGISTER_BITS)
