"""Exact integer averages computed from a mergeable (sum, count) aggregation buffer."""

from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

# Integers cast to this type sum exactly, and their mean retains full double precision.
EXACT_DECIMAL_TYPE = "decimal(30,12)"


@dataclass(frozen=True)
class ExactAverage:
    """A reusable aggregate over an integer column: ``df.agg(ExactAverage("age").mean())``.

    The sum is accumulated as a decimal, so, unlike a floating-point average, the result is independent of
    partitioning and row order. Nulls are ignored.
    """

    column: str

    def total(self) -> Column:
        return F.sum(col(self.column).cast("decimal(28,0)"))

    def count(self) -> Column:
        return F.count(self.column)

    def mean(self) -> Column:
        """Return the mean, or null if there are no non-null values."""
        return try_divide(self.total().cast("double"), self.count())


def register_average(spark: SparkSession, name: str = "average_age") -> None:
    """Register the SQL aggregate ``name(column)``, which returns the mean of non-null values, or null if none exist.

    A Python UDAF would process each entire group in one task, so this aliases Spark's built-in ``avg``, which
    supports partial aggregation and can be used alongside other aggregates. Cast very large values to
    ``EXACT_DECIMAL_TYPE`` to make the result independent of row order.
    """
    registry = spark._jsparkSession.sessionState().functionRegistry()
    avg_builder = registry.lookupFunctionBuilder(
        spark._jvm.org.apache.spark.sql.catalyst.FunctionIdentifier("avg")
    )
    registry.createOrReplaceTempFunction(name, avg_builder.get(), "built-in")
