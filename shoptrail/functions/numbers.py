"""Numeric parsing and rounding."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when


def small_number(text: Column) -> Column:
    """Parse a string of 1-9 digits as an int. Return null for any other input."""
    return when(text.rlike(r"^\d{1,9}\z"), text.try_cast("int"))


def rounded_ratio(part: str, total: str, places: int = 2) -> Column:
    """Return ``part / total`` rounded half up, or 0 if ``total`` is 0. Both counts are SQL expressions.

    Rounding uses integer arithmetic, so exact ties always round up.
    """
    scale = 10**places
    return expr(
        f"coalesce((2L * {scale} * ({part}) + ({total})) div nullif(2 * ({total}), 0), 0) / {scale}"
    )
