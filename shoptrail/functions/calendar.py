"""Date dimension attributes for the sales calendar."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    dayofmonth,
    format_string,
    quarter,
    weekday,
    weekofyear,
    when,
)


def calendar_columns(date_col: Column) -> list[Column]:
    """Derive the ten columns of the calendar file from a date."""
    year = F.year(date_col)
    month = F.month(date_col)
    day_of_month = dayofmonth(date_col)
    return [
        format_string("%04d-%d-%d", year, month, day_of_month).alias("dateid"),
        (year * 100 + month).alias("years"),
        year.alias("theyear"),
        month.alias("month"),
        day_of_month.alias("day"),
        (weekday(date_col) + 1).alias("weekday"),
        weekofyear(date_col).alias("week"),
        quarter(date_col).alias("quarter"),
        when(day_of_month <= 10, 1)
        .when(day_of_month <= 20, 2)
        .otherwise(3)
        .alias("period"),
        when(day_of_month <= 15, 1).otherwise(2).alias("halfmonth"),
    ]
