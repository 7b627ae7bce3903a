"""Read and validate ad-click messages and derive their event times."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, floor, lit, when

from shoptrail.functions.text import empty_to_null
from shoptrail.functions.times import epoch_seconds_to_date
from shoptrail.sources.tables import read_table

# Exceeding this many clicks per user, ad and day is treated as click fraud.
DAILY_CLICK_LIMIT = 20

# Devices may send zeros, seconds or microseconds instead of milliseconds, so only years 2000..2099 are accepted.
_EARLIEST_MS = int(datetime(2000, 1, 1, tzinfo=UTC).timestamp()) * 1000
_LATEST_MS = int(datetime(2100, 1, 1, tzinfo=UTC).timestamp()) * 1000 - 1


def read_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_click_log")


def has_plausible_time() -> Column:
    return col("click_ms").between(_EARLIEST_MS, _LATEST_MS)


def click_second() -> Column:
    return floor(col("click_ms") / 1000)


def valid_clicks(messages: DataFrame) -> DataFrame:
    """Filter to messages with a user id, an ad id and an in-range timestamp, and add ``second`` and ``click_date``."""
    valid = messages.filter(
        col("user_id").isNotNull() & col("adid").isNotNull() & has_plausible_time()
    )
    return valid.withColumn("second", click_second()).withColumn(
        "click_date", epoch_seconds_to_date(col("second"))
    )


def get_rejected_clicks(messages: DataFrame) -> DataFrame:
    """Return invalid messages with their original columns and the first matching rejection ``reason``."""
    reason = (
        when(col("user_id").isNull(), "no_user")
        .when(col("adid").isNull(), "no_ad")
        .when(col("click_ms").isNull(), "no_time")
        .when(~has_plausible_time(), "implausible_time")
    )
    return messages.withColumn("reason", reason).filter(col("reason").isNotNull())


def location_or_unknown(column: str) -> Column:
    """Replace null or empty values in a province or city column with 'unknown'."""
    return coalesce(empty_to_null(col(column)), lit("unknown")).alias(column)
