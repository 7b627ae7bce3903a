"""SQL UDFs for timestamp strings. Spark inlines them, so they add no overhead compared with built-ins."""

from pyspark.sql import SparkSession

from shoptrail.functions.times import TIME_PATTERN


def _parse_timestamp_sql(parameter: str) -> str:
    return f"CASE WHEN {parameter} RLIKE r'{TIME_PATTERN}' THEN try_cast({parameter} AS TIMESTAMP_NTZ) END"


_FUNCTION_DEFINITIONS = (
    f"hour_of(time_text STRING) RETURNS INT RETURN hour({_parse_timestamp_sql('time_text')})",
    "seconds_between(start_text STRING, end_text STRING) RETURNS BIGINT "
    f"RETURN bigint(cast({_parse_timestamp_sql('end_text')} - {_parse_timestamp_sql('start_text')} AS INTERVAL SECOND))",
)


def register_time_functions(spark: SparkSession) -> None:
    """Register ``hour_of(time)`` and ``seconds_between(start, end)``. Both return null for invalid timestamps."""
    for definition in _FUNCTION_DEFINITIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
