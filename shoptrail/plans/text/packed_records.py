"""Process visitor records packed as ``name=value|name=value``. Redelivered messages are deduplicated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from shoptrail.functions.conditions import equal_to, lists_one_of, within
from shoptrail.functions.numbers import small_number
from shoptrail.functions.packed import get_field, set_field
from shoptrail.functions.text import empty_to_null, trim_commas
from shoptrail.jobs import job
from shoptrail.sources.tables import read_topic


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_topic(spark, data_dir, "profile").select("msg_id", "raw_line").distinct()
    )


def check_records(
    records: DataFrame,
    ages: tuple[int, int] | None = None,
    category_ids: Sequence[str] | None = None,
    sex: str | None = None,
    cities: Sequence[str] | None = None,
) -> DataFrame:
    """Flag whether each record passes each filter and whether it passes all of them. Unset filters always pass."""
    record = col("raw_line")
    checked = records.select(
        "msg_id",
        within(small_number(get_field(record, "age")), ages).alias("age_ok"),
        lists_one_of(get_field(record, "clickCategoryIds"), category_ids).alias(
            "category_ok"
        ),
        equal_to(get_field(record, "sex"), sex).alias("sex_ok"),
        lists_one_of(get_field(record, "city"), cities).alias("city_ok"),
    )
    return checked.withColumn(
        "accepted", expr("age_ok AND category_ok AND sex_ok AND city_ok")
    )


@job
def packed_record_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the records into typed columns. Missing or invalid fields become null."""
    record = col("raw_line")
    return _read_records(spark, data_dir).select(
        "msg_id",
        small_number(get_field(record, "age")).alias("age"),
        *(
            get_field(record, name).alias(name)
            for name in ("professional", "sex", "city")
        ),
        empty_to_null(trim_commas(get_field(record, "searchKeywords"))).alias(
            "search_keywords"
        ),
        empty_to_null(trim_commas(get_field(record, "clickCategoryIds"))).alias(
            "click_category_ids"
        ),
    )


@job
def packed_record_update(
    spark: SparkSession, data_dir: str, *, field: str = "city", value: str = "hidden"
) -> DataFrame:
    """Return the records with one field overwritten. Masks the city by default."""
    return _read_records(spark, data_dir).select(
        "msg_id", set_field(col("raw_line"), field, value).alias("packed")
    )


@job
def packed_record_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each record against one audience: women aged 20 to 50 who clicked category 0, 11 or 37."""
    return check_records(
        _read_records(spark, data_dir),
        ages=(20, 50),
        category_ids=("0", "11", "37"),
        sex="female",
    )
