"""Reports on the "ages" and "sexes" JSON Lines files. A valid record is a line with exactly one JSON object."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    expr,
    sort_array,
    when,
)

from shoptrail.functions.average import EXACT_DECIMAL_TYPE, register_average
from shoptrail.jobs import job
from shoptrail.operators.joins import join_with_duplicates
from shoptrail.operators.partitions import repartition_small_scan
from shoptrail.sources.json_lines import (
    explode_json_fields,
    parse_json_fields,
    token_type,
)
from shoptrail.sources.tables import read_table

PERSON_FIELDS = {"name": "string", "age": "bigint", "sex": "bigint"}
PEOPLE_VIEW = "people_lines"
AGE_FILTERS = {"all": "true", "over_19": "age > 19", "is_13": "age = 13"}


def read_people_file(spark: SparkSession, data_dir: str, file_name: str) -> DataFrame:
    return read_table(spark, data_dir, "people_json").filter(
        col("file_name") == file_name
    )


def parse_person_records(lines: DataFrame) -> DataFrame:
    return parse_json_fields(
        repartition_small_scan(lines), "raw_line", PERSON_FIELDS
    ).filter("is_record")


def _read_person_records(
    spark: SparkSession, data_dir: str, file_name: str
) -> DataFrame:
    return parse_person_records(read_people_file(spark, data_dir, file_name))


@job
def people_json_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse lines into typed rows in the ``people_lines`` temp view, flagging malformed lines instead of failing."""
    lines = read_table(spark, data_dir, "people_json")
    parse_json_fields(
        repartition_small_scan(lines), "raw_line", PERSON_FIELDS
    ).createOrReplaceTempView(PEOPLE_VIEW)
    return spark.sql(f"SELECT * FROM {PEOPLE_VIEW}")


@job
def people_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's top-level schema, widening each field's type to fit all of its values."""
    field_values = explode_json_fields(
        repartition_small_scan(read_table(spark, data_dir, "people_json")), "raw_line"
    )
    fields = field_values.groupBy("file_name", "field_name").agg(
        sort_array(collect_set(token_type(col("token")))).alias("types"),
        count("token").alias("value_count"),
    )
    common_type = """CASE
        WHEN size(types) = 1 THEN types[0]
        WHEN types = array('bigint', 'double') THEN 'double'
        ELSE 'string'
    END"""
    return fields.selectExpr(
        "file_name", "field_name", f"{common_type} AS field_type", "value_count"
    )


@job
def people_age_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the age filters (all, over 19, exactly 13) in a single pass and add each person's age in ten years."""
    matched_filters = array(
        *(when(expr(condition), name) for name, condition in AGE_FILTERS.items())
    )
    selected = _read_person_records(spark, data_dir, "ages").withColumn(
        "selection", explode(matched_filters)
    )
    return selected.filter("selection IS NOT NULL").selectExpr(
        "selection", "line_id", "name", "age", "age + 10 AS age2"
    )


@job
def people_age_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people by age, with one row for null ages."""
    return (
        _read_person_records(spark, data_dir, "ages")
        .groupBy("age")
        .agg(count("*").alias("people_count"))
    )


@job
def people_sex_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the age and sex records on name. Duplicate names produce a row for every combination."""
    ages = _read_person_records(spark, data_dir, "ages").select("name", "age")
    sexes = _read_person_records(spark, data_dir, "sexes").select("name", "sex")
    return join_with_duplicates(ages, sexes, "name")


@job
def people_average_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average age using the registered SQL aggregate ``average_age``."""
    register_average(spark)
    ages = _read_person_records(spark, data_dir, "ages").select(
        col("age").cast(EXACT_DECIMAL_TYPE)
    )
    return spark.sql(
        "SELECT count(age) AS age_count, double(average_age(age)) AS avg_age FROM {ages}",
        ages=ages,
    )
