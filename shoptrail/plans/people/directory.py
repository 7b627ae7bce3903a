"""Merge the "ages" and "sexes" JSON Lines files into one row per name."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.average import EXACT_DECIMAL_TYPE, register_average
from shoptrail.jobs import job
from shoptrail.plans.people.reports import read_people_file, parse_person_records
from shoptrail.sources.files import read_lines

RECORDS_VIEW = "people_records"

_DIRECTORY_QUERY = f"""
    SELECT name,
           count_if(file_name = 'ages') AS age_records,
           count_if(file_name = 'sexes') AS sex_records,
           double(average_age(age)) AS avg_age,
           if(min(sex) = max(sex), min(sex), NULL) AS sex
    FROM (SELECT file_name, name, cast(age AS {EXACT_DECIMAL_TYPE}) AS age, sex FROM {RECORDS_VIEW})
    GROUP BY name"""


def merge_people(age_lines: DataFrame, sex_lines: DataFrame) -> DataFrame:
    """Return each name's record count per file, average age and sex (null if the records conflict).

    Lines that aren't a single JSON object are skipped, and records with a null name are grouped into one row.
    Also registers the ``people_records`` temp view and the ``average_age`` function for use in SQL.
    """
    spark = age_lines.sparkSession
    ages = parse_person_records(age_lines).selectExpr(
        "'ages' AS file_name", "name", "age"
    )
    sexes = parse_person_records(sex_lines).selectExpr(
        "'sexes' AS file_name", "name", "sex"
    )
    ages.unionByName(sexes, allowMissingColumns=True).createOrReplaceTempView(
        RECORDS_VIEW
    )
    register_average(spark)
    return spark.sql(_DIRECTORY_QUERY)


def merge_people_files(
    spark: SparkSession, ages_path: str, sexes_path: str
) -> DataFrame:
    """Run ``merge_people`` on two JSON Lines files or directories."""
    return merge_people(read_lines(spark, ages_path), read_lines(spark, sexes_path))


@job
def people_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per name with its average age and sex."""
    return merge_people(
        read_people_file(spark, data_dir, "ages"),
        read_people_file(spark, data_dir, "sexes"),
    )
