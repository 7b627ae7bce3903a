"""The shop's input tables and their declared schemas.

A job's ``data_dir`` is a folder with a ``<name>.parquet`` for each table. ``catalog:<database>`` reads from a
catalog database instead, and a bare ``catalog:`` reads the session's own tables and views. ``text:<folder>``
reads the raw-line tables from plain text: the files or folders ``tb_stock``, ``tb_stock_detail``, ``tb_date``,
``ages`` and ``sexes``, with any extension.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, lit
from pyspark.sql.types import StructType

from shoptrail.sources.files import read_lines

CATALOG_PREFIX = "catalog:"
TEXT_PREFIX = "text:"

_NUMBERED_LINES_SCHEMA = "line_id bigint, raw_line string"

SCHEMAS = {
    "user_visit_action": """
        action_date string, user_id bigint, session_id string, page_id bigint, action_time string,
        search_keyword string, click_category_id bigint, click_product_id bigint,
        order_category_ids string, order_product_ids string,
        pay_category_ids string, pay_product_ids string, city_id bigint""",
    "user_info": """
        user_id bigint, username string, full_name string, age int,
        professional string, city string, sex string""",
    "product_info": "product_id bigint, product_name string, extend_info string",
    "city_area": "city_id bigint, city_name string, province string, area string",
    "analysis_task": "task_id bigint, params string",
    "ad_click_log": """
        msg_id bigint, arrived_at timestamp_ntz, click_ms bigint,
        province string, city string, user_id bigint, adid bigint""",
    "stream_lines": "msg_id bigint, topic string, arrived_at timestamp_ntz, msg_key string, raw_line string",
    "blocked_users": "username string",
    "tb_stock": _NUMBERED_LINES_SCHEMA,
    "tb_stock_detail": _NUMBERED_LINES_SCHEMA,
    "tb_date": _NUMBERED_LINES_SCHEMA,
    "people_json": "line_id bigint, file_name string, raw_line string",
    "documents": "doc_id bigint, text string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def conform_to_schema(
    df: DataFrame, name: str, schemas: Mapping[str, str] = SCHEMAS
) -> DataFrame:
    """Select, reorder and cast columns to match an input table's schema. Fails if a column is missing."""
    schema = StructType.fromDDL(schemas[name])
    return df.select(schema.names).to(schema)


def _read_text_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    def read_file(file_name: str) -> DataFrame:
        return read_lines(spark, f"{folder}/{{{file_name},{file_name}.*}}").withColumn(
            "file_name", lit(file_name)
        )

    if name != "people_json":
        return read_file(name)
    ages = read_file("ages")
    sexes = read_file("sexes")
    return ages.union(sexes.withColumn("line_id", bitwise_not("line_id")))


def read_table(
    spark: SparkSession, data_dir: str, name: str, schemas: Mapping[str, str] = SCHEMAS
) -> DataFrame:
    """Read a table with its declared schema."""
    if data_dir.startswith(TEXT_PREFIX):
        return conform_to_schema(
            _read_text_table(spark, data_dir.removeprefix(TEXT_PREFIX), name),
            name,
            schemas,
        )
    if not data_dir.startswith(CATALOG_PREFIX):
        return spark.read.schema(schemas[name]).parquet(table_path(data_dir, name))
    database = data_dir.removeprefix(CATALOG_PREFIX)
    return conform_to_schema(
        spark.table(f"{database}.{name}" if database else name), name, schemas
    )


def register_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Register an input table as a temporary view of the same name and return the view."""
    read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return spark.table(name)


def read_topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """Read the recorded messages of one broker topic."""
    lines = read_table(spark, data_dir, "stream_lines")
    return lines.filter(lines.topic == topic)
