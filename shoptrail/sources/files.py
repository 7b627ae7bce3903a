"""Read and write datasets on any file system that Spark supports."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import regexp_replace
from pyspark.sql.types import StructType

# Preserve nulls, empty strings, surrounding whitespace, quotes and line breaks on a round trip.
_CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {},
    "text": {},
    "csv": _CSV_OPTIONS,
}


def _replace_in_string_columns(
    df: DataFrame, pattern: str, replacement: str
) -> DataFrame:
    string_columns = (name for name, data_type in df.dtypes if data_type == "string")
    return df.withColumns(
        {name: regexp_replace(name, pattern, replacement) for name in string_columns}
    )


def write_files(
    df: DataFrame, path: str, file_format: str = "parquet", mode: str = "error"
) -> None:
    r"""Write a DataFrame to ``path``, which by default must not exist yet. ``mode`` is a Spark save mode.

    CSV encodes null as ``\N``, so strings consisting of backslashes and a final N are escaped with an extra backslash.
    """
    if file_format == "csv":
        df = _replace_in_string_columns(df, r"^(\\+N)\z", r"\\$1")
    df.write.mode(mode).format(file_format).options(
        **_FORMAT_OPTIONS[file_format]
    ).save(path)


def read_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    df = (
        spark.read.schema(schema)
        .format(file_format)
        .options(**_FORMAT_OPTIONS[file_format])
        .load(path)
    )
    return (
        _replace_in_string_columns(df, r"^\\(\\+N)\z", "$1")
        if file_format == "csv"
        else df
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into the raw line table schema: a unique ``line_id`` and the ``raw_line`` text."""
    return spark.read.text(path).selectExpr(
        "monotonically_increasing_id() AS line_id", "value AS raw_line"
    )


def partitioned_writer(df: DataFrame, partition_by: str) -> DataFrameWriter:
    """Return a partitioned writer, rebalancing to avoid small files and split skewed partitions across tasks."""
    return df.hint("rebalance", partition_by).write.partitionBy(partition_by)


def write_partitioned(
    df: DataFrame, path: str, partition_by: str, mode: str = "error"
) -> None:
    """Write a DataFrame as Parquet, partitioned on the ``partition_by`` column."""
    partitioned_writer(df, partition_by).mode(mode).option(
        "partitionOverwriteMode", "static"
    ).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Replace only the partitions present in ``df``, using dynamic partition overwrite."""
    partitioned_writer(df, partition_by).mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path)
