"""Live sources for the streaming jobs. Text sources have the columns ``arrived_at`` and ``raw_line``."""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from shoptrail.functions.times import to_utc_ntz


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
    **options
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder, producing the same rows as a batch read.

    Partition columns are read from ``column=value`` subfolders; Spark needs one to exist when the stream starts.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if files_per_batch:
        options["maxFilesPerTrigger"] = files_per_batch
    return (
        spark.readStream.schema(schema)
        .options(**options)
        .parquet(folder)
        .select(schema.names)
    )


def messages_to_lines(messages: DataFrame) -> DataFrame:
    """Convert messages with ``timestamp`` and ``value`` to text lines, dropping keys and all other columns."""
    return messages.select(
        to_utc_ntz(col("timestamp")).alias("arrived_at"),
        col("value").cast("string").alias("raw_line"),
    )


def read_socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream lines from a TCP server. The socket source is not replayable, so lines are lost on restart."""
    return messages_to_lines(
        spark.readStream.format("socket")
        .options(host=host, port=port, includeTimestamp=True)
        .load()
    )


def read_kafka_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str, **options
) -> DataFrame:
    """Stream message values from a Kafka topic. Spark's Kafka connector must be on the classpath."""
    reader = spark.readStream.format("kafka").option(
        "kafka.bootstrap.servers", bootstrap_servers
    )
    return messages_to_lines(reader.options(subscribe=topic, **options).load())


def read_stream(
    spark: SparkSession, uri: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from ``socket://host:port`` or ``kafka://servers/topic``, or else ``schema`` rows from a folder."""
    parsed_uri = urlsplit(uri)
    if parsed_uri.scheme == "socket":
        return read_socket_stream(spark, parsed_uri.hostname, parsed_uri.port)
    if parsed_uri.scheme == "kafka":
        return read_kafka_stream(spark, parsed_uri.netloc, parsed_uri.path.lstrip("/"))
    return read_file_stream(spark, uri, schema, files_per_batch)
