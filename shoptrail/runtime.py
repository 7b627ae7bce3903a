"""Spark session creation, deployment checks and temporary configuration overrides."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_SPARK_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the ``spark-submit`` master, or in local mode if ``local_cores`` is set."""
    builder = SparkSession.builder.appName("shoptrail").config(map=_SPARK_CONFIG)
    if local_cores:
        # Smaller input splits keep all cores busy on the small files of a local run.
        local_config = {
            "spark.sql.shuffle.partitions": local_cores,
            "spark.sql.files.openCostInBytes": "512k",
        }
        builder = builder.master(f"local[{local_cores}]").config(map=local_config)
    return builder.config(map=dict(settings or {})).getOrCreate()


def on_one_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def in_one_process(spark: SparkSession) -> bool:
    return on_one_machine(spark) and not spark.sparkContext.master.startswith(
        "local-cluster"
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


@contextmanager
def shuffling_into(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Set the shuffle partition count for joins and aggregations executed within the block.

    Unlike ``repartition``, this allows partial aggregation before the shuffle, so a hot key doesn't overload a task.
    """
    previous_value = spark.conf.get(_SHUFFLE_PARTITIONS, None)
    spark.conf.set(_SHUFFLE_PARTITIONS, partitions)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_SHUFFLE_PARTITIONS)
        else:
            spark.conf.set(_SHUFFLE_PARTITIONS, previous_value)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that the user has not explicitly configured."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
