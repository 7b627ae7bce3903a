"""Shared working storage that survives executor loss.

Intermediate tables, streaming checkpoints and outputs without an explicit path are all stored under the
shared folder configured in ``spark.checkpoint.dir``.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shoptrail.filesystem import FileSystem
from shoptrail.runtime import default_settings, on_one_machine

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Paths of the intermediate tables that the innermost ``materialize_with_cleanup`` call will delete.
_intermediate_tables: ContextVar[list[str]] = ContextVar("passing_tables")


def get_shared_root(spark: SparkSession) -> str:
    """Return the cluster's shared folder, falling back to a temporary folder only on a single machine."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not on_one_machine(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="shoptrail-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


def unique_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique folder path under the shared root."""
    return f"{get_shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def _working_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new folder to write to. The block's shuffle files are never reused, so they are cleaned up eagerly."""
    folder = unique_folder_path(spark, purpose)
    with default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        yield folder
    FileSystem(spark, folder).remove_at_exit(folder)
    _intermediate_tables.get([]).append(folder)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` as a table in shared storage that lasts until the application exits.

    This truncates the lineage and gives Spark size statistics for the result.
    """
    spark = rows.sparkSession
    with _working_folder(spark, purpose) as folder:
        rows.write.parquet(folder, compression="zstd")
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_with_cleanup(build: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """Materialize the result of ``build()``, then delete the intermediate tables that ``build`` created."""
    token = _intermediate_tables.set(intermediate_folders := [])
    try:
        rows = build()
    finally:
        _intermediate_tables.reset(token)
    materialized = materialize(rows, purpose)
    for folder in intermediate_folders:
        FileSystem(rows.sparkSession, folder).remove(folder)
    return materialized


def materialize_bucketed(
    rows: DataFrame, purpose: str, key: str | list[str], buckets: int
) -> DataFrame:
    """Like ``materialize``, but bucketed, so that joins and aggregations on ``key`` avoid a shuffle."""
    spark = rows.sparkSession
    key = [key] if isinstance(key, str) else key
    table_name = f"shoptrail_{uuid.uuid4().hex}"
    with _working_folder(spark, purpose) as folder:
        writer = rows.repartition(buckets, *key).write.bucketBy(buckets, key)
        writer.saveAsTable(
            table_name, format="parquet", path=folder, compression="zstd"
        )
    # Bucketing requires a catalog table. Dropping it is safe: the DataFrame keeps the bucket spec and the files remain.
    materialized = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return materialized


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder, preserving partitioning and row order."""
    spark = rows.sparkSession
    root = get_shared_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions within the block, and unpersist on exit."""
    # Without this setting, even a small batch keeps all its shuffle partitions and is written as that many files.
    with default_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
