"""Report storage that uses the database if available and falls back to the shared directory."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.sources.database import Database, find_database
from shoptrail.sources.stored_table import VersionedTable
from shoptrail.workspace import get_shared_root


@dataclass(frozen=True)
class FileReportStore:
    """A file-backed store for small tables under ``folder``, supporting reads and appends like ``Database``."""

    spark: SparkSession
    folder: str

    def _table(self, table: str, schema_ddl: str = "struct<>") -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{table}", schema_ddl)

    def read(self, table: str) -> DataFrame:
        return self._table(table, self._table(table).notes()["columns"]).read()

    def append_once(
        self, table: str, rows: DataFrame, key: str, key_values: Sequence[str | int]
    ) -> None:
        """Idempotently append rows whose ``key`` is in ``key_values``, replacing existing rows for those keys."""
        schema_ddl = rows.schema.toNullable().toDDL()
        target = self._table(table, schema_ddl)
        retained_rows = target.read().filter(~col(key).isin(list(key_values)))
        target.replace(
            target.next_batch_id(), retained_rows.unionByName(rows), columns=schema_ddl
        )


def get_report_store(spark: SparkSession) -> Database | FileReportStore:
    return find_database(spark) or FileReportStore(
        spark, f"{get_shared_root(spark)}/reports"
    )
