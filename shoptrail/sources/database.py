"""JDBC table access with writes that are idempotent across reruns and task retries."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from shoptrail.runtime import in_one_process

OPTION_PREFIX = "spark.shoptrail.jdbc."
EMBEDDED_URL = "jdbc:derby:memory:shoptrail;create=true"

_DEFAULT_OPTIONS = {"numPartitions": "8", "batchsize": "10000", "fetchsize": "10000"}
_WRITE_ATTEMPTS = 3
_NO_PARTITION = -1


@dataclass(frozen=True)
class Database:
    """A database client configured with Spark JDBC options such as ``url``, ``user`` and ``password``.

    Rows are counted before they are written, so expensive DataFrames should be cached or materialized first.
    """

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read a table, using parallel connections if ``split_by`` names an integer partition column."""
        reader = self.spark.read.format("jdbc").options(**self._options_for(table))
        if split_by is None:
            return reader.load()
        with self._connection() as connection:
            column = _quote_identifier(connection, split_by)
            min_value, max_value = _fetch_aggregates(
                connection, f"SELECT MIN({column}), MAX({column}) FROM {table}"
            )
        return reader.options(
            partitionColumn=split_by, lowerBound=min_value, upperBound=max_value
        ).load()

    def create_table(
        self, table: str, template_df: DataFrame, key: str | None = None
    ) -> None:
        """Create a table with the schema of ``template_df`` and an optional index on ``key``, unless it exists."""
        with self._connection() as connection:
            if not self._jdbc.JdbcUtils.tableExists(
                connection, self._java_options(table)
            ):
                self._create(connection, table, template_df, key)

    def replace_table(self, table: str, rows: DataFrame) -> None:
        """Overwrite the table's data and schema with ``rows``. On failure, the table is left unchanged."""
        self.create_table(table, rows)
        with self._staged(table, rows) as staging_table:
            schema_changed = self.read(table).dtypes != self.read(staging_table).dtypes
            with self._transaction() as connection:
                _prepare_statement(
                    connection,
                    f"DROP TABLE {table}" if schema_changed else f"DELETE FROM {table}",
                ).executeUpdate()
                if schema_changed:
                    self._create(connection, table, rows)
                _copy_rows(connection, staging_table, table, rows.columns)

    def append_once(
        self, table: str, rows: DataFrame, key: str, key_values: Sequence[str | int]
    ) -> None:
        """Idempotently append rows whose ``key`` is in ``key_values``, replacing existing rows for those keys.

        The replacement is atomic: readers see either the old rows or the new ones, even if the run fails.
        """
        self.create_table(table, rows, key)
        if key_values:
            with self._staged(
                table, rows
            ) as staging_table, self._transaction() as connection:
                condition = f"{_quote_identifier(connection, key)} IN ({', '.join('?' * len(key_values))})"
                _prepare_statement(
                    connection, f"DELETE FROM {table} WHERE {condition}", key_values
                ).executeUpdate()
                _copy_rows(connection, staging_table, table, rows.columns)

    @contextmanager
    def _staged(self, table: str, rows: DataFrame) -> Iterator[str]:
        """Write each row exactly once to a new staging table, yield its name and drop it on exit."""
        # Tasks commit independently, so a task that fails just after committing inserts duplicates on retry.
        # Detect this by checking the row count, and retry the write on a mismatch.
        expected_count = rows.count()
        staging_table = f"{table}_{uuid.uuid4().hex[:8]}"
        with self._connection() as connection:
            self._create(connection, staging_table, rows)
            try:
                for _ in range(_WRITE_ATTEMPTS):
                    self._writer(rows, staging_table).save()
                    if _fetch_aggregates(
                        connection, f"SELECT COUNT(*) FROM {staging_table}"
                    ) == [expected_count]:
                        yield staging_table
                        return
                    _prepare_statement(
                        connection, f"DELETE FROM {staging_table}"
                    ).executeUpdate()
                raise RuntimeError(
                    f"{table} did not receive exactly {expected_count} rows"
                )
            finally:
                _prepare_statement(
                    connection, f"DROP TABLE {staging_table}"
                ).executeUpdate()

    def _create(
        self, connection, table: str, template_df: DataFrame, key: str | None = None
    ) -> None:
        # Use VARCHAR for string keys because databases can't compare Spark's default unbounded text type.
        is_string_key = key and isinstance(template_df.schema[key].dataType, StringType)
        options = self._java_options(
            table,
            {"createTableColumnTypes": f"{key} VARCHAR(255)"} if is_string_key else {},
        )
        self._jdbc.JdbcUtils.createTable(
            connection, table, template_df._jdf.schema().toNullable(), False, options
        )
        if key:
            index = f"{table.rpartition('.')[2]}_key"
            _prepare_statement(
                connection,
                f"CREATE INDEX {index} ON {table} ({_quote_identifier(connection, key)})",
            ).executeUpdate()

    def _options_for(self, table: str) -> dict[str, str]:
        return {**_DEFAULT_OPTIONS, **self.options, "dbtable": table}

    def _writer(self, rows: DataFrame, table: str):
        return (
            rows.write.format("jdbc").mode("append").options(**self._options_for(table))
        )

    @property
    def _jdbc(self):
        return self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc

    def _java_options(self, table: str, extra_options: Mapping[str, str] | None = None):
        options = self._options_for(table) | dict(extra_options or {})
        return self._jdbc.JdbcOptionsInWrite(
            self.spark._jvm.PythonUtils.toScalaMap(options)
        )

    @contextmanager
    def _connection(self) -> Iterator:
        """Yield a connection from Spark's JDBC connection factory, using the same options as Spark."""
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.options["url"]
        )
        connection = dialect.createConnectionFactory(
            self._java_options("unused")
        ).apply(_NO_PARTITION)
        try:
            yield connection
        finally:
            connection.close()

    @contextmanager
    def _transaction(self) -> Iterator:
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
                connection.commit()
            finally:
                connection.rollback()


def _quote_identifier(connection, column: str) -> str:
    quote = connection.getMetaData().getIdentifierQuoteString()
    return f"{quote}{column}{quote}"


def _prepare_statement(connection, sql: str, params: Sequence[str | int] = ()):
    statement = connection.prepareStatement(sql)
    for position, value in enumerate(params, start=1):
        statement.setObject(position, value)
    return statement


def _fetch_aggregates(connection, sql: str) -> list[int]:
    """Run an aggregate query and return its single row as a list of integers."""
    with closing(_prepare_statement(connection, sql).executeQuery()) as result_set:
        result_set.next()
        return [
            result_set.getLong(position + 1)
            for position in range(result_set.getMetaData().getColumnCount())
        ]


def _copy_rows(connection, source: str, target: str, columns: Sequence[str]) -> None:
    column_list = ", ".join(_quote_identifier(connection, column) for column in columns)
    _prepare_statement(
        connection,
        f"INSERT INTO {target} ({column_list}) SELECT {column_list} FROM {source}",
    ).executeUpdate()


def find_database(spark: SparkSession) -> Database | None:
    """Return the database configured by the session's ``spark.shoptrail.jdbc.*`` settings.

    If no URL is set, a single-process session falls back to a process-local in-memory database.
    On a cluster, return None instead, since each executor would see a separate in-memory database.
    """
    settings = spark.conf.getAll
    options = {
        name.removeprefix(OPTION_PREFIX): settings[name]
        for name in settings
        if name.startswith(OPTION_PREFIX)
    }
    if "url" in options:
        return Database(spark, options)
    if not in_one_process(spark):
        return None
    # Prevent embedded Derby from writing a log file to the working directory.
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return Database(spark, {"url": EMBEDDED_URL})


def require_database(spark: SparkSession) -> Database:
    database = find_database(spark)
    if database is None:
        raise RuntimeError(
            f"Set {OPTION_PREFIX}url to a database that every executor can reach."
        )
    return database
