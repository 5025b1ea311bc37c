"""Tables in a relational database, such as PostgreSQL."""

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from eventpipe.operators.cleaning import conform_to_schema
from eventpipe.record import Schema
from eventpipe.sources.tables import Batch, create_empty_df

# The environment variable that holds each credential.
CREDENTIAL_ENV_VARS = {
    "user": "EVENTPIPE_JDBC_USER",
    "password": "EVENTPIPE_JDBC_PASSWORD",
}

_DEFAULT_READ_PARTITIONS = 8
_COMMIT_LOG_SCHEMA = {"stream_id": "string", "batch_number": "bigint"}


@dataclass(frozen=True)
class JdbcTable:
    """A table accessed over JDBC, with credentials from the environment.

    ``options`` are passed to Spark's JDBC source. ``numPartitions`` limits concurrent connections.
    Reads are partitioned by the first integer column modulo the partition count. If a column is
    indexed, set it as ``partitionColumn``, with its bounds, so each task scans only its own range.
    """

    spark: SparkSession
    url: str = field(repr=False)
    name: str
    schema: Schema
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self) -> DataFrame:
        df = self.spark.read.jdbc(
            self.url,
            self.name,
            predicates=self._shares(),
            properties=self._properties(),
        )
        return conform_to_schema(df, self.schema)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table, truncating rather than dropping it to preserve indexes and grants."""
        self._write(
            conform_to_schema(df, self.schema), self.name, "overwrite", truncate="true"
        )

    def append(self, df: DataFrame) -> None:
        self._write(conform_to_schema(df, self.schema), self.name, "append")

    def append_once(self, df: DataFrame, batch: Batch) -> None:
        """Append a micro-batch idempotently through a staging table.

        Executors write to ``NAME_stage`` in parallel. One transaction then inserts the rows into
        the target and records the batch in the ``NAME_batches`` commit log. Batches already in the
        log are skipped. Only one stream at a time may append to a table in this way.
        """
        staging_table = f"{self.name}_stage"
        commit_log_table = f"{self.name}_batches"
        self._write(conform_to_schema(df, self.schema), staging_table, "overwrite")
        self._write(create_empty_df(self.spark, self.schema), self.name, "ignore")
        stream_id_ddl = "stream_id VARCHAR(64)"
        self._write(
            create_empty_df(self.spark, _COMMIT_LOG_SCHEMA),
            commit_log_table,
            "ignore",
            createTableColumnTypes=stream_id_ddl,
        )

        with self._transaction() as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
            columns = ", ".join(f"{quote}{name}{quote}" for name in self.schema)
            batch_predicate = " AND ".join(
                f"{quote}{name}{quote} = ?" for name in _COMMIT_LOG_SCHEMA
            )
            commit_lookup = _prepare_statement(
                connection,
                f"SELECT 1 FROM {commit_log_table} WHERE {batch_predicate}",
                batch,
            )
            if not commit_lookup.executeQuery().next():
                insert_sql = f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging_table}"
                connection.createStatement().executeUpdate(insert_sql)
                _prepare_statement(
                    connection, f"INSERT INTO {commit_log_table} VALUES (?, ?)", batch
                ).executeUpdate()

    def _shares(self) -> list[str] | None:
        """Return one predicate per read partition, such that every row matches exactly one."""
        integer_cols = [
            name
            for name, data_type in self.schema.items()
            if data_type in ("int", "bigint")
        ]
        if not integer_cols or "partitionColumn" in self.options:
            return None
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        num_partitions = int(
            self.options.get("numPartitions", _DEFAULT_READ_PARTITIONS)
        )
        partition_expr = f"ABS(MOD(COALESCE({dialect.quoteIdentifier(integer_cols[0])}, 0), {num_partitions}))"
        return [
            f"{partition_expr} = {partition_id}"
            for partition_id in range(num_partitions)
        ]

    def _write(self, df: DataFrame, table: str, mode: str, **options: str) -> None:
        df.write.jdbc(self.url, table, mode, self._properties() | options)

    def _properties(self) -> dict[str, str]:
        credentials = {
            name: os.environ[env_var]
            for name, env_var in CREDENTIAL_ENV_VARS.items()
            if env_var in os.environ
        }
        return {**credentials, **self.options}

    @contextmanager
    def _transaction(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._properties().items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        connection.setAutoCommit(False)
        try:
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def _prepare_statement(connection, sql: str, batch: Batch):
    statement = connection.prepareStatement(sql)
    statement.setString(1, batch.stream_id)
    statement.setLong(2, batch.number)
    return statement
