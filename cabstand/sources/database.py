"""Read and write relational tables over JDBC."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from cabstand.functions.aggregates import row_count
from cabstand.session import configure, is_single_process, get_settings_by_prefix
from cabstand.sources import ranges
from cabstand.sources.filesystem import unique_name
from cabstand.sources.workspace import shared_folder, materialize_with_metrics

log = logging.getLogger(__name__)

JDBC_SETTINGS_PREFIX = "spark.cabstand.jdbc."
MAX_LOAD_ATTEMPTS = 3

_DERBY_BUFFERS = {
    "derby.storage.pageCacheSize": "4000",
    "derby.storage.logBufferSize": "1048576",
}


@dataclass(frozen=True)
class Database:
    """A JDBC database with caller-supplied connection ``options`` (user, password, etc.).

    ``connections`` is the maximum number of tasks that may connect concurrently.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def of_session(cls, spark: SparkSession) -> Database:
        """The database at ``spark.cabstand.jdbc.url``, with the JDBC options set beside it.

        Without that setting a session in one process gets an embedded Derby database, which no
        other process can see.
        """
        options = get_settings_by_prefix(spark, JDBC_SETTINGS_PREFIX)
        connections = int(options.pop("numPartitions", cls.connections))
        if url := options.pop("url", None):
            return cls(spark, url, options, connections)
        if not is_single_process(spark):
            raise RuntimeError(
                f"set {JDBC_SETTINGS_PREFIX}url to a database that all executors can reach"
            )
        derby_path = f"{urlparse(shared_folder(spark)).path}/derby_{spark.sparkContext.applicationId}"
        for name, value in {
            **_DERBY_BUFFERS,
            "derby.stream.error.file": f"{derby_path}.log",
        }.items():
            spark._jvm.System.setProperty(name, value)
        return cls(spark, f"jdbc:derby:{derby_path};create=true", options, connections)

    def replace_table(
        self, table: str, df: DataFrame, index_on: str | None = None
    ) -> int:
        """Overwrite ``table`` with ``df``, optionally create an index, and return the row count.

        A staging table is loaded and then swapped in atomically, so readers never see a partial
        load. Each task also inserts in a single transaction. A task lost just after committing is
        retried and inserts duplicates, so the row count is checked and the load retried on mismatch.
        """
        materialized_df, metrics = materialize_with_metrics(df, rows=row_count())
        schema, dot, table_name = table.rpartition(".")
        staging_table = f"{schema}{dot}{unique_name('loading')}"
        writer = materialized_df.repartition(self.connections).write.format("jdbc")
        writer = writer.options(
            **self._options(dbtable=staging_table, batchsize="10000")
        )
        for _ in range(MAX_LOAD_ATTEMPTS):
            writer.save(mode="overwrite")
            loaded_count = self.count(staging_table)
            if loaded_count == metrics["rows"]:
                break
            log.warning(
                "%s holds %d rows instead of %d",
                staging_table,
                loaded_count,
                metrics["rows"],
            )
        else:
            self._execute(f"DROP TABLE {staging_table}")
            raise RuntimeError(
                f"{table} got the wrong row count in {MAX_LOAD_ATTEMPTS} loads"
            )
        if index_on:
            self._execute(
                f"CREATE INDEX {unique_name('by')} ON {staging_table} ({self.quote(index_on)})"
            )
        rename_template = (
            "RENAME TABLE {} TO {}" if self._is_derby else "ALTER TABLE {} RENAME TO {}"
        )
        drop_statements = [f"DROP TABLE {table}"] if self._exists(table) else []
        self._execute(
            *drop_statements, rename_template.format(staging_table, table_name)
        )
        return loaded_count

    def count(self, table: str) -> int:
        return int(self.ask(f"SELECT COUNT(*) AS row_count FROM {table}").first()[0])

    def read_table(self, table: str, partition_column: str | None = None) -> DataFrame:
        """Read an entire table, partitioned as in ``read_query``."""
        return self.read_query(f"SELECT * FROM {table}", partition_column)

    def read_query(self, query: str, partition_column: str | None = None) -> DataFrame:
        """Push ``query`` down to the database and read the result in parallel.

        Each connection reads a range of the numeric or temporal ``partition_column``, which allows
        index scans. The first partition also includes nulls. The default is the result's first
        temporal column, falling back to its last numeric column. A result with neither is
        partitioned by the trailing digit of its first string column.
        """
        schema = self.ask(query).schema
        field = (
            schema[partition_column]
            if partition_column
            else ranges.default_column(schema)
        )
        column = self.quote(field.name)
        subquery = f"({query}) divided"
        if ranges.is_ordered(field):
            predicates = ranges.even_ranges(
                self.ask, subquery, column, self.connections
            )
        elif isinstance(field.dataType, StringType):
            predicates = ranges.by_last_digit(column, self.connections)
        else:
            predicates = [ranges.ALL_ROWS]
        options = self._options(fetchsize="10000")
        return self.spark.read.jdbc(
            self.url, subquery, predicates=predicates, properties=options
        )

    def ask(self, query: str) -> DataFrame:
        """Read a small query result over a single connection."""
        reader = configure(self.spark).read.format("jdbc")
        return reader.options(**self._options(query=query, fetchsize="10000")).load()

    def quote(self, name: str) -> str:
        """Quote a column name for this database's SQL dialect."""
        return self._dialect.quoteIdentifier(name)

    @property
    def _dialect(self) -> JavaObject:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _exists(self, table: str) -> bool:
        try:
            self._execute(f"SELECT 1 FROM {table} WHERE 1 = 0")
        except Py4JJavaError:
            return False
        return True

    def _execute(self, *statements: str) -> None:
        """Execute statements in one transaction, using the same connection options as the tasks."""
        jvm = self.spark._jvm
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            jvm.PythonUtils.toScalaMap(self._options(dbtable="none"))
        )
        with closing(
            self._dialect.createConnectionFactory(options).apply(-1)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            finally:
                connection.rollback()

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"url": self.url, **defaults, **self.options}
