"""Read and write SQL database tables over JDBC."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallyhouse.scratch import materialize


@dataclass(frozen=True)
class Table:
    """A table definition: its primary ``key``, whose first column must be an integer, its VARCHAR ``widths``, its
    ``unique`` columns, and the ``parents`` it references through foreign keys with ``ON DELETE CASCADE``.
    """

    name: str
    key: Sequence[str]
    widths: Mapping[str, int] = field(default_factory=dict)
    unique: Sequence[str] = ()
    parents: Sequence["Table"] = ()

    def definition(self, schema: StructType, quote: str) -> str:
        """Build a standard SQL ``CREATE TABLE`` statement, quoting column names with ``quote``."""

        def quote_names(*names: str) -> str:
            return ", ".join(f"{quote}{name}{quote}" for name in names)

        def format_column(column: StructField) -> str:
            sql_type = column.dataType.simpleString().removesuffix("_ntz")
            not_null = " NOT NULL" if column.name in (*self.key, *self.unique) else ""
            return f"{quote_names(column.name)} {f'varchar({self.widths[column.name]})' if sql_type == 'string' else sql_type}{not_null}"

        constraints = [
            f"PRIMARY KEY ({quote_names(*self.key)})",
            *(f"UNIQUE ({quote_names(name)})" for name in self.unique),
        ]
        for parent in self.parents:
            foreign_key = quote_names(*parent.key)
            constraints.append(
                f"FOREIGN KEY ({foreign_key}) REFERENCES {parent.name} ({foreign_key}) ON DELETE CASCADE"
            )
        return f"CREATE TABLE {self.name} ({', '.join([*map(format_column, schema), *constraints])})"


@dataclass(frozen=True)
class Database:
    """A JDBC URL with its connection ``properties``; at most ``connections`` tasks use it concurrently."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def read(
        self, spark: SparkSession, table: str, id_column: str, max_id: int
    ) -> DataFrame:
        """Read all rows of ``table``, partitioned by ``id_column``. ``max_id`` only sets the partition stride."""
        return spark.read.jdbc(
            self.url,
            table,
            id_column,
            0,
            max_id,
            self.connections,
            properties=dict(self.properties),
        )

    def append(self, df: DataFrame, table: str) -> None:
        """Append ``df`` to ``table``, creating the table without keys if it does not exist."""
        writer = df.write.options(numPartitions=self.connections, batchsize=10_000)
        writer.jdbc(self.url, table, "append", dict(self.properties))

    def mirror(self, df: DataFrame, table: Table) -> None:
        """Sync ``table`` to ``df`` by deleting stale keys and inserting new ones, creating the table if needed.

        A retry completes a partial sync. Existing rows are never updated, so use this only for immutable rows.
        """
        spark = df.sparkSession
        key_columns = list(table.key)
        with self._connection(spark) as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
            if not _has_table(connection, table.name):
                _execute(connection, table.definition(df.schema, quote))

        max_id = df.agg(F.max(key_columns[0])).first()[0] or 0
        # Materialize before the first change, so that the table is never read while it is being written.
        existing_keys = materialize(
            self.read(spark, table.name, key_columns[0], max_id).select(*key_columns)
        )
        stale_keys = materialize(existing_keys.join(df, key_columns, "left_anti"))
        if not stale_keys.isEmpty():
            self._delete(stale_keys, table.name, quote)
        self.append(
            df.join(existing_keys, key_columns, "left_anti").select(*df.columns),
            table.name,
        )

    def _delete(self, keys: DataFrame, table: str, quote: str) -> None:
        """Write ``keys`` to a staging table from the executors, then delete the matching rows in one statement."""
        staging_table = f"doomed_{uuid.uuid4().hex[:12]}"
        self.append(keys, staging_table)
        columns = [f"{quote}{name}{quote}" for name in keys.columns]
        join_condition = " AND ".join(
            f"{staging_table}.{column} = {table}.{column}" for column in columns
        )
        with self._connection(keys.sparkSession) as connection:
            try:
                _execute(
                    connection,
                    f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {staging_table} WHERE {join_condition})",
                )
            finally:
                _execute(connection, f"DROP TABLE {staging_table}")

    @contextmanager
    def _connection(self, spark: SparkSession) -> Iterator[Any]:
        """Open a JDBC connection for statements that Spark's JDBC writer cannot execute."""
        properties = spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            yield connection


def _execute(connection: Any, sql: str) -> None:
    with closing(connection.createStatement()) as statement:
        statement.execute(sql)


def _has_table(connection: Any, name: str) -> bool:
    metadata = connection.getMetaData()
    stored_name = name.upper() if metadata.storesUpperCaseIdentifiers() else name
    with closing(
        metadata.getTables(
            connection.getCatalog(), connection.getSchema(), stored_name, None
        )
    ) as tables:
        return tables.next()
