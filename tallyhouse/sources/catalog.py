"""Typed tables and views in the session catalog, for use from SQL."""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources.csv_files import Paths, read_csv


def create_table(
    spark: SparkSession,
    name: str,
    schema: str,
    folder: str | None = None,
    recreate: bool = False,
) -> None:
    """Create a Parquet table if it does not exist; with ``recreate``, drop it first.

    Data files are stored in a new subfolder of ``folder``, which defaults to the warehouse directory.
    """
    if recreate:
        drop_table(spark, name)
    if not spark.catalog.tableExists(name):
        parent = folder or spark.conf.get("spark.sql.warehouse.dir")
        spark.catalog.createTable(
            name,
            f"{parent}/{name}-{uuid.uuid4().hex}",
            "parquet",
            StructType.fromDDL(schema),
        )


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table if it exists, keeping its files. Managed tables are rejected, as their files would be deleted."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType == "MANAGED":
            raise ValueError(
                f"Dropping the managed table {name} would delete its files; drop it yourself"
            )
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})


def insert_rows(df: DataFrame, table: str) -> None:
    """Append ``df`` to a table, matching columns by name."""
    df.select(*df.sparkSession.table(table).columns).write.insertInto(table)


def insert_values(spark: SparkSession, table: str, values: Sequence[tuple]) -> None:
    """Append literal rows whose values follow the table's column order."""
    insert_rows(spark.createDataFrame(values, spark.table(table).schema), table)


def copy_into(spark: SparkSession, table: str, paths: Paths) -> None:
    """Bulk-append CSV files with headers. Any value that does not match its column type fails the entire copy."""
    insert_rows(read_csv(spark, paths, spark.table(table).schema), table)


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view under its name, for use in ``spark.sql``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
