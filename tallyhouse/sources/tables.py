"""Batch and streaming readers for Parquet tables stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources.filesystem import escape_glob


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name``, which may be a single file or a folder of files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive under ``path``, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark ignores files more than a week older than the newest one it has seen.
    return reader.option("maxFileAge", "36500d").parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | str
) -> DataFrame:
    """Read the table ``name`` as a file stream."""
    # The file stream source rejects the path of a single file but accepts a glob that matches it.
    return stream_parquet(spark, f"{escape_glob(data_dir)}/{{{name}}}.parquet", schema)
