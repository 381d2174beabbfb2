"""Lossless reading and writing of RFC 4180 CSV files with headers.

Fields may contain line breaks, which are normalized to LF in files with CRLF line endings. Large files are still
read in parallel, unless they are compressed or their quoting does not follow the dialect.
"""

import uuid
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from tallyhouse.operators.skew import estimate_size_bytes
from tallyhouse.sources.blocks import get_block_size
from tallyhouse.sources.csv_blocks import split_records
from tallyhouse.sources.filesystem import FileSystem

DIALECT = {"header": True, "escape": '"'}

WRITE_OPTIONS = {
    **DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# An unquoted empty field is always null. Setting nullValue to a sentinel that never occurs keeps "" an empty string.
_NULL_MARKER = "\0null\0"

# Splitting a file costs an extra pass, which is only worthwhile above this many blocks.
_MIN_BLOCKS_TO_SPLIT = 4

Paths = str | list[str]


class _CsvFiles:
    """Reader for CSV files that share a header. Large files are split into records; the rest are read unsplit."""

    def __init__(self, spark: SparkSession, paths: Paths, separator: str):
        self._spark = spark
        self._paths = paths
        self._dialect = {**DIALECT, "sep": separator}
        scan_df = self._reader().csv(paths)
        split_threshold = _MIN_BLOCKS_TO_SPLIT * get_block_size(spark)
        self._header = scan_df.columns
        self._records = None
        self._is_whole = F.lit(True)
        if len(separator) > 1 or estimate_size_bytes(scan_df) <= split_threshold:
            return

        is_large = F.col("_metadata.file_size") > split_threshold
        large_files = spark.read.format("binaryFile").load(paths).where(is_large)
        large_files = large_files.select(
            "_metadata.file_path", "_metadata.file_size"
        ).toDF("path", "size_bytes")
        if not large_files.isEmpty():
            self._records, skipped_paths = split_records(
                large_files, self._header, separator
            )
            self._is_whole = ~is_large | F.col("_metadata.file_path").isin(
                skipped_paths
            )

    def _reader(self) -> DataFrameReader:
        return self._spark.read.options(**self._dialect, multiLine=True)

    def typed(self, types: Mapping[str, DataType]) -> DataFrame:
        """Read all named columns with the given ``types``, defaulting to string."""
        # Spark names an unnamed column, such as an exported row index, _c0 in self._header, but uses the null
        # marker as its name in the read below.
        names = [
            _NULL_MARKER if name == f"_c{position}" else name
            for position, name in enumerate(self._header)
        ]
        schema = StructType(
            [StructField(name, types.get(name, StringType())) for name in names]
        )
        # Without enforceSchema, a file whose header differs is rejected instead of being read by position.
        return self._read(
            schema, mode="FAILFAST", nullValue=_NULL_MARKER, enforceSchema=False
        ).drop(_NULL_MARKER)

    def inferred(self) -> DataFrame:
        """Read all columns, inferring the schema in an extra pass over all records. Empty strings become null."""
        if self._records is None:
            return self._reader().csv(self._paths, inferSchema=True)
        raw_df = self._read(
            StructType([StructField(name, StringType()) for name in self._header])
        )
        records = raw_df.select(
            F.to_csv(F.struct("*"), {**WRITE_OPTIONS, **self._dialect})
        )
        inferred_df = self._parse(records, self._spark.read.option("inferSchema", True))
        return self._read(inferred_df.toDF(*self._header).schema)

    def _read(self, schema: StructType, **options: str | bool) -> DataFrame:
        unsplit_df = (
            self._reader()
            .options(**options)
            .csv(self._paths, schema)
            .where(self._is_whole)
        )
        if self._records is None:
            return unsplit_df
        return unsplit_df.union(
            self._parse(
                self._records, self._spark.read.options(**options).schema(schema)
            )
        )

    def _parse(self, records: DataFrame, reader: DataFrameReader) -> DataFrame:
        """Parse a column of CSV records in the JVM. The PySpark API needs an RDD, which is serialized via Python."""
        java_dataset = getattr(records._jdf, "as")(
            self._spark._jvm.org.apache.spark.sql.Encoders.STRING()
        )
        reader = reader.options(**self._dialect).options(header=False, lineSep="\n")
        return DataFrame(reader._jreader.csv(java_dataset), self._spark)


def read_csv(
    spark: SparkSession,
    paths: Paths,
    schema: StructType | str | None = None,
    separator: str = ",",
) -> DataFrame:
    """Read the columns in ``schema``, matched by header name. Without a schema, infer types in an extra pass.

    Other columns are ignored. A missing column, or a value that cannot be parsed as its type, raises an error.
    """
    files = _CsvFiles(spark, paths, separator)
    if schema is None:
        return files.inferred()
    expected_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    df = files.typed({field.name: field.dataType for field in expected_schema})
    if missing := [name for name in expected_schema.names if name not in df.columns]:
        raise ValueError(f"{paths} lacks the columns {missing}")
    return df.select(*(F.col(f"`{name}`") for name in expected_schema.names))


def read_csv_as_text(
    spark: SparkSession, paths: Paths, separator: str = ","
) -> DataFrame:
    """Read all named columns as strings."""
    return _CsvFiles(spark, paths, separator).typed({})


def read_csv_if_present(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame | None:
    """Like :func:`read_csv`, but return ``None`` if ``path`` does not exist. All other errors propagate."""
    try:
        return read_csv(spark, path, schema)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new folder of CSV files, one per partition, each with a header."""
    df.write.options(**WRITE_OPTIONS).csv(path)


def publish_csv_file(
    report: DataFrame, folder: str, file_name: str, order_by: Sequence[str | Column]
) -> str:
    """Publish a report as a single sorted file, ``<folder>/<run_id>/<file_name>``, and return its path.

    A single task writes the file, so use this only for aggregates whose size does not grow with the data. The file
    is published atomically, and output from earlier runs is retained.
    """
    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    filesystem = FileSystem(report.sparkSession, folder)
    staging_dir = filesystem.create_temporary_folder(folder, "_draft")
    # Use a different extension so that loaders do not pick up a partially written staging file.
    writer = (
        report.repartition(1)
        .sortWithinPartitions(*order_by)
        .write.options(**WRITE_OPTIONS, extension="tmp")
    )
    writer.csv(f"{staging_dir}/report")
    (part_file,) = filesystem.glob(staging_dir, "report/part-*")
    output_path = f"{folder}/{run_id}/{file_name}"
    filesystem.move(part_file, output_path)
    return output_path
