"""Block-wise file reads inside Spark tasks, using Arrow file systems.

Spark's built-in readers skip some files based on their names, and cannot split files with multiline records.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINE_FEED, CARRIAGE_RETURN, QUOTE = b'\n\r"'

_MAX_BLOCK_BYTES = 4 * 2**20
_FILES_PER_TASK = 1000


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified, unescaped Hadoop path to an Arrow file system and a path within it."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    authority, _, path = rest.removeprefix("//").partition("/")
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, f"{root.rstrip('/')}/{path}"


def get_block_size(spark: SparkSession) -> int:
    """Return the number of bytes a task holds in memory at a time."""
    return min(_get_max_partition_bytes(spark), _MAX_BLOCK_BYTES)


def _get_max_partition_bytes(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def split_into_blocks(files: DataFrame) -> DataFrame:
    """Explode each file into one row per block based on ``size_bytes``, adding ``block_start`` and ``block_bytes``."""
    size = F.col("size_bytes")
    step = F.lit(get_block_size(files.sparkSession))
    blocks = files.withColumn(
        "block_start",
        F.explode(F.sequence(F.lit(0), F.greatest(size - 1, F.lit(0)), step)),
    )
    return blocks.withColumn("block_bytes", F.least(size - F.col("block_start"), step))


def repartition_reads(reads: DataFrame, size_column: str) -> DataFrame:
    """Repartition files or blocks based on their count and total size, using all cores where possible."""
    spark = reads.sparkSession
    count, size = reads.agg(F.count("*"), F.sum(size_column)).first()
    num_partitions = max(
        (size or 0) // _get_max_partition_bytes(spark),
        count // _FILES_PER_TASK,
        spark.sparkContext.defaultParallelism,
    )
    return reads.repartition(max(min(num_partitions, count), 1))


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist(maps_as_pydicts="strict")


def read_records(
    file: pa.NativeFile, start: int, size: int, in_quotes: bool | None = None
) -> pa.Array:
    """Read the records that belong to a block, including their line terminators.

    A record belongs to the block containing the preceding line feed; a file's first record belongs to its first block.
    If given, ``in_quotes`` says whether the block starts inside quotes, and quoted line feeds do not end a record.
    """
    lookahead = 2**12
    while True:
        data = np.frombuffer(file.read_at(size + lookahead, start), np.uint8)
        record_ends = np.flatnonzero(data == LINE_FEED) + 1
        if in_quotes is not None:
            record_ends = record_ends[
                np.searchsorted(np.flatnonzero(data == QUOTE), record_ends) % 2
                == in_quotes
            ]
        if len(data) < size + lookahead or (
            len(record_ends) and record_ends[-1] > size
        ):
            break
        lookahead *= 8
    offsets = np.append(record_ends, len(data))[
        : np.searchsorted(record_ends, size, "right") + 1
    ]
    offsets = np.unique(np.append(offsets, 0) if start == 0 else offsets).astype(
        np.int32
    )
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def concat_records(records: pa.Array, chunk_size: int) -> pa.Array:
    """Concatenate every ``chunk_size`` records from :func:`read_records` into one value, without copying the data."""
    if not len(records):
        return records
    _, offset_buffer, data = records.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32)
    chunk_offsets = np.append(offsets[:-1:chunk_size], offsets[-1])
    return pa.Array.from_buffers(
        pa.binary(), len(chunk_offsets) - 1, [None, pa.py_buffer(chunk_offsets), data]
    )
