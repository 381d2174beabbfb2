"""Read text files from a folder or a DataFrame, either whole or in slices of lines."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.parallelism import ensure_min_partitions
from tallyhouse.sources.blocks import (
    resolve_arrow_path,
    get_block_size,
    repartition_reads,
    concat_records,
    read_records,
    split_into_blocks,
)
from tallyhouse.sources.filesystem import FileSystem

FILE_KEY_COLUMNS = ["object_key", "last_modified"]
SLICE_NO = "slice_no"

_FILE_COLUMNS = "object_key string, last_modified timestamp_ntz"
FILES_SCHEMA = f"{_FILE_COLUMNS}, file_text string"
LISTING_SCHEMA = f"{_FILE_COLUMNS}, size_bytes bigint"


@dataclass(frozen=True)
class Folder:
    """Files under ``uri``. The ``listing`` has ``object_key`` (the relative path), ``last_modified`` (UTC) and
    ``size_bytes``. Unlike Spark's file listing, it includes empty files and names that start with ``_`` or ``.``.
    """

    uri: str
    listing: DataFrame

    @classmethod
    def list(cls, spark: SparkSession, folder: str, recursive: bool = True) -> "Folder":
        """List all files in ``folder``, which must exist."""
        uri = FileSystem(spark, folder).qualified(folder)
        filesystem, root = resolve_arrow_path(uri)
        files = [
            info
            for info in filesystem.get_file_info(
                fs.FileSelector(root, recursive=recursive)
            )
            if info.is_file
        ]
        listing = {
            "object_key": pa.array(
                [info.path[len(root) :].lstrip("/") for info in files], pa.string()
            ),
            "last_modified": pa.array(
                [(info.mtime_ns or 0) // 1000 for info in files], pa.timestamp("us")
            ),
            "size_bytes": pa.array([info.size for info in files], pa.int64()),
        }
        return cls(uri, spark.createDataFrame(pa.table(listing), LISTING_SCHEMA))

    def where(self, condition: Column) -> "Folder":
        """Filter the listing by ``condition``. Excluded files are never opened."""
        return replace(self, listing=self.listing.where(condition))

    def texts(self) -> DataFrame:
        """The listing with each ``file_text``, which is not checked to be UTF-8; null if the file cannot be read."""
        uri = self.uri
        batch_bytes = get_block_size(self.listing.sparkSession)

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, root = resolve_arrow_path(uri)

            def read_content(key: str) -> bytes | None:
                try:
                    with filesystem.open_input_file(f"{root}/{key}") as file:
                        return file.read()
                except OSError:
                    return None

            for batch in batches:
                chunk_ids = np.cumsum(batch["size_bytes"]) // batch_bytes
                for chunk in (
                    batch.filter(chunk_ids == chunk_id)
                    for chunk_id in np.unique(chunk_ids)
                ):
                    contents = pa.array(
                        map(read_content, chunk["object_key"].to_pylist()), pa.binary()
                    )
                    yield chunk.append_column("file_text", contents)

        files_df = repartition_reads(self.listing, "size_bytes").mapInArrow(
            read_files, f"{LISTING_SCHEMA}, file_text binary"
        )
        return files_df.withColumn("file_text", F.col("file_text").cast("string"))

    def slices(self, max_lines: int) -> DataFrame:
        """The files cut into a ``text`` of whole lines per row, read by many tasks; null where one cannot be read.

        The rows of a file are ordered by ``SLICE_NO``, which is 0 at its start.
        """
        uri = self.uri

        def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, root = resolve_arrow_path(uri)
            for blocks in batches:
                for row_index, block in enumerate(blocks.to_pylist()):
                    try:
                        with filesystem.open_input_file(
                            f"{root}/{block['object_key']}"
                        ) as file:
                            texts = concat_records(
                                read_records(
                                    file, block["block_start"], block["block_bytes"]
                                ),
                                max_lines,
                            )
                    except OSError:
                        texts = pa.nulls(1, pa.binary())
                    # A block has at most twice as many lines as bytes, so slice numbers cannot overlap across blocks.
                    slice_numbers = pa.array(
                        2 * block["block_start"] + np.arange(len(texts))
                    )
                    file_keys = blocks.select(FILE_KEY_COLUMNS).take(
                        np.full(len(texts), row_index)
                    )
                    yield file_keys.append_column(
                        SLICE_NO, slice_numbers
                    ).append_column("text", texts)

        schema = f"{_FILE_COLUMNS}, {SLICE_NO} bigint, text binary"
        slices_df = repartition_reads(
            split_into_blocks(self.listing), "block_bytes"
        ).mapInArrow(read_blocks, schema)
        return slices_df.withColumn("text", F.col("text").cast("string"))


@dataclass(frozen=True)
class FileTable:
    """Files stored as DataFrame rows, with the :class:`Folder` interface. The ``listing`` also holds their text."""

    listing: DataFrame

    @classmethod
    def of(cls, files_df: DataFrame) -> "FileTable":
        """Create a file table from a DataFrame with schema ``FILES_SCHEMA``."""
        return cls(files_df.withColumn("size_bytes", F.octet_length("file_text")))

    def where(self, condition: Column) -> "FileTable":
        return replace(self, listing=self.listing.where(condition))

    def texts(self) -> DataFrame:
        return ensure_min_partitions(self.listing)

    def slices(self, max_lines: int) -> DataFrame:
        text_slices = F.regexp_extract_all(
            "file_text", F.lit(rf"(?:[^\n]*+\n|[^\n]++){{1,{max_lines}}}+"), 0
        )
        # Leave invalid UTF-8 unsplit: the regex would replace the invalid bytes and hide them from the parser.
        texts = F.when(F.is_valid_utf8("file_text"), text_slices).otherwise(
            F.array("file_text")
        )
        return self.listing.select(
            *FILE_KEY_COLUMNS, F.posexplode(texts).alias(SLICE_NO, "text")
        ).repartition(*FILE_KEY_COLUMNS, SLICE_NO)
