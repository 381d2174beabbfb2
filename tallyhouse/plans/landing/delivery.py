"""Listing and reading of the data files in a landing folder, regardless of file size."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import item_count, null_to_empty
from tallyhouse.operators.groups import join_groups
from tallyhouse.operators.ordering import running_totals
from tallyhouse.plans.landing.parsing import parse_slices, parse_whole_files
from tallyhouse.scratch import checkpoint, materialize
from tallyhouse.sources.folders import FILE_KEY_COLUMNS, SLICE_NO, FileTable, Folder

# Files above this size are split across tasks, which requires extra passes that smaller files avoid.
LARGE_FILE_BYTES = 16 * 2**20
LINES_PER_CHUNK = 5_000

_LINE_END = "\r?\n"


def is_data_file() -> Column:
    """Return a condition that matches CSV files and the first part file of a Hadoop-style output."""
    return F.col("object_key").endswith(".csv") | F.col("object_key").endswith("-00000")


@dataclass(frozen=True)
class Delivery:
    """A set of data files. Each is read whole or in slices depending on its size, with identical results."""

    files: Folder | FileTable
    large_file_bytes: int = LARGE_FILE_BYTES
    piece_size: int = LINES_PER_CHUNK

    @classmethod
    def from_table(
        cls, files: DataFrame, piece_size: int = LINES_PER_CHUNK
    ) -> "Delivery":
        """Create a delivery from the data files in a table of ``object_key``, ``last_modified`` and ``file_text``."""
        return cls(FileTable.of(files).where(is_data_file()), piece_size=piece_size)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Delivery":
        """Create a delivery from the data files under ``folder``, recursively and regardless of file name prefix."""
        return cls(Folder.list(spark, folder).where(is_data_file()))

    def where(self, condition: Column) -> "Delivery":
        """Filter the files by a condition on ``object_key``, ``last_modified`` and ``size_bytes``."""
        return replace(self, files=self.files.where(condition))

    def newest(self) -> str | None:
        """Return the key of the most recently modified file, breaking ties by greatest key. No content is read."""
        latest = (
            self.files.listing.select(*FILE_KEY_COLUMNS)
            .orderBy(F.desc("last_modified"), F.desc("object_key"))
            .first()
        )
        return latest.object_key if latest else None

    def fingerprint(self) -> str:
        """Return a short hash that is identical for deliveries of the same files."""
        return self.files.listing.agg(
            F.hex(F.coalesce(F.bit_xor(F.xxhash64(*FILE_KEY_COLUMNS)), F.lit(0)))
        ).first()[0]

    def parse(self, keep_empty_text: bool = False) -> DataFrame:
        """The files in the form that :mod:`tallyhouse.plans.landing.parsing` describes."""
        small_files, slices = self._by_size()
        parsed_df = parse_whole_files(small_files, keep_empty_text)
        return (
            parsed_df
            if slices is None
            else parsed_df.unionByName(parse_slices(slices, keep_empty_text))
        )

    def lines(self) -> DataFrame:
        """Return each non-empty ``line``, stripped of its LF or CRLF, with its ``object_key`` and 0-based ``line_no``.

        A null line marks an unreadable file or slice.
        """
        small_files, slices = self._by_size()
        texts = small_files.select(
            "object_key",
            F.lit(0).alias("lines_before"),
            F.col("file_text").alias("text"),
        )
        if slices is not None:
            newline_count = (item_count(null_to_empty(F.col("text")), "\n") - 1).alias(
                "ends"
            )
            counts = materialize(
                slices.select(*FILE_KEY_COLUMNS, SLICE_NO, newline_count)
            )
            totals = running_totals(
                counts, [SLICE_NO], {"ends_so_far": F.col("ends")}, FILE_KEY_COLUMNS
            )
            slices_with_offsets = join_groups(
                slices, totals, [*FILE_KEY_COLUMNS, SLICE_NO]
            )
            texts = texts.union(
                slices_with_offsets.select(
                    "object_key", F.col("ends_so_far") - F.col("ends"), "text"
                )
            )
        line_array = F.coalesce(F.split("text", _LINE_END), F.array(F.lit(None)))
        lines = texts.select(
            "object_key",
            "lines_before",
            F.posexplode_outer(line_array).alias("place", "line"),
        )
        lines = lines.select(
            "object_key",
            (F.col("lines_before") + F.col("place")).alias("line_no"),
            "line",
        )
        return lines.where(~F.col("line").eqNullSafe(""))

    def _by_size(self) -> tuple[DataFrame, DataFrame | None]:
        """Return the full text of the small files and the slices of the large files (``None`` if there are none)."""
        is_large = F.col("size_bytes") > self.large_file_bytes
        small_files = (
            self.files.where(~is_large).texts().select(*FILE_KEY_COLUMNS, "file_text")
        )
        large_files = self.files.where(is_large)
        return small_files, (
            None
            if large_files.listing.isEmpty()
            else checkpoint(large_files.slices(self.piece_size))
        )
