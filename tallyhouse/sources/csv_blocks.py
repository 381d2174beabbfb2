"""Split large CSV files at record boundaries, even when quoted fields contain line breaks.

The first pass counts the quotes in each block to determine which blocks start inside a quoted field. The second
pass reads the blocks in parallel. Only one row per block is shuffled.
"""

import csv
import re
import sys
from collections.abc import Iterator, Sequence
from functools import partial
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.scratch import checkpoint
from tallyhouse.sources.blocks import (
    CARRIAGE_RETURN,
    LINE_FEED,
    QUOTE,
    resolve_arrow_path,
    repartition_reads,
    read_records,
    iter_rows,
    split_into_blocks,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}".encode()
_FIRST_RECORD_PATTERN = re.compile(rb'(?:[^"\r\n]++|"[^"]*+")*+')

_BLOCK_STATS_SCHEMA = (
    "path string, block_start bigint, block_bytes bigint, "
    "quotes bigint, sound_outside boolean, sound_inside boolean, crlf boolean"
)


def split_records(
    files_df: DataFrame, header: Sequence[str], separator: str
) -> tuple[DataFrame, list[str]]:
    """Split CSV files into one ``record`` per row, excluding headers. Return the records and the skipped paths.

    ``files_df`` lists each file's ``path`` and ``size_bytes``. A file is skipped unless it is plain RFC 4180 text,
    starts with ``header`` and can be opened by Arrow. Records end with LF. If a header ends with CRLF, every CRLF
    in that file is normalized to LF, matching Spark's built-in reader.
    """
    blocks = repartition_reads(
        split_into_blocks(files_df).drop("size_bytes"), "block_bytes"
    )
    stats_df = blocks.mapInArrow(
        partial(_inspect_blocks, list(header), separator), _BLOCK_STATS_SCHEMA
    )
    file_window = Window.partitionBy("path")
    quotes_before = F.sum("quotes").over(file_window.orderBy("block_start")) - F.col(
        "quotes"
    )
    is_valid = F.when(F.col("in_quotes"), F.col("sound_inside")).otherwise(
        F.col("sound_outside")
    )
    splittable = F.bool_and(is_valid).over(file_window) & (
        F.sum("quotes").over(file_window) % 2 == 0
    )
    file_flags = {"splittable": splittable, "crlf": F.bool_or("crlf").over(file_window)}
    stats_df = checkpoint(
        stats_df.withColumn("in_quotes", quotes_before % 2 == 1).withColumns(file_flags)
    )

    skipped_paths = [
        row.path
        for row in stats_df.where("NOT splittable AND block_start = 0").collect()
    ]
    blocks = repartition_reads(stats_df.where("splittable"), "block_bytes")
    text = F.col("record").cast("string")
    text = F.when(F.col("crlf"), F.replace(text, F.lit("\r\n"), F.lit("\n"))).otherwise(
        text
    )
    records = blocks.mapInArrow(_read_blocks, "record binary, crlf boolean").select(
        text.alias("record")
    )
    terminated = F.when(records["record"].endswith("\n"), records["record"]).otherwise(
        F.concat("record", F.lit("\n"))
    )
    return (
        records.where(records["record"] != "\n").select(terminated.alias("record")),
        skipped_paths,
    )


def _open(path: str) -> pa.NativeFile:
    filesystem, location = resolve_arrow_path(unquote(path))
    return filesystem.open_input_file(location)


def _inspect_blocks(
    header: list[str], separator: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_rows(batches):
        stats = {
            "quotes": 0,
            "sound_outside": False,
            "sound_inside": False,
            "crlf": False,
        }
        start = block["block_start"]
        size = block["block_bytes"]
        try:
            with _open(block["path"]) as file:
                data = file.read_at(size + 1, start).ljust(size + 1, b"\n")
                data = (
                    file.read_at(1, start - 1) + data
                    if start
                    else b"\n" + data.removeprefix(_BYTE_ORDER_MARK)
                )
        except (OSError, pa.ArrowException):
            data = None
        if data and (start or _parse_header(data[1:], separator) == header):
            stats |= _analyze_quoting(np.frombuffer(data, np.uint8), separator)
            stats["crlf"] = start == 0 and data.startswith(
                b"\r\n", _FIRST_RECORD_PATTERN.match(data, 1).end()
            )
        yield pa.RecordBatch.from_pylist([block | stats])


def _parse_header(data: bytes, separator: str) -> list[str]:
    """Parse column names from the first record, using Spark's ``_c<index>`` default for empty names."""
    fields = next(
        csv.reader(
            [_FIRST_RECORD_PATTERN.match(data)[0].decode(errors="replace")],
            delimiter=separator,
        ),
        [],
    )
    return [name or f"_c{position}" for position, name in enumerate(fields)]


def _analyze_quoting(data: np.ndarray, separator: str) -> dict:
    """Count a block's quotes and validate its quoting for both start states: outside and inside a quoted field.

    ``data`` must include one extra byte on each side of the block.
    """
    quote_offsets, cr_offsets = (
        np.flatnonzero(data[1:-1] == byte) + 1 for byte in (QUOTE, CARRIAGE_RETURN)
    )
    delimiters = [*separator.encode(), LINE_FEED, QUOTE]
    can_open = np.isin(data[quote_offsets - 1], delimiters)
    can_close = np.isin(data[quote_offsets + 1], [*delimiters, CARRIAGE_RETURN])
    quotes_before_bare_cr = np.searchsorted(
        quote_offsets, cr_offsets[data[cr_offsets + 1] != LINE_FEED]
    )

    def is_valid(in_quotes: int) -> bool:
        all_quoted = (quotes_before_bare_cr % 2 != in_quotes).all()
        return bool(
            can_open[in_quotes::2].all()
            and can_close[1 - in_quotes :: 2].all()
            and all_quoted
        )

    return {
        "quotes": len(quote_offsets),
        "sound_outside": is_valid(0),
        "sound_inside": is_valid(1),
    }


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_rows(batches):
        with _open(block["path"]) as file:
            records = read_records(
                file, block["block_start"], block["block_bytes"], block["in_quotes"]
            )
        records = records if block["block_start"] else records[1:]
        yield pa.record_batch(
            {"record": records, "crlf": np.full(len(records), block["crlf"])}
        )
