"""Corpus-wide character counts and stop word removal for a text column."""

from collections.abc import Collection, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.nested import remove_values
from tallyhouse.functions.text import split_words

_NUM_CODE_POINTS = 0x110000


def character_counts(documents: DataFrame, column: str) -> DataFrame:
    """Count characters, returning one row per ``code_point`` with its ``symbol`` and ``occurrences``.

    Each task accumulates counts in a fixed-size array, which is many times faster than exploding to a row per
    character.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_CODE_POINTS, np.int64)
        for batch in batches:
            text_list = pa.ListArray.from_arrays([0, len(batch)], batch.column(0))
            text = pc.binary_join(text_list, pa.scalar("", text_list.type.value_type))[
                0
            ].as_py()
            batch_counts = np.bincount(np.frombuffer(text.encode("utf-32-le"), "<u4"))
            counts[: len(batch_counts)] += batch_counts
        code_points = np.flatnonzero(counts)
        symbols = pa.array(map(chr, code_points), pa.string())
        yield pa.record_batch(
            {
                "code_point": code_points.astype(np.int32),
                "symbol": symbols,
                "occurrences": counts[code_points],
            }
        )

    texts = documents.select(F.make_valid_utf8(column).alias("text")).where(
        F.col("text").isNotNull()
    )
    partial_counts = texts.mapInArrow(
        count_partition, "code_point int, symbol string, occurrences bigint"
    )
    return partial_counts.groupBy("code_point", "symbol").agg(
        F.sum("occurrences").alias("occurrences")
    )


def remove_words(
    documents: DataFrame, column: str, stop_words: Collection[str]
) -> DataFrame:
    """Remove ``stop_words``, replacing the text column with ``kept_words`` and ``removed_count``.

    Word order and duplicates are preserved.
    """
    tokenized = documents.withColumn("_words", split_words(F.col(column)))
    filtered = tokenized.withColumn(
        "kept_words", remove_values(F.col("_words"), stop_words)
    )
    removed_count = F.array_size("_words") - F.array_size("kept_words")
    return filtered.withColumn("removed_count", removed_count).drop(column, "_words")
