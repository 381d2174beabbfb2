"""Shared helpers for preparing document tables as operator input."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(text: Column) -> Column:
    """Return a ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text.cast("string")), F.lit("")).alias("text")


def select_texts(
    docs: DataFrame, id_column: str, text_column: str, *extra_columns: Column
) -> DataFrame:
    """Select ``doc_id``, sanitized ``text`` and any ``extra_columns`` for every row."""
    return docs.select(
        docs[id_column].cast("long").alias("doc_id"),
        sanitize_text(docs[text_column]),
        *extra_columns
    )


def select_texts_with_id(
    docs: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select ``doc_id`` and sanitized ``text``, dropping rows with a null id."""
    return select_texts(docs, id_column, text_column).where(F.col("doc_id").isNotNull())


def estimate_num_partitions(texts: DataFrame, partition_bytes: int) -> int:
    """Return the partition count that gives about ``partition_bytes`` each, with at least one per cluster core."""
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    return max(
        round(total_bytes / partition_bytes),
        texts.sparkSession.sparkContext.defaultParallelism,
    )


def deterministic_uniform(doc_id: Column, salt: str, seed: int) -> Column:
    """Hash the arguments to a uniform value strictly between 0 and 1, so task retries produce the same result."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(salt), F.lit(seed), doc_id), 12) + 0.5
    ) / 2.0**52


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)
