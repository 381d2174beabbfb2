"""Store a corpus as one concatenated array of token ids, with Elias-Fano encoded document boundaries.

The array is split into parts, one file each, and each part into segments of whole documents. Segments are stored as
Parquet rows, so Spark can commit them on any file system and skip those that a lookup does not need:

``part``, ``start_in_part``, ``n_tokens``
    The position and length of the segment in the array.
``first_doc_id``, ``last_doc_id``, ``doc_ids``
    The document id range, and all ids as an :class:`~tallyhouse.llm.bits.EliasFano` sequence relative to the first.
``boundaries``
    The Elias-Fano sequence of document start offsets within the segment, followed by the final end offset.
``id_bytes``, ``ids``
    The token ids as little-endian unsigned integers of two bytes, or four if the vocabulary requires it.
"""

import os
import string
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import lengths_to_offsets, run_offsets
from tallyhouse.llm.batches import (
    MEGABYTE,
    Columns,
    binaries,
    to_byte_buffer,
    lists,
    map_partitions,
    rebatch_by_text_size,
)
from tallyhouse.llm.bits import EliasFano
from tallyhouse.llm.documents import select_texts_with_id, estimate_num_partitions
from tallyhouse.llm.words import WordEncoder, WordSpans

SEGMENT_SCHEMA = (
    "part int, start_in_part long, n_tokens long, first_doc_id long, last_doc_id long, "
    "doc_ids binary, boundaries binary, id_bytes int, ids binary"
)
FULL_ID_RANGE = (-(2**63), 2**63 - 1)

_BATCH_BYTES = 4 * MEGABYTE
_LETTER, _PUNCTUATION = 1, 2

# Segment rows are large, so the Parquet writer must check its buffer size after every row.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 8 * MEGABYTE,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}


class _TextEncoder:
    """Encodes batches of texts with a tokenizer from the ``tokenizers`` package."""

    def __init__(self, tokenizer_json: str, by_word: bool):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_encoder = WordEncoder(self._encode) if by_word else None
        self.vocabulary_size = self._tokenizer.get_vocab_size()

        added_token_chars = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._byte_kinds = np.zeros(256, np.uint8)
        self._byte_kinds[list(string.ascii_letters.encode())] = _LETTER
        self._byte_kinds[
            [ord(char) for char in string.punctuation if char not in added_token_chars]
        ] = _PUNCTUATION

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the per-text offsets."""
        if self._word_encoder is None:
            encoded = self._encode(texts.to_pylist())
            return np.fromiter(
                chain.from_iterable(encoded), np.int32
            ), lengths_to_offsets(np.array(list(map(len, encoded))))
        pieces, piece_offsets = self._pieces(texts)
        ids, offsets = self._word_encoder(pieces)
        return ids, offsets[piece_offsets]

    def _pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize the texts and return the pieces and the per-text offsets.

        Words are split where punctuation follows a letter, which leaves fewer distinct pieces to encode.
        """
        words = WordSpans(texts)
        data, word_offsets = to_byte_buffer(words.strings())
        byte_kinds = np.frombuffer(data.tobytes().translate(self._byte_kinds), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (byte_kinds[:-1] == _LETTER) & (
            byte_kinds[1:] == _PUNCTUATION
        )
        is_boundary[word_offsets] = True
        bounds = np.flatnonzero(is_boundary)
        return binaries(data, bounds).view(pa.large_string()), np.searchsorted(
            bounds, word_offsets[words.offsets]
        )

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | Path,
    end_id: int,
    by_word: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
    part_bytes: int = 128 * MEGABYTE,
    segment_tokens: int = 2**18,
) -> None:
    """Tokenize each text, append ``end_id``, and write the tokens in document id order to the new directory ``path``.

    Set ``by_word`` only if the tokenizer drops ASCII whitespace and never merges across it, or between a letter and
    the punctuation after it. Each task then encodes each distinct word once, which is several times faster. A part
    holds the tokens for about ``part_bytes`` of text.

    A null or empty text is stored as just ``end_id``. Rows with a null id are dropped. Rows with the same id are
    all stored, ordered by text.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = _TextEncoder(tokenizer_json, by_word)
        tokens_written = 0
        id_dtype = "<u2" if max(encoder.vocabulary_size - 1, end_id) < 2**16 else "<u4"
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            ids, offsets = encoder(batch["text"])
            ids = np.insert(ids.astype(id_dtype), offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            yield _build_segments(batch, ids, offsets, tokens_written, segment_tokens)
            tokens_written += len(ids)

    texts = select_texts_with_id(docs, id_column, text_column)
    parts = texts.repartitionByRange(
        estimate_num_partitions(texts, part_bytes), "doc_id"
    ).sortWithinPartitions("doc_id", "text")
    segments = map_partitions(
        parts.withColumn("part", F.spark_partition_id()),
        encode_partition,
        SEGMENT_SCHEMA,
    )
    segments.write.options(**_WRITE_OPTIONS).parquet(path)


def _build_segments(
    docs: pa.RecordBatch,
    ids: np.ndarray,
    offsets: np.ndarray,
    start: int,
    segment_tokens: int,
) -> Columns:
    doc_ids = docs["doc_id"].to_numpy()
    bounds = run_offsets(offsets[:-1] // segment_tokens)
    return {
        "part": docs["part"].take(bounds[:-1]),
        "start_in_part": start + offsets[bounds[:-1]],
        "n_tokens": np.diff(offsets[bounds]),
        "first_doc_id": doc_ids[bounds[:-1]],
        "last_doc_id": doc_ids[bounds[1:] - 1],
        "doc_ids": [
            EliasFano.encode(doc_ids[first:end] - doc_ids[first])
            for first, end in pairwise(bounds)
        ],
        "boundaries": [
            EliasFano.encode(offsets[first : end + 1] - offsets[first])
            for first, end in pairwise(bounds)
        ],
        "id_bytes": np.full(len(bounds) - 1, ids.itemsize),
        "ids": binaries(ids, offsets[bounds]),
    }


def read_token_files(
    spark: SparkSession,
    path: str,
    id_range: tuple[int, int] = FULL_ID_RANGE,
    as_bytes: bool = False,
) -> DataFrame:
    """Read the tokenized documents whose ids are in ``id_range`` (inclusive).

    Returns ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``. With ``as_bytes``, the ids are
    packed little-endian unsigned 32-bit integers instead of a list. Only the per-part token totals are shuffled.
    """
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    tokens_by_part = dict(segments.groupBy("part").sum("n_tokens").collect())
    part_sizes = np.array(
        [tokens_by_part.get(part, 0) for part in range(max(tokens_by_part, default=0))],
        np.int64,
    )
    part_starts = EliasFano(EliasFano.encode(lengths_to_offsets(part_sizes)))
    min_id, max_id = id_range

    def read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            starts = (
                part_starts.select(batch["part"].to_numpy()).astype(np.int64)
                + batch["start_in_part"].to_numpy()
            )
            for row, start in enumerate(starts):
                (segment,) = batch.slice(row, 1).to_pylist()
                relative_ids = EliasFano(segment["doc_ids"])
                doc_ids = (
                    relative_ids.select(np.arange(len(relative_ids))).astype(np.int64)
                    + segment["first_doc_id"]
                )
                first = np.searchsorted(doc_ids, min_id)
                end = np.searchsorted(doc_ids, max_id, "right")
                offsets = (
                    EliasFano(segment["boundaries"])
                    .select(np.arange(first, end + 1))
                    .astype(np.int64)
                )
                ids = np.frombuffer(segment["ids"], f"<u{segment['id_bytes']}")[
                    offsets[0] : offsets[-1]
                ]
                yield {
                    "doc_id": doc_ids[first:end],
                    "start": start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": (binaries if as_bytes else lists)(
                        ids.astype("<u4"), offsets - offsets[0]
                    ),
                }

    matching_segments = segments.where(
        (F.col("last_doc_id") >= min_id) & (F.col("first_doc_id") <= max_id)
    )
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<int>'}"
    return map_partitions(matching_segments, read_documents, schema)
