"""Data selection with importance resampling (DSIR; Xie et al., 2023) for documents that resemble a target corpus.

Two bag-of-n-grams models are fitted, one to target text and one to the raw corpus. A document's importance weight
is its likelihood ratio under the two models, and the Gumbel top-k trick samples by weight without replacement.
"""

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import mix64, row_sums, offsets_to_row_indices
from tallyhouse.llm.batches import (
    MATRIX_ENTRY_SCHEMA,
    Columns,
    matrix_to_entries,
    map_partitions,
    map_texts,
    sum_matrix_entries,
    rebatch_by_text_size,
)
from tallyhouse.llm.documents import select_texts, deterministic_uniform
from tallyhouse.llm.words import WordSpans, sequence_hashes
from tallyhouse.operators.ordering import with_row_number
from tallyhouse.operators.parallelism import ensure_min_partitions
from tallyhouse.scratch import materialize

# Map uppercase letters to "A", digits to "0", and lowercase letters and non-ASCII bytes to "a".
_BYTE_CLASSES = np.frombuffer(
    bytes.maketrans(
        (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
        + bytes(range(128, 256)),
        b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
    ),
    np.uint8,
).astype(np.int64)


def _hash_ngrams(
    texts: pa.Array, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hash buckets and per-text offsets for the unigrams and bigrams of words and word shapes.

    A shape encodes the classes of a word's first and last bytes, and whether it repeats the previous word. Shapes
    capture all-caps text, symbols and repetition even for words that are too rare to learn individually.
    """
    words = WordSpans(texts)
    hashes = words.hashes()
    row_indices = offsets_to_row_indices(words.offsets)
    shapes = (
        _BYTE_CLASSES[words.data[words.start]] << 9
        | _BYTE_CLASSES[words.data[words.end - 1]] << 1
    )
    shapes[1:] |= (hashes[1:] == hashes[:-1]) & (row_indices[1:] == row_indices[:-1])
    for ngram_size in (1, 2):
        ngram_starts, offsets = words.windows(ngram_size)
        for features in (hashes, mix64(shapes)):
            yield (
                sequence_hashes(features, ngram_size)[ngram_starts]
                >> (64 - bucket_bits)
            ).view(np.int64), offsets


def importance_weights(
    docs: DataFrame,
    target_ids: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_bits: int = 14,
    max_target_docs: int = 1_000_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``log_weight`` (the target-to-raw log-likelihood ratio) for every row.

    The raw model is fitted on all documents. The target model is fitted on those in ``target_ids``, deterministically
    sampled down to at most ``max_target_docs``. Target IDs are broadcast so that the join shuffles no text. The log
    weight is 0 for texts without words, and for all texts if the target is empty. Null IDs are never in the target.
    """
    unique_ids = (
        target_ids.select(target_ids[id_column].cast("long").alias("doc_id"))
        .dropna()
        .distinct()
    )
    # Downsample first: a limit alone would collect up to max_target_docs IDs from every partition into one task.
    random_value = deterministic_uniform(F.col("doc_id"), "target", seed=0)
    sample = unique_ids.where(
        random_value < max_target_docs / max(unique_ids.count(), 1)
    )
    target = (
        sample.orderBy(random_value, "doc_id")
        .limit(max_target_docs)
        .withColumn("is_target", F.lit(True))
    )
    texts = ensure_min_partitions(select_texts(docs, id_column, text_column))
    shape = (2, 2**bucket_bits)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(math.prod(shape), np.int64)
        for batch in rebatch_by_text_size(batches):
            bucket_offset = (
                batch["is_target"].is_valid().to_numpy(zero_copy_only=False) * shape[1]
            )
            for buckets, offsets in _hash_ngrams(batch["text"], bucket_bits):
                counts += np.bincount(
                    buckets + np.repeat(bucket_offset, np.diff(offsets)),
                    minlength=len(counts),
                )
        yield matrix_to_entries(counts)

    flagged = texts.join(F.broadcast(target), "doc_id", "left")
    other_counts, target_counts = sum_matrix_entries(
        map_partitions(flagged, count_ngrams, MATRIX_ENTRY_SCHEMA), shape
    )
    log_ratios = _log_ratios(target_counts, target_counts + other_counts)

    def compute_log_weights(batch: pa.RecordBatch) -> Columns:
        ngrams = list(_hash_ngrams(batch["text"], bucket_bits))
        log_weight = sum(
            row_sums(log_ratios[buckets], offsets, np.float64)
            for buckets, offsets in ngrams
        )
        return {
            "doc_id": batch["doc_id"],
            "n_words": np.diff(ngrams[0][1]),
            "log_weight": log_weight,
        }

    return map_texts(
        texts, compute_log_weights, "doc_id long, n_words long, log_weight double"
    )


def _log_ratios(target_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Return per-bucket log ratios, smoothing the target towards the raw model to discount buckets without evidence."""
    raw_probs = (raw_counts + 1) / (raw_counts + 1).sum()
    smoothed_counts = target_counts + len(raw_probs) * raw_probs
    return np.log(smoothed_counts / smoothed_counts.sum() / raw_probs)


def resample(weights: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Add a ``rank`` by log weight plus Gumbel noise, and flag the top ``fraction`` of rows (rounded up) as ``kept``.

    The noise depends only on ``seed`` and ``doc_id``. Rows without words rank last and are never kept. Duplicate
    rows get consecutive ranks, and other ties are broken by ascending ID.
    """
    weights = materialize(weights.select("doc_id", "n_words", "log_weight"))
    sample_size = math.ceil(round(fraction * weights.count(), 6))
    gumbel = -F.log(-F.log(deterministic_uniform(F.col("doc_id"), "importance", seed)))
    keyed = weights.withColumn(
        "key", F.when(F.col("n_words") > 0, F.col("log_weight") + gumbel)
    )
    ranked = with_row_number(keyed, "rank", [F.desc_nulls_last("key"), "doc_id"])
    return ranked.withColumn(
        "kept", (F.col("rank") <= sample_size) & (F.col("n_words") > 0)
    ).drop("key")


def select_by_quality(
    docs: DataFrame, labels: DataFrame, fraction: float | None = None, seed: int = 0
) -> DataFrame:
    """Run :func:`resample`, targeting documents that are labelled ``quality = 1`` and not flagged as ``toxic``.

    ``fraction`` defaults to the proportion of labelled documents with ``quality = 1``. Null labels and labels for
    documents outside ``docs`` are ignored. If no labels remain, the default keeps all documents that contain words.
    """
    doc_ids = (
        docs.select(docs["doc_id"].cast("long").alias("doc_id")).dropna().distinct()
    )
    labels = materialize(
        labels.select("doc_id", "quality", "toxic").join(doc_ids, "doc_id", "left_semi")
    )
    is_high_quality = F.col("quality") == 1
    if fraction is None:
        fraction = labels.agg(
            F.coalesce(F.avg(is_high_quality.cast("int")), F.lit(1.0))
        ).first()[0]
    return resample(
        importance_weights(
            docs, labels.where(is_high_quality & ~F.col("toxic").eqNullSafe(1))
        ),
        fraction,
        seed,
    )
