"""Language identification by multinomial naive Bayes over hashed character n-grams."""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import lengths_to_offsets, row_sums, run_offsets
from tallyhouse.llm.batches import (
    MATRIX_ENTRY_SCHEMA,
    Columns,
    to_byte_buffer,
    matrix_to_entries,
    map_partitions,
    sum_matrix_entries,
    rebatch_by_text_size,
)
from tallyhouse.llm.documents import select_texts, sanitize_text
from tallyhouse.operators.parallelism import ensure_min_partitions

UNDETERMINED = "und"

# Caps the broadcast matrix at 64 MB, which is 256 languages at the default number of buckets.
MAX_MODEL_ENTRIES = 2**24

# Small enough for each step's arrays to fit in the CPU cache.
_BATCH_BYTES = 2**18
_LETTERS_PER_CHUNK = 2**15

# Sorting n-grams costs about as much as scoring them for this many languages, so it only pays off above that.
_MAX_LANGUAGES_UNSORTED = 5
_LETTERS_PER_SORT = 2**18

_SPACE = ord(" ")
_HASH_FACTOR = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters. ``log_likelihoods`` has one row per language and one column per n-gram hash bucket."""

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    longest_gram: int
    bucket_bits: int


class _NgramChunk(NamedTuple):
    """Hashed n-grams for a contiguous chunk of characters.

    ``rows`` selects the batch rows that the chunk covers, and ``offsets`` holds their boundaries within the chunk.
    ``buckets`` has one array per n-gram length, holding the bucket of the n-gram that starts at each character.
    """

    rows: slice
    offsets: np.ndarray
    buckets: list[np.ndarray]


class _NgramHasher:
    """Hashes character n-grams after lowercasing the text and collapsing each run of non-letters to one space.

    An n-gram that would run past the end of its text goes to a sentinel bucket, indexed after the regular buckets.
    """

    def __init__(
        self, longest_gram: int, bucket_bits: int, chunk_size: int = _LETTERS_PER_CHUNK
    ):
        self._longest_gram = longest_gram
        self._bucket_bits = bucket_bits
        self._letters_at_once = chunk_size
        self._letter_or_space = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        self._letter_or_space[~np.strings.isalpha(self._letter_or_space.view("U1"))] = (
            _SPACE
        )

    def __call__(self, texts: pa.Array) -> Iterator[_NgramChunk]:
        code_points, offsets = self._letters(texts)
        for start in range(0, len(code_points), self._letters_at_once):
            count = min(self._letters_at_once, len(code_points) - start)
            first_row, last_row = (
                offsets.searchsorted([start, start + count - 1], "right") - 1
            )
            chunk_offsets = offsets[first_row : last_row + 2] - start
            buckets = list(self._cells(code_points[start:], count, chunk_offsets[1:]))
            yield _NgramChunk(
                slice(first_row, last_row + 1), chunk_offsets.clip(0, count), buckets
            )

    def _letters(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalized code points of all texts and the per-text offsets. Texts without letters are empty."""
        lowercased = pc.utf8_lower(texts)
        code_points = np.frombuffer(
            str(to_byte_buffer(lowercased)[0], "utf-8").encode("utf-32-le"), np.uint32
        )
        offsets = lengths_to_offsets(pc.utf8_length(lowercased).to_numpy())
        code_points = self._letter_or_space.take(code_points)
        is_letter = code_points != _SPACE
        follows_letter = np.concatenate([[False], is_letter])
        follows_letter[offsets] = False
        keep_mask = is_letter | follows_letter[:-1]
        return code_points[keep_mask], offsets - np.flatnonzero(
            ~keep_mask
        ).searchsorted(offsets)

    def _cells(
        self, code_points: np.ndarray, count: int, text_ends: np.ndarray
    ) -> Iterator[np.ndarray]:
        """For each n-gram length, yield the buckets of the n-grams starting at the first ``count`` positions."""
        hashes = np.zeros(count, np.uint32)
        for last_offset in range(self._longest_gram):
            last_chars = code_points[last_offset : last_offset + count]
            hashes[: len(last_chars)] += last_chars
            hashes *= _HASH_FACTOR
            buckets = hashes >> (32 - self._bucket_bits)
            invalid_starts = np.subtract.outer(text_ends, np.arange(1, last_offset + 1))
            buckets[
                invalid_starts[(invalid_starts >= 0) & (invalid_starts < count)]
            ] = (2**self._bucket_bits)
            yield buckets


def _score_ngrams(stretch: _NgramChunk, weights: np.ndarray) -> np.ndarray:
    """Return each row's log-likelihood per language. One lookup fetches an n-gram's weights for all languages."""
    position_scores = weights.take(stretch.buckets[0], axis=0).astype(np.float64)
    for buckets in stretch.buckets[1:]:
        position_scores += weights.take(buckets, axis=0)
    return row_sums(position_scores, stretch.offsets, np.float64)


def _score_distinct_ngrams(stretch: _NgramChunk, weights: np.ndarray) -> np.ndarray:
    """Like :func:`_score_ngrams`, but sort the n-grams so that each row looks up each distinct bucket only once."""
    bits = len(weights).bit_length()
    row_count = len(stretch.offsets) - 1
    row_prefixes = (
        np.arange(row_count + 1, dtype=np.min_scalar_type(row_count << bits)) << bits
    )
    keys = (
        np.repeat(row_prefixes[:-1], np.diff(stretch.offsets)) | stretch.buckets
    ).ravel()
    keys.sort()
    runs = run_offsets(keys)
    keys = keys[runs[:-1]]
    counts = np.diff(runs).astype(np.float64)
    buckets = (keys & (2**bits - 1)).astype(np.int64)
    offsets = keys.searchsorted(row_prefixes)
    return np.column_stack(
        [
            row_sums(lang_weights[buckets] * counts, offsets, np.float64)
            for lang_weights in weights.T
        ]
    )


def fit_language_model(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    longest_gram: int = 4,
    bucket_bits: int = 16,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Fit the model on the full text of every row with a non-null language, including duplicate rows.

    Each task aggregates its counts into one matrix, so only those matrices are shuffled. Raises ``ValueError`` if
    there are too many languages to fit in ``MAX_MODEL_ENTRIES``.
    """
    labelled = docs.select(
        docs[language_column].cast("string").alias("language"),
        sanitize_text(docs[text_column]),
    )
    labelled = labelled.where(F.col("language").isNotNull())
    max_languages = MAX_MODEL_ENTRIES >> bucket_bits
    docs_per_language = dict(
        labelled.groupBy("language").count().orderBy("language").take(max_languages + 1)
    )
    if len(docs_per_language) > max_languages:
        raise ValueError(
            f"There are more than {max_languages} languages; choose fewer bucket_bits"
        )
    languages = list(docs_per_language)
    shape = (len(docs_per_language), 2**bucket_bits + 1)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        hasher = _NgramHasher(longest_gram, bucket_bits)
        counts = np.zeros(shape, np.int64)
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            language_ids = (
                pc.index_in(batch["language"], pa.array(languages))
                .to_numpy()
                .astype(np.int64)
            )
            for chunk in hasher(batch["text"]):
                language_offsets = np.repeat(
                    language_ids[chunk.rows] * shape[1], np.diff(chunk.offsets)
                )
                for buckets in chunk.buckets:
                    np.add.at(counts.ravel(), language_offsets + buckets, 1)
        yield matrix_to_entries(counts)

    # Drop the last column, which holds the counts for the sentinel bucket.
    smoothed = (
        sum_matrix_entries(
            map_partitions(
                ensure_min_partitions(labelled), count_ngrams, MATRIX_ENTRY_SCHEMA
            ),
            shape,
        )[:, :-1]
        + smoothing
    )
    log_likelihoods = np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    doc_counts = np.array(list(docs_per_language.values()), np.float64)
    return LanguageModel(
        languages,
        np.log(doc_counts / doc_counts.sum()),
        log_likelihoods,
        longest_gram,
        bucket_bits,
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, the most likely language ``lang_pred`` and its posterior probability ``score``.

    Scoring needs no shuffle and returns one row per input row, including duplicates and null ids. Texts that are
    null or have no letters get ``und`` with score 0, as do all texts if the model has no languages. Ties go to the
    language whose name sorts first.
    """
    # One row per bucket, plus a row of zeros for the sentinel bucket.
    weights = np.pad(model.log_likelihoods, [(0, 0), (0, 1)]).T
    if len(model.languages) <= _MAX_LANGUAGES_UNSORTED:
        score_chunk, chunk_size, weights = (
            _score_ngrams,
            _LETTERS_PER_CHUNK,
            np.ascontiguousarray(weights),
        )
    else:
        score_chunk, chunk_size = _score_distinct_ngrams, _LETTERS_PER_SORT
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(weights)
    labels = np.array([*model.languages, UNDETERMINED], object)
    log_priors = model.log_priors
    longest_gram = model.longest_gram
    bucket_bits = model.bucket_bits

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        hasher = _NgramHasher(longest_gram, bucket_bits, chunk_size)
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            log_scores = np.zeros((len(batch), len(log_priors)))
            has_letter = np.zeros(len(batch), bool)
            for chunk in hasher(batch["text"]):
                has_letter[chunk.rows] |= np.diff(chunk.offsets) > 0
                log_scores[chunk.rows] += score_chunk(chunk, broadcast_weights.value)
            label_ids = np.full(len(batch), -1)
            score = np.zeros(len(batch))
            if len(log_priors):
                log_scores = log_scores[has_letter] + log_priors
                label_ids[has_letter] = log_scores.argmax(axis=1)
                score[has_letter] = 1 / np.exp(
                    log_scores - log_scores.max(axis=1, keepdims=True)
                ).sum(axis=1)
            yield {
                "doc_id": batch["doc_id"],
                "lang_pred": labels[label_ids],
                "score": score,
            }

    texts = ensure_min_partitions(select_texts(docs, id_column, text_column))
    return map_partitions(texts, predict, "doc_id long, lang_pred string, score double")
