"""Vectorized word splitting, hashing and encoding. Words are delimited by spaces and U+0009 to U+000D."""

from collections.abc import Callable, Iterable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    GOLDEN_RATIO,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from tallyhouse.llm.batches import binaries, to_byte_buffer, lists

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class WordSpans:
    """The ``start`` and ``end`` byte positions of each word in ``data``; ``offsets`` groups the words by text."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.data, text_offsets = to_byte_buffer(texts)
        self._in_word = (self.data != 32) & (self.data - np.uint8(9) > 4)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._in_word[1:] & self._in_word[:-1]
        continues_word[text_offsets] = False
        self.start = np.flatnonzero(self._in_word > continues_word[:-1])
        self.end = np.flatnonzero(self._in_word > continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.start, text_offsets)
        self.counts = np.diff(self.offsets)

    def strings(self) -> pa.Array:
        return binaries(
            self.data[self._in_word], lengths_to_offsets(self.end - self.start)
        ).view(pa.large_string())

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading it in eight-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.end - self.start
        hashes = mix64(
            uint64_view[self.start] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)

        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        word = np.repeat(long_words, n_extra_chunks)
        offset = 8 * concat_ranges(1, n_extra_chunks)
        chunks = (
            uint64_view[self.start[word] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word] - offset, 8)]
        )
        hashes[long_words] += row_sums(
            mix64(chunks ^ mix64(offset)), lengths_to_offsets(n_extra_chunks), np.uint64
        )
        return mix64(hashes)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each sliding window of ``size`` words within a text, and the per-text offsets."""
        counts = np.maximum(self.counts - size + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), lengths_to_offsets(counts)


def sequence_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of length ``size`` starting at each position. N-grams are truncated at the end of the array."""
    combined = hashes.copy()
    for step in range(1, size):
        combined *= GOLDEN_RATIO
        combined[:-step] += hashes[step:]
    return mix64(combined)


def dictionary_encode(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return each value's dictionary index, and the distinct values in order of first appearance."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy(), encoded.dictionary


class WordEncoder:
    """Encodes words as token ids, calling ``encode`` only for distinct words that are not cached.

    ``encode`` receives sorted lists of words. The cache is cleared once it exceeds ``max_cache_bytes``.
    """

    _WORDS_PER_CALL = 10_000

    def __init__(
        self,
        encode: Callable[[list[str]], Iterable[Sequence[int]]],
        max_cache_bytes: int = 64 * 2**20,
    ):
        self._encode = encode
        self._memory_bytes = max_cache_bytes
        self._known: list[tuple[pa.Array, pa.Array]] = []

    def __call__(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the per-word offsets."""
        if (
            sum(cached_words.nbytes + ids.nbytes for cached_words, ids in self._known)
            > self._memory_bytes
        ):
            self._known.clear()
        codes, distinct = dictionary_encode(words)
        hits, id_lists = self._recall(distinct)

        is_miss = np.ones(len(distinct), bool)
        is_miss[hits] = False
        misses = np.flatnonzero(is_miss)
        misses = misses[pc.sort_indices(distinct.take(misses)).to_numpy()]
        for start in range(0, len(misses), self._WORDS_PER_CALL):
            id_lists.append(
                self._learn(distinct.take(misses[start : start + self._WORDS_PER_CALL]))
            )

        list_indices = np.empty(len(distinct), np.int32)
        list_indices[np.concatenate([hits, misses])] = np.arange(len(distinct))
        ids = (
            pa.chunked_array(id_lists, pa.list_(pa.int32()))
            .combine_chunks()
            .take(list_indices[codes])
        )
        return ids.flatten().to_numpy(), ids.offsets.to_numpy().astype(np.int64)

    def _recall(self, distinct: pa.Array) -> tuple[np.ndarray, list[pa.Array]]:
        """Return the indices of the cached words in ``distinct``, and their token ids."""
        cached_words = pa.chunked_array(
            [words for words, _ in self._known], pa.string()
        )
        ids = pa.chunked_array([ids for _, ids in self._known], pa.list_(pa.int32()))
        indices = pc.index_in(cached_words, distinct.cast(pa.string()))
        return indices.drop_null().to_numpy(), ids.filter(indices.is_valid()).chunks

    def _learn(self, words: pa.Array) -> pa.Array:
        encoded = list(self._encode(words.to_numpy(zero_copy_only=False).tolist()))
        offsets = lengths_to_offsets(
            np.fromiter(map(len, encoded), np.int64, len(encoded))
        )
        ids = lists(np.fromiter(chain.from_iterable(encoded), np.int32), offsets).cast(
            pa.list_(pa.int32())
        )
        self._known.append((words.cast(pa.string()), ids))
        return ids
