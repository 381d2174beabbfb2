"""A word-level FM-index over one shard, used to find the longest matches against earlier documents."""

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.llm.bits import BitVector, HuffmanWaveletTree, WaveletTree

SEPARATOR = 0

# The query text is split into lanes of this many positions, which are searched in lockstep.
_LANE_LENGTH = 64
_LANES_PER_BATCH = 4096


def _build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array by prefix doubling, sorting on only the first ``depth`` symbols of each suffix."""
    keys, prefix_length = text.astype(np.int64), 1
    while prefix_length < depth:
        if keys.max() >= 2**31:
            keys = np.unique(keys, return_inverse=True)[1]
        step = min(prefix_length, depth - prefix_length)
        keys = keys * (keys.max() + 1) + np.roll(keys, -step)
        prefix_length += step
    return np.argsort(keys)


class FmIndex:
    """FM-index for patterns of up to ``depth`` symbols in a text terminated by ``SEPARATOR``.

    ``documents`` gives the document number of each position. Neither the text nor its suffix array is stored. The
    index holds the Burrows-Wheeler transform in a Huffman-shaped wavelet tree, a wavelet tree over the document
    array, and, for each pattern length, one bit per suffix marking where a new prefix of that length begins.
    """

    def __init__(self, text: np.ndarray, documents: np.ndarray, depth: int):
        self._depth, self._size = depth, len(text)
        suffix_array = _build_suffix_array(text, depth)
        self._transform = HuffmanWaveletTree(text[suffix_array - 1])
        self._documents = WaveletTree(documents[suffix_array])

        symbol_offsets = lengths_to_offsets(np.bincount(text))[:-1]
        alphabet = np.arange(len(symbol_offsets))
        self._leaf_to_row = symbol_offsets - self._transform.leaf_positions(
            alphabet, np.zeros_like(alphabet)
        )

        is_boundary = np.zeros((depth, self._size + 1), bool)
        is_boundary[:, [0, -1]] = True
        for length in range(1, depth):
            symbols = text.take(suffix_array + (length - 1), mode="wrap")
            is_boundary[length, 1:-1] = is_boundary[length - 1, 1:-1] | (
                symbols[1:] != symbols[:-1]
            )
        self._prefix_begins = BitVector.from_bits(is_boundary)

    def matching_statistics(
        self, text: np.ndarray, doc_limits: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position, capped at ``depth``.

        Only documents numbered below ``doc_limits`` count, and that limit may change only at separators. Matches
        never include a separator or a symbol that is missing from the index.
        """
        padding = _LANE_LENGTH + self._depth
        padded = np.concatenate(
            [
                np.where(text < len(self._leaf_to_row), text, SEPARATOR),
                np.full(padding, SEPARATOR),
            ]
        )
        match_lengths = np.zeros(len(padded), np.int64)
        lanes = np.arange(0, len(text), _LANE_LENGTH)
        for start in range(0, len(lanes), _LANES_PER_BATCH):
            self._search(
                padded,
                doc_limits,
                lanes[start : start + _LANES_PER_BATCH],
                match_lengths,
            )
        return match_lengths[: len(text)]

    def _search(
        self,
        text: np.ndarray,
        doc_limits: np.ndarray,
        lanes: np.ndarray,
        match_lengths: np.ndarray,
    ) -> None:
        """Run backward search. If a match cannot be extended to the left, drop its last symbol and retry.

        Each lane starts ``depth - 1`` positions past its end so that its matches are not truncated.
        """
        position = lanes + (_LANE_LENGTH + self._depth - 2)
        length = np.zeros(len(lanes), np.int64)
        bounds = np.array([length, length + self._size])
        while len(lanes):
            symbols = text[position]
            new_bounds = self._leaf_to_row[symbols] + self._transform.leaf_positions(
                symbols, bounds
            )
            matched = np.flatnonzero(
                (symbols != SEPARATOR) & (new_bounds[0] < new_bounds[1])
            )
            matched = matched[
                self._documents.minimum(new_bounds.take(matched, axis=1))
                < doc_limits[position[matched]]
            ]
            bounds[:, matched] = new_bounds[:, matched]
            length[matched] += 1
            np.maximum.at(match_lengths, position[matched], length[matched])

            length[symbols == SEPARATOR] = 0
            should_advance = length == 0
            should_shorten = np.ones(len(lanes), bool)
            should_advance[matched], should_shorten[matched] = (
                True,
                length[matched] == self._depth,
            )
            shortened = np.flatnonzero(should_shorten)
            length[shortened] = np.maximum(length[shortened] - 1, 0)
            bounds[:, shortened] = self._rows_sharing(
                bounds[0, shortened], length[shortened]
            )

            position -= should_advance
            if not (active := position >= lanes).all():
                lanes = lanes[active]
                position = position[active]
                length = length[active]
                bounds = bounds.compress(active, 1)

    def _rows_sharing(self, row: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Return the suffix array interval whose suffixes share their first ``length`` symbols with ``row``."""
        level_offset = length * (self._size + 1)
        rank = self._prefix_begins.rank(level_offset + row + 1)
        return self._prefix_begins.select(np.array([rank - 1, rank])) - level_offset
