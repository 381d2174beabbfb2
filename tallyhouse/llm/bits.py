"""Succinct data structures for sequences. All queries are vectorised over arrays of arguments."""

import struct

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets

_LOW_BIT_MASKS = np.array([2**count - 1 for count in range(64)], np.uint64)


def _pack_bits(bits: np.ndarray) -> bytes:
    return np.packbits(bits, bitorder="little").tobytes()


class BitVector:
    """Little-endian bit vector with a rank directory that counts the set bits before each 64-bit word."""

    def __init__(self, packed: bytes):
        self._words = np.frombuffer(packed + bytes(8 - len(packed) % 8), "<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words)).astype(
            np.int32
        )

    @classmethod
    def from_bits(cls, bits: np.ndarray) -> "BitVector":
        return cls(_pack_bits(bits))

    @property
    def nbytes(self) -> int:
        return self._words.nbytes + self._ones_before.nbytes

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        masked_words = self._words.take(word_idx) & _LOW_BIT_MASKS.take(positions & 63)
        return self._ones_before.take(word_idx) + np.bitwise_count(masked_words)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the set bit with each zero-based rank."""
        ranks = ranks.astype(np.int32)
        word_idx = np.searchsorted(self._ones_before, ranks, "right") - 1
        words = self._words[word_idx]
        local_rank = ranks - self._ones_before[word_idx]
        offset = np.zeros_like(word_idx)
        for step in (32, 16, 8, 4, 2, 1):
            offset += step * (
                np.bitwise_count(words & _LOW_BIT_MASKS.take(offset + step))
                <= local_rank
            )
        return (word_idx << 6) + offset


class EliasFano:
    """Elias-Fano encoding of n non-decreasing unsigned integers up to u, using about 2 + log2(u / n) bits each.

    The layout is n (four little-endian bytes), the number of low bits (one byte), the low bits of all values, and a
    byte-aligned bit vector of the high parts, in which value i sets the bit at i plus its high part.
    """

    _HEADER = "<IB"

    def __init__(self, encoded: bytes):
        self._count, self._width = struct.unpack_from(self._HEADER, encoded)
        low_start = struct.calcsize(self._HEADER)
        high_start = low_start + (self._count * self._width + 7) // 8
        self._low = np.frombuffer(encoded[low_start:high_start], np.uint8)
        self._high = BitVector(encoded[high_start:])

    @classmethod
    def encode(cls, values: np.ndarray) -> bytes:
        """Encode a non-empty sorted array. Duplicates are allowed."""
        values = values.astype(np.uint64)
        width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        low = (values[:, None] >> np.arange(width, dtype=np.uint64)) & 1 == 1
        high_positions = (values >> width).astype(np.int64) + np.arange(len(values))
        high = np.zeros(high_positions[-1] + 1, bool)
        high[high_positions] = True
        return (
            struct.pack(cls._HEADER, len(values), width)
            + _pack_bits(low)
            + _pack_bits(high)
        )

    def __len__(self) -> int:
        return self._count

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices`` without decoding the rest of the sequence."""
        shifts = np.arange(self._width)
        bit_positions = indices[:, None] * self._width + shifts
        low = (
            ((self._low[bit_positions >> 3] >> (bit_positions & 7)) & 1) << shifts
        ).sum(axis=1)
        return (self._high.select(indices) - indices).astype(
            np.uint64
        ) << self._width | low.astype(np.uint64)


class WaveletTree:
    """Wavelet tree over small integers, with one bit vector per level in the pointer-free wavelet matrix layout."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for shift in reversed(range(int(symbols.max(initial=0)).bit_length())):
            bits = symbols & (1 << shift) != 0
            self._levels.append(
                (
                    1 << shift,
                    BitVector.from_bits(bits),
                    len(bits) - np.count_nonzero(bits),
                )
            )
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def minimum(self, bounds: np.ndarray) -> np.ndarray:
        """Return the minimum symbol in each non-empty range ``[bounds[0], bounds[1])``."""
        min_symbols = np.zeros(bounds.shape[1], np.int64)
        for bit_value, bits, num_zeros in self._levels:
            ranks = bits.rank(bounds)
            left_bounds = bounds - ranks
            is_left_empty = left_bounds[0] == left_bounds[1]
            bounds = np.where(is_left_empty, num_zeros + ranks, left_bounds)
            min_symbols += bit_value * is_left_empty
        return min_symbols


class HuffmanWaveletTree:
    """Huffman-shaped wavelet tree (Claude, Navarro and Ordóñez, 2015).

    The levels use less than one bit per symbol above the sequence's entropy, and frequent symbols have short paths.
    Leaves are the last nodes of each level, so the next level is a truncated version of the same layout.
    """

    def __init__(self, symbols: np.ndarray):
        self._lengths = _huffman_code_lengths(np.maximum(np.bincount(symbols), 1))
        self._codes = np.zeros(len(self._lengths), np.int64)
        nodes = np.zeros(1, np.int64)
        for level in range(self._lengths.max()):
            leaves = np.flatnonzero(self._lengths == level + 1)
            children = np.concatenate([nodes, nodes | 1 << level])
            nodes, self._codes[leaves] = np.split(
                children, [len(children) - len(leaves)]
            )

        self._levels, codes = [], self._codes[symbols]
        for num_finished in np.bincount(
            self._lengths[symbols], minlength=self._lengths.max() + 1
        )[1:]:
            bits = codes & 1 << len(self._levels) != 0
            self._levels.append(
                (BitVector.from_bits(bits), len(bits) - np.count_nonzero(bits))
            )
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])[
                : len(codes) - num_finished
            ]

    @property
    def nbytes(self) -> int:
        """Size in bytes of the levels and their rank directories, excluding the code table."""
        return sum(bits.nbytes for bits, _ in self._levels)

    def leaf_positions(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map positions to each symbol's leaf, returning the leaf's offset plus the symbol's rank at each position."""
        lengths = self._lengths[symbols]
        longest_first = np.argsort(-lengths, kind="stable")
        codes = self._codes[symbols[longest_first]]
        mapped_positions = positions.take(longest_first, axis=-1)
        active_counts = len(symbols) - np.cumsum(np.bincount(lengths))[:-1]
        for level, ((bits, num_zeros), num_active) in enumerate(
            zip(self._levels, active_counts)
        ):
            active = mapped_positions[..., :num_active]
            ranks = bits.rank(active)
            active[:] = np.where(
                codes[:num_active] & 1 << level != 0, num_zeros + ranks, active - ranks
            )
        result = np.empty_like(mapped_positions)
        result[..., longest_first] = mapped_positions
        return result


def _huffman_code_lengths(weights: np.ndarray) -> np.ndarray:
    """Compute Huffman code lengths. Each round pairs up all trees no heavier than the two lightest combined."""
    lengths = np.zeros(len(weights), np.int8)
    tree_ids = np.arange(len(weights))
    while len(weights) > 1:
        order = np.argsort(weights, kind="stable")
        ranks = np.empty(len(weights), np.int64)
        ranks[order] = np.arange(len(weights))
        weights = weights[order]
        tree_ids = ranks[tree_ids]
        num_pairs = np.searchsorted(weights, weights[0] + weights[1], "right") // 2
        lengths += tree_ids < 2 * num_pairs
        tree_ids = np.maximum(tree_ids // 2, tree_ids - num_pairs)
        weights = np.concatenate(
            [
                weights[: 2 * num_pairs].reshape(-1, 2).sum(axis=1),
                weights[2 * num_pairs :],
            ]
        )
    return lengths
