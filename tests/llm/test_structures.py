"""The structures that tasks work with, against their definitions."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.bits import BitVector, EliasFano, HuffmanWaveletTree, WaveletTree
from tallyhouse.llm.fm_index import SEPARATOR, FmIndex
from tallyhouse.llm.words import WordEncoder, WordSpans
from tests.llm.corpus import split_words

property_test_settings = settings(
    max_examples=100, deadline=None, derandomize=True, database=None
)


@property_test_settings
@given(st.lists(st.text("ab\0é😀 \t\n\v\f\r\x1c\xa0", max_size=30), max_size=6))
def test_words_and_their_hashes(texts):
    words = WordSpans(pa.array(["skipped", *texts])[1:])
    expected = [split_words(text) for text in texts]
    found = words.strings().to_pylist()
    assert [found[start:end] for start, end in pairwise(words.offsets)] == expected
    assert (
        len(set(found))
        == len(set(words.hashes()))
        == len(set(zip(found, words.hashes())))
    )


def test_the_word_encoder_asks_once_per_word_until_its_memory_is_full():
    def run(memory_bytes: int) -> list[str]:
        asked = []
        encoder = WordEncoder(
            lambda words: asked.extend(words) or [word.encode() for word in words],
            memory_bytes,
        )
        for words in (["b", "aa", "b"], [], ["c", "aa"]):
            ids, offsets = encoder(pa.array(words, pa.large_string()))
            assert [
                bytes(ids[start:end].tolist()).decode()
                for start, end in pairwise(offsets)
            ] == words
        return asked

    assert run(10_000) == ["aa", "b", "c"]
    assert run(0) == ["aa", "b", "aa", "c"]


@property_test_settings
@given(st.binary(max_size=40))
def test_rank_and_select(packed):
    vector = BitVector(packed)
    bits = np.unpackbits(np.frombuffer(packed, np.uint8), bitorder="little")
    assert vector.rank(np.arange(len(bits) + 1)).tolist() == [0, *np.cumsum(bits)]
    assert (
        vector.select(np.arange(bits.sum())).tolist() == np.flatnonzero(bits).tolist()
    )


@property_test_settings
@given(
    st.lists(
        st.integers(0, 50) | st.integers(0, 2**64 - 1), min_size=1, max_size=200
    ).map(sorted)
)
def test_elias_fano_gives_back_any_value(values):
    sequence = EliasFano(EliasFano.encode(np.array(values, np.uint64)))
    assert sequence.select(np.arange(len(sequence))[::-1]).tolist() == values[::-1]


def test_elias_fano_is_near_the_minimal_size():
    boundaries = np.cumsum(np.random.default_rng(0).integers(1, 2000, 10_000))
    assert (
        8 * len(EliasFano.encode(boundaries))
        <= len(boundaries) * (2 + np.log2(1000)) + 64
    )


@property_test_settings
@given(st.lists(st.integers(0, 40), min_size=1, max_size=80))
def test_wavelet_trees_count_and_find_minima(values):
    tree = HuffmanWaveletTree(np.array(values))
    symbols = np.array(values)
    counts = tree.leaf_positions(symbols, np.arange(len(values))) - tree.leaf_positions(
        symbols, 0 * symbols
    )
    assert counts.tolist() == [
        values[:place].count(value) for place, value in enumerate(values)
    ]
    alphabet = np.arange(max(values) + 1)
    starts, ends = tree.leaf_positions(
        alphabet, np.outer([0, len(values)], np.ones_like(alphabet))
    )
    assert (ends - starts).tolist() == [values.count(symbol) for symbol in alphabet]
    bounds = np.array(np.triu_indices(len(values) + 1, 1))
    assert WaveletTree(symbols).minimum(bounds).tolist() == [
        min(values[start:end]) for start, end in bounds.T
    ]


def test_the_huffman_tree_is_near_the_entropy_in_size():
    symbols = np.unique(
        np.random.default_rng(0).zipf(1.5, 200_000), return_inverse=True
    )[1]
    shares = np.bincount(symbols) / len(symbols)
    entropy = -(shares * np.log2(shares)).sum()
    with_directory = 1.5
    assert 8 * HuffmanWaveletTree(symbols).nbytes / len(symbols) < with_directory * (
        entropy + 0.2
    )
    assert entropy < np.log2(len(shares)) / 2


@property_test_settings
@given(
    st.lists(st.text("123", max_size=60), min_size=1, max_size=5),
    st.text("1234", min_size=70, max_size=200),
    st.integers(0, 5),
    st.sampled_from([1, 2, 5, 13]),
)
def test_matching_statistics_count_only_earlier_documents(
    documents, noise, before, depth
):
    text = np.array(
        [int(symbol) for document in documents for symbol in f"{document}{SEPARATOR}"]
    )
    owners = np.repeat(
        np.arange(len(documents)), [len(document) + 1 for document in documents]
    )
    query = noise[:55] + documents[0] + noise[55:]

    def longest_match(start: int) -> int:
        patterns = [query[start : start + length] for length in range(1, depth + 1)]
        return max(
            (
                len(p)
                for p in patterns
                if any(p in document for document in documents[:before])
            ),
            default=0,
        )

    found = FmIndex(text, owners, depth).matching_statistics(
        np.array(list(query), int), np.full(len(query), before)
    )
    assert found.tolist() == [longest_match(start) for start in range(len(query))]
