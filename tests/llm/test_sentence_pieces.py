import random
from functools import cache

import pytest
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.documents import resolve_tokenizer_path
from tallyhouse.llm.queries import PIECE_MODEL, sentencepiece_encoding
from tallyhouse.llm.sentence_pieces import (
    WORD_BOUNDARY_MARKER,
    PieceVocabulary,
    SharedPrefixViterbi,
    decode_pieces,
    encode_pieces,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_random_words, table
from tests.support.compare import assert_rows
from tests.support.datasets import read_table_rows


@pytest.fixture(scope="module")
def model_file():
    return resolve_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


def assert_encoding_matches(library, result, rows: list[tuple]):
    expected = [
        (doc_id, library.encode(text or ""), WORD_BOUNDARY_MARKER not in (text or ""))
        for doc_id, text in rows
    ]
    actual = result.collect()
    assert sorted(
        ((row.doc_id, row.ids, row.round_trip) for row in actual), key=repr
    ) == sorted(expected, key=repr)
    assert all(row.n_tokens == len(row.ids) for row in actual)


def test_encoding_matches_sentencepiece_on_edge_case_random_and_long_texts(
    spark, model_file, library
):
    rng = random.Random(1)
    random_texts = [
        "".join(
            rng.choices(
                f"aaeilnst  .=-\n0é漢😀{WORD_BOUNDARY_MARKER}", k=rng.randrange(60)
            )
        )
        for _ in range(1500)
    ]
    char_runs = [f"x{symbol * length}y" for symbol in " a=." for length in range(40)]
    long_texts = [" ".join(generate_random_words(rng, 50_000)), "the" * 50_000]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *random_texts, *char_runs, *long_texts]),
        (None, "no id"),
        (-1, "twice"),
        (-1, "twice"),
    ]
    assert_encoding_matches(
        library, encode_pieces(table(spark, rows), model_file), rows
    )


def test_encoding_matches_sentencepiece_on_sample_documents(spark, corpus_dir, library):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(corpus_dir, "documents")
    ]
    assert_encoding_matches(library, sentencepiece_encoding(spark, corpus_dir), rows)


def test_encode_decode_round_trip(spark, model_file):
    decoded = decode_pieces(
        encode_pieces(table(spark, enumerate(EDGE_CASE_TEXTS)), model_file), model_file
    )
    assert_rows(decoded, enumerate(text or "" for text in EDGE_CASE_TEXTS))


def test_decodes_null_special_and_invalid_token_ids(spark, model_file, library):
    word_ids = library.encode("word")
    lead_byte_id = library.piece_to_id("<0xC3>")
    unknown_text = library.decode([0])
    rows = [
        (1, None),
        (2, []),
        (3, [1, None, *word_ids, 2]),
        (4, [lead_byte_id]),
        (None, [-1, 10**6]),
    ]
    decoded = decode_pieces(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), model_file
    )
    assert_rows(
        decoded,
        [
            (1, ""),
            (2, ""),
            (3, "word"),
            (4, "\N{REPLACEMENT CHARACTER}"),
            (None, unknown_text * 2),
        ],
    )


def test_empty_inputs(spark, model_file):
    assert_rows(
        decode_pieces(encode_pieces(table(spark, []), model_file), model_file), []
    )


def test_unigram_viterbi_finds_optimal_segmentation(model_file):
    vocabulary = PieceVocabulary(model_file.read_bytes())
    id_to_piece = {piece_id: piece for piece, piece_id in vocabulary.ids.items()}

    @cache
    def best_score(word: str) -> float:
        prefixes = [
            word[:end]
            for end in range(1, len(word) + 1)
            if word[:end] in vocabulary.scores
        ]
        return max(
            (
                vocabulary.scores[prefix] + best_score(word[len(prefix) :])
                for prefix in prefixes
            ),
            default=0.0,
        )

    words = sorted(set(generate_random_words(random.Random(2), 2000, "aeinrst")))
    for word, ids in zip(
        words, SharedPrefixViterbi(vocabulary, "unigram")(words), strict=True
    ):
        assert "".join(id_to_piece[piece_id] for piece_id in ids) == word
        assert sum(
            vocabulary.scores[id_to_piece[piece_id]] for piece_id in ids
        ) == best_score(word)


def test_each_trie_node_is_computed_once(model_file):
    class NodeCountingViterbi(SharedPrefixViterbi):
        nodes = 0

        def _descend(self, word, path):
            self.nodes += len(word) + 1 - len(path)
            super()._descend(word, path)

    words = ["in", "inter", "intern", "into", "x"]
    search = NodeCountingViterbi(PieceVocabulary(model_file.read_bytes()), "bpe")
    list(search(words))
    assert search.nodes == len(
        {word[:end] for word in words for end in range(1, len(word) + 1)}
    )
