import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm.bilinear import LogBilinear
from tallyhouse.llm.lm_scoring import fit_text_model, score_texts
from tallyhouse.llm.queries import language_model_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    lowercase_ascii,
    generate_random_words,
    table,
    split_words,
)
from tests.support.compare import assert_rows
from tests.support.datasets import read_table_rows


def tokenize(text: str | None) -> list[str | None]:
    return [*split_words(lowercase_ascii(text)), None]


def reference_unigram_scores(
    train_texts: list[str | None], rows: list[tuple]
) -> list[tuple]:
    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total() + 0.1 * (len(counts) + 1)
    token_counts = [
        (doc_id, [counts[token] for token in tokenize(text)]) for doc_id, text in rows
    ]
    return [
        (i, len(cs), sum(map(bool, cs)), sum(math.log10((c + 0.1) / total) for c in cs))
        for i, cs in token_counts
    ]


def test_sample_counts_match_reference_and_model_beats_unigram_baseline(
    spark, corpus_dir
):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(corpus_dir, "documents")
    ]
    train_texts = [
        text for doc_id, text in rows if zlib.crc32(str(doc_id).encode()) % 10
    ]
    scores = language_model_scores(spark, corpus_dir)
    assert_rows(
        scores.select("doc_id", "n_tokens", "n_known", "base_score"),
        reference_unigram_scores(train_texts, rows),
    )

    metrics = (
        "count(*)",
        "max(train_tokens)",
        "sum(score - base_score) / sum(n_tokens) > 0.1",
        "max(score) < 0",
    )
    expected = (
        len(rows) - len(train_texts),
        sum(len(tokenize(text)) for text in train_texts),
        True,
        True,
    )
    assert_rows(scores.where("held_out").selectExpr(*metrics), [expected])


@pytest.mark.parametrize("head_tokens", [0, 20, 2**18])
def test_edge_case_scores_match_reference_for_any_broadcast_size(spark, head_tokens):
    rng = random.Random(1)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(generate_random_words(rng, 3000, "ab")),
    ]
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, " ".join(generate_random_words(rng, 100_000, "abc"))]
        ),
        (None, "AB x"),
        (-1, "ba"),
        (-1, "ba"),
    ]
    scores = score_texts(
        table(spark, rows),
        fit_text_model(table(spark, enumerate(train_texts)), head_tokens=head_tokens),
    )
    assert_rows(
        scores.where("score < 0 AND score > 3 * base_score").drop("score"),
        reference_unigram_scores(train_texts, rows),
    )


def test_model_learns_word_order(spark):
    words = generate_random_words(random.Random(2), 20)
    model = fit_text_model(
        table(spark, enumerate([" ".join(words * 5)] * 3000)), epochs=2
    )
    rows = [(1, " ".join(words)), (2, " ".join(reversed(words)))]
    ordered_row, reversed_row = (
        score_texts(table(spark, rows), model).orderBy("doc_id").collect()
    )
    assert ordered_row.base_score == pytest.approx(reversed_row.base_score)
    assert reversed_row.score < ordered_row.base_score < 5 * ordered_row.score


def test_probabilities_sum_to_one_in_every_context():
    rng, vocab_size = np.random.default_rng(3), 300
    model = LogBilinear(1 / np.arange(1, vocab_size + 1), context=2, width=8)
    model.parameters += rng.normal(size=model.parameters.shape)
    for context in rng.integers(0, vocab_size, (5, 2, 1)):
        log_probabilities = model.log_probabilities(
            np.tile(context, vocab_size), np.arange(vocab_size)
        )
        assert np.exp(log_probabilities).sum() == pytest.approx(1, abs=1e-5)


def test_contexts_do_not_cross_document_boundaries():
    contexts = LogBilinear(np.ones(10), context=2, width=4).contexts(
        np.arange(1, 6), np.array([0, 3, 5]), boundary=9
    )
    assert contexts.tolist() == [[9, 1, 2, 9, 4], [9, 9, 1, 9, 9]]


def test_empty_inputs(spark):
    model = fit_text_model(table(spark, []))
    rows = [(1, "two words")]
    assert_rows(score_texts(table(spark, []), model), [])
    assert_rows(
        score_texts(table(spark, rows), model).where("score < 0").drop("score"),
        reference_unigram_scores([], rows),
    )
