import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm.language import fit_language_model, identify_languages
from tallyhouse.llm.queries import language_identification
from tests.llm.corpus import generate_random_words, table
from tests.support.compare import assert_rows
from tests.support.datasets import read_table_rows

LABELLED_SCHEMA = "doc_id long, text string, lang string"

# Synthetic training data: two toy languages, plus rows with a null label or null text.
TRAINING_ROWS = [
    *[(1, "Ab ba, abba!", "x")] * 2,
    (2, "ÉB bé ab", "y"),
    (3, "zz", None),
    (None, None, "y"),
]


def extract_char_ngrams(text: str | None) -> list[str]:
    letters = re.sub(r"[\W\d_]+", " ", (text or "").lower()).lstrip()
    return [
        letters[start : start + size]
        for size in (1, 2, 3, 4)
        for start in range(len(letters) - size + 1)
    ]


def reference_posterior(text: str) -> tuple[str, float]:
    joint = {}
    for language in "xy":
        texts = [
            train_text for _, train_text, label in TRAINING_ROWS if label == language
        ]
        counts = Counter(
            ngram for train_text in texts for ngram in extract_char_ngrams(train_text)
        )
        likelihoods = (
            (counts[ngram] + 0.1) / (counts.total() + 0.1 * 2**16)
            for ngram in extract_char_ngrams(text)
        )
        joint[language] = len(texts) * math.prod(likelihoods)
    best = max(joint, key=joint.get)
    return best, pytest.approx(joint[best] / sum(joint.values()), rel=1e-4)


def bucket_counts(text: str | None) -> np.ndarray:
    counts = np.zeros(2**16)
    for ngram, count in Counter(extract_char_ngrams(text)).items():
        hashed = 0
        for letter in ngram:
            hashed = (hashed + ord(letter)) * 0x9E3779B1 % 2**32
        counts[hashed >> 16] += count
    return counts


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(table(spark, TRAINING_ROWS, LABELLED_SCHEMA))


def test_posteriors_match_reference_naive_bayes(spark, model):
    texts = ["b", "é", " 1 AB... ", "b é", "zz"]
    predictions = (
        identify_languages(table(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.lang_pred, row.score) for row in predictions] == [
        reference_posterior(text) for text in texts
    ]


def test_fit_and_predict_skip_sort_based_counting_with_few_languages(
    spark, monkeypatch
):
    def fail_if_called(*_):
        raise AssertionError("The n-grams were sorted into runs")

    monkeypatch.setattr("tallyhouse.llm.language.run_offsets", fail_if_called)
    model = fit_language_model(table(spark, TRAINING_ROWS, LABELLED_SCHEMA))
    prediction = identify_languages(table(spark, [(1, "b é")]), model).first()
    assert (prediction.lang_pred, prediction.score) == reference_posterior("b é")


@pytest.mark.parametrize("language_count", [2, 12])
def test_ngrams_span_chunk_boundaries_but_not_document_boundaries(
    spark, language_count
):
    # Synthetic data: texts without letters, texts shorter than an n-gram, and one that spans many chunks.
    edge_cases = [None, "", "a", "?!", "Bé", " c ", "ab漢", "a, b."]
    texts = [
        *edge_cases,
        "".join(random.Random(2).choices("abé .", k=400_000)),
        *edge_cases,
        *edge_cases,
    ]
    rows = [
        (index % 8 or None, text, f"{index % language_count:02}")
        for index, text in enumerate(texts)
    ]
    docs = table(spark, rows, LABELLED_SCHEMA)
    model = fit_language_model(docs)

    counts = np.array([bucket_counts(text) for text in texts])
    smoothed = (
        np.array(
            [
                counts[offset::language_count].sum(axis=0)
                for offset in range(language_count)
            ]
        )
        + 0.1
    )
    assert np.array_equal(
        model.log_likelihoods,
        np.log(smoothed / smoothed.sum(axis=1)[:, None]).astype(np.float32),
    )

    expected = []
    for (doc_id, *_), doc_counts in zip(rows, counts):
        log_joint = model.log_likelihoods @ doc_counts + model.log_priors
        prediction = model.languages[log_joint.argmax()], float(
            1 / np.exp(log_joint - log_joint.max()).sum()
        )
        expected.append((doc_id, *(prediction if doc_counts.any() else ("und", 0.0))))
    assert_rows(identify_languages(docs, model), expected)


def test_preserves_all_rows_and_marks_texts_without_letters_undetermined(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ... 😀 ½ Ⅷ"),
        (None, "abba"),
        (4, "é"),
        (4, "é"),
        (5, "漢"),
    ]
    actual = identify_languages(table(spark, rows), model).selectExpr(
        "doc_id", "lang_pred = 'und'", "score = 0"
    )
    assert_rows(
        actual,
        [(doc_id, doc_id in (1, 2, 3), doc_id in (1, 2, 3)) for doc_id, _ in rows],
    )


def test_long_text_is_classified_without_truncation(spark):
    rng = random.Random(1)
    abc_text, xyz_text = (
        " ".join(generate_random_words(rng, 500, letters)) for letters in ("abc", "xyz")
    )
    model = fit_language_model(
        table(spark, [(1, abc_text, "abc"), (2, xyz_text, "xyz")], LABELLED_SCHEMA)
    )
    assert_rows(
        identify_languages(table(spark, [(1, abc_text * 200 + xyz_text * 300)]), model),
        [(1, "xyz", 1.0)],
    )


def test_ties_are_broken_alphabetically(spark):
    docs = table(spark, [(1, "same", "b"), (2, "same", "a")], LABELLED_SCHEMA)
    assert_rows(
        identify_languages(docs, fit_language_model(docs)),
        [(1, "a", 0.5), (2, "a", 0.5)],
    )


def test_empty_inputs(spark, model):
    empty_df = table(spark, [], LABELLED_SCHEMA)
    assert_rows(identify_languages(empty_df, model), [])
    assert_rows(
        identify_languages(table(spark, [(1, "text")]), fit_language_model(empty_df)),
        [(1, "und", 0.0)],
    )


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_language_model(table(spark, TRAINING_ROWS, LABELLED_SCHEMA), bucket_bits=24)


def test_held_out_accuracy(spark, corpus_dir):
    labels = {
        doc["doc_id"]: doc["text"] and doc["lang"]
        for doc in read_table_rows(corpus_dir, "documents")
    }
    predictions = language_identification(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    is_correct = [
        row.lang_pred == labels[row.doc_id]
        for row in predictions
        if row.held_out and labels[row.doc_id]
    ]
    assert len(is_correct) > 200
    assert sum(is_correct) >= 0.98 * len(is_correct)
