import math
import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.quality import importance_weights, resample, select_by_quality
from tallyhouse.llm.queries import quality_selection
from tallyhouse.sources.tables import read_tables
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_random_words, table, split_words
from tests.support.compare import assert_rows

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def test_separates_held_out_documents_by_quality(spark, corpus_dir):
    docs, labels = read_tables(spark, corpus_dir, "documents", "labels")
    positive_rate = labels.agg(F.avg("quality")).first()[0]
    decisions = select_by_quality(docs, labels.where("doc_id % 2 = 0"), positive_rate)
    held_out = decisions.join(labels.where("doc_id % 2 = 1"), "doc_id")
    keep_rates = dict(
        held_out.groupBy("quality").agg(F.expr("avg(int(kept))")).collect()
    )
    assert keep_rates[1] > 0.97
    assert keep_rates[0] < 0.1


def test_keep_rate_matches_positive_label_rate(spark, sample_dir):
    docs, labels = read_tables(spark, sample_dir, "documents", "labels")
    keep_count = math.ceil(docs.count() * labels.agg(F.avg("quality")).first()[0])
    decisions = quality_selection(spark, sample_dir).select("rank", "kept")
    assert_rows(
        decisions, [(rank, rank <= keep_count) for rank in range(1, docs.count() + 1)]
    )


def test_importance_weight_is_target_to_raw_likelihood_ratio(spark):
    # Each word yields two n-grams, the word and its shape. The two distinct texts here share neither.
    docs = table(spark, [(1, "good"), (2, "BAD!"), (3, "BAD!")])
    buckets = 2**14
    raw = {1: 2 / (6 + buckets), 2: 3 / (6 + buckets), 3: 3 / (6 + buckets)}
    target = {
        doc_id: ((doc_id == 1) + buckets * probability) / (2 + buckets)
        for doc_id, probability in raw.items()
    }
    expected = [
        (doc_id, 1, 2 * math.log(target[doc_id] / raw[doc_id])) for doc_id in raw
    ]
    assert_rows(importance_weights(docs, docs.where("doc_id = 1")), expected)


def test_large_target_is_sampled_deterministically(spark):
    docs = table(spark, [(doc_id, f"word{doc_id} " * 1000) for doc_id in range(200)])
    weights = [
        importance_weights(df, df, max_target_docs=50)
        for df in (docs, docs.repartition(5))
    ]
    assert 30 <= weights[0].where("log_weight > 0").count() <= 55
    assert_rows(weights[0], weights[1].collect())


def test_rows_are_sampled_in_proportion_to_weight(spark):
    weights = spark.range(200_000).selectExpr(
        "id AS doc_id", "1 AS n_words", "ln(1 + 2 * (id % 2)) AS log_weight"
    )
    sampled = resample(weights, 0.01).where("kept")
    sample_size, high_weight_fraction = sampled.selectExpr(
        "count(*)", "avg(doc_id % 2)"
    ).first()
    assert (sample_size, high_weight_fraction) == (2000, pytest.approx(0.75, abs=0.03))
    assert_rows(resample(weights.repartition(5), 0.01).where("kept"), sampled.collect())
    assert (
        resample(weights, 0.01, seed=1).where("kept").join(sampled, "doc_id").count()
        < 100
    )


def test_long_text_is_scored_without_truncation(spark):
    rng = random.Random(1)
    clean_texts = [" ".join(generate_random_words(rng, 400)) for _ in range(50)]
    rows = [
        *enumerate(clean_texts),
        (50, " ".join(clean_texts * 5) + " BUY!!" * 200_000),
    ]
    labels = table(spark, [(doc_id, 1, None) for doc_id in range(25)], LABELS_SCHEMA)
    assert_rows(
        select_by_quality(table(spark, rows), labels, 50 / 51)
        .where("NOT kept")
        .select("doc_id"),
        [(50,)],
    )


def test_keeps_all_non_blank_texts_when_no_labels_are_usable(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (-1, "twice"), (-1, "twice")]
    labels = table(spark, [(None, 0, 0), (4, None, None), (999, 0, 0)], LABELS_SCHEMA)
    decisions = select_by_quality(table(spark, rows), labels).select(
        "doc_id", "n_words", "kept"
    )
    assert_rows(
        decisions,
        [
            (doc_id, len(split_words(text)), bool(split_words(text)))
            for doc_id, text in rows
        ],
    )


def test_empty_inputs(spark):
    assert_rows(
        select_by_quality(table(spark, []), table(spark, [], LABELS_SCHEMA)), []
    )
