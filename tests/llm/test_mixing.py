import re

import pytest

from tallyhouse.llm.mixing import (
    BALANCED_TARGETS,
    mix_documents,
    mix_to_targets,
    rake,
    sample_documents,
    topic_of,
)
from tallyhouse.llm.queries import source_mixing
from tests.llm.corpus import EDGE_CASE_TEXTS, table, split_words
from tests.support.compare import assert_rows, evaluate

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"


def test_expected_and_sampled_tokens_match_target_marginals(spark):
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 10 < 6 THEN 'web' WHEN id % 10 < 9 THEN 'books' END AS source",
        "if(id % 7 < 5 OR id % 20 = 0, 'en', 'de') AS lang",
        "if(id % 3 = 0, 'law', 'news') AS topic",
        "1 + id % 11 AS n_tokens",
    )
    targets = {
        "source": {"web": 2, "books": 2, None: 1},
        "lang": {"en": 0.6, "de": 0.4},
        "topic": {"law": 1, "news": 1},
    }
    mixed = (
        mix_to_targets(docs, targets, token_share=0.3)
        .toPandas()
        .fillna({"source": "null"})
    )
    assert mixed["probability"].max() == 1
    for dimension, weights in targets.items():
        target_shares = {
            value or "null": 0.3 * weight / sum(weights.values())
            for value, weight in weights.items()
        }
        for column, tolerance in (("probability", 1e-3), ("kept", 0.03)):
            shares = (mixed[column] * mixed["n_tokens"]).groupby(
                mixed[dimension]
            ).sum() / mixed["n_tokens"].sum()
            assert shares.to_dict() == pytest.approx(target_shares, rel=tolerance)


@pytest.mark.parametrize("max_cells_in_one_task", [100, 0])
def test_raking_preserves_odds_ratio_with_both_plans(spark, max_cells_in_one_task):
    cells = [("a", "x", 400), ("a", "y", 100), ("b", "x", 100), ("b", "y", 100)]
    cells = spark.createDataFrame(cells, "source string, lang string, tokens long")
    raked = rake(
        cells,
        {"source": 0, "lang": 0},
        120 / 700,
        1,
        max_cells_in_one_task=max_cells_in_one_task,
    )
    # Marginals of 60 tokens and an odds ratio of 4 give cell totals of 40, 20, 20 and 40 tokens.
    assert [row.probability for row in sorted(raked.collect())] == pytest.approx(
        [0.1, 0.2, 0.2, 0.4], rel=1e-3
    )


def test_scarce_source_is_fully_sampled_and_unlisted_source_is_excluded(spark):
    docs = [
        (1, "large", 990),
        (2, "scarce", 10),
        (3, "unlisted", None),
        (4, "large", -5),
    ]
    docs = spark.createDataFrame(docs, "doc_id long, source string, n_tokens int")
    mixed = mix_to_targets(
        docs, {"source": {"large": 1, "scarce": 1, "absent": 5}}, token_share=0.2
    )
    assert_rows(
        mixed.select("doc_id", "probability"),
        [(1, 100 / 990), (2, 1.0), (3, 0.0), (4, 100 / 990)],
    )


def test_sampling_handles_edge_cases_and_is_consistent_for_duplicates(spark):
    rows = [
        (doc_id, text, None, "a")
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, "word " * 500_000])
    ]
    rows += [
        (None, "no id", "en", None),
        *[(doc_id, "twice", "en", "a") for doc_id in range(100, 140)] * 2,
    ]
    mixed = mix_documents(table(spark, rows, DOCUMENTS_SCHEMA)).where(
        "probability BETWEEN 0 AND 1 AND kept IS NOT NULL"
    )
    assert_rows(
        mixed.select("doc_id", "n_tokens"),
        [(doc_id, len(split_words(text))) for doc_id, text, *_ in rows],
    )
    assert mixed.distinct().count() == len(set(rows))

    sampled_ids = {row.doc_id for row in mixed.where("kept").collect()}
    docs = table(spark, rows, DOCUMENTS_SCHEMA)
    assert_rows(
        sample_documents(docs),
        [row for row in docs.collect() if row.doc_id in sampled_ids],
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)]])
def test_inputs_without_tokens(spark, rows):
    assert_rows(
        mix_documents(table(spark, rows, DOCUMENTS_SCHEMA)).select("probability"),
        [(0.5,)] * len(rows),
    )


def test_first_matching_topic_takes_precedence(spark):
    texts = ["x=1, Licensed freely", "x=1 a@b", "a@b", "plain", None]
    assert evaluate(spark, topic_of, texts) == [
        "legal",
        "technical",
        "contact",
        "general",
        "general",
    ]


def test_sample_documents_are_balanced_without_python_udfs(spark, sample_dir):
    result = source_mixing(spark, sample_dir)
    assert not re.search(
        "Python|Pandas|Arrow", result._jdf.queryExecution().executedPlan().toString()
    )
    mixed = result.toPandas()
    for dimension, power in BALANCED_TARGETS.items():
        weights = mixed.groupby(dimension)["n_tokens"].sum() ** power
        expected = (mixed["probability"] * mixed["n_tokens"]).groupby(
            mixed[dimension]
        ).sum() / mixed["n_tokens"].sum()
        assert expected.to_dict() == pytest.approx(
            (0.5 * weights / weights.sum()).to_dict(), rel=1e-3
        )
