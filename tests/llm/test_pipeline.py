import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.scratch import materialize
from tallyhouse.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_random_words,
    table,
)
from tests.support.compare import assert_rows
from tests.support.datasets import read_table_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FILTERS = dict(corpus_pipeline.STAGES[:-1])


def collect_doc_ids(docs) -> list[int]:
    return sorted(row.doc_id for row in docs.select("doc_id").collect())


def test_each_stage_removes_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    clean = [generate_random_words(rng, 200) for _ in range(60)]
    duplicates = {
        100: clean[0],
        101: replace_random_words(rng, clean[1], 2),
        102: replace_random_words(rng, clean[1], 3),
    }
    # Synthetic low-quality documents: uppercase words with exclamation marks.
    spam = {
        doc_id: [f"{word.upper()}!!" for word in generate_random_words(rng, 200)]
        for doc_id in range(200, 209)
    }
    texts = {
        doc_id: " ".join(words)
        for doc_id, words in (dict(enumerate(clean)) | duplicates | spam).items()
    }
    docs = table(
        spark,
        [(i, text, "en", f"s{i % 2}", len(text)) for i, text in texts.items()],
        DOCUMENTS_SCHEMA,
    )
    labels = [(doc_id, int(doc_id < 200), 0) for doc_id in (*range(21), 200, 201, 202)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        ids_by_stage[name] = collect_doc_ids(docs)
    assert ids_by_stage["quality"] == [*range(60), 100, 101, 102]
    assert ids_by_stage["exact_dedup"] == [*range(1, 60), 100, 101, 102]
    assert ids_by_stage["near_dedup"] == [*range(1, 60), 100]
    assert 20 <= len(ids_by_stage["mixing"]) <= 40
    assert ids_by_stage["sentencepiece"] == ids_by_stage["mixing"]
    assert_rows(
        corpus_pipeline.run(spark, str(tmp_path)).where("round_trip"), docs.collect()
    )


@pytest.mark.parametrize("name", FILTERS)
def test_filters_keep_or_drop_edge_case_rows_without_modifying_them(
    spark, sample_dir, name
):
    rows = [
        (-doc_id, text, None, None, None)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, "long " * 300_000], start=1)
    ]
    rows += [(None, "no id", "en", "a", 5), *[(-99, "twice", "en", "a", 5)] * 2]
    docs = table(spark, rows, DOCUMENTS_SCHEMA)
    filtered = FILTERS[name](spark, docs, sample_dir)
    assert filtered.dtypes == docs.dtypes
    filtered = filtered.collect()
    assert set(filtered) <= set(docs.dropna(subset="doc_id").collect())
    assert sum(row.doc_id == -99 for row in filtered) == (1 if "dedup" in name else 2)


def test_exact_dedup_keeps_smallest_text_per_id_and_preserves_arbitrary_columns(
    spark, sample_dir
):
    rows = [("b", 1), ("a", 1), ("c", 2), ("d", 3), ("D", 4), (None, 5), ("e", 5)]
    docs = spark.createDataFrame(rows, "text string, doc_id long")
    docs = docs.withColumns(
        {"page.title": F.upper("text"), "tags": F.create_map(F.lit("id"), "doc_id")}
    )
    deduplicated = corpus_pipeline.drop_exact_duplicates(spark, docs, sample_dir)
    assert deduplicated.dtypes == docs.dtypes
    assert_rows(
        deduplicated.drop("tags"),
        [("a", 1, "A"), ("c", 2, "C"), ("D", 4, "D"), (None, 5, None)],
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_produces_empty_output(spark, sample_dir, name, stage):
    assert_rows(stage(spark, table(spark, [], DOCUMENTS_SCHEMA), sample_dir), [])


def test_quality_stage_retains_clean_sample_documents(spark, corpus_dir):
    docs = read_table(spark, corpus_dir, "documents")
    clean_ids = {
        row["doc_id"]
        for row in read_table_rows(corpus_dir, "labels")
        if (row["quality"], row["toxic"]) == (1, 0)
    }
    clean_ids &= set(collect_doc_ids(docs.dropna(subset="text")))
    assert len(
        clean_ids
        - set(
            collect_doc_ids(corpus_pipeline.keep_good_quality(spark, docs, corpus_dir))
        )
    ) <= 0.01 * len(clean_ids)
