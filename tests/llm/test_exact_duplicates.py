import hashlib
import random
from collections import Counter, defaultdict

import pytest

from tallyhouse.llm import sql
from tallyhouse.llm.exact_duplicates import find_exact_duplicates, find_frequent_digests
from tallyhouse.llm.queries import exact_dedup
from tests.llm.corpus import EDGE_CASE_TEXTS, lowercase_ascii, table
from tests.support.compare import assert_matches_sql, assert_rows, settings


def brute_force_exact_duplicates(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        if doc_id is not None:
            groups[hashlib.sha256(lowercase_ascii(text).encode()).hexdigest()].append(
                doc_id
            )
    return [
        (i, max(ids), len(ids), i == max(ids), digest)
        for digest, ids in groups.items()
        for i in ids
    ]


def test_sample_documents_match_reference_sql(spark, corpus_dir):
    assert_matches_sql(exact_dedup(spark, corpus_dir), corpus_dir, sql.EXACT_DEDUP_SQL)


@pytest.mark.parametrize("counters", [1, 1000])
def test_edge_cases_match_brute_force_on_both_code_paths(spark, counters):
    long_text = "word " * 500_000
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Same",
        "sAME",
        "same ",
        "É",
        "é",
        *["hot"] * 40,
    ]
    texts += [f"{long_text}a", f"{long_text}A", f"{long_text}b"]
    rows = [*enumerate(texts), (None, "same"), (-1, "twice"), (-1, "twice")]
    assert_rows(
        find_exact_duplicates(table(spark, rows), counters=counters),
        brute_force_exact_duplicates(rows),
    )


def test_empty_input(spark):
    assert_rows(find_exact_duplicates(table(spark, [])), [])


@pytest.mark.parametrize("arrange", [sorted, list], ids=["clustered", "scattered"])
def test_finds_all_frequent_digests(spark, arrange):
    digests = arrange(
        random.Random(1).choices(
            range(2000), [1 / rank for rank in range(1, 2001)], k=10_000
        )
    )
    frequent = {
        str(digest)
        for digest, count in Counter(digests).items()
        if count > len(digests) / 41
    }
    digests_df = spark.createDataFrame(
        [(str(digest),) for digest in digests], "text_sha256 string"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "64"}):
        actual = {
            row.text_sha256 for row in find_frequent_digests(digests_df, 40).collect()
        }
    assert len(frequent) >= 4
    assert frequent <= actual
    assert len(actual) <= 40


@pytest.mark.usefixtures("many_partitions")
def test_hot_key_is_spread_across_partitions(spark):
    docs = spark.range(0, 30_000, 1, 6).selectExpr(
        "id AS doc_id", "string(if(id % 3 = 0, 0, id)) AS text"
    )
    result = find_exact_duplicates(docs).selectExpr(
        "keep_id", "spark_partition_id() AS task"
    )
    sizes = [
        row["count"]
        for row in result.where("keep_id = 29997").groupBy("task").count().collect()
    ]
    assert sum(sizes) == 10_000
    assert max(sizes) <= 5000
