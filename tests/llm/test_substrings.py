import random
from itertools import groupby

import pytest

from tallyhouse.llm import sql
from tallyhouse.llm.queries import substring_dedup
from tallyhouse.llm.substrings import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_random_words,
    table,
    split_words,
)
from tests.support.compare import assert_matches_sql, assert_rows


def brute_force_duplicate_substrings(
    rows: list[tuple], window: int = 13
) -> list[tuple]:
    docs = sorted(
        (doc_id, split_words(text)) for doc_id, text in rows if doc_id is not None
    )
    first_doc_by_ngram, results = {}, []
    for doc_id, words in docs:
        duplicate_mask = [False] * len(words)
        for start in range(len(words) - window + 1):
            if (
                first_doc_by_ngram.setdefault(
                    tuple(words[start : start + window]), doc_id
                )
                < doc_id
            ):
                duplicate_mask[start : start + window] = [True] * window
        spans = [
            list(span)
            for is_duplicate, span in groupby(
                range(len(words)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        deduplicated_text = " ".join(
            word
            for word, is_duplicate in zip(words, duplicate_mask)
            if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(words),
                sum(duplicate_mask),
                [(span[0], span[-1] + 1) for span in spans],
                deduplicated_text,
            )
        )
    return results


def test_substring_dedup_matches_sql(spark, corpus_dir):
    assert_matches_sql(
        substring_dedup(spark, corpus_dir), corpus_dir, sql.SUBSTRING_DEDUP_SQL
    )


def test_removes_passages_seen_in_earlier_documents(spark):
    rows = [
        (2, "x a b c y b c d z"),
        (1, "a b\tc\nd a b c"),
        (3, "A b c y q x y z"),
        (4, "a b"),
    ]
    expected = [
        (1, 7, 0, [], "a b c d a b c"),
        (2, 9, 6, [(1, 4), (5, 8)], "x y z"),
        (3, 8, 3, [(1, 4)], "A q x y z"),
        (4, 2, 0, [], "a b"),
    ]
    assert_rows(remove_repeated_passages(table(spark, rows), window=3), expected)


@pytest.mark.parametrize(("window", "crowd"), [(13, 4096), (13, 8), (1, 50), (50, 100)])
def test_dedup_across_shards_matches_brute_force(spark, window, crowd):
    rng = random.Random(window)
    original = generate_random_words(rng, 600)
    passage = generate_random_words(rng, 60)
    texts = [original] * 40 + [
        replace_random_words(rng, original, 5) for _ in range(30)
    ]
    texts += [
        generate_random_words(rng, 9)
        + passage[: rng.randint(10, 60)]
        + generate_random_words(rng, 9)
        for _ in range(150)
    ]
    texts += [rng.choices(["a", "b"], [9, 1], k=rng.randrange(80)) for _ in range(60)]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))
    result = remove_repeated_passages(
        table(spark, rows), window, block_bytes=20_000, crowd=crowd
    )
    assert_rows(result, brute_force_duplicate_substrings(rows, window))


def test_handles_edge_cases_duplicate_ids_and_long_documents(spark):
    rng = random.Random(1)
    long_doc_words = generate_random_words(rng, 100_000)
    shared_text = " ".join(generate_random_words(rng, 13))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, shared_text),
        (20, shared_text),
        (20, shared_text),
        (20, f"also {shared_text}"),
        (21, shared_text),
    ]
    rows += [
        (21, shared_text),
        (-(2**63), " ".join(long_doc_words)),
        (2**63 - 1, " ".join(replace_random_words(rng, long_doc_words, 300))),
    ]
    rows += [
        (30, " ".join(filter(None, EDGE_CASE_TEXTS))),
        (31, "\n".join(filter(None, EDGE_CASE_TEXTS))),
    ]
    assert_rows(
        remove_repeated_passages(table(spark, rows)),
        brute_force_duplicate_substrings(rows),
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert_rows(
        remove_repeated_passages(table(spark, rows)),
        brute_force_duplicate_substrings(rows),
    )


def test_documents_are_scanned_once(spark, sample_dir):
    query_execution = substring_dedup(spark, sample_dir)._jdf.queryExecution()
    query_execution.toRdd().count()
    assert (
        query_execution.executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
        .count("FileScan")
        == 1
    )
