import random
from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm import linking, sql
from tallyhouse.llm.components import EDGE_SCHEMA, connected_components
from tallyhouse.llm.families import find_families
from tallyhouse.llm.near_duplicates import (
    CHUNK_VALUES,
    SignatureIndex,
    find_near_duplicates,
    hamming_components,
)
from tallyhouse.llm.queries import near_dedup
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    lowercase_ascii,
    generate_random_words,
    table,
    split_words,
)
from tests.support.compare import assert_matches_sql, assert_rows


def reference_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    components: dict[int, set[int]] = {}
    for src, dst in edges:
        if dst not in components.get(src, ()):
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(rows: list[tuple], percent: int) -> list[tuple]:
    def build_shingles(words: list[str]) -> set[tuple]:
        return {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }

    shingle_sets = [
        (doc_id, build_shingles(split_words(lowercase_ascii(text))))
        for doc_id, text in rows
        if doc_id is not None
    ]
    pairs = combinations(shingle_sets, 2)
    component_ids = reference_connected_components(
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= percent * len(a | b)
    )
    return [
        (i, len(shingles), component_ids.get(i, i), component_ids.get(i, i) == i)
        for i, shingles in shingle_sets
    ]


def test_sample_documents_match_reference_sql(spark, corpus_dir):
    assert_matches_sql(near_dedup(spark, corpus_dir), corpus_dir, sql.NEAR_DEDUP_SQL)


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_spanning_many_cells_match_brute_force(spark, percent):
    rng = random.Random(percent)
    original = generate_random_words(rng, 150)
    window_words = generate_random_words(rng, 400)
    prefix = generate_random_words(rng, 70)
    texts = [
        replace_random_words(rng, original, rng.randint(1, 5)) for _ in range(200)
    ] + [original] * 50
    texts += [window_words[start : start + 100] for start in range(0, 300, 6)]
    texts += [prefix + generate_random_words(rng, rng.randrange(25)) for _ in range(60)]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))
    expected = brute_force_near_duplicates(rows, percent)
    assert 50 < sum(is_kept for *_, is_kept in expected) < 200
    assert_rows(
        find_near_duplicates(table(spark, rows), percent / 100, cell_docs=32), expected
    )


def test_skips_cross_cell_comparison_for_pages_sharing_only_a_template(
    spark, monkeypatch
):
    rng = random.Random(2)
    template = generate_random_words(rng, 200)
    rows = [
        (doc_id, " ".join(template + generate_random_words(rng, rng.randint(20, 50))))
        for doc_id in range(600)
    ]
    monkeypatch.setattr(
        linking, "_outsider_tiles", lambda _: pytest.fail("cells were paired")
    )
    actual = find_near_duplicates(table(spark, rows), 0.85, cell_docs=64)
    assert_rows(
        actual.select("doc_id", "component_id"),
        [(doc_id, doc_id) for doc_id, _ in rows],
    )


def test_finds_near_duplicates_among_pages_sharing_a_template(spark):
    rng = random.Random(3)
    template = generate_random_words(rng, 104)
    texts = [
        template + generate_random_words(rng, rng.randint(9, 60)) for _ in range(400)
    ]
    texts += [replace_random_words(rng, words, 1) for words in texts[:20]] + [
        template + generate_random_words(rng, 6)
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))
    rows += rows[15:25]
    assert_rows(
        find_near_duplicates(table(spark, rows), 0.85, cell_docs=8),
        brute_force_near_duplicates(rows, 85),
    )


def test_skips_cross_cell_comparison_for_duplicate_families_sharing_a_template(
    spark, monkeypatch
):
    rng = random.Random(6)
    template = generate_random_words(rng, 200)
    pages = [
        template + generate_random_words(rng, rng.randint(25, 50)) for _ in range(200)
    ]
    rows = [
        (doc_id, " ".join(pages[doc_id % 200] + generate_random_words(rng, 2)))
        for doc_id in range(600)
    ]
    monkeypatch.setattr(
        linking, "_outsider_tiles", lambda _: pytest.fail("cells were paired")
    )
    actual = find_near_duplicates(table(spark, rows * 2), 0.85, cell_docs=64)
    assert_rows(
        actual.select("doc_id", "component_id"),
        [(doc_id, doc_id % 200) for doc_id, _ in rows * 2],
    )


def test_finds_edges_within_and_between_families(spark):
    rng = random.Random(7)
    template = generate_random_words(rng, 104)
    window_words = generate_random_words(rng, 200)
    pages = [
        template + generate_random_words(rng, rng.randint(5, 40)) for _ in range(70)
    ]
    texts = [
        replace_random_words(rng, page, rng.randint(0, 2))
        for page in pages
        for _ in range(rng.randint(1, 7))
    ]
    texts += [template + window_words[start : start + 30] for start in range(0, 170, 9)]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))
    assert_rows(
        find_near_duplicates(table(spark, rows), 0.85, cell_docs=32),
        brute_force_near_duplicates(rows, 85),
    )


def test_counts_rare_shingles_exclusive_to_each_family(spark):
    posting_lists = [
        [1, 2],
        [1, 2],
        [1, 2],
        [2],
        [2, 3],
        [3, 4],
        [3, 4, 4],
        [1, 2, 3, 4],
        [5, None],
        [6],
    ]
    rows = [
        (shingle, doc_id) for shingle, ids in enumerate(posting_lists) for doc_id in ids
    ]
    families = find_families(
        spark.createDataFrame(rows, "shingle long, doc_id long"), max_holders=3
    )
    assert_rows(families, [(1, 1, 3), (2, 1, 4), (3, 3, 2), (4, 3, 2), (6, 6, 1)])


def test_prefilter_preserves_edges_with_a_leader_endpoint(spark):
    rng = random.Random(5)
    edges = [(0, dst) for dst in range(1, 60)] + [
        (3 * rng.randrange(100), n) for n in range(60, 300, 2)
    ]
    adjacency = np.zeros((330, 330), bool)
    adjacency[tuple(zip(*edges))] = True

    def make_pair_predicate(rows):
        ids = rows["doc_id"].to_numpy()
        return (
            lambda left, right: adjacency[ids[left], ids[right]]
            | adjacency[ids[right], ids[left]]
        )

    def prefilter(ids):
        return ids.where("doc_id < 300").selectExpr(
            "doc_id", "doc_id AS family", "doc_id % 3 = 0 AS leads"
        )

    members = spark.range(330).selectExpr("0 AS group", "id AS doc_id", "1 AS size")
    actual = linking.link_groups(
        members, members.select("doc_id"), make_pair_predicate, 8, prefilter
    )
    assert_rows(
        actual,
        reference_connected_components(
            edge for edge in edges if edge[0] != edge[1]
        ).items(),
    )


def test_edge_cases_long_texts_and_threshold_pairs_match_brute_force(spark):
    rng = random.Random(1)
    long_doc = generate_random_words(rng, 150_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One two",
        "one\nTWO",
        "one two three",
        "É",
        "é",
    ]
    texts += [
        " ".join(words)
        for words in (
            long_doc,
            replace_random_words(rng, long_doc, 900),
            long_doc[:100_000] + generate_random_words(rng, 50_000),
        )
    ]
    for prefix_length in [21] * 100 + [20] * 20:
        words = generate_random_words(rng, 24)
        texts += [" ".join(words), " ".join(words[:prefix_length])]
    rows = [
        *enumerate(texts),
        (None, "one two"),
        (-1, "twice"),
        (-1, "twice"),
        (2**63 - 1, "twice"),
    ]
    assert_rows(
        find_near_duplicates(table(spark, rows), 0.85),
        brute_force_near_duplicates(rows, 85),
    )


def test_empty_input(spark):
    assert_rows(find_near_duplicates(table(spark, [])), [])


@pytest.mark.parametrize("errors", [1, 2])
def test_hamming_join_finds_all_pairs_within_distance_for_any_error_distribution(
    spark, errors
):
    rng = np.random.default_rng(errors)
    index = SignatureIndex(chunks=8, errors=errors)
    rows = []
    for pair in range(200):
        values = np.zeros((2, index.chunks, 8), np.uint8)
        values[:, :, :CHUNK_VALUES] = rng.integers(0, 256, (index.chunks, CHUNK_VALUES))
        # Every chunk exceeds the error limit by one, except for one chunk in each of the first 100 pairs.
        for chunk in range(index.chunks):
            is_within_limit = pair < 100 and chunk == pair % index.chunks
            values[
                1, chunk, rng.permutation(CHUNK_VALUES)[: errors + 1 - is_within_limit]
            ] ^= 0x81
        rows += enumerate(values.view("<i8")[:, :, 0].tolist(), start=2 * pair)
    signatures = spark.createDataFrame(rows, "doc_id long, signature array<long>")
    assert_rows(
        hamming_components(signatures, index),
        [(doc_id, doc_id - doc_id % 2) for doc_id in range(200)],
    )


def test_index_grows_as_similarity_threshold_decreases():
    assert SignatureIndex.for_similarity(0.85, 1e-5) == SignatureIndex(
        chunks=16, errors=1
    )
    assert SignatureIndex.for_similarity(0.7, 1e-5).errors == 2
    with pytest.raises(ValueError, match="too low"):
        SignatureIndex.for_similarity(0.1, 1e-5)


def test_connected_components_on_graph_split_across_tasks(spark):
    rng = random.Random(4)
    edges = [(node, node + 1) for node in range(300)] + [
        (1000, leaf) for leaf in range(900, 1200)
    ]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(250)
    ]
    actual = connected_components(
        spark.createDataFrame(edges, EDGE_SCHEMA), links_per_task=100
    )
    assert_rows(actual, reference_connected_components(edges).items())
