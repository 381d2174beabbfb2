import math

import numpy as np
import pytest

from tallyhouse.llm.hnsw import NO_LINK, SmallWorld
from tallyhouse.llm.neighbours import build_index, nearest_neighbours
from tallyhouse.llm.queries import embedding_neighbours
from tests.llm.corpus import table
from tests.support.compare import assert_rows
from tests.support.datasets import read_table_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(rows: list[tuple], query_ids, k: int = 10) -> list[tuple]:
    valid_vectors = {
        vec_id: vector
        for vec_id, vector in rows
        if vec_id is not None
        and vector
        and None not in vector
        and all(map(math.isfinite, vector))
        and any(vector)
    }
    neighbours = []
    for query_id in valid_vectors.keys() & set(query_ids):
        query = valid_vectors[query_id]
        candidates = [
            (math.dist(query, v), i)
            for i, v in valid_vectors.items()
            if i != query_id and len(v) == len(query)
        ]
        neighbours += [
            (query_id, rank, i, score)
            for rank, (score, i) in enumerate(sorted(candidates)[:k], 1)
        ]
    return neighbours


def assert_recall(result, rows: list[tuple], query_ids):
    actual = result.collect()
    exact = brute_force_neighbours(rows, query_ids)
    vectors = dict(rows)
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in exact)
    for row in actual:
        assert row.score == pytest.approx(
            math.dist(vectors[row.query_id], vectors[row.vec_id]), rel=1e-12
        )
    assert len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in exact}
    ) >= 0.95 * len(exact)


def test_recall_on_sample_embeddings(spark, corpus_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_table_rows(corpus_dir, "embeddings")
    ]
    assert_recall(
        embedding_neighbours(spark, corpus_dir), rows, range(0, len(rows), 100)
    )


def test_recall_on_clusters_across_multiple_shards_and_blocks(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(0, 10, (30, 24))[rng.integers(0, 30, 3000)]
    rows = list(enumerate((centres + rng.normal(size=(3000, 24))).tolist()))
    vectors = table(spark, rows, VECTORS_SCHEMA)
    index = build_index(vectors, shard_rows=1000)
    assert_rows(
        index.selectExpr("count(DISTINCT shard)", "sum(size(vec_ids))"), [(3, 3000)]
    )
    assert_recall(
        nearest_neighbours(index, vectors.where("vec_id < 90"), block_queries=30),
        rows,
        range(90),
    )


def test_ties_between_duplicate_vectors_are_broken_by_id(spark):
    rows = [
        (vec_id, [1.0, 1.0] if vec_id % 3 else [vec_id + 2.0, 0.0])
        for vec_id in range(900)
    ]
    vectors = table(spark, rows, VECTORS_SCHEMA)
    result = nearest_neighbours(
        build_index(vectors, shard_rows=300),
        vectors.where("vec_id IN (0, 1, 500, 600)"),
    )
    assert_rows(result, brute_force_neighbours(rows, (0, 1, 500, 600)))


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 1.0]),
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (11, [3e38, 1e-30]),
    ]
    rows += [
        (12, [1.0, 1e-30]),
        (13, [1.0, 0.0, 0.0]),
        (14, [1.0] * 5000),
        (15, [2.0] * 5000),
    ]
    vectors = table(spark, rows, VECTORS_SCHEMA)
    assert_rows(
        nearest_neighbours(build_index(vectors), vectors),
        brute_force_neighbours(rows, range(20)),
    )


def test_empty_inputs(spark):
    empty_df = table(spark, [], VECTORS_SCHEMA)
    single_row_df = table(spark, [(1, [1.0])], VECTORS_SCHEMA)
    assert_rows(nearest_neighbours(build_index(empty_df), single_row_df), [])
    assert_rows(nearest_neighbours(build_index(single_row_df), empty_df), [])
    assert_rows(nearest_neighbours(build_index(single_row_df), single_row_df), [])


def test_hnsw_layers_shrink_and_links_stay_within_each_layer():
    graph = SmallWorld.build(
        np.random.default_rng(2).normal(size=(600, 8)), degree=8, beam=32
    )
    assert [links.shape for links in graph.layers] == [
        (600, 16),
        (75, 8),
        (9, 8),
        (1, 8),
    ]
    for links in graph.layers:
        for node, row in enumerate(links):
            neighbours = row[row != NO_LINK].tolist()
            assert len(set(neighbours) & set(range(len(links))) - {node}) == len(
                neighbours
            )
    assert (graph.search(graph.vectors, 32)[:, 0] == np.arange(600)).all()
