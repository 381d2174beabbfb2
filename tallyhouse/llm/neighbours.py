"""Approximate nearest neighbour search by Euclidean distance, merging the results from one HNSW graph per shard.

Vectors that are null, empty or all zeros, contain a null or non-finite component, or have a null ID are ignored.
Only vectors of the same dimension are compared.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets
from tallyhouse.llm.batches import (
    Columns,
    lists,
    map_cogroups,
    map_groups,
    list_array_to_matrix,
    matrix_to_list_array,
)
from tallyhouse.llm.hnsw import MAX_NODES, NO_LINK, SmallWorld
from tallyhouse.scratch import materialize

# One row per distinct vector in a shard, with the IDs that share it. ``links`` concatenates the node's adjacency
# lists from the bottom layer up: ``2 * degree`` slots for the base layer and ``degree`` for each upper layer.
INDEX_SCHEMA = "dimension int, shard int, node int, degree int, vec_ids array<long>, vector array<double>, links array<int>"

_QUERY_BATCH_SIZE = 512


def build_index(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_rows: int = 8192,
    degree: int = 16,
    beam: int = 64,
) -> DataFrame:
    """Build a sharded HNSW index over all valid vectors.

    The result follows ``INDEX_SCHEMA`` and can be saved and searched later. Rows are hash-partitioned by ID into
    shards of about ``shard_rows`` rows, so large groups of identical vectors do not cause skew. Within a shard,
    identical vectors share one node and duplicate rows are indexed once.
    """
    if degree < 2 or not 0 < shard_rows <= MAX_NODES // 2:
        raise ValueError(
            f"degree must be at least 2, and shard_rows between 1 and {MAX_NODES // 2}"
        )
    valid_vectors = _select_valid_vectors(vectors, id_column, vector_column)
    sharded = valid_vectors.withColumn(
        "shard", _hash_partition_id(math.ceil(vectors.count() / shard_rows))
    )
    return materialize(
        map_groups(
            sharded,
            ["dimension", "shard"],
            partial(_build_shard, degree, beam),
            INDEX_SCHEMA,
        )
    )


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    count: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    beam: int = 192,
    block_queries: int = 16_384,
) -> DataFrame:
    """Find up to ``count`` approximate nearest neighbours for each query.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (the exact Euclidean distance).

    Rows with the query's own ID are excluded, and ties are broken by ascending ID. Queries that share an ID are
    merged, and each neighbour appears once per query ID with its minimum distance. Each task searches one shard
    for a block of about ``block_queries`` queries, so neither input has to fit in memory.
    """
    valid_queries = materialize(
        _select_valid_vectors(queries, id_column, vector_column)
    )
    num_blocks = math.ceil(valid_queries.count() / block_queries)
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    candidates = map_cogroups(
        valid_queries.withColumn("block", _hash_partition_id(num_blocks)).withColumn(
            "shard", _explode_partition_ids(num_shards)
        ),
        index.withColumn("block", _explode_partition_ids(num_blocks)),
        ["dimension", "shard", "block"],
        partial(_search_shard, count, max(beam, 2 * (count + 1))),
        "query_id long, vec_id long, score double",
    )
    deduplicated = (
        candidates.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return deduplicated.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= count
    )


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vec_id = df[id_column].cast("long")
    vector = df[vector_column].cast("array<double>")
    is_finite = F.forall(vector, lambda component: F.abs(component) < math.inf)
    valid_df = df.where(
        vec_id.isNotNull()
        & is_finite
        & F.exists(vector, lambda component: component != 0)
    )
    return valid_df.select(
        vec_id.alias("vec_id"),
        vector.alias("vector"),
        F.size(vector).alias("dimension"),
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(max(num_partitions, 1))).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(max(num_partitions, 1) - 1)))


def _build_shard(
    degree: int, beam: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    shard = pa.Table.from_batches(batches)
    unique_vectors, inverse_indices = np.unique(
        list_array_to_matrix(shard["vector"]), axis=0, return_inverse=True
    )
    permutation = np.random.default_rng(0).permutation(len(unique_vectors))
    graph = SmallWorld.build(unique_vectors[permutation], degree, beam)

    nodes, vec_ids = np.unique(
        [np.argsort(permutation)[inverse_indices.ravel()], shard["vec_id"].to_numpy()],
        axis=1,
    )
    source_nodes = np.concatenate(
        [np.repeat(np.arange(len(links)), links.shape[1]) for links in graph.layers]
    )
    links = np.concatenate([links.ravel() for links in graph.layers])[
        np.argsort(source_nodes, kind="stable")
    ]
    yield {
        "dimension": shard["dimension"][: len(unique_vectors)],
        "shard": shard["shard"][: len(unique_vectors)],
        "node": np.arange(len(unique_vectors)),
        "degree": np.full(len(unique_vectors), degree),
        "vec_ids": lists(vec_ids, run_offsets(nodes)),
        "vector": matrix_to_list_array(graph.vectors),
        "links": lists(links, lengths_to_offsets(np.bincount(source_nodes))),
    }


def _load_graph(shard: pa.Table) -> SmallWorld:
    links = shard["links"].combine_chunks()
    degree = shard["degree"][0].as_py()
    flat_links = links.flatten().to_numpy()
    lengths = links.value_lengths().to_numpy()
    starts = lengths_to_offsets(lengths)[:-1]
    layers = []
    layer_start = 0
    for layer_end in range(2 * degree, lengths[0] + 1, degree):
        layers.append(
            flat_links[
                starts[lengths >= layer_end, None] + np.arange(layer_start, layer_end)
            ]
        )
        layer_start = layer_end
    return SmallWorld(list_array_to_matrix(shard["vector"]), layers)


def _search_shard(count: int, beam: int, queries: pa.Table, shard: pa.Table) -> Columns:
    if not len(shard):
        return {"query_id": [], "vec_id": [], "score": []}
    shard = shard.sort_by("node")
    graph = _load_graph(shard)
    ids_by_node = shard["vec_ids"].combine_chunks()
    results = [
        _search_top_k(graph, ids_by_node, batch, count, beam)
        for batch in queries.to_batches(_QUERY_BATCH_SIZE)
    ]
    return pa.concat_tables(results)


def _search_top_k(
    graph: SmallWorld,
    ids_by_node: pa.Array,
    queries: pa.RecordBatch,
    count: int,
    beam: int,
) -> pa.Table:
    """Search the graph and return the top ``count`` candidates per query, ordered by exact distance and then ID."""
    vectors = list_array_to_matrix(queries["vector"])
    query_ids = queries["vec_id"].to_numpy()
    candidates = graph.search(vectors, beam)
    scores = np.column_stack(
        [
            np.sqrt(((graph.vectors[nodes] - vectors) ** 2).sum(axis=1))
            for nodes in candidates.T
        ]
    )
    query_idx, slot = np.nonzero(candidates != NO_LINK)
    node = candidates[query_idx, slot]
    sizes = ids_by_node.value_lengths().to_numpy()

    # A node's IDs are sorted, so only the first ``count + 1`` can qualify (one may be the query's own ID).
    num_ids = np.minimum(sizes[node], count + 1)
    query_id = np.repeat(query_ids[query_idx], num_ids)
    vec_id = ids_by_node.flatten().to_numpy()[
        concat_ranges(lengths_to_offsets(sizes)[node], num_ids)
    ]
    pairs = pa.table(
        {
            "query_id": query_id,
            "vec_id": vec_id,
            "score": np.repeat(scores[query_idx, slot], num_ids),
        }
    )
    pairs = pairs.filter(query_id != vec_id).group_by(
        ["query_id", "vec_id"], use_threads=False
    )
    pairs = pairs.aggregate([("score", "min")]).rename_columns({"score_min": "score"})
    pairs = pairs.sort_by(
        [(name, "ascending") for name in ("query_id", "score", "vec_id")]
    )
    return pairs.filter(
        concat_ranges(0, np.diff(run_offsets(pairs["query_id"].to_numpy()))) < count
    )
