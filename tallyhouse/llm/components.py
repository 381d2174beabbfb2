"""Distributed connected components for graphs of any size."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import mix64
from tallyhouse.llm.batches import Columns, map_partitions
from tallyhouse.operators.skew import join_lookup
from tallyhouse.scratch import materialize

EDGE_SCHEMA = "doc_id long, other_id long"
EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each vertex of ``edges`` as ``doc_id``, with the smallest reachable id as ``component_id``.

    The edges (``EDGE_SCHEMA``) are partitioned evenly regardless of vertex degree, and each task contracts its
    partition to stars. A document assigned to several roots produces edges between those roots. The process repeats
    on this much smaller graph until the remaining edges fit in a single task.
    """
    edges, levels = materialize(edges), []
    while (num_partitions := math.ceil(edges.count() / links_per_task)) > 1:
        # Pick roots in a new random order each round; ordering by id would shrink a path by only one vertex per level.
        seed = len(levels) + 1
        stars = _contract_to_stars(edges, num_partitions, seed)
        root_id = F.min_by("component_id", F.xxhash64(F.lit(seed), "component_id"))
        levels.append(
            materialize(stars.groupBy("doc_id").agg(root_id.alias("other_id")))
        )
        conflicts = join_lookup(stars, levels[-1], "doc_id").where(
            F.col("component_id") != F.col("other_id")
        )
        edges = materialize(
            conflicts.select(
                F.col("component_id").alias("doc_id"), "other_id"
            ).distinct()
        )

    components = _contract_to_stars(edges, 1, seed=None)
    if not levels:
        return components
    for roots in reversed(levels):
        joined = join_lookup(
            roots,
            components.withColumnRenamed("doc_id", "other_id"),
            "other_id",
            "left",
        )
        components = materialize(
            joined.select(
                "doc_id", F.coalesce("component_id", "other_id").alias("component_id")
            )
        )
    min_ids = materialize(
        components.groupBy("component_id").agg(F.min("doc_id").alias("smallest"))
    )
    labelled = join_lookup(components, min_ids, "component_id")
    return materialize(
        labelled.select("doc_id", F.col("smallest").alias("component_id"))
    )


def _contract_to_stars(
    edges: DataFrame, num_partitions: int, seed: int | None
) -> DataFrame:
    contracted = map_partitions(
        edges.repartition(num_partitions),
        partial(_contract_partition, seed),
        "doc_id long, component_id long",
    )
    return materialize(contracted)


def _contract_partition(
    seed: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Run union-find on one partition's edges. Each root has the lowest seeded hash, or the lowest id if unseeded."""
    endpoints = [
        np.array([batch["doc_id"].to_numpy(), batch["other_id"].to_numpy()])
        for batch in batches
    ]
    if not endpoints:
        return
    ids = np.concatenate(endpoints, axis=1).ravel()
    _, first_idx, nodes = np.unique(
        ids if seed is None else mix64(mix64(ids) + seed),
        return_index=True,
        return_inverse=True,
    )
    parent = np.arange(len(first_idx))
    nodes = nodes.reshape(2, -1)
    while nodes.size:
        np.minimum.at(parent, nodes.max(axis=0), nodes.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        nodes = parent[nodes]
        nodes = nodes[:, nodes[0] != nodes[1]]
    yield {"doc_id": ids[first_idx], "component_id": ids[first_idx[parent]]}
