"""Iterative graph traversal over an edge table, and PageRank."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.groups import union_by_name
from tallyhouse.operators.parallelism import get_shuffle_partitions
from tallyhouse.operators.skew import SALT_COLUMN, Salting, join_lookup
from tallyhouse.scratch import checkpoint, materialize

_MIN_EDGES_PER_TASK = 100_000


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute ``in_degree``, ``out_degree`` and PageRank ``score`` for each distinct ``node``. Scores sum to 1.

    Duplicate ``src`` to ``dst`` edges, self-loops and edges with an unknown endpoint are ignored. Each iteration
    redistributes the mass lost to damping and dangling nodes evenly across all nodes. The result is therefore a
    weighted sum of walks from a uniform start, and computing the weights afterwards avoids a global sum per iteration.
    """
    node_ids = materialize(
        nodes.select("node")
        .distinct()
        .withColumn("id", F.monotonically_increasing_id())
    )
    indexed_edges = materialize(_index_edges(node_ids, edges))
    degrees = materialize(_compute_degrees(node_ids, indexed_edges))

    edges_with_degree = join_lookup(
        indexed_edges, degrees.withColumnRenamed("id", "src"), "src"
    )
    weighted_edges = edges_with_degree.select(
        "src", "dst", (damping / F.col("out_degree")).alias("share")
    )
    walks = _propagate_mass(
        node_ids,
        *partition_and_cache_edges(weighted_edges, keys_from=indexed_edges),
        iterations,
    )

    weights = _walk_weights(
        Counter(dict(walks.groupBy("steps").sum("mass").collect())), iterations
    )
    scores = walks.groupBy("id").agg(
        F.sum(F.lit(weights)[F.col("steps")] * F.col("mass")).alias("score")
    )
    return node_ids.join(degrees, "id").join(scores, "id").drop("id")


def partition_and_cache_edges(
    edges: DataFrame, keys_from: DataFrame | None = None
) -> tuple[DataFrame, Salting]:
    """Return the edges, partitioned by salted ``src`` and cached, and their salting plan.

    The cache preserves the partitioning, so each traversal step shuffles only the node side of the join. Pass
    ``keys_from`` to detect hot keys from a DataFrame that has the same edges and is cheaper to read. The caller
    must unpersist the returned edges.
    """
    keys_df = edges if keys_from is None else keys_from
    # Use at least two partitions, since Spark does not treat a single partition as partitioned by key.
    num_partitions = min(
        keys_df.count() // _MIN_EDGES_PER_TASK + 2, get_shuffle_partitions(edges)
    )
    salting = Salting.plan(keys_df, F.col("src"))
    return (
        salting.deal(edges).repartition(num_partitions, "src", SALT_COLUMN).persist(),
        salting,
    )


def _index_edges(node_ids: DataFrame, edges: DataFrame) -> DataFrame:
    indexed_edges = distinct_edges = materialize(
        edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    )
    for endpoint in ("src", "dst"):
        joined_df = join_lookup(
            indexed_edges,
            node_ids.withColumnRenamed("node", endpoint),
            endpoint,
            keys_from=distinct_edges,
        )
        indexed_edges = joined_df.withColumn(endpoint, F.col("id")).drop("id")
    return indexed_edges


def _compute_degrees(node_ids: DataFrame, edges: DataFrame) -> DataFrame:
    endpoints = union_by_name(
        [edges.unpivot([], ["src", "dst"], "end", "id"), node_ids.select("id")]
    )
    return endpoints.groupBy("id").agg(
        F.count_if(F.col("end") == "dst").alias("in_degree"),
        F.count_if(F.col("end") == "src").alias("out_degree"),
    )


def _propagate_mass(
    node_ids: DataFrame, cached_edges: DataFrame, salting: Salting, max_steps: int
) -> DataFrame:
    """Compute the ``mass`` at each node after 0 to ``max_steps`` steps, starting from a mass of 1 per node."""
    walks = [node_ids.select("id", F.lit(1.0).alias("mass"))]
    try:
        for _ in range(max_steps):
            src_mass = salting.repeat(walks[-1].withColumnRenamed("id", "src")).hint(
                "shuffle_hash"
            )
            grouped_by_dst = cached_edges.join(src_mass, ["src", SALT_COLUMN]).groupBy(
                F.col("dst").alias("id")
            )
            walks.append(
                checkpoint(
                    grouped_by_dst.agg(
                        F.sum(F.col("mass") * F.col("share")).alias("mass")
                    )
                )
            )
    finally:
        cached_edges.unpersist()
    return union_by_name(
        walk.withColumn("steps", F.lit(steps)) for steps, walk in enumerate(walks)
    )


def _walk_weights(mass_by_step: Counter, max_steps: int) -> list[float]:
    """Compute the weight of each walk length. Each iteration starts a walk weighted to bring the total score to 1."""
    weights: list[float] = []
    for _ in range(max_steps + 1):
        propagated_mass = sum(
            weight * mass_by_step[steps]
            for steps, weight in enumerate(weights, start=1)
        )
        weights.insert(0, (1 - propagated_mass) / max(mass_by_step[0], 1))
    return weights
