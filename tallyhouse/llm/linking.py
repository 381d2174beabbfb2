"""Find connected components within groups from a pairwise predicate, without materializing all pairs of a group.

Each group is partitioned into cells of bounded size, and a task processes a *tile* of at most two cells. It evaluates
only pairs that are not yet connected and emits a spanning forest.

1. Each cell is linked internally and with a few representatives of its group, which are replicated to every cell.
   This fully resolves single-cell groups and connects a large cluster of near-duplicates in linear time.
2. Members still outside their group's largest component are compared with all other members, so no edge is missed.
   If there are many, a *candidate filter* first partitions them into families, which are linked as separate groups,
   and prunes, in linear time, cross-family comparisons that provably cannot produce an edge.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import offsets_to_row_indices, run_offsets
from tallyhouse.llm.batches import Columns, map_partitions, slices
from tallyhouse.llm.components import EDGE_SCHEMA, connected_components
from tallyhouse.operators.groups import union_by_name
from tallyhouse.operators.parallelism import get_shuffle_partitions
from tallyhouse.operators.skew import join_lookup
from tallyhouse.scratch import materialize

# Takes the rows of one or more tiles and returns a predicate mapping two arrays of row indices to a mask of linked pairs.
PairPredicateFactory = Callable[
    [pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]
]

# Takes distinct ``doc_id`` values and returns those that may link to another input document, each with a ``family``.
# Every cross-family edge has ``leads`` true on at least one endpoint and non-null on both.
CandidateFilter = Callable[[DataFrame], DataFrame]

_CELL_TO_REPRESENTATIVE_RATIO = 16
_MIN_CELL_SIZE = 64

# With up to this many cells outside the largest component, direct comparison is faster than the candidate filter.
_MAX_UNFILTERED_CELLS = 4


def link_groups(
    members: DataFrame,
    payloads: DataFrame,
    test: PairPredicateFactory,
    max_cell_size: int,
    candidate_filter: CandidateFilter | None = None,
) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for the documents that ``test`` links to another member of any group.

    ``members`` has ``group``, ``doc_id`` and ``size`` columns and is read multiple times. ``payloads`` holds the columns
    that ``test`` needs for each ``doc_id``. The sizes in a cell sum to about ``max_cell_size``, or to the average total
    size per shuffle partition if that is smaller, to avoid straggler tasks.
    """
    size_per_partition = (
        members.agg(F.sum("size")).first()[0] or 0
    ) // get_shuffle_partitions(members)
    cell_size = min(max(size_per_partition, _MIN_CELL_SIZE), max_cell_size)
    groups = materialize(_deduplicate_groups(members, cell_size))
    tiles = _assign_initial_tiles(join_lookup(members, groups, "group"))
    components = connected_components(_find_edges(tiles, payloads, test, max_cell_size))

    multi_cell_groups = groups.where(F.col("cells") > 1).select("group")
    if multi_cell_groups.isEmpty():
        return components
    labeled = join_lookup(members, materialize(multi_cell_groups), "group").join(
        components, "doc_id", "left"
    )
    labeled = materialize(
        labeled.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    )
    labeled = labeled.withColumn("leads", F.lit(True))
    unresolved_groups = materialize(_find_unresolved_groups(labeled, cell_size))
    extra_edges = []
    if (
        candidate_filter
        and not unresolved_groups.where(
            F.col("outer_leaders") > _MAX_UNFILTERED_CELLS
        ).isEmpty()
    ):
        unresolved_members = join_lookup(
            labeled.drop("leads"), unresolved_groups.select("group"), "group"
        )
        candidates = materialize(
            unresolved_members.join(
                candidate_filter(
                    materialize(unresolved_members.select("doc_id").distinct())
                ),
                "doc_id",
            )
        )
        families = candidates.select(
            F.xxhash64("group", "family").alias("group"), "doc_id", "size"
        )
        extra_edges.append(
            _components_to_edges(link_groups(families, payloads, test, max_cell_size))
        )
        labeled = candidates.dropna(subset="leads")
        unresolved_groups = materialize(_find_unresolved_groups(labeled, cell_size))
    if not unresolved_groups.isEmpty():
        extra_edges.append(
            _find_edges(
                _outsider_tiles(join_lookup(labeled, unresolved_groups, "group")),
                payloads,
                test,
                max_cell_size,
            )
        )
    return (
        connected_components(
            union_by_name([_components_to_edges(components), *extra_edges])
        )
        if extra_edges
        else components
    )


def _components_to_edges(components: DataFrame) -> DataFrame:
    return components.where(F.col("doc_id") != F.col("component_id")).withColumnRenamed(
        "component_id", "other_id"
    )


def _deduplicate_groups(members: DataFrame, cell_size: int) -> DataFrame:
    """Return one ``group`` per distinct set of two or more members, with its number of ``cells``."""
    groups = members.groupBy("group").agg(
        F.min("doc_id").alias("first_id"),
        F.bit_xor(F.xxhash64("doc_id")).alias("membership"),
        F.sum("size").alias("size"),
        F.count("*").alias("members"),
    )
    distinct_groups = (
        groups.where("members > 1")
        .groupBy("first_id", "membership", "size")
        .agg(F.min("group").alias("group"))
    )
    return distinct_groups.select(
        "group", F.ceil(F.col("size") / cell_size).alias("cells")
    )


def _cell_id(count: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id", "group"), count)


def _assign_initial_tiles(members: DataFrame) -> DataFrame:
    num_cells = F.col("cells")
    is_representative = _cell_id(num_cells * _CELL_TO_REPRESENTATIVE_RATIO) == 0
    cell_ids = F.when(is_representative, F.sequence(F.lit(0), num_cells - 1)).otherwise(
        F.array(_cell_id(num_cells))
    )
    return members.withColumn("cell", F.explode(cell_ids)).select(
        F.xxhash64("group", "cell").alias("tile"),
        F.col("doc_id").alias("component_id"),
        "doc_id",
        "size",
    )


def _find_unresolved_groups(members: DataFrame, cell_size: int) -> DataFrame:
    """Return groups whose components may still merge, with the ``largest`` component and cell counts per member category.

    Members are inner if they belong to that component, otherwise outer, and leaders if ``leads`` is true, otherwise followers.
    """
    leader_size = F.col("size") * F.col("leads").cast("int")
    components = members.groupBy("group", "component_id").agg(
        F.sum(leader_size).alias("leaders"),
        F.sum(F.col("size") - leader_size).alias("followers"),
    )
    size_key = F.struct(
        F.col("leaders") + F.col("followers"), "component_id", "leaders", "followers"
    )
    roles = ("leaders", "followers")
    largest = F.max(size_key)
    groups = components.groupBy("group").agg(
        largest["component_id"].alias("largest"),
        *(F.ceil(largest[role] / cell_size).alias(f"inner_{role}") for role in roles),
        *(
            F.ceil((F.sum(role) - largest[role]) / cell_size).alias(f"outer_{role}")
            for role in roles
        ),
    )
    return groups.where(
        "outer_leaders > 0 OR (outer_followers > 0 AND inner_leaders > 0)"
    )


def _outsider_tiles(members: DataFrame) -> DataFrame:
    """Build a tile for each pair of cells that includes at least one outer cell and at least one leader cell."""
    is_outer = F.col("component_id") != F.col("largest")
    is_leader = F.col("leads")

    def select_by_category(*values: Column) -> Column:
        return F.array(*values)[
            F.when(is_outer & ~is_leader, 0)
            .when(is_outer, 1)
            .when(is_leader, 2)
            .otherwise(3)
        ]

    # Numbering the cells in this order makes each category's partner cells a contiguous range.
    cell_counts = [
        F.col(category)
        for category in (
            "outer_followers",
            "outer_leaders",
            "inner_leaders",
            "inner_followers",
        )
    ]
    offsets = list(accumulate(cell_counts, initial=F.lit(0)))
    cell = select_by_category(*offsets[:4]) + _cell_id(select_by_category(*cell_counts))
    first_partner = F.when(is_leader, offsets[0]).otherwise(offsets[1])
    partner_cells = F.sequence(
        first_partner,
        select_by_category(offsets[3], offsets[4], offsets[2], offsets[2]) - 1,
    )
    candidates = members.where(
        is_outer | is_leader | (F.col("outer_leaders") > 0)
    ).withColumn("cell", cell)
    paired = candidates.withColumn("partner", F.explode(partner_cells)).where(
        F.col("partner") != F.col("cell")
    )
    tile = F.xxhash64(
        "group", F.least("cell", "partner"), F.greatest("cell", "partner")
    )
    return paired.select(tile.alias("tile"), "component_id", "doc_id", "size")


def _find_edges(
    tiles: DataFrame, payloads: DataFrame, test: PairPredicateFactory, batch_size: int
) -> DataFrame:
    tile_payloads = (
        tiles.join(payloads, "doc_id")
        .repartition("tile")
        .sortWithinPartitions("tile", "component_id")
    )
    return map_partitions(
        tile_payloads, partial(_link_tiles, test, batch_size), EDGE_SCHEMA
    ).distinct()


def _link_tiles(
    test: PairPredicateFactory, batch_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for table in _rebatch_by_tile(batches, batch_size):
        tile_ids = table["tile"].to_numpy()
        component_ids = table["component_id"].to_numpy()
        forest = _spanning_forest(
            tile_ids,
            offsets_to_row_indices(run_offsets(tile_ids, component_ids)),
            test(table),
        )
        endpoints = component_ids[np.concatenate(list(forest), axis=1)]
        yield {"doc_id": endpoints.max(axis=0), "other_id": endpoints.min(axis=0)}


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.Table]:
    """Regroup rows sorted by tile into small tables, never splitting a tile across tables."""
    buffer = []
    for input_batch in batches:
        for batch in slices(input_batch, input_batch["size"].to_numpy(), batch_size):
            last_tile_start = run_offsets(batch["tile"].to_numpy())[-2]
            if last_tile_start or (
                buffer and buffer[-1]["tile"][0] != batch["tile"][0]
            ):
                yield pa.Table.from_batches([*buffer, batch.slice(0, last_tile_start)])
                buffer = []
            buffer.append(batch.slice(last_tile_start))
    if buffer:
        yield pa.Table.from_batches(buffer)


def _spanning_forest(
    tile_ids: np.ndarray, component_indices: np.ndarray, is_linked: Callable
) -> Iterator[np.ndarray]:
    """Yield spanning forest edges for all tiles at once, testing one visited row per tile against its unvisited rows each step."""
    pending = np.arange(len(tile_ids))
    visited = np.zeros(len(tile_ids), bool)
    while len(pending):
        tile_offsets = run_offsets(tile_ids[pending])
        visited_first_key = (
            np.arange(len(pending))
            + len(pending) * ~visited[component_indices[pending]]
        )
        probes = np.minimum.reduceat(visited_first_key, tile_offsets[:-1]) % len(
            pending
        )
        visited[component_indices[pending[probes]]] = True

        pairs = np.array([np.repeat(pending[probes], np.diff(tile_offsets)), pending])
        pairs = pairs.compress(~visited[component_indices[pending]], axis=1)
        edges = pairs.compress(is_linked(*pairs), axis=1)
        visited[component_indices[edges[1]]] = True
        yield edges

        still_pending = np.repeat(
            ~np.logical_and.reduceat(
                visited[component_indices[pending]], tile_offsets[:-1]
            ),
            np.diff(tile_offsets),
        )
        still_pending[probes] = False
        pending = pending[still_pending]
