"""Self-joins for reports that list pairs of rows sharing a key but differing in a column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.groups import join_groups
from tallyhouse.operators.parallelism import get_shuffle_partitions
from tallyhouse.scratch import checkpoint

ROWS_PER_TILE = 1_000


def differing_pairs(
    df: DataFrame,
    keys: Sequence[str],
    compare_column: str,
    rows_per_tile: int = ROWS_PER_TILE,
) -> DataFrame:
    """Return all ordered row pairs with equal ``keys`` and different non-null values in ``compare_column``.

    The two rows are returned as structs ``a`` and ``b``. Rows are deduplicated before the self-join and the pairs
    replicated afterwards. Groups with only one distinct value are filtered out before the join, and large groups
    are split into a grid of tiles that are joined in separate tasks.
    """
    payload = F.struct(*(name for name in df.columns if name not in keys))
    non_null_df = df.where(F.col(compare_column).isNotNull())
    has_multiple_values = (F.min(compare_column) < F.max(compare_column)).alias(
        "_varies"
    )
    candidate_keys = (
        non_null_df.groupBy(*keys)
        .agg(has_multiple_values)
        .where("_varies")
        .select(*keys)
    )
    candidates = join_groups(non_null_df, candidate_keys, keys, "left_semi")
    distinct_df = checkpoint(
        candidates.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    )
    tile_counts = distinct_df.groupBy(*keys).agg(
        F.ceil(F.count("*") / rows_per_tile).alias("_tiles")
    )
    with_tiles_df = join_groups(distinct_df, tile_counts, keys)

    def build_join_side(alias: str, other_alias: str) -> DataFrame:
        return with_tiles_df.select(
            *keys,
            payload.alias(alias),
            F.col("_copies").alias(f"_copies_{alias}"),
            F.pmod(F.xxhash64(payload), "_tiles").alias(f"_tile_{alias}"),
            F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1)).alias(
                f"_tile_{other_alias}"
            ),
        )

    # Force a sort-merge join: a broadcast join would leave all of a row's tiles in the task that exploded them.
    pairs = build_join_side("a", "b").join(
        build_join_side("b", "a").hint("merge"), [*keys, "_tile_a", "_tile_b"]
    )
    differing_df = pairs.where(F.col("a")[compare_column] != F.col("b")[compare_column])
    return repeat_rows(differing_df, F.col("_copies_a") * F.col("_copies_b")).select(
        *keys, "a", "b"
    )


def repeat_rows(
    df: DataFrame, num_copies: Column, per_task: int = 100_000
) -> DataFrame:
    """Repeat each row ``num_copies`` times. Large counts are chunked and distributed across tasks before exploding."""
    counted_df = df.withColumn("_times", num_copies).where(F.col("_times") > 0)
    chunks = counted_df.withColumn(
        "_first", F.explode(F.sequence(F.lit(1), "_times", F.lit(per_task)))
    )
    copy_ids = F.sequence(
        "_first", F.least(F.col("_first") + per_task - 1, F.col("_times"))
    )
    return (
        chunks.repartition(get_shuffle_partitions(df))
        .withColumn("_copy", F.explode(copy_ids))
        .select(*df.columns)
    )
