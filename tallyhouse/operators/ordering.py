"""Global row numbers, running totals and top-N rows.

A window over a whole table or a hot key runs in a single task. These operators instead range-partition the rows into
slices of similar size, sum each slice independently, and offset it by the totals of the preceding slices.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tallyhouse.functions.aggregates import total
from tallyhouse.scratch import checkpoint

SLICE_COLUMN = "_slice"

SortOrder = Sequence[str | Column]

# monotonically_increasing_id stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = 2**33 - 1


def range_partition(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition ``df`` by ``order_by`` and add the partition ID as ``SLICE_COLUMN``.

    Partition boundaries are sampled, so checkpoint the result before reading it more than once.
    """
    # Break ties by source partition ID so that large runs of duplicates can also be split across partitions.
    range_keys = [*order_by, "_origin"]
    partitioned_df = df.withColumn(
        "_origin", F.spark_partition_id()
    ).repartitionByRange(*range_keys)
    return partitioned_df.drop("_origin").withColumn(
        SLICE_COLUMN, F.spark_partition_id()
    )


def with_row_number(
    df: DataFrame, output_column: str, order_by: SortOrder = (), first: int = 1
) -> DataFrame:
    """Add consecutive row numbers starting at ``first``.

    Without ``order_by``, the order is arbitrary and the rows are not shuffled.
    """
    if order_by:
        sliced_df = range_partition(df, order_by).sortWithinPartitions(*order_by)
    else:
        sliced_df = df.withColumn(SLICE_COLUMN, F.spark_partition_id())
    sliced_df = checkpoint(
        sliced_df.withColumn(
            output_column, F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
        )
    )
    offset = _compute_slice_offsets(sliced_df, {output_column: F.count("*")})[
        output_column
    ]
    return sliced_df.withColumn(
        output_column, F.col(output_column) + offset + first
    ).drop(SLICE_COLUMN)


def running_totals(
    df: DataFrame,
    order_by: SortOrder,
    amounts: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a running total per group for each named amount, including the current row.

    Null amounts count as 0, and the amount ``lit(1)`` gives a row number. Ties in ``order_by`` are broken
    arbitrarily. Without group keys, the rows are shuffled only once.
    """
    if by:
        return _running_totals_over_slices(
            checkpoint(range_partition(df, [*by, *order_by])), order_by, amounts, by
        ).drop(SLICE_COLUMN)
    sliced_df = checkpoint(
        range_partition(df, order_by).sortWithinPartitions(*order_by)
    )
    sum_exprs = {name: total(amount) for name, amount in amounts.items()}
    offsets = _compute_slice_offsets(sliced_df, sum_exprs)
    sum_schema = sliced_df.agg(*sum_exprs.values()).schema
    totals = {
        name: offsets[name] + _partition_running_sum(amounts[name], field.dataType)
        for name, field in zip(sum_exprs, sum_schema)
    }
    return sliced_df.withColumns(totals).drop(SLICE_COLUMN)


def _partition_running_sum(amount: Column, sum_type: DataType) -> Column:
    """Compute a running sum within each partition, avoiding the extra shuffle that a window would require."""

    def accumulate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        offset = 0
        for batch in batches:
            running_sums = offset + np.cumsum(batch.to_numpy(zero_copy_only=False))
            offset = running_sums[-1]
            yield pa.array(running_sums, batch.type)

    # Mark the UDF as nondeterministic to prevent later filters from being pushed down past it.
    running_sum_udf = F.arrow_udf(accumulate_batches, sum_type).asNondeterministic()
    return running_sum_udf(F.coalesce(amount, F.lit(0)).cast(sum_type))


def _running_totals_over_slices(
    sliced_df: DataFrame,
    order_by: SortOrder,
    amounts: Mapping[str, Column],
    by: Sequence[str],
) -> DataFrame:
    """Compute :func:`running_totals` for groups already split into slices ordered by ``SLICE_COLUMN``."""
    sum_exprs = {name: total(amount) for name, amount in amounts.items()}
    # The join key is also the window partition key, so both share one shuffle.
    joined_df = sliced_df.withColumn("_piece", F.struct(*by, SLICE_COLUMN)).join(
        _compute_group_slice_offsets(sliced_df, by, sum_exprs), "_piece"
    )
    running_window = (
        Window.partitionBy("_piece")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.col("_before")[name]
        + F.coalesce(F.sum(amount).over(running_window), F.lit(0))
        for name, amount in amounts.items()
    }
    return joined_df.withColumns(totals).drop("_piece", "_before")


def _compute_slice_offsets(
    sliced_df: DataFrame, sum_exprs: Mapping[str, Column]
) -> dict[str, Column]:
    """Compute each named sum over all preceding slices. Collects one row per slice to the driver."""
    totals_df = sliced_df.groupBy(SLICE_COLUMN).agg(
        *(expr.alias(name) for name, expr in sum_exprs.items())
    )
    rows_by_slice = {row[SLICE_COLUMN]: row for row in totals_df.collect()}
    offsets = {}
    for name in sum_exprs:
        totals = [
            rows_by_slice[i][name] if i in rows_by_slice else 0
            for i in range(max(rows_by_slice, default=0))
        ]
        # Use a single string literal, because a list literal is sent to the JVM one element at a time.
        offset_array = F.split(
            F.lit(",".join(map(str, accumulate(totals, initial=0)))), ","
        )
        offsets[name] = offset_array.cast(
            f"array<{totals_df.schema[name].dataType.simpleString()}>"
        )[F.col(SLICE_COLUMN)]
    return offsets


def _compute_group_slice_offsets(
    sliced_df: DataFrame, by: Sequence[str], sum_exprs: Mapping[str, Column]
) -> DataFrame:
    """Return one row per group and slice with the group's totals over all preceding slices."""
    totals_df = sliced_df.groupBy(*by, SLICE_COLUMN).agg(
        *(expr.alias(name) for name, expr in sum_exprs.items())
    )
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = [
        F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(name)
        for name in sum_exprs
    ]
    return totals_df.select(
        F.struct(*by, SLICE_COLUMN).alias("_piece"), F.struct(*offsets).alias("_before")
    )


def top_rows(df: DataFrame, order_by: SortOrder, n: int, rank_column: str) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, numbered from 1. Each task emits only its local top ``n``."""
    top_df = df.orderBy(*order_by).limit(n).coalesce(1).sortWithinPartitions(*order_by)
    return top_df.select(
        (F.monotonically_increasing_id() + 1).cast("int").alias(rank_column), "*"
    )


def sample_rows(
    df: DataFrame, unique_key: Sequence[str], n: int, seed: int
) -> DataFrame:
    """Sample ``n`` rows without replacement.

    The sample depends only on ``seed`` and ``unique_key``, not on row order or partitioning.
    """
    return df.orderBy(F.xxhash64(F.lit(seed), *unique_key), *unique_key).limit(n)
