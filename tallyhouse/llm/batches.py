"""Helpers for Spark stages that process bounded-size Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import lengths_to_offsets, run_offsets

MEGABYTE = 2**20

# Schema of the non-zero matrix entries that tasks emit for Spark to sum.
MATRIX_ENTRY_SCHEMA = "position int, value double"

Columns = Mapping[str, np.ndarray | pa.Array | list] | pa.RecordBatch | pa.Table
BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]]


def map_partitions(df: DataFrame, func: BatchTransform, schema: str) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    return df.mapInArrow(_with_output_schema(func, _arrow_schema(df, schema)), schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = MEGABYTE,
) -> DataFrame:
    """Apply ``func`` to batches holding about ``batch_bytes`` in the ``text`` column."""
    return map_partitions(
        df,
        lambda batches: map(func, rebatch_by_text_size(batches, batch_bytes)),
        schema,
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], func: BatchTransform, schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each group."""
    return df.groupBy(*keys).applyInArrow(
        _with_output_schema(func, _arrow_schema(df, schema)), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group of ``left`` and the matching rows of ``right``. Both must be of bounded size."""
    arrow_schema = _arrow_schema(left, schema)

    def wrapper(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return (
            _to_arrow_table(func(left_group, right_group), arrow_schema)
            if len(left_group)
            else arrow_schema.empty_table()
        )

    return (
        left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(wrapper, schema)
    )


def _arrow_schema(df: DataFrame, schema: str) -> pa.Schema:
    use_large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes").lower()
        == "true"
    )
    return to_arrow_schema(
        StructType.fromDDL(schema), prefers_large_types=use_large_types
    )


def _to_arrow_table(columns: Columns, arrow_schema: pa.Schema) -> pa.Table:
    return pa.table({name: columns[name] for name in arrow_schema.names}).cast(
        arrow_schema
    )


def _with_output_schema(func: BatchTransform, arrow_schema: pa.Schema) -> Callable:
    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield from _to_arrow_table(columns, arrow_schema).to_batches()
            # The worker outlives this task, and Arrow's memory pool would otherwise retain the freed memory.
            pa.default_memory_pool().release_unused()

    return wrapper


def slices(
    batch: pa.RecordBatch, sizes: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices whose ``sizes``, excluding the last row, sum to less than ``limit``."""
    for start, end in pairwise(run_offsets(lengths_to_offsets(sizes)[:-1] // limit)):
        yield batch.slice(start, end - start)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = MEGABYTE
) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds about ``batch_bytes`` in the ``text`` column. Individual texts are never split."""
    for batch in batches:
        yield from slices(
            batch, pc.binary_length(batch["text"]).to_numpy(), batch_bytes
        )


def to_byte_buffer(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary column. The column must not contain nulls."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binaries(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the raw bytes of ``values``, split into rows at ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets * np.int64(values.itemsize)),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list column from ``values``, split into rows at ``offsets``."""
    return pa.LargeListArray.from_arrays(offsets, values)


def list_array_to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list column."""
    return lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def matrix_to_entries(matrix: np.ndarray) -> Columns:
    """Return the non-zero entries of a matrix as ``MATRIX_ENTRY_SCHEMA`` rows."""
    positions = np.flatnonzero(matrix)
    return {"position": positions, "value": matrix.ravel()[positions]}


def sum_matrix_entries(entries: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Sum the per-task matrices on the executors, so only one matrix is collected to the driver."""
    sums = entries.groupBy("position").agg(F.sum("value").alias("value")).toArrow()
    matrix = np.zeros(shape)
    matrix.ravel()[sums["position"].to_numpy()] = sums["value"].to_numpy()
    return matrix
