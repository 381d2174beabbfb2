"""Batched writes of a table with no primary key to a keyed store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.nested import to_string_map
from tallyhouse.operators.cleaning import without_nan
from tallyhouse.operators.ordering import with_row_number
from tallyhouse.sources.batches import BATCH_SIZE, WriterFactory, write_in_batches


def to_numbered_items(df: DataFrame, id_prefix: str) -> DataFrame:
    """Convert each row to an item with an ``attributes`` map and an ``id`` of ``<id_prefix>_<0-based row number>``.

    Rows are sorted by all columns, missing values last, so the ids do not depend on the input order.
    """
    numbered_df = with_row_number(
        without_nan(df), "_position", [F.asc_nulls_last(c) for c in df.columns], first=0
    )
    item_id = F.concat_ws("_", F.lit(id_prefix), "_position")
    return numbered_df.select(
        item_id.alias("id"), to_string_map(df.schema).alias("attributes")
    )


def send_table(
    df: DataFrame,
    id_prefix: str,
    writer_factory: WriterFactory,
    batch_size: int = BATCH_SIZE,
) -> None:
    """Write the output of :func:`to_numbered_items` in batches, using one writer from ``writer_factory`` per task."""
    write_in_batches(to_numbered_items(df, id_prefix), writer_factory, batch_size)
