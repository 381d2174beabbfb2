"""Queries that run the ingestion jobs on the tables of a data folder, writing to fresh scratch targets."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.landing.bulk_copy import copy_plays, get_rejects_table_name
from tallyhouse.plans.landing.delivery import Delivery
from tallyhouse.plans.landing.inference import infer_column_types
from tallyhouse.plans.landing.parsing import explode_records, unreadable_files
from tallyhouse.plans.landing.publishing import send_table
from tallyhouse.plans.landing.store import ItemStore, load_files, load_latest_file
from tallyhouse.scratch import checkpoint, create_scratch_folder
from tallyhouse.sources.batches import BATCH_SIZE, ItemLog
from tallyhouse.sources.folders import FILE_KEY_COLUMNS
from tallyhouse.sources.tables import read_table

log = logging.getLogger(__name__)


def _read_delivery(spark: SparkSession, data_dir: str) -> Delivery:
    return Delivery.from_table(read_table(spark, data_dir, "landing_files"))


def _copy_into_new_table(spark: SparkSession, data_dir: str, source_folder: str) -> str:
    table = f"plays_{uuid.uuid4().hex}"
    play_files = _read_delivery(spark, data_dir).where(
        F.col("object_key").startswith(source_folder)
    )
    copy_plays(play_files, table, create_scratch_folder(spark, "plays"))
    return table


def landing_files_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every data file into a keyed store and return the stored attributes."""
    store = ItemStore(spark, create_scratch_folder(spark, "items"))
    load_files(_read_delivery(spark, data_dir), store)
    return store.attributes()


def newest_file_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the latest data file into a keyed store and return the stored attributes."""
    store = ItemStore(spark, create_scratch_folder(spark, "items"))
    load_latest_file(_read_delivery(spark, data_dir), store)
    return store.attributes()


def contacts_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the typed contacts table into a keyed store and return the stored attributes as strings."""
    store = ItemStore(spark, create_scratch_folder(spark, "items"))
    store.put(read_table(spark, data_dir, "bank_contacts"), "contact_id")
    return store.attributes().drop("object_key")


def songs_batched_store(
    spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Write the song catalogue to a keyed store in batches, log the item count and return the stored attributes."""
    store = ItemLog(spark, create_scratch_folder(spark, "items"))
    with store.writing() as writer_factory:
        send_table(
            read_table(spark, data_dir, "songs"), "songs", writer_factory, batch_size
        )
    items = checkpoint(store.read())
    log.info("The store holds %d items", items.count())
    return items.select(
        "id", F.explode("attributes").alias("attribute_name", "attribute_value")
    )


def unreadable_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data files that a load would skip, each with its ``problem``."""
    return unreadable_files(
        checkpoint(
            _read_delivery(spark, data_dir).parse().select(*FILE_KEY_COLUMNS, "problem")
        )
    )


def plays_bulk_copy(
    spark: SparkSession, data_dir: str, source_folder: str = "plays/"
) -> DataFrame:
    """Bulk copy the delivered play files into a typed table and return it."""
    return spark.table(_copy_into_new_table(spark, data_dir, source_folder))


def rejected_play_lines(
    spark: SparkSession, data_dir: str, source_folder: str = "plays/"
) -> DataFrame:
    """Bulk copy the play files and return the rejected lines, each with its source file and reason."""
    return spark.table(
        get_rejects_table_name(_copy_into_new_table(spark, data_dir, source_folder))
    )


def landing_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns found in each folder's files, with their inferred types."""
    return infer_column_types(explode_records(_read_delivery(spark, data_dir).parse()))
