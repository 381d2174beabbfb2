"""A keyed store of items with string attributes, and functions to load delivered files into it."""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.dates import utc_clock_time
from tallyhouse.functions.nested import to_string_map
from tallyhouse.plans.landing.delivery import Delivery
from tallyhouse.plans.landing.parsing import explode_records, unreadable_files
from tallyhouse.scratch import materialize
from tallyhouse.session import run_concurrently
from tallyhouse.sources.durable import KeyedTable

log = logging.getLogger(__name__)


class ItemStore:
    """A store of schemaless items keyed by ``id``, which also tracks unreadable files.

    When records share an id, the one from the most recently modified file replaces the whole item, regardless of
    load order. Loading a file is therefore idempotent.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.items = KeyedTable(
            spark,
            f"{root}/items",
            "id string, attributes map<string,string>, "
            "object_key string, last_modified timestamp_ntz, record_no bigint",
            key=["id"],
            version=["last_modified", "object_key", "record_no"],
        )
        self.unreadable_files = KeyedTable(
            spark,
            f"{root}/unreadable_files",
            "object_key string, last_modified timestamp_ntz, problem string",
            key=["object_key", "last_modified"],
        )

    def load(
        self,
        delivery: Delivery,
        label: str | None = None,
        keep_empty_text: bool = False,
        retiring: Column | None = None,
    ) -> None:
        """Upsert the records of all readable data files and track the unreadable files.

        Existing items that match the ``retiring`` condition are deleted in the same commit.
        """
        parsed_df = materialize(delivery.parse(keep_empty_text))
        write_items = (
            self.items.upsert
            if retiring is None
            else partial(self.items.replace_where, retiring)
        )
        run_concurrently(
            parsed_df.sparkSession,
            [
                lambda: write_items(
                    records_to_items(explode_records(parsed_df)), label
                ),
                lambda: self.unreadable_files.upsert(
                    unreadable_files(parsed_df), label, unique_keys=True
                ),
            ],
        )

    def put(self, df: DataFrame, id_column: str) -> None:
        """Upsert rows as items, with values converted to strings and ``last_modified`` set to the current time."""
        items = df.where(F.col(id_column).isNotNull()).select(
            F.col(id_column).alias("id"),
            to_string_map(df.drop(id_column).schema).alias("attributes"),
            F.lit(None).alias("object_key"),
            utc_clock_time(F.current_timestamp()).alias("last_modified"),
            F.lit(0).alias("record_no"),
        )
        self.items.upsert(items)

    def attributes(self) -> DataFrame:
        """Return one row per item and attribute, with its source file."""
        attribute = F.explode("attributes").alias("attribute_name", "attribute_value")
        return self.items.read().select("id", attribute, "object_key")

    def typed(self, schema: str) -> DataFrame:
        """Return one row per item, with the attributes in ``schema`` cast to typed columns."""
        columns = [
            F.col("attributes")[f.name].cast(f.dataType).alias(f.name)
            for f in StructType.fromDDL(schema)
        ]
        return self.items.read().select("id", *columns)


def records_to_items(records: DataFrame) -> DataFrame:
    """Convert records to items keyed by their ``id`` field, or by file stem and record number if there is none.

    Records with a null ``id`` field are dropped.
    """
    stem = F.substring_index(F.substring_index("object_key", "/", -1), ".", 1)
    source_id = F.col("fields")["id"]
    generated_id = F.concat_ws("_", stem, "record_no")
    items = records.withColumns(
        {
            "id": F.when(F.map_contains_key("fields", "id"), source_id).otherwise(
                generated_id
            ),
            "attributes": F.map_filter("fields", lambda name, _: name != "id"),
        }
    )
    return items.where(F.col("id").isNotNull()).drop("fields")


def load_files(
    delivery: Delivery,
    store: ItemStore,
    object_key: str | None = None,
    keep_empty_text: bool = False,
) -> int:
    """Load all data files, or only ``object_key`` if given, and return the store's total item count."""
    selected_files = (
        delivery
        if object_key is None
        else delivery.where(F.col("object_key") == object_key)
    )
    store.load(selected_files, keep_empty_text=keep_empty_text)
    item_count = store.items.count()
    unreadable_count = store.unreadable_files.count()
    log.info(
        "The store holds %d items and lists %d unreadable files",
        item_count,
        unreadable_count,
    )
    return item_count


def load_latest_file(
    delivery: Delivery, store: ItemStore, keep_empty_text: bool = False
) -> str | None:
    """Load only the latest data file and return its key, or ``None`` if there is no data file."""
    latest_key = delivery.newest()
    if latest_key is None:
        log.warning("There is no data file to load")
    else:
        log.info("The newest data file is %s", latest_key)
        load_files(delivery, store, latest_key, keep_empty_text)
    return latest_key
