"""Ingestion jobs that load files and pages from a stream or a watched folder."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.parallelism import ensure_min_partitions
from tallyhouse.plans.landing.delivery import Delivery, is_data_file
from tallyhouse.plans.landing.store import ItemStore
from tallyhouse.plans.web.metadata import first_versions
from tallyhouse.plans.web.page_tables import PageTables
from tallyhouse.scratch import materialize
from tallyhouse.sources.durable import TableSet
from tallyhouse.sources.folders import LISTING_SCHEMA, Folder
from tallyhouse.streaming.runner import for_each_batch


def ingest_files(
    files: DataFrame,
    store: ItemStore,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert each incoming data file into ``store``. The result is independent of arrival order."""
    return for_each_batch(
        files,
        lambda batch, label: store.load(Delivery.from_table(batch), label),
        checkpoint_dir,
        trigger_interval,
    )


def ingest_pages(
    pages: DataFrame,
    tables: PageTables,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Insert the first version of each URL into ``tables``. Existing pages are skipped, so replays are idempotent."""

    def add_new_pages(batch: DataFrame, _label: str) -> None:
        tables.load(ensure_min_partitions(batch), first_versions)

    return for_each_batch(pages, add_new_pages, checkpoint_dir, trigger_interval)


class FolderWatch:
    """Passes a folder's new and modified files to ``load_fn`` and tracks loaded files in the ``state`` folder.

    Only file listings are compared, so files may have any size and name. Files are marked as loaded only after
    ``load_fn`` returns, so it must be idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        state: str,
        load_fn: Callable[[Folder], object],
        recursive: bool = True,
    ):
        self.spark = spark
        self._list = lambda: Folder.list(spark, folder, recursive)
        self._load = load_fn
        self._state = state
        self._loaded = TableSet(spark, f"{state}/loaded", {"files": LISTING_SCHEMA})

    @classmethod
    def for_data_files(
        cls, spark: SparkSession, folder: str, store: ItemStore, state: str
    ) -> "FolderWatch":
        return cls(
            spark,
            folder,
            state,
            lambda files: store.load(Delivery(files.where(is_data_file()))),
        )

    @classmethod
    def for_pages(
        cls, spark: SparkSession, folder: str, tables: PageTables, state: str
    ) -> "FolderWatch":
        return cls(spark, folder, state, tables.load_files, recursive=False)

    def poll(self) -> None:
        """Load files added or modified since the last poll."""
        folder = self._list()
        pending_files = materialize(
            folder.listing.join(
                self._loaded.read("files"), folder.listing.columns, "left_anti"
            )
        )
        if not pending_files.isEmpty():
            self._load(Folder(folder.uri, pending_files))
            self._loaded.append({"files": pending_files})

    def start(self, trigger_interval: str) -> StreamingQuery:
        """Poll at an interval such as ``"1 minute"`` until the returned query is stopped."""
        ticks = self.spark.readStream.format("rate").load()
        return for_each_batch(
            ticks,
            lambda _batch, _label: self.poll(),
            f"{self._state}/ticks",
            trigger_interval,
        )
