"""The page, category and page-category tables, and the job that loads them."""

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_clock_time
from tallyhouse.operators.constraints import (
    MaxLength,
    ForeignKey,
    Unique,
    audit_constraints,
    cascade_delete,
    enforce_constraints,
)
from tallyhouse.operators.groups import join_groups
from tallyhouse.operators.ordering import with_row_number
from tallyhouse.operators.skew import join_lookup
from tallyhouse.plans.web.metadata import (
    VERSION_KEY,
    latest_versions,
    page_metadata,
    read_saved_pages,
)
from tallyhouse.plans.web.site import WIKI_LAYOUT, PageLayout
from tallyhouse.scratch import materialize
from tallyhouse.session import run_concurrently
from tallyhouse.sources.durable import TableSet
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.relational import Database, Table

log = logging.getLogger(__name__)

SCHEMAS = {
    "pages": (
        "page_id bigint, url string, fetch_id bigint, headline string, category_count int, "
        "internal_links_count int, word_count int, file_size_bytes bigint, last_modified timestamp_ntz, "
        "processed_at timestamp_ntz"
    ),
    "categories": "category_id bigint, category_name string, first_load int",
    "page_categories": "page_id bigint, category_id bigint",
    "quarantine": "url string, reason string, value string",
    # High-water marks of the assigned IDs, so the ID of a deleted row is never reused.
    "loads": "load_no int, last_page_id bigint, last_category_id bigint",
}

REFERENCES = {
    "link_page_reference": ForeignKey("page_categories", "page_id", "pages"),
    "link_category_reference": ForeignKey(
        "page_categories", "category_id", "categories"
    ),
}
RULES = {
    "page_key": Unique("pages", ["page_id"]),
    "page_url": Unique("pages", ["url"]),
    "category_key": Unique("categories", ["category_id"]),
    "category_name": Unique("categories", ["category_name"]),
    "link_key": Unique("page_categories", ["page_id", "category_id"]),
    **REFERENCES,
}


@dataclass(frozen=True)
class ColumnLimits:
    """Maximum column lengths in the relational schema, in characters."""

    url: int = 768
    headline: int = 512
    category_name: int = 255


RELATIONAL_LIMITS = ColumnLimits()
NO_LIMITS = ColumnLimits(2**31 - 1, 2**31 - 1, 2**31 - 1)


class PageTables:
    """The page tables stored in ``folder``. Loads and deletes are atomic across all tables."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        limits: ColumnLimits = RELATIONAL_LIMITS,
        layout: PageLayout = WIKI_LAYOUT,
    ):
        self.spark = spark
        self.limits = limits
        self.layout = layout
        self._tables = TableSet(spark, folder, SCHEMAS)

    def read(self, table: str) -> DataFrame:
        return self._tables.read(table)

    def related_tables(self) -> dict[str, DataFrame]:
        """Return the three tables constrained by :data:`RULES`."""
        return {
            table: self.read(table)
            for table in ("pages", "categories", "page_categories")
        }

    def category_sizes(self) -> DataFrame:
        """Return every category with its ``page_count``, which may be 0."""
        page_counts = (
            self.read("page_categories")
            .groupBy("category_id")
            .agg(F.count("*").alias("page_count"))
        )
        return (
            self.read("categories")
            .join(page_counts, "category_id", "left")
            .fillna(0, ["page_count"])
        )

    def audit_arrivals(self, pages: DataFrame) -> DataFrame:
        """Report constraint violations in the incoming ``pages``, before deduplication and quarantining."""
        parsed = materialize(
            page_metadata(pages, self.layout).select("url", "headline", "categories")
        )
        tables = {
            "pages": parsed,
            "mentions": parsed.select(F.explode("categories").alias("category_name")),
        }
        constraints = {
            "arriving_url": Unique("pages", ["url"]),
            "arriving_url_width": MaxLength("pages", "url", self.limits.url),
            "arriving_headline_width": MaxLength(
                "pages", "headline", self.limits.headline
            ),
            "arriving_category_width": MaxLength(
                "mentions", "category_name", self.limits.category_name
            ),
        }
        return audit_constraints(tables, constraints)

    def load(
        self,
        pages: DataFrame,
        select_version: Callable[[DataFrame], DataFrame] = latest_versions,
    ) -> DataFrame:
        """Insert the pages with new URLs and return their metadata, including that of quarantined pages.

        The load is idempotent: already loaded pages and superseded versions are skipped without parsing, and existing
        rows are never updated. A page that is unreadable or exceeds a column limit is quarantined. If a category name
        is too long, only the name is quarantined and the page is loaded without it.
        """
        # Select versions without reading the HTML, so it is shuffled only if the new keys are too large to broadcast.
        new_keys = select_version(pages.select(*VERSION_KEY)).join(
            self.read("pages"), "url", "left_anti"
        )
        return self._add(
            join_groups(pages, new_keys, VERSION_KEY, "left_semi"), select_version
        )

    def load_files(self, files: Folder) -> DataFrame:
        """:meth:`load` a folder's ``.html`` files, using file names as URLs. Already loaded files are not opened."""
        loaded_keys = self.read("pages").select(F.col("url").alias("object_key"))
        new_files = Folder(
            files.uri,
            materialize(files.listing.join(loaded_keys, "object_key", "left_anti")),
        )
        return self._add(read_saved_pages(new_files), latest_versions)

    def _add(
        self, new_pages: DataFrame, select_version: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        metadata = materialize(select_version(page_metadata(new_pages, self.layout)))
        valid_pages, mentions, rejected = self._screen(metadata)
        rows_by_table = self._new_rows(valid_pages, mentions)
        newly_rejected = join_groups(
            rejected, self.read("quarantine"), rejected.columns, "left_anti"
        )
        if rows_by_table or not newly_rejected.isEmpty():
            self._tables.append({**rows_by_table, "quarantine": newly_rejected})
        return metadata

    def _new_rows(self, pages: DataFrame, mentions: DataFrame) -> dict[str, DataFrame]:
        """Build the rows to append to each table. Categories are looked up by name and created if missing."""
        load_no, last_page_id, last_category_id = self.read("loads").orderBy(
            F.desc("load_no")
        ).first() or (0, 0, 0)
        existing_categories = self.read("categories")
        names = (
            mentions.select("category_name")
            .distinct()
            .join(existing_categories, "category_name", "left")
        )
        new_names = names.where(F.col("category_id").isNull()).withColumn(
            "first_load", F.lit(load_no + 1)
        )
        (new_pages, page_count), (new_categories, category_count) = run_concurrently(
            self.spark,
            [
                lambda: _assign_ids(pages.drop("categories"), "page_id", last_page_id),
                lambda: _assign_ids(new_names, "category_id", last_category_id),
            ],
        )
        log.info("Found %d new pages and %d new categories", page_count, category_count)
        if not page_count:
            return {}
        links = join_lookup(
            mentions, existing_categories.unionByName(new_categories), "category_name"
        )
        high_water_marks = (
            load_no + 1,
            last_page_id + page_count,
            last_category_id + category_count,
        )
        return {
            "pages": new_pages.withColumn(
                "processed_at", utc_clock_time(F.current_timestamp())
            ),
            "categories": new_categories,
            "page_categories": links.join(new_pages, "url"),
            "loads": self.spark.range(1)
            .select(*map(F.lit, high_water_marks))
            .toDF(*self._tables.schemas["loads"].names),
        }

    def _screen(self, metadata: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Split ``metadata`` into valid pages, their distinct valid category names, and rows to quarantine."""
        reason = (
            F.when(F.col("headline").isNull(), "unreadable page")
            .when(F.col("categories").isNull(), "too many unclosed category links")
            .when(F.length("url") > self.limits.url, "url too long")
            .when(F.length("headline") > self.limits.headline, "headline too long")
        )
        valid_pages = metadata.where(reason.isNull())
        invalid_pages = metadata.where(reason.isNotNull()).select(
            "url", reason, "headline"
        )

        mentions = valid_pages.select(
            "url", F.explode(F.array_distinct("categories")).alias("category_name")
        )
        within_limit = F.length("category_name") <= self.limits.category_name
        invalid_names = mentions.where(~within_limit).select(
            "url", F.lit("category name too long"), "category_name"
        )
        return (
            valid_pages,
            mentions.where(within_limit),
            invalid_pages.union(invalid_names).toDF("url", "reason", "value"),
        )

    def delete_pages(self, urls: DataFrame) -> None:
        """Delete pages by ``url``, cascading to their page-category links. Categories are kept."""
        self._delete("pages", urls.select("url"))

    def delete_categories(self, names: DataFrame) -> None:
        """Delete categories by ``category_name``, cascading to their page-category links. Pages are kept."""
        self._delete("categories", names.select("category_name"))

    def _delete(self, table: str, delete_keys: DataFrame) -> None:
        self._tables.replace(
            cascade_delete(
                self.related_tables(), REFERENCES, table, materialize(delete_keys)
            )
        )
        enforce_constraints(self.related_tables(), REFERENCES)

    def copy_to(self, database: Database) -> None:
        """Sync these tables, including their keys, to a relational database. A retry completes a partial copy."""
        max_lengths = asdict(self.limits)
        pages = Table("pages", ["page_id"], max_lengths, unique=["url"])
        categories = Table(
            "categories", ["category_id"], max_lengths, unique=["category_name"]
        )
        links = Table(
            "page_categories", ["page_id", "category_id"], parents=[pages, categories]
        )
        for table in (pages, categories, links):
            database.mirror(self.read(table.name), table)


def _assign_ids(df: DataFrame, id_column: str, last_id: int) -> tuple[DataFrame, int]:
    numbered = with_row_number(df, id_column, first=last_id + 1)
    return numbered, numbered.count()


def load_metadata(
    pages: DataFrame,
    folder: str,
    database: Database | None = None,
    layout: PageLayout = WIKI_LAYOUT,
) -> DataFrame:
    """Run the daily metadata job: load new pages into the tables in ``folder`` and, if given, into ``database``."""
    tables = PageTables(pages.sparkSession, folder, layout=layout)
    metadata = tables.load(pages)
    if database is not None:
        tables.copy_to(database)
    return metadata


def load_html_folder(
    spark: SparkSession, html_folder: str, folder: str, database: Database | None = None
) -> DataFrame:
    """Like :func:`load_metadata`, for the top-level ``.html`` files in ``html_folder``, which must exist."""
    tables = PageTables(spark, folder)
    metadata = tables.load_files(Folder.list(spark, html_folder, recursive=False))
    if database is not None:
        tables.copy_to(database)
    return metadata
