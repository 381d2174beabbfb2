"""Command-line entry points of the jobs."""

import importlib
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.aircraft.backlog import (
    backlog_by_month,
    backlog_by_year,
    monthly_backlog,
    read_order_book,
)
from tallyhouse.plans.campaign.features import open_feature_tables, prepare_features
from tallyhouse.plans.education.loading import load_datasets, build_load_summary
from tallyhouse.plans.landing.bulk_copy import copy_plays
from tallyhouse.plans.landing.delivery import Delivery
from tallyhouse.plans.landing.publishing import send_table
from tallyhouse.plans.landing.store import ItemStore, load_files, load_latest_file
from tallyhouse.plans.music.export import export_analytics
from tallyhouse.plans.music.kpi import publish_and_store_kpi, publish_kpi
from tallyhouse.plans.search.song_index import load_songs
from tallyhouse.plans.web.crawl import Crawl, LivePages, RecordedPages
from tallyhouse.plans.web.fetches import REQUESTS_PER_MINUTE, Fetcher
from tallyhouse.plans.web.metadata import pages_from_fetches
from tallyhouse.plans.web.page_tables import PageTables, load_html_folder, load_metadata
from tallyhouse.plans.web.site import Site
from tallyhouse.session import build_session
from tallyhouse.sources.batches import BATCH_SIZE, ItemLog
from tallyhouse.sources.exports import CsvExport
from tallyhouse.sources.http import WebClient
from tallyhouse.sources.relational import Database
from tallyhouse.streaming.ingest import FolderWatch


def _genre_kpi(spark: SparkSession, args: Namespace) -> None:
    """Publish play count and mean track length per genre and day, and optionally load them into a key-value store."""
    if args.store:
        publish_and_store_kpi(spark, args.plays, args.songs, args.output, args.store)
    else:
        publish_kpi(spark, args.plays, args.songs, args.output)


def _music_analytics(spark: SparkSession, args: Namespace) -> DataFrame:
    """Profile, clean and summarise songs, plays and listeners into six CSV outputs."""
    as_of = args.as_of or datetime.now(UTC).replace(tzinfo=None)
    return export_analytics(
        spark, args.songs, args.plays, args.listeners, args.output, as_of
    ).summary()


def _index_songs(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append the song catalogue to a JSON document store."""
    return load_songs(spark, args.songs, args.store)


def _load_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load all data files, the latest file, or a named file from a landing directory into a key-value store."""
    delivery = Delivery.from_folder(spark, args.folder)
    store = ItemStore(spark, args.store)
    if args.newest:
        load_latest_file(delivery, store)
    else:
        load_files(delivery, store, args.file)
    return store.unreadable_files.read()


def _run_watcher(watcher: FolderWatch, trigger_interval: str | None) -> None:
    if trigger_interval:
        watcher.start(trigger_interval).awaitTermination()
    else:
        watcher.poll()


def _watch_files(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load new files from a landing directory into a key-value store."""
    store = ItemStore(spark, args.store)
    _run_watcher(
        FolderWatch.for_data_files(spark, args.folder, store, f"{args.store}/watch"),
        args.every,
    )


def _send_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Batch-write the rows of a Parquet table to a key-value store as numbered items with string values."""
    store = ItemLog(spark, args.store)
    with store.writing() as connect:
        send_table(spark.read.parquet(args.table), args.name, connect, args.batch_size)
    return store.read().groupBy().count()


def _copy_plays(spark: SparkSession, args: Namespace) -> None:
    """Bulk-append the play files in a directory to a typed table, quarantining malformed records."""
    copy_plays(
        Delivery.from_folder(spark, args.folder),
        args.table,
        args.location,
        args.recreate,
    )


def _crawl(spark: SparkSession, args: Namespace) -> DataFrame:
    """Crawl a wiki from a start page, over HTTP or by replaying a table of recorded fetches."""
    site = Site(args.prefix, args.start_url)
    if args.fetches:
        page_source = RecordedPages(spark.read.parquet(args.fetches), site)
    else:
        client = WebClient(requests_per_minute=args.requests_per_minute)
        page_source = LivePages(Fetcher(spark, f"{args.state}/fetches", client), site)
    return Crawl(spark, args.state).run(page_source).groupBy("outcome").count()


def _page_metadata(spark: SparkSession, args: Namespace) -> None:
    """Load new pages into the page and category tables, and optionally into a relational database."""
    lines = (
        args.jdbc_properties.read_text().splitlines() if args.jdbc_properties else []
    )
    properties = dict(line.split("=", 1) for line in lines if "=" in line)
    database = Database(args.jdbc_url, properties) if args.jdbc_url else None
    if args.fetches:
        load_metadata(
            pages_from_fetches(spark.read.parquet(args.fetches)), args.target, database
        )
    else:
        load_html_folder(spark, args.html_folder, args.target, database)


def _watch_pages(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load new HTML files from a directory into the page and category tables."""
    tables = PageTables(spark, args.target)
    _run_watcher(
        FolderWatch.for_pages(spark, args.html_folder, tables, f"{args.target}/watch"),
        args.every,
    )


def _campaign_features(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the numeric campaign feature table and its codebook, and report the imputed values."""
    tables = open_feature_tables(spark, args.output)
    prepare_features(spark.read.parquet(args.contacts), tables)
    return tables.read("fills")


def _education(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the education CSV files as views, then summarise them or run a SQL statement on them."""
    datasets = load_datasets(spark, args.folder)
    return spark.sql(args.sql) if args.sql else build_load_summary(spark, datasets)


def _backlog(spark: SparkSession, args: Namespace) -> None:
    """Export the monthly aircraft backlog of an order book as a time series and two pivot tables."""
    order_book = read_order_book(spark, args.orders)
    report_builders = {
        "monthly": monthly_backlog,
        "by_year": backlog_by_year,
        "by_month": backlog_by_month,
    }
    CsvExport(spark, args.output).write(
        {name: build(order_book) for name, build in report_builders.items()}
    )


def _query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run one query, such as music.track_stats, on a directory of Parquet tables."""
    domain, _, query_name = args.name.partition(".")
    package = (
        "tallyhouse.streaming"
        if domain == "streaming"
        else f"tallyhouse.plans.{domain}"
    )
    result = getattr(importlib.import_module(f"{package}.queries"), query_name)(
        spark, args.data
    )
    if not args.output:
        return result
    result.write.parquet(args.output)
    return None


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallyhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="JOB")

    def add_job(
        handler: Callable, *required_options: str, csv_inputs: Sequence[str] = ()
    ) -> ArgumentParser:
        job = commands.add_parser(
            handler.__name__.strip("_").replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        job.set_defaults(run=handler)
        for option in csv_inputs:
            job.add_argument(option, required=True, nargs="+", metavar="CSV")
        for option in required_options:
            job.add_argument(option, required=True)
        return job

    job = add_job(_genre_kpi, "--output", csv_inputs=["--plays", "--songs"])
    job.add_argument("--store", help="folder of the keyed store")

    job = add_job(
        _music_analytics, "--output", csv_inputs=["--songs", "--plays", "--listeners"]
    )
    job.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="the time that account ages count to; default now",
    )

    add_job(_index_songs, "--store", csv_inputs=["--songs"])

    source_group = add_job(
        _load_files, "--folder", "--store"
    ).add_mutually_exclusive_group()
    source_group.add_argument("--file", help="path of one file, relative to the folder")
    source_group.add_argument("--newest", action="store_true")

    job = add_job(_send_table, "--table", "--name", "--store")
    job.add_argument("--batch-size", type=int, default=BATCH_SIZE)

    job = add_job(_copy_plays, "--folder", "--table")
    job.add_argument(
        "--location", help="folder for the files of new tables; default the warehouse"
    )
    job.add_argument("--recreate", action="store_true", help="drop the table first")

    job = add_job(_crawl, "--prefix", "--start-url", "--state")
    job.add_argument(
        "--fetches", help="Parquet table of recorded fetches to use instead of HTTP"
    )
    job.add_argument("--requests-per-minute", type=float, default=REQUESTS_PER_MINUTE)

    job = add_job(_page_metadata, "--target")
    source_group = job.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--fetches", help="Parquet table of fetches")
    source_group.add_argument("--html-folder", help="folder of .html files")
    job.add_argument("--jdbc-url")
    job.add_argument(
        "--jdbc-properties",
        type=Path,
        help="file of name=value lines, such as user and password",
    )

    for job in (
        add_job(_watch_files, "--folder", "--store"),
        add_job(_watch_pages, "--html-folder", "--target"),
    ):
        job.add_argument(
            "--every", help='keep running at this interval, such as "1 minute"'
        )

    add_job(_campaign_features, "--contacts", "--output")

    job = add_job(_education, "--folder")
    job.add_argument("--sql")

    add_job(_backlog, "--output", csv_inputs=["--orders"])

    job = add_job(_query, "--data")
    job.add_argument("name", metavar="DOMAIN.QUERY")
    job.add_argument(
        "--output",
        help="new folder for the result as Parquet; default is to show the first rows",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    result = args.run(SparkSession.getActiveSession() or build_session(), args)
    if result is not None:
        result.show(truncate=60)
