"""CLI smoke tests that run each job on small synthetic input files."""

import shlex

import pytest

from tallyhouse.cli import main
from tallyhouse.plans.landing.store import ItemStore
from tallyhouse.plans.web.page_tables import PageTables
from tallyhouse.plans.web.site import EXAMPLE_WIKI
from tallyhouse.sources.csv_files import write_csv
from tallyhouse.sources.documents import DocumentStore
from tallyhouse.sources.exports import CsvExport
from tallyhouse.sources.tables import read_table
from tests.support.compare import assert_rows


@pytest.fixture
def tiny_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture
def as_csv(spark, tiny_dir, tmp_path):
    def write(name: str) -> str:
        write_csv(read_table(spark, tiny_dir, name), f"{tmp_path}/{name}.csv")
        return f"{tmp_path}/{name}.csv"

    return write


@pytest.fixture
def run(spark, capsys):
    def run_command(command: str) -> str:
        main(shlex.split(command))
        return capsys.readouterr().out

    return run_command


def test_music_jobs(spark, tmp_path, as_csv, run):
    songs, plays, listeners = map(as_csv, ("songs", "song_streams", "listeners"))
    run(
        f"genre-kpi --plays {plays} --songs {songs} --output {tmp_path}/kpi --store {tmp_path}/store"
    )
    (kpi_path,) = tmp_path.glob("kpi/*/genre_kpi.csv")
    assert (
        ItemStore(spark, f"{tmp_path}/store").items.count()
        == len(kpi_path.read_text().splitlines()) - 1
    )

    stdout = run(
        f"music-analytics --songs {songs} --plays {plays} --listeners {listeners} --output {tmp_path}/out"
    )
    assert "country_analytics" in stdout

    run(f"index-songs --songs {songs} --store {tmp_path}/index")
    assert not DocumentStore(spark, f"{tmp_path}/index").read().isEmpty()


def test_loading_jobs(spark, tmp_path, run):
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop/bad.csv").write_text('user_id,track_id,listen_time\n"')
    for name in ("a", "b"):
        (tmp_path / f"drop/{name}.csv").write_text(
            f"user_id,track_id,listen_time\n1,{name},\n"
        )
        run(f"watch-files --folder {tmp_path}/drop --store {tmp_path}/watched")
    assert_rows(
        ItemStore(spark, f"{tmp_path}/watched").typed("track_id string"),
        [("a_0", "a"), ("b_0", "b")],
    )

    assert "broken quoting" not in run(
        f"load-files --folder {tmp_path}/drop --store {tmp_path}/store --newest"
    )
    assert "broken quoting" in run(
        f"load-files --folder {tmp_path}/drop --store {tmp_path}/store"
    )

    run(
        f"copy-plays --folder {tmp_path}/drop --table cli_plays --location {tmp_path}/tables"
    )
    assert_rows(spark.table("cli_plays"), [(1, "a", None), (1, "b", None)])


def test_web_jobs(spark, tiny_dir, tmp_path, run):
    site_args = f"--prefix {EXAMPLE_WIKI.prefix} --start-url {EXAMPLE_WIKI.start_url}"
    assert "fetched" in run(
        f"crawl {site_args} --state {tmp_path}/crawl --fetches {tiny_dir}/page_fetches.parquet"
    )

    (tmp_path / "html").mkdir()
    for name, job in {"a": "page-metadata", "b": "watch-pages"}.items():
        (tmp_path / f"html/{name}.html").write_text(f"<h1 id=firstHeading>{name}")
        run(f"{job} --html-folder {tmp_path}/html --target {tmp_path}/pages")
    assert_rows(
        PageTables(spark, f"{tmp_path}/pages").read("pages").select("page_id", "url"),
        [(1, "a.html"), (2, "b.html")],
    )


def test_education_sql(tmp_path, as_csv, run):
    as_csv("assessments")
    assert "AAA" in run(
        f"education --folder {tmp_path} --sql 'SELECT min(code_module) FROM assessments'"
    )


def test_backlog_export(spark, tmp_path, as_csv, run):
    run(f"backlog --orders {as_csv('plane_orders')} --output {tmp_path}/out")
    assert CsvExport(spark, f"{tmp_path}/out").read("by_month").count() == 12


def test_table_jobs(tiny_dir, tmp_path, run):
    assert "206" in run(
        f"send-table --table {tiny_dir}/assessments.parquet --name task --store {tmp_path}/store"
    )
    stdout = run(
        f"campaign-features --contacts {tiny_dir}/bank_contacts.parquet --output {tmp_path}/out"
    )
    assert "prior_outcome" in stdout


def test_runs_query_by_name(spark, tiny_dir, tmp_path, run):
    assert "neutral" in run(f"query search.mood_counts --data {tiny_dir}")
    run(f"query campaign.bank_random_rows --data {tiny_dir} --output {tmp_path}/rows")
    sample_df = spark.read.parquet(f"{tmp_path}/rows")
    assert (
        sample_df.intersect(read_table(spark, tiny_dir, "bank_contacts")).count() == 10
    )
