"""Check physical plans for the pushdown, shuffle and salting behavior that large, skewed data requires."""

import re
from collections.abc import Callable
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.groups import filter_above_group_mean
from tallyhouse.operators.runs import consecutive_runs
from tallyhouse.operators.search import postings
from tallyhouse.plans.education import queries as education
from tallyhouse.plans.education import scores
from tallyhouse.plans.music import cleaning, estimates, export, statistics
from tallyhouse.plans.music import queries as music
from tallyhouse.plans.search import queries as search
from tallyhouse.plans.trips.cancellations import compute_daily_cancellation_rate
from tallyhouse.plans.web import queries as web
from tallyhouse.scratch import materialize
from tallyhouse.sources.tables import read_tables
from tests.support.compare import assert_rows, settings

# Simulate a cluster workload in which no table is small enough to broadcast.
NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_final_plan(df: DataFrame) -> str:
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString().partition("\n+- == Initial Plan ==")[0]


def count_shuffled_rows(df: DataFrame) -> float:
    """Execute ``df`` and sum its shuffle row counts, which the plan reports to three significant digits."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    return sum(
        map(
            float,
            re.findall(r"ShuffleQueryStage .*rowCount=([^)]+)\)", plan.getvalue()),
        )
    )


def get_columns_shuffled_with(df: DataFrame, column: str) -> set[str]:
    """Return the input columns of every shuffle that includes ``column``."""
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    shuffles = re.findall(r"\) Exchange\nInput .*", plan.getvalue())
    return {
        name
        for shuffle in shuffles
        if f"{column}#" in shuffle
        for name in re.findall(r"(\w+)#", shuffle)
    }


def assert_salted_joins_match(
    spark, build_df: Callable[[], DataFrame], hot_joins: int = 1
) -> None:
    """Assert that disabling broadcast joins yields the same rows using ``hot_joins`` salted joins."""
    expected = build_df().collect()
    with settings(spark, NO_BROADCAST_SETTINGS):
        salted_df = build_df()
        assert_rows(salted_df, expected)
        assert len(re.findall("Join.*_salt", get_final_plan(salted_df))) == hot_joins


def with_hot_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Skew ``df`` by setting each key column to a single value in about a third of the rows."""
    hot_row = df.dropna().first()
    skewed_columns = {
        key: F.when(F.rand(seed) < 1 / 3, hot_row[key]).otherwise(F.col(key))
        for seed, key in enumerate(keys)
    }
    return materialize(df.withColumns(skewed_columns).repartition(4))


def track_rows_read(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an instrumented ``df`` and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


@pytest.mark.parametrize(
    ("query", "pushed", "columns"),
    [
        (education.student_record, "EqualTo(id_student,11391)", 4),
        (education.repeat_students, "GreaterThan(num_of_prev_attempts,0)", 4),
        (music.approx_listen_quartiles, "IsNotNull(listen_ms)", 2),
        (web.successful_fetch_log, "LessThan(status_code,400)", 2),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir, query, pushed, columns
):
    plan = get_final_plan(query(spark, sample_dir))
    assert pushed in plan
    assert re.search("ReadSchema: (.*)", plan)[1].count(":") == columns


@pytest.mark.parametrize(
    "query",
    [
        education.top_scorers,
        education.above_assessment_mean,
        music.songs_cleaned,
        search.artist_search,
        web.page_links,
    ],
)
def test_large_table_is_not_shuffled_by_key(spark, sample_dir, query):
    assert not re.search(
        "hashpartitioning|rangepartitioning", get_final_plan(query(spark, sample_dir))
    )


def test_running_total_has_no_shuffle_after_sort(spark, sample_dir):
    assert "Exchange" not in get_final_plan(
        music.listening_running_total(spark, sample_dir)
    )


def test_html_parsing_runs_in_jvm_and_skips_unused_fields(spark, sample_dir):
    plan = get_final_plan(web.page_category_links(spark, sample_dir))
    assert "catlinks" in plan
    assert not re.search("Python|firstHeading", plan)


@pytest.mark.parametrize(
    ("job", "hot_joins"),
    [
        (cleaning.enrich_plays, 2),
        (statistics.weighted_plays, 2),
        (
            lambda tables: statistics.compute_listener_stats(
                statistics.join_plays_with_songs(tables), tables.listeners
            ),
            1,
        ),
        (lambda tables: estimates.estimate_genre_reach(tables.plays, tables.songs), 1),
    ],
)
def test_skewed_track_and_user_keys_are_salted(spark, sample_dir, job, hot_joins):
    plays_df, songs_df, listeners_df = read_tables(
        spark, sample_dir, "song_streams", "songs", "listeners"
    )
    tables = cleaning.MusicTables(
        with_hot_keys(plays_df, "track_id", "user_id"),
        songs_df,
        cleaning.clean_listeners(listeners_df),
    )
    assert_salted_joins_match(spark, lambda: job(tables), hot_joins)


@pytest.mark.parametrize(
    ("listeners_are_small", "carried"),
    [(False, {"user_name", "user_age", "user_country"}), (True, set())],
)
def test_song_text_and_labels_are_not_shuffled_with_plays(
    spark, sample_dir, listeners_are_small, carried
):
    plays_df, listeners_df = read_tables(spark, sample_dir, "song_streams", "listeners")
    songs_df = spark.range(100_000).selectExpr(
        *(
            f"string(id) AS {name}"
            for name in ("track_id", "artists", "track_name", "track_genre")
        ),
        *(f"double(id) AS {name}" for name in ("popularity", "duration_ms")),
    )
    with settings(
        spark,
        (
            {"spark.sql.autoBroadcastJoinThreshold": "256k"}
            if listeners_are_small
            else NO_BROADCAST_SETTINGS
        ),
    ):
        enriched_df = cleaning.enrich_plays(
            cleaning.MusicTables(
                plays_df, songs_df, cleaning.clean_listeners(listeners_df)
            )
        )
        assert get_columns_shuffled_with(enriched_df, "listen_ms") - {"_salt"} == {
            *plays_df.columns,
            *carried,
        }


def test_skew_detection_scans_plays_once_for_both_joins(spark, sample_dir):
    plays_df, songs_df, listeners_df = read_tables(
        spark, sample_dir, "song_streams", "songs", "listeners"
    )
    instrumented_df, rows_read = track_rows_read(
        with_hot_keys(plays_df, "track_id", "user_id")
    )
    with settings(spark, NO_BROADCAST_SETTINGS):
        statistics.weighted_plays(
            cleaning.MusicTables(
                instrumented_df, songs_df, cleaning.clean_listeners(listeners_df)
            )
        )
    assert rows_read.value == plays_df.count()


def test_analytics_tables_do_not_reshuffle_plays(spark):
    plays_df = spark.range(20_000).selectExpr(
        "id % 200 AS user_id", "string(id div 200) AS track_id", "id AS listen_ms"
    )
    songs_df = spark.createDataFrame(
        [(str(track_id), "Ana", "Tune", "rock", 50, 30_000) for track_id in range(100)],
        "track_id string, artists string, track_name string, track_genre string, popularity int, duration_ms int",
    )
    listeners_df = spark.range(200).selectExpr(
        "id AS user_id",
        "'Kim' AS user_name",
        "30 AS user_age",
        "'XA' AS user_country",
        "'' AS created_at",
    )
    with settings(spark, NO_BROADCAST_SETTINGS):
        tables = export.build_analytics_tables(
            cleaning.MusicTables(
                plays_df, songs_df, cleaning.clean_listeners(listeners_df)
            ),
            music.AS_OF,
        )
        for name in (
            "track_analytics",
            "genre_analytics",
            "user_analytics",
            "country_analytics",
        ):
            assert 0 < count_shuffled_rows(tables[name]) < 4_000, name
        assert_rows(
            tables["track_analytics"].select("stream_count", "unique_listeners"),
            [(200, 200)] * 100,
        )
        assert_rows(
            tables["user_analytics"].select("stream_count", "unique_tracks"),
            [(100, 100)] * 200,
        )


def test_skewed_student_and_module_keys_are_salted(spark, sample_dir):
    submissions_df, registrations_df = read_tables(
        spark, sample_dir, "student_assessment", "student_registration"
    )
    skewed_df = with_hot_keys(submissions_df, "id_student")
    assert_salted_joins_match(
        spark,
        lambda: scores.find_scores_above_module_mean(skewed_df, registrations_df),
        hot_joins=2,
    )


def test_high_frequency_term_is_salted(spark):
    documents_df = spark.range(0, 20_000, 1, 4).withColumn(
        "text", F.format_string("the w%d", "id")
    )
    assert_salted_joins_match(
        spark, lambda: postings(documents_df, "id", {"body": "text", "copy": "text"})
    )


def test_long_consecutive_run_is_salted(spark):
    assert_salted_joins_match(
        spark,
        lambda: consecutive_runs(
            spark.range(20_000), "id", F.expr("id < 9000 OR id % 5 > 0")
        ),
    )


def test_skewed_client_key_is_salted(spark):
    ids_df = spark.range(20_000)
    trips_df = ids_df.selectExpr(
        "id AS client_id",
        "id AS driver_id",
        "'completed' AS status",
        "id % 7 AS request_day",
    )
    skewed_df = with_hot_keys(trips_df, "client_id")
    users_df = ids_df.selectExpr("id AS user_id", "id % 9 = 1 AS banned")
    assert_salted_joins_match(
        spark, lambda: compute_daily_cancellation_rate(skewed_df, users_df)
    )


def test_skewed_group_is_salted_when_joining_aggregates_back(spark):
    skewed_df = with_hot_keys(
        spark.range(20_000).selectExpr("nullif(id % 5000, 9) AS g", "id AS v"), "g"
    )
    assert_salted_joins_match(
        spark, lambda: filter_above_group_mean(skewed_df, ["g"], "v")
    )
