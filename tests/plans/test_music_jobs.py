from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, datetime
from math import inf, nan
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans.landing.store import ItemStore
from tallyhouse.plans.music import kpi, queries, schemas, sql, statistics
from tallyhouse.plans.music.cleaning import (
    MusicTables,
    clean_listeners,
    clean_songs,
    enrich_plays,
)
from tallyhouse.plans.music.export import build_analytics_tables, export_analytics
from tallyhouse.plans.music.insights import build_insights
from tallyhouse.scratch import checkpoint, materialize
from tallyhouse.sources.csv_files import write_csv
from tallyhouse.sources.tables import read_table
from tests.support.compare import assert_matches_sql, assert_rows, run_sql, settings
from tests.support.datasets import read_table_rows

SONG_COLUMNS = "track_id string, artists string, track_name string, track_genre string, popularity int, duration_ms int"


@pytest.fixture
def music(spark) -> MusicTables:
    songs = [
        ("t", "Ana", "Tune", "rock", 50, 100_000),
        ("t", "Ana", "Tune", "jazz", None, 100_000),
    ]
    listeners = [(1, "Kim", 18, "xa", None)] * 2
    plays = [
        (1, "t", None, 85_000),
        (1, "t", None, 250_000),
        (2, "unlisted", None, 1),
        (None, None, None, None),
    ]
    return MusicTables(
        spark.createDataFrame(plays, schemas.PLAYS_SCHEMA),
        clean_songs(spark.createDataFrame(songs, SONG_COLUMNS)),
        clean_listeners(spark.createDataFrame(listeners, schemas.LISTENERS_SCHEMA)),
    )


def test_enrich_plays_fans_out_on_duplicate_keys_and_keeps_unmatched_plays(music):
    metrics_df = (
        enrich_plays(music).groupBy("listen_percentage", "complete_listen").count()
    )
    assert_rows(metrics_df, [(85.0, False, 4), (100.0, True, 4), (None, False, 2)])


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_unmatched_dimension_yields_null_labels(spark, music, broadcast_limit):
    plays = [
        (user_id, track_id, None, None)
        for user_id in (1, None)
        for track_id in ("t", None)
    ]
    tables = MusicTables(
        spark.createDataFrame(plays, schemas.PLAYS_SCHEMA),
        music.songs,
        materialize(music.listeners),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        labels_df = (
            enrich_plays(tables)
            .groupBy("user_id", "track_id", "popularity_category", "age_group")
            .count()
        )
        matched = [
            (1, "t", "Medium", "Under 18", 4),
            (1, None, None, "Under 18", 2),
            (None, "t", "Medium", None, 2),
        ]
        assert_rows(labels_df, [*matched, (None, None, None, None, 1)])
        assert_rows(enrich_plays(tables._replace(plays=tables.plays.limit(0))), [])


def test_country_stats_match_hand_computed_values(music):
    # Each of the two matched plays joins to two song rows and two listener rows; one play is a complete listen.
    assert_rows(
        statistics.compute_country_stats(statistics.weighted_plays(music)),
        [("XA", 1, 8, 8.0, 92.5, "jazz")],
    )


def test_null_user_ids_count_as_one_listener(spark, music):
    plays_df = spark.createDataFrame(
        [(user_id, "t", None, 90_000) for user_id in (1, None, None)],
        schemas.PLAYS_SCHEMA,
    )
    stats_df = statistics.compute_track_stats(
        statistics.weighted_plays(music._replace(plays=plays_df)), music.songs
    )
    assert_rows(
        stats_df.drop("engagement_score"),
        [("t", "Tune", "Ana", "jazz", 8, 2, 90.0, 1.0, 1)],
    )


def test_repeated_plays_do_not_inflate_distinct_counts(spark, music):
    play_counts = {
        (1, "t"): 1_000,
        (None, "t"): 1_000,
        (1, None): 1_000,
        (2, "t"): 2,
        (1, "unlisted"): 1,
    }
    plays = [
        (*user_track, None, 90_000)
        for user_track, count in play_counts.items()
        for _ in range(count)
    ]
    tables = build_analytics_tables(
        music._replace(plays=spark.createDataFrame(plays, schemas.PLAYS_SCHEMA)),
        queries.AS_OF,
    )
    tracks_df = tables["track_analytics"].select(
        "track_id", "stream_count", "unique_listeners", "countries_reached"
    )
    assert_rows(tracks_df, [("t", 6_004, 3, 1), ("unlisted", 2, 1, 1)])
    users_df = tables["user_analytics"].select(
        "user_id", "stream_count", "unique_tracks", "unique_genres"
    )
    assert_rows(users_df, [(1, 4_002, 2, 2), (2, 4, 1, 2)])


def test_insights_format_text_and_break_ties_by_smallest_key(music):
    assert {row.category: row.insight for row in build_insights(music).collect()} == {
        "Top Performing Tracks": (
            "'Tune' by Ana holds its audience best, with 8 plays by 1 listeners and a score of 101.6."
        ),
        "Popular Genres": "'jazz' leads the genres with 4 plays.",
        "User Engagement": "A play covers 92.5% of its track on average, and 40.0% of plays get past 85%.",
        "Age Demographics": "Listeners in the age group 'Under 18' turn to 'jazz' most, with 4 plays.",
        "Geographic Trends": "XA is the busiest country, with 8 plays.",
    }


def test_weighted_plays_counts_duplicates_without_join_fan_out(spark, music):
    def replicate_first_row(df, count):
        return (
            df.limit(1)
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(count))))
            .drop("copy")
        )

    replicated_tables = MusicTables(*(replicate_first_row(df, 20_000) for df in music))
    stats_df = statistics.compute_track_stats(
        statistics.weighted_plays(replicated_tables), replicated_tables.songs
    )
    assert stats_df.first().stream_count == 20_000**3


def test_insight_metrics_match_sql(result_of, data_dir):
    assert_matches_sql(
        result_of(queries.music_insights).drop("insight"), data_dir, sql.INSIGHT_FIGURES
    )


def test_approx_genre_reach_is_within_tolerance(result_of, data_dir):
    exact = {row[:3]: row[3:] for row in run_sql(data_dir, sql.EXACT_GENRE_REACH)[1]}
    estimated = {
        row[:3]: row[3:] for row in result_of(queries.approx_genre_reach).collect()
    }
    assert estimated.keys() == exact.keys()
    for group, counts in exact.items():
        for estimate, count in zip(estimated[group], counts):
            assert abs(estimate - count) <= (max(2, 0.05 * count) if count else 0)


def test_approx_quartiles_are_within_rank_tolerance(result_of, data_dir):
    durations_by_date = defaultdict(list)
    for play in read_table_rows(data_dir, "song_streams"):
        if play["listen_ms"] is not None:
            durations_by_date[
                play["listen_time"] and play["listen_time"].date()
            ].append(play["listen_ms"])
    for row in result_of(queries.approx_listen_quartiles).collect():
        values = sorted(durations_by_date.pop(row.listen_date))
        assert (row.play_count, row.min_ms, row.max_ms) == (
            len(values),
            values[0],
            values[-1],
        )
        for quantile, estimate in {
            0.25: row.p25_ms,
            0.5: row.p50_ms,
            0.75: row.p75_ms,
        }.items():
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert (
                min(abs(rank - quantile * len(values)) for rank in ranks)
                <= 0.01 * len(values) + 1
            )
    assert not durations_by_date


def test_daily_kpi_pipeline_is_idempotent(spark, tmp_path):
    (tmp_path / "songs.csv").write_text(
        ',track_id,duration_ms,track_genre\n0,a,60300,pop\n1,b,,""\n2,b,1,\n'
    )
    (tmp_path / "one.csv").write_text(
        "user_id,track_id,listen_time\n1,a,2024-02-02 23:59:59\n1,zz,2024-02-01 00:00:00\n"
    )
    (tmp_path / "two.csv").write_text(
        "user_id,track_id,listen_time\n2,a,2024-02-02 00:00:00\n2,b,\n"
    )
    play_paths = [f"{tmp_path}/one.csv", f"{tmp_path}/two.csv"]
    songs_path = f"{tmp_path}/songs.csv"
    expected = [
        ("genre_kpi_0", None, None, 1.0, 1, 0.0),
        ("genre_kpi_1", "", None, None, 1, None),
        ("genre_kpi_2", "pop", date(2024, 2, 2), 60300.0, 2, 1.01),
    ]
    for _ in range(2):
        assert_rows(
            kpi.publish_and_store_kpi(
                spark, play_paths, songs_path, f"{tmp_path}/out", f"{tmp_path}/store"
            ),
            expected,
        )
    assert Path(
        kpi.publish_kpi(spark, play_paths, songs_path, f"{tmp_path}/out")
    ).read_text() == (
        "track_genre,listen_date,avg_duration_ms,stream_count,avg_duration_minutes\n"
        ',,1.0,1,0.0\n"",,,1,\npop,2024-02-02,60300.0,2,1.01\n'
    )


def test_rerun_with_fewer_rows_removes_stale_kpis_from_store(spark, tmp_path):
    (tmp_path / "songs.csv").write_text(
        "track_id,duration_ms,track_genre\na,60000,pop\n"
    )
    unrelated_df = spark.createDataFrame([("other", 7)], "id string, stream_count int")
    ItemStore(spark, f"{tmp_path}/store").put(unrelated_df, "id")
    paths = [
        f"{tmp_path}/{name}" for name in ("plays.csv", "songs.csv", "out", "store")
    ]
    for days in ([1, 2, 2], [2]):
        play_lines = "".join(f"a,2024-02-0{day} 00:00:00\n" for day in days)
        (tmp_path / "plays.csv").write_text(f"track_id,listen_time\n{play_lines}")
        stored_df = kpi.publish_and_store_kpi(spark, *paths).select(
            "id", "listen_date", "stream_count"
        )
    assert_rows(stored_df, [("genre_kpi_0", date(2024, 2, 2), 1), ("other", None, 7)])


def test_store_latest_kpi_raises_without_published_file(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("no data")
    with pytest.raises(FileNotFoundError):
        kpi.store_latest_kpi(
            spark, str(tmp_path), ItemStore(spark, f"{tmp_path}/store")
        )


def test_export_writes_all_six_tables(spark, sample_dir, tmp_path):
    input_paths = {
        name: f"{tmp_path}/{name}" for name in ("songs", "song_streams", "listeners")
    }
    for name, path in input_paths.items():
        write_csv(read_table(spark, sample_dir, name), path)
    result = export_analytics(
        spark, *input_paths.values(), f"{tmp_path}/out", datetime(2024, 6, 1)
    )

    reference_queries = [
        sql.SONGS_CLEANED,
        sql.LISTENERS_CLEANED,
        sql.TRACK_STATS,
        sql.GENRE_STATS,
        sql.LISTENER_STATS,
    ]
    for output_df, query in zip(
        result.outputs.values(), [*reference_queries, sql.COUNTRY_STATS], strict=True
    ):
        assert_matches_sql(output_df, sample_dir, query)
    assert (len(result.quality), len(result.audio_features)) == (24, 9)


def test_audio_profile_and_median_imputation_share_one_checkpoint(spark, tmp_path):
    # Synthetic data: an infinite tempo is included in the median but not in the profile; NaN is excluded from both.
    songs = [
        ("t", None, None, None, 50, 60_000, *[None] * 8, tempo)
        for tempo in (1.0, 3.0, inf, nan, None)
    ]
    inputs = {
        "songs": (songs, schemas.SONGS_SCHEMA),
        "plays": ([], schemas.PLAYS_SCHEMA),
        "listeners": ([], schemas.LISTENERS_SCHEMA),
    }
    for name, (rows, schema) in inputs.items():
        write_csv(spark.createDataFrame(rows, schema), f"{tmp_path}/{name}")
    with patch(
        "tallyhouse.operators.quantiles.checkpoint", wraps=checkpoint
    ) as checkpoint_spy:
        result = export_analytics(
            spark, *(f"{tmp_path}/{name}" for name in [*inputs, "out"]), queries.AS_OF
        )

    profile = {row.feature: (row.value_count, row.p50) for row in result.audio_features}
    assert profile == dict.fromkeys(schemas.AUDIO_FEATURES, (0, None)) | {
        "tempo": (2, 2.0)
    }
    assert_rows(
        result.outputs["songs_processed"].select("tempo"),
        [(1.0,), (3.0,), (3.0,), (3.0,), (inf,)],
    )
    assert checkpoint_spy.call_count == 1
