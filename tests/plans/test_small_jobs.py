"""Tests for the backlog, trip, price and song index jobs, using hand-computed expected values."""

import json
import math
from collections import Counter
from datetime import date
from operator import itemgetter

from tallyhouse.plans.aircraft.backlog import (
    backlog_by_month,
    monthly_backlog,
    count_open_orders_by_model,
    read_order_book,
)
from tallyhouse.plans.music.schemas import SONGS_SCHEMA
from tallyhouse.plans.orders.prices import build_sale_price_arrays
from tallyhouse.plans.search.queries import song_json_documents
from tallyhouse.plans.search.song_index import TermIndex, load_songs
from tallyhouse.plans.trips.cancellations import compute_daily_cancellation_rate
from tallyhouse.sources.csv_files import write_csv
from tests.support.compare import assert_rows
from tests.support.datasets import read_table_rows

ORDER_BOOK_CSV = """Customer Name,Model Series,Order Year,Order Month,Delivery Year ,Order Total
Ace,M, 2020 ,SEP,2020,0.1
Ace,M,2020,Oct,2020,0.2
,M,2020,Nov,2020,"1,234"
Ace,M,2020,Dec,2020,100
Ace,M,2022,Jan,2021,100
Ace,M,2020.0,Jan,2030,100
Ace,M,2020,Sept,2030,100
Ace,M,1677,Jan,2030,100
"""


def test_backlog_handles_dirty_order_data(spark, tmp_path):
    (tmp_path / "orders.csv").write_text(ORDER_BOOK_CSV)
    orders_df = read_order_book(spark, str(tmp_path))
    nonzero_backlog_rows = [("2020-09", 0.1), ("2020-10", 0.3), ("2020-11", 0.3)]
    zero_backlog_months = ["2020-12", *(f"2021-{month:02}" for month in range(1, 12))]
    assert_rows(
        monthly_backlog(orders_df),
        [*nonzero_backlog_rows, *((month, 0.0) for month in zero_backlog_months)],
    )
    assert backlog_by_month(orders_df).columns == ["backlog_month", "2020", "2021"]
    assert_rows(
        backlog_by_month(orders_df).offset(10),
        [(11, 0.3, 0.0), (12, 0.0, None)],
        ordered=True,
    )
    expected = [
        (date(2020, 9, 30), "M", 1, 1, 0.1),
        (date(2020, 10, 31), "M", 2, 1, 0.3),
        (date(2020, 11, 30), "M", 3, 1, 0.3),
    ]
    assert_rows(count_open_orders_by_model(orders_df), expected)


def test_cancellation_rate_excludes_trips_with_banned_or_unknown_users(spark):
    users_df = spark.createDataFrame(
        [(1, False), (1, False), (2, True), (3, None)], "user_id int, banned boolean"
    )
    trips = [
        (1, 3, "completed", "mon"),
        (3, 3, "cancelled_by_client", "mon"),
        (1, 1, "cancelled_by_driver", "mon"),
    ]
    trips += [
        (3, 1, None, None),
        (2, 1, "cancelled_by_client", "tue"),
        (1, 2, "completed", "tue"),
        (1, 9, "completed", "tue"),
    ]
    trips_df = spark.createDataFrame(
        trips, "client_id int, driver_id int, status string, request_day string"
    )
    assert_rows(
        compute_daily_cancellation_rate(trips_df, users_df),
        [("mon", 3, 2, 2 / 3), (None, 1, 0, 0.0)],
    )


def test_sale_price_arrays_stay_aligned(spark):
    orders_df = spark.createDataFrame(
        [(1, {7: 30.0, 9: 10.0, 8: 10.0})], "order_id int, prices map<int,double>"
    )
    assert_rows(
        build_sale_price_arrays(orders_df),
        [(1, [8, 9, 7], [9.0, 9.0, 27.0], [10.0, 30.0])],
    )


def test_load_songs_maps_fields_and_appends_duplicates_on_reload(spark, tmp_path):
    mood_cases = [
        (0.25, "sad", 0.25),
        (0.875, "happy", 0.875),
        (math.nan, "neutral", None),
        (1e300, "happy", None),
    ]
    songs = [
        {"track_id": "t", "artists": "", "popularity": 2**31, "energy": energy}
        for energy, _, _ in mood_cases
    ]
    write_csv(spark.createDataFrame(songs, SONGS_SCHEMA), f"{tmp_path}/songs")
    expected = [("t", "", None, mood, energy, None) for _, mood, energy in mood_cases]
    for load_count in (1, 2):
        assert_rows(
            load_songs(spark, f"{tmp_path}/songs", f"{tmp_path}/store"),
            expected * load_count,
        )


def test_json_documents_contain_all_song_fields(result_of, data_dir):
    documents = [
        json.loads(row.document) for row in result_of(song_json_documents).collect()
    ]
    fields = (
        "track_id",
        "artists",
        "track_name",
        "track_genre",
        "popularity",
        "duration_ms",
    )
    assert Counter(map(itemgetter(*fields), documents)) == Counter(
        map(itemgetter(*fields), read_table_rows(data_dir, "songs"))
    )
    for document in documents:
        assert len(document) == 18
        assert (document["artist_name"], document["song_title"]) == (
            document["artists"],
            document["track_name"],
        )
        assert document["tempo"] is None or math.isfinite(document["tempo"])


def test_term_lookup_returns_postings_from_latest_rebuild(spark, tmp_path):
    index = TermIndex(spark, str(tmp_path))
    for title in ("Old Ana", "Ana & ANA"):
        index.rebuild(
            spark.createDataFrame(
                [("t", "Ana", title)],
                "track_id string, artists string, track_name string",
            )
        )
    assert_rows(index.lookup("song_title", "Ana"), [("song_title", "ana", "t", 2, 1)])
