from datetime import UTC, date, datetime, timedelta

import pandas as pd
from pyspark.sql import functions as F

from tallyhouse.functions import dates
from tests.support.compare import evaluate

# This timestamp falls in the hour skipped by DST in the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 15, 250)


def test_to_time_parses_only_valid_timestamps_in_exact_format(spark):
    invalid = [
        "2023-02-29",
        "2024-1-02",
        "2024-01-02 24:00:00",
        "2024-01-02 23:59:60",
        "2024-01-02T03:04:05",
        "0000-01-01",
    ]
    texts = [
        "2024-03-10 02:30:00",
        "2024-02-29",
        *invalid,
        " 2024-01-02",
        "2024-01-02\n",
        "",
        None,
    ]
    expected_ts = datetime(2024, 3, 10, 2, 30)
    assert evaluate(spark, dates.to_time, texts) == [expected_ts, *[None] * 11]
    with_dates_allowed = evaluate(
        spark, lambda text: dates.to_time(text, allow_day=True), texts
    )
    assert with_dates_allowed == [expected_ts, datetime(2024, 2, 29), *[None] * 10]


def test_to_day_parses_date_from_string(spark):
    assert evaluate(spark, dates.to_day, ["2024-02-01 23:59:59", "junk"]) == [
        date(2024, 2, 1),
        None,
    ]


def test_elapsed_days_round_down(spark):
    offsets = [
        timedelta(0),
        timedelta(days=1, microseconds=-1),
        timedelta(days=200),
        timedelta(microseconds=-1),
    ]
    timestamps = [*(DST_GAP_TIMESTAMP - offset for offset in offsets), None]
    days = evaluate(
        spark,
        lambda ts: dates.elapsed_days(ts, DST_GAP_TIMESTAMP),
        timestamps,
        "timestamp_ntz",
    )
    assert days == [0, 0, 200, -1, None]


def test_timestamp_functions_ignore_session_time_zone(spark):
    timestamps = [
        DST_GAP_TIMESTAMP,
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2024, 1, 1),
    ]
    minutes = evaluate(spark, dates.minute_start, timestamps, "timestamp_ntz")
    assert minutes == [ts.replace(second=0, microsecond=0) for ts in timestamps]
    assert evaluate(
        spark,
        dates.utc_clock_time,
        [DST_GAP_TIMESTAMP.replace(tzinfo=UTC)],
        "timestamp",
    ) == [DST_GAP_TIMESTAMP]


def test_month_parsing_and_formatting(spark):
    def to_month_start(name):
        return dates.month_start(F.lit(2020), dates.parse_month_name(name))

    names = ["Jan", "DEC", "Sept", "", None]
    assert evaluate(spark, to_month_start, names) == [
        date(2020, 1, 1),
        date(2020, 12, 1),
        None,
        None,
        None,
    ]
    assert evaluate(spark, dates.year_month, [date(1700, 3, 31), None], "date") == [
        "1700-03",
        None,
    ]


def test_month_ends_match_pandas(spark):
    days = [
        date(2023, 12, 1),
        date(2023, 12, 31),
        date(2024, 2, 28),
        date(2024, 2, 29),
        date(2024, 5, 1),
    ]
    date_ranges = [(start, end) for start in days for end in days]
    actual = evaluate(
        spark,
        lambda bounds: dates.month_ends(bounds["a"], bounds["b"]),
        date_ranges,
        "struct<a:date,b:date>",
    )
    assert actual == [
        list(pd.date_range(start, end, freq="ME").date) for start, end in date_ranges
    ]
