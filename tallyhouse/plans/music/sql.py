"""Reference implementations of the music queries in DuckDB SQL."""

from tallyhouse.plans.music.schemas import AUDIO_FEATURES


def _age_group_sql(age: str) -> str:
    return f"""CASE WHEN {age} <= 18 THEN 'Under 18' WHEN {age} <= 25 THEN '18-24' WHEN {age} <= 35 THEN '25-34'
                    WHEN {age} <= 50 THEN '35-49' WHEN {age} > 50 THEN '50+' END"""


def _impute_median_sql(column: str) -> str:
    non_nan_expr = f"CASE WHEN NOT isnan({column}::DOUBLE) THEN {column}::DOUBLE END"
    return f"coalesce({non_nan_expr}, median({non_nan_expr}) OVER ()) AS {column}"


def _data_quality_sql(table: str, projection: str = "*") -> str:
    return f"""
SELECT '{table}' AS dataset, column_name, row_count, row_count - filled AS missing_count,
       row_count - (SELECT count(*) FROM (SELECT DISTINCT {projection} FROM {table})) AS duplicate_rows
FROM (UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM (SELECT {projection} FROM {table}))
      ON COLUMNS(* EXCLUDE row_count) INTO NAME column_name VALUE filled)
"""


_SONGS_WITHOUT_NAN = (
    "* REPLACE ("
    + ", ".join(f"if(isnan({f}), NULL, {f}) AS {f}" for f in AUDIO_FEATURES)
    + ")"
)

MUSIC_DATA_QUALITY = "UNION ALL".join(
    [
        _data_quality_sql("songs", _SONGS_WITHOUT_NAN),
        _data_quality_sql("song_streams"),
        _data_quality_sql("listeners"),
    ]
)

MUSIC_CONSTRAINT_AUDIT = """
SELECT 'song_key' AS rule_name, count(*) AS rows_checked, count(*) - count(DISTINCT track_id) AS violations
FROM songs
UNION ALL SELECT 'listener_key', count(*), count(*) - count(DISTINCT user_id) FROM listeners
UNION ALL SELECT 'play_key', (SELECT count(*) FROM song_streams), count(*) - count(DISTINCT (user_id, track_id))
          FROM song_streams WHERE user_id IS NOT NULL AND track_id IS NOT NULL
UNION ALL SELECT 'play_required', count(*), count(*) FILTER (user_id IS NULL OR track_id IS NULL) FROM song_streams
UNION ALL SELECT 'play_track_length', count(*), count(*) FILTER (length(track_id) > 255) FROM song_streams
UNION ALL SELECT 'play_song_reference', count(*),
                 count(track_id) FILTER (track_id NOT IN (SELECT track_id FROM songs)) FROM song_streams
UNION ALL SELECT 'play_listener_reference', count(*),
                 count(user_id) FILTER (user_id NOT IN (SELECT user_id FROM listeners)) FROM song_streams
"""

AUDIO_FEATURE_STATISTICS = "UNION ALL".join(f"""
SELECT '{feature}' AS feature, count(*) AS value_count, avg(v) AS mean_value, stddev_samp(v) AS std_value,
       min(v) AS min_value, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
       quantile_cont(v, 0.75) AS p75, max(v) AS max_value
FROM (SELECT {feature} AS v FROM songs) WHERE isfinite(v)
""" for feature in AUDIO_FEATURES)

SONGS_CLEANED = f"""
WITH filled AS (
    SELECT track_id, coalesce(artists, 'unknown') AS artists, coalesce(track_name, 'unknown') AS track_name,
           coalesce(track_genre, 'unknown') AS track_genre,
           {", ".join(map(_impute_median_sql, ("popularity", "duration_ms", *AUDIO_FEATURES)))}
    FROM songs
), clipped AS (
    SELECT * REPLACE (CASE WHEN duration_ms < 30000 THEN 30000 WHEN duration_ms > 600000 THEN 600000
                           ELSE duration_ms END AS duration_ms)
    FROM filled
)
SELECT *, duration_ms / 60000 AS duration_min,
       CASE WHEN popularity <= 0 THEN NULL WHEN popularity <= 25 THEN 'Low' WHEN popularity <= 50 THEN 'Medium'
            WHEN popularity <= 75 THEN 'High' WHEN popularity <= 100 THEN 'Very High' END AS popularity_category,
       len(string_split(artists, ','))::INT AS artist_count
FROM clipped
"""

LISTENERS_CLEANED = rf"""
WITH cleaned AS (
    SELECT user_id, user_name,
           CASE WHEN user_age < 13 THEN 13 WHEN user_age > 100 THEN 100 ELSE user_age END AS user_age,
           upper(user_country) AS user_country,
           CASE WHEN regexp_full_match(created_at, '\d\d\d\d-\d\d-\d\d( \d\d:\d\d:\d\d)?')
                THEN try_strptime(created_at, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) END AS created_at
    FROM listeners
)
SELECT *, {_age_group_sql("user_age")} AS age_group,
       floor((epoch(TIMESTAMP '2024-06-01') - epoch(created_at)) / 86400)::BIGINT AS account_age_days
FROM cleaned
"""

PLAYS_ENRICHED = f"""
SELECT p.user_id, p.track_id, listen_time, listen_ms, artists, track_name, track_genre, popularity, duration_ms,
       popularity_category, user_name, user_age, user_country, age_group,
       CASE WHEN listen_ms > duration_ms THEN 100 ELSE 100 * listen_ms::DOUBLE / duration_ms END AS listen_percentage,
       coalesce(listen_percentage > 85, false) AS complete_listen
FROM song_streams p
LEFT JOIN ({SONGS_CLEANED}) s ON p.track_id = s.track_id
LEFT JOIN ({LISTENERS_CLEANED}) l ON p.user_id = l.user_id
"""

_WITH_PLAYS = f"WITH plays AS ({PLAYS_ENRICHED})"


def _top_genres_sql(key: str) -> str:
    return f"""
SELECT {key}, track_genre AS top_genre, count(*) AS top_plays FROM plays WHERE track_genre IS NOT NULL GROUP BY 1, 2
QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY count(*) DESC, track_genre) = 1
"""


TRACK_STATS = f"""{_WITH_PLAYS}
SELECT track_id, min(track_name) AS track_name, min(artists) AS artists, min(track_genre) AS genre,
       count(*) AS stream_count, count(DISTINCT user_id) + bool_or(user_id IS NULL)::INT AS unique_listeners,
       avg(listen_percentage) AS avg_listen_percentage, avg(complete_listen::INT) AS complete_listen_rate,
       count(DISTINCT user_country) AS countries_reached,
       avg_listen_percentage * complete_listen_rate * ln(1 + stream_count) AS engagement_score
FROM plays WHERE track_id IS NOT NULL GROUP BY track_id
"""

TOP_ENGAGING_TRACKS = f"""
SELECT (row_number() OVER (ORDER BY engagement_score DESC NULLS LAST, track_id))::INT AS place, *
FROM ({TRACK_STATS}) QUALIFY place <= 10
"""

GENRE_STATS = f"""{_WITH_PLAYS}
SELECT track_genre, count(*) AS total_streams, count(DISTINCT track_id) AS unique_tracks,
       count(DISTINCT user_id) AS unique_listeners, avg(popularity) AS avg_popularity,
       avg(listen_percentage) AS avg_listen_percentage, avg(complete_listen::INT) AS complete_listen_rate
FROM plays WHERE track_genre IS NOT NULL GROUP BY track_genre
"""

LISTENER_STATS = f"""{_WITH_PLAYS}
SELECT user_id, min(user_name) AS user_name, min(user_age) AS age, {_age_group_sql("min(user_age)")} AS age_group,
       min(user_country) AS country, count(track_id) AS stream_count, count(DISTINCT track_id) AS unique_tracks,
       count(DISTINCT track_genre) AS unique_genres, avg(listen_percentage) AS avg_listen_percentage,
       avg(complete_listen::INT) AS complete_listen_rate, min(top_genre) AS favorite_genre,
       coalesce(unique_genres / nullif(stream_count, 0), 0) AS genre_diversity
FROM plays LEFT JOIN ({_top_genres_sql("user_id")}) USING (user_id)
WHERE user_id IS NOT NULL GROUP BY user_id
"""

COUNTRY_STATS = f"""{_WITH_PLAYS}
SELECT user_country, count(DISTINCT user_id) AS user_count, count(track_id) AS total_streams,
       total_streams / user_count AS avg_streams_per_user, avg(listen_percentage) AS avg_listen_percentage,
       min(top_genre) AS top_genre
FROM plays LEFT JOIN ({_top_genres_sql("user_country")}) USING (user_country)
WHERE user_country IS NOT NULL GROUP BY user_country
"""

INSIGHT_FIGURES = f"""{_WITH_PLAYS}
SELECT * FROM (
    (SELECT 'Top Performing Tracks' AS category, NULL::VARCHAR AS age_group, track_id AS subject,
            engagement_score AS figure
     FROM ({TRACK_STATS}) ORDER BY figure DESC NULLS LAST, subject LIMIT 1)
    UNION ALL
    (SELECT 'Popular Genres', NULL, track_genre, count(*) FROM plays WHERE track_genre IS NOT NULL
     GROUP BY track_genre ORDER BY 4 DESC, 3 LIMIT 1)
    UNION ALL
    SELECT 'User Engagement', NULL, NULL, avg(listen_percentage) FROM plays
    UNION ALL
    SELECT 'Age Demographics', * FROM ({_top_genres_sql("age_group")}) WHERE age_group IS NOT NULL
    UNION ALL
    (SELECT 'Geographic Trends', NULL, user_country, count(track_id) FROM plays WHERE user_country IS NOT NULL
     GROUP BY user_country ORDER BY 4 DESC, 3 LIMIT 1)
) WHERE figure IS NOT NULL
"""

LISTENING_RUNNING_TOTAL = """
WITH numbered AS (
    SELECT row_number() OVER (ORDER BY listen_time, user_id, track_id, listen_ms) AS row_no,
           listen_time, user_id, track_id, listen_ms
    FROM song_streams
)
SELECT *, (sum(coalesce(listen_ms, 0)) OVER (ORDER BY row_no))::BIGINT AS total_listen_ms FROM numbered
"""

GENRE_DAILY_KPI = """
SELECT track_genre, listen_time::DATE AS listen_date, avg(duration_ms) AS avg_duration_ms, count(*) AS stream_count,
       round(avg(duration_ms) / 600) / 100 AS avg_duration_minutes
FROM song_streams JOIN songs USING (track_id) GROUP BY 1, 2
"""

EXACT_GENRE_REACH = """
SELECT coalesce(track_genre, 'unknown') AS track_genre, date_trunc('month', listen_time)::DATE AS listen_month,
       count(*) AS total_streams, count(DISTINCT user_id) AS listeners, count(DISTINCT track_id) AS tracks
FROM song_streams JOIN songs USING (track_id) GROUP BY 1, 2
"""
