"""DuckDB reference queries for the final results of the streaming jobs that do not parse HTML."""

from tallyhouse.plans.music.sql import GENRE_DAILY_KPI

STREAM_GENRE_DAILY_KPI = GENRE_DAILY_KPI

STREAM_FETCH_ROUTING = """
SELECT url, CASE WHEN failures < attempts THEN 'done' WHEN failures >= 3 THEN 'dead' ELSE 'retry' END AS route,
       attempts, failures, last_status
FROM (SELECT url, count(*) AS attempts, count(*) FILTER (status_code IS NULL OR status_code >= 400) AS failures,
             last(status_code ORDER BY fetched_at, fetch_id) AS last_status
      FROM page_fetches GROUP BY url)
"""

STREAM_FETCH_RATE = """
SELECT date_trunc('minute', fetched_at) AS minute_start, count(*) AS requests,
       count(*) FILTER (status_code IS NULL OR status_code >= 400) AS failures,
       failures / requests AS failure_rate, requests > 60 AS over_limit
FROM page_fetches GROUP BY minute_start
"""

STREAM_CIRCUIT_BREAKER = """
WITH failures AS (SELECT fetched_at AS failed_at FROM page_fetches WHERE status_code IS NULL OR status_code >= 400),
states AS (
    SELECT instant,
           (SELECT count(*) FROM failures WHERE failed_at <= instant AND failed_at > instant - INTERVAL 60 SECOND) AS n
    FROM (SELECT failed_at AS instant FROM failures UNION SELECT failed_at + INTERVAL 60 SECOND FROM failures)
), periods AS (
    SELECT instant AS opened_at, (SELECT min(instant) FROM states WHERE instant > s.instant AND n < 3) AS closed_at
    FROM states s QUALIFY n >= 3 AND lag(n, 1, 0) OVER (ORDER BY instant) < 3
)
SELECT *, (SELECT max(n) FROM states WHERE instant >= opened_at AND instant < closed_at) AS peak_failures,
       (SELECT count(*) FROM page_fetches WHERE fetched_at >= opened_at AND fetched_at < closed_at) AS requests
FROM periods
"""
