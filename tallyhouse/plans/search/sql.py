"""Reference implementations of the search queries in DuckDB SQL."""

MOOD = """CASE WHEN isnan(energy) THEN 'neutral' WHEN energy > 0.8 THEN 'happy' WHEN energy < 0.4 THEN 'sad'
               ELSE 'neutral' END"""


def _tokens(text: str) -> str:
    return rf"list_transform(regexp_extract_all({text}, '[\p{{L}}\p{{N}}]+'), lambda run: lower(run))"


ARTIST_SEARCH = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, track_id, artists, track_name, {_tokens("artists")} AS tokens
    FROM songs WHERE len(tokens) > 0
), found AS (
    SELECT doc, track_id, artists, track_name, len(tokens) AS size, term, count(*) AS f,
           count(*) OVER (PARTITION BY term) AS n
    FROM (SELECT *, unnest(tokens) AS term FROM docs) WHERE term IN ('orvane', 'teshlin') GROUP BY 1, 2, 3, 4, 5, 6
), scored AS (
    SELECT track_id, artists, track_name,
           sum(ln(1 + ((SELECT count(*) FROM docs) - n + 0.5) / (n + 0.5)) * 2.2 * f
               / (f + 1.2 * (0.25 + 0.75 * size / (SELECT avg(len(tokens)) FROM docs)))) AS score
    FROM found GROUP BY doc, track_id, artists, track_name
)
SELECT (row_number() OVER (ORDER BY score DESC, track_id, artists, track_name))::INT AS hit_no, *,
       count(*) OVER () AS total_hits
FROM scored QUALIFY hit_no <= 10
"""

SONG_TERM_POSTINGS = f"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS doc, * FROM songs),
terms AS (
    SELECT 'artist_name' AS field_name, unnest({_tokens("artists")}) AS term, track_id, doc FROM docs
    UNION ALL SELECT 'song_title', unnest({_tokens("track_name")}), track_id, doc FROM docs
)
SELECT field_name, term, track_id, count(*) AS occurrences,
       (sum(count(DISTINCT doc)) OVER (PARTITION BY field_name, term))::BIGINT AS document_frequency
FROM terms GROUP BY field_name, term, track_id
"""

MOOD_COUNTS = f"""
SELECT mood, (row_number() OVER (ORDER BY count(*) DESC, mood))::INT AS bucket_no, count(*) AS doc_count,
       (SELECT avg(popularity) FROM songs) AS average_popularity
FROM (SELECT {MOOD} AS mood FROM songs) GROUP BY mood
"""

HIGHEST_ENERGY_SONGS = """
SELECT (row_number() OVER (ORDER BY energy DESC NULLS LAST, track_id, artists, track_name))::INT AS hit_no, *
FROM (SELECT track_id, artists, track_name, if(isnan(energy), NULL, energy) AS energy FROM songs)
QUALIFY hit_no <= 10
"""
