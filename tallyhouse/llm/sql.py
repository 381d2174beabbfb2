"""DuckDB SQL reference implementations of the deduplication queries, using plain aggregations and joins."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD = r"'[^\x20\x09-\x0D]+'"

EXACT_DEDUP_SQL = f"""
SELECT doc_id, max(doc_id) OVER same_text AS keep_id, count(*) OVER same_text AS group_size,
       doc_id = max(doc_id) OVER same_text AS kept, sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWERED} AS lowered FROM documents)
WINDOW same_text AS (PARTITION BY lowered)
"""

SUBSTRING_DEDUP_SQL = f"""
WITH words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place, len(list) AS n_words
    FROM (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD}) AS list FROM documents)
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place
                                          ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS passage
    FROM words
), judged AS (
    SELECT *, place + 12 <= n_words AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

NEAR_DEDUP_SQL = f"""
WITH RECURSIVE words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place, len(list) AS n_words
    FROM (SELECT doc_id, regexp_extract_all({_LOWERED}, {_WORD}) AS list FROM documents)
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place
                                                        ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM words QUALIFY place = 1 OR place + 4 <= n_words
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT one_id, other_id
    FROM (SELECT a.doc_id AS one_id, b.doc_id AS other_id, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one_id JOIN sizes b ON b.doc_id = other_id
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
), reached(doc_id, reached_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other_id FROM reached JOIN links ON one_id = reached_id
)
SELECT doc_id, n_shingles, min(reached_id) AS component_id, doc_id = min(reached_id) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""
