"""Reference implementations of the text queries in DuckDB SQL."""

CHARACTER_FREQUENCIES = """
SELECT unicode(symbol) AS code_point, symbol, count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(text, '(?s).')) AS symbol FROM documents) GROUP BY symbol
"""

STOP_WORD_REMOVAL = r"""
SELECT doc_id, list_filter(words, lambda word: word NOT IN ('the', 'and', 'of')) AS kept_words,
       (len(words) - len(kept_words))::INT AS removed_count
FROM (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^ \t\n\r]+') AS words FROM documents)
"""

# Numeric values of the 27 code points from U+05D0 to U+05EA: the Hebrew letters, including final forms.
_LETTER_VALUES = [
    1,
    2,
    3,
    4,
    5,
    6,
    7,
    8,
    9,
    10,
    0,
    20,
    30,
    40,
    40,
    0,
    50,
    60,
    70,
    0,
    80,
    0,
    90,
    100,
    200,
    300,
    400,
]

TITLE_LETTER_SCORE = rf"""
SELECT track_id, track_name,
       coalesce(list_sum(list_transform(regexp_extract_all(track_name, '[\x{{5D0}}-\x{{5EA}}]'),
                                        lambda letter: {_LETTER_VALUES}[unicode(letter) - 1487])), 0)::BIGINT AS score
FROM songs
"""
