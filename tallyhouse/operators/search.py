"""Full-text search with BM25 ranking (Robertson and Zaragoza, 2009) and related search operators."""

import math
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import search_tokens
from tallyhouse.operators.groups import join_groups
from tallyhouse.operators.ordering import SortOrder, top_rows
from tallyhouse.operators.skew import join_lookup

# BM25 parameters: term frequency saturation (k1) and document length normalization (b).
BM25_K1 = 1.2
B = 0.75


def match(
    documents: DataFrame, field: str, query: str, tie_break: SortOrder, size: int = 10
) -> DataFrame:
    """Return the top ``size`` documents whose ``field`` matches any token of ``query``, with their rank
    (``hit_no``), BM25 ``score`` and the total match count (``total_hits``).

    Runs in two passes without shuffling the documents: one collects corpus statistics, the other scores the matches.
    """
    query_terms = Counter(
        documents.sparkSession.range(1).select(search_tokens(F.lit(query))).first()[0]
    )
    tokens = F.col("_tokens")
    doc_length = F.array_size("_tokens")
    is_match = F.arrays_overlap(tokens, F.lit(list(query_terms)).cast("array<string>"))
    tokenized = documents.withColumn("_tokens", search_tokens(F.col(field)))

    doc_count, total_tokens, total_hits, *doc_freqs = tokenized.agg(
        F.count_if(doc_length > 0),
        F.sum(doc_length),
        F.count_if(is_match),
        *(F.count_if(F.array_contains(tokens, term)) for term in query_terms),
    ).first()
    avg_doc_length = total_tokens / doc_count if doc_count else 1.0

    score = F.lit(0.0)
    for (term, query_freq), doc_freq in zip(query_terms.items(), doc_freqs):
        idf = math.log(1 + (doc_count - doc_freq + 0.5) / (doc_freq + 0.5))
        tf = doc_length - F.array_size(F.array_remove(tokens, term))
        score += (
            query_freq
            * idf
            * (BM25_K1 + 1)
            * tf
            / (tf + BM25_K1 * (1 - B + B * doc_length / avg_doc_length))
        )

    scored = tokenized.where(is_match).select(*documents.columns, score.alias("score"))
    top_hits = top_rows(scored, [F.desc("score"), *tie_break], size, "hit_no")
    return top_hits.withColumn("total_hits", F.lit(total_hits).cast("bigint"))


def postings(documents: DataFrame, key: str, fields: Mapping[str, str]) -> DataFrame:
    """Build an inverted index over ``fields``, a mapping from field name to column.

    Returns one row per ``field_name``, ``term`` and key, with the term's ``occurrences`` in that key's documents
    and its ``document_frequency`` across all documents.
    """
    texts = documents.select(
        key, *(F.col(column).alias(name) for name, column in fields.items())
    )
    texts = texts.unpivot(key, list(fields), "field_name", "text")
    tokens = search_tokens(F.col("text"))
    terms = texts.select("field_name", F.explode(tokens).alias("term"), key)
    occurrences = terms.groupBy("field_name", "term", key).agg(
        F.count("*").alias("occurrences")
    )
    doc_freqs = (
        texts.select(
            F.col("field_name").alias("counted_in"),
            F.explode(F.array_distinct(tokens)).alias("term"),
        )
        .groupBy("counted_in", "term")
        .agg(F.count("*").alias("document_frequency"))
    )
    joined = join_lookup(occurrences, doc_freqs, "term", keys_from=terms)
    return joined.where(F.col("field_name") == F.col("counted_in")).select(
        *occurrences.columns, "document_frequency"
    )


def top_terms(documents: DataFrame, field: str, size: int = 10) -> DataFrame:
    """Return the ``size`` most frequent values of ``field`` with their ``doc_count``, numbered by ``bucket_no``."""
    counts = (
        documents.where(F.col(field).isNotNull())
        .groupBy(field)
        .agg(F.count("*").alias("doc_count"))
    )
    return top_rows(counts, [F.desc("doc_count"), field], size, "bucket_no")


def sorted_hits(
    documents: DataFrame, field: str, tie_break: SortOrder, size: int = 10
) -> DataFrame:
    """Return the top ``size`` documents by ``field`` (descending, nulls last), numbered by ``hit_no``."""
    return top_rows(documents, [F.desc_nulls_last(field), *tie_break], size, "hit_no")


def find_one(documents: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """Return a single row with ``document_count``, ``match_count`` and the ``columns`` of the first match.

    Matches are sorted by ``columns``. If nothing matches, those columns are null.
    """
    counts = documents.agg(
        F.count("*").alias("document_count"), F.count_if(condition).alias("match_count")
    )
    first_match = (
        documents.where(condition)
        .select(*columns)
        .orderBy(*map(F.asc_nulls_last, columns))
        .limit(1)
    )
    return join_groups(counts, first_match, [])
