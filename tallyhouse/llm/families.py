"""Cluster documents that share rare shingles into families, such as the versions of one page within a site.

Family assignment is a heuristic and gives no similarity guarantee. The count of a document's shingles that are
exclusive to its family is exact, however, and bounds its overlap with any document outside the family.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.scratch import materialize


def find_families(postings: DataFrame, max_holders: int) -> DataFrame:
    """Return ``doc_id``, ``family`` and ``own`` for each document that has rare shingles.

    ``postings`` has one row per ``shingle`` and ``doc_id``. A shingle is rare if it has at most ``max_holders`` rows
    and none with a null id, which marks a shingle already known to be common. A document's family is the id that most
    often comes first in the posting lists of its shared rare shingles. ``own`` counts its rare shingles that are
    exclusive to that family.
    """
    posting_lists = materialize(_group_rare_posting_lists(postings, max_holders))
    members = posting_lists.select(
        F.explode("ids").alias("doc_id"),
        F.xxhash64("ids").alias("circle"),
        F.col("ids")[0].alias("first_id"),
        F.when(F.size("ids") > 1, F.col("shingles")).otherwise(0).alias("votes"),
        "shingles",
    ).repartition("doc_id")
    votes = members.groupBy("doc_id", "first_id").agg(F.sum("votes").alias("votes"))
    families = votes.groupBy("doc_id").agg(
        F.min_by("first_id", F.struct(-F.col("votes"), "first_id")).alias("family")
    )

    posting_list_window = Window.partitionBy("circle")
    is_exclusive = F.min("family").over(posting_list_window) == F.max("family").over(
        posting_list_window
    )
    counts = members.join(families, "doc_id").withColumn(
        "own", F.when(is_exclusive, F.col("shingles")).otherwise(0)
    )
    return counts.groupBy("doc_id", "family").agg(F.sum("own").alias("own"))


def _group_rare_posting_lists(postings: DataFrame, max_holders: int) -> DataFrame:
    """Return each distinct posting list (``ids``) of the rare shingles, with the number of ``shingles`` sharing it."""
    # One row over the limit proves that a shingle is common. Spark drops the rest before the shuffle.
    row_number = F.row_number().over(Window.partitionBy("shingle").orderBy("doc_id"))
    capped = postings.withColumn("place", row_number).where(
        F.col("place") <= max_holders + 1
    )
    is_rare = (F.count("*") <= max_holders) & (F.count("doc_id") == F.count("*"))
    posting_lists = capped.groupBy("shingle").agg(
        F.when(is_rare, F.sort_array(F.collect_set("doc_id"))).alias("ids")
    )
    return posting_lists.dropna().groupBy("ids").agg(F.count("*").alias("shingles"))
