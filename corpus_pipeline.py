"""From raw documents to token ids: quality selection, exact and near deduplication, mixing and encoding.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. The filtering stages
pass all columns through unchanged, including extra columns with any name. They drop rows with a null ``doc_id``,
which cannot be joined to a keep/drop decision. Rows with the same ``doc_id`` are treated as one document: they are
kept or dropped together, and the deduplication stages keep the first row by text. Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py <data folder> <output folder>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import build_session
from tallyhouse.llm.documents import resolve_tokenizer_path
from tallyhouse.llm.exact_duplicates import find_exact_duplicates
from tallyhouse.llm.mixing import sample_documents
from tallyhouse.llm.near_duplicates import find_near_duplicates
from tallyhouse.llm.quality import select_by_quality
from tallyhouse.llm.queries import PIECE_MODEL
from tallyhouse.llm.sentence_pieces import encode_pieces
from tallyhouse.scratch import materialize
from tallyhouse.sources.tables import read_table


def _filter_kept_docs(
    docs: DataFrame, decisions: DataFrame, one_row_each: bool = False
) -> DataFrame:
    """Filter ``docs`` by the ``kept`` flag in ``decisions``, deduplicating by ``doc_id`` if ``one_row_each`` is set.

    Dropped and duplicated ids are materialized first so that Spark can broadcast them when there are few.
    """
    decisions_by_id = decisions.groupBy("doc_id").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    flagged_ids = materialize(decisions_by_id.where("NOT kept OR rows > 1"))
    docs_with_id = docs.dropna(subset="doc_id")

    def join_on_doc_id(ids: DataFrame, how: str) -> DataFrame:
        return docs_with_id.join(ids, docs["doc_id"] == ids["doc_id"], how)

    duplicate_ids = flagged_ids.where("kept")
    if not one_row_each or duplicate_ids.isEmpty():
        return join_on_doc_id(flagged_ids.where("NOT kept"), "left_anti")
    first_rows = (
        join_on_doc_id(duplicate_ids, "left_semi")
        .groupBy("doc_id")
        .agg(F.min_by(F.struct("*"), F.struct("text")))
    )
    return join_on_doc_id(flagged_ids, "left_anti").union(
        first_rows.toDF("doc_id", "row").select("row.*")
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling towards those rated highly in ``labels``; drop texts with no words."""
    return _filter_kept_docs(
        docs, select_by_quality(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Null text is treated as empty."""
    return _filter_kept_docs(docs, find_exact_duplicates(docs), one_row_each=True)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% five-word shingle similarity) and texts with no words."""
    return _filter_kept_docs(
        docs,
        find_near_duplicates(docs, similarity=0.8, shingle_words=5),
        one_row_each=True,
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens, balanced by source, language and topic. A null source or language is its own group."""
    return sample_documents(docs.dropna(subset="doc_id"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids and flag whether they round-trip to the text. Null text yields no ids."""
    return encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data).write.parquet(
        arguments.output
    )
