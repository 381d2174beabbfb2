"""Queries that run the corpus operators with production parameters on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.documents import resolve_tokenizer_path
from tallyhouse.llm.exact_duplicates import find_exact_duplicates
from tallyhouse.llm.language import fit_language_model, identify_languages
from tallyhouse.llm.lm_scoring import fit_text_model, score_texts
from tallyhouse.llm.mixing import mix_documents
from tallyhouse.llm.near_duplicates import find_near_duplicates
from tallyhouse.llm.neighbours import build_index, nearest_neighbours
from tallyhouse.llm.quality import select_by_quality
from tallyhouse.llm.sentence_pieces import encode_pieces
from tallyhouse.llm.substrings import remove_repeated_passages
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.scratch import create_scratch_folder
from tallyhouse.sources.tables import read_table, read_tables

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def _fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% split flagged ``held_out`` is excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold(4).eqNullSafe(2)
    predictions = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def sentencepiece_encoding(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece IDs and report whether they decode back to the original text."""
    return encode_pieces(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten approximate nearest neighbours of each embedding whose ID is divisible by 100, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(vectors), vectors.where(F.col("vec_id") % 100 == 0), count=10
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute importance weights against the high-quality documents and flag the documents selected by resampling."""
    return select_by_quality(*read_tables(spark, data_dir, "documents", "labels"))


def token_id_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, then read them back and return each document's offset, token count and checksum."""
    docs = read_table(spark, data_dir, "documents")
    path = f"{create_scratch_folder(spark, 'tokens')}/corpus"
    write_token_files(
        docs,
        path,
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        end_id=1,
        by_word=True,
    )
    stored = read_token_files(spark, path, as_bytes=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans seen in earlier documents and return word counts and a digest of the remaining text."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=13
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability. The 10% split flagged ``held_out`` is excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold(10).eqNullSafe(0)
    model = fit_text_model(docs.where(~held_out))
    train_tokens = F.lit(model.total_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.85."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), similarity=0.85, shingle_words=5
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document in its group of exact duplicates."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and random draw for a balanced mix with a 50% token budget."""
    return mix_documents(read_table(spark, data_dir, "documents"))
