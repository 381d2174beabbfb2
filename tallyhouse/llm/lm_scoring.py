"""Text scoring with a log-bilinear language model trained on the corpus itself.

Texts are ASCII-lowercased, split into words and terminated with an end token. The most frequent tokens get their own
symbols in the neural model. Every other token maps to the symbol of its *spelling class*, a hash of its suffix.
Tokens in a class share its probability in proportion to their smoothed counts, with one share reserved for unseen
tokens. The vocabulary is therefore unbounded: it stays in a DataFrame, and only its head (the most frequent tokens)
is broadcast, while the tail is looked up with a join.
"""

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import mix64, row_sums
from tallyhouse.llm.batches import (
    MATRIX_ENTRY_SCHEMA,
    MEGABYTE,
    Columns,
    to_byte_buffer,
    matrix_to_entries,
    lists,
    map_partitions,
    map_texts,
    sum_matrix_entries,
    rebatch_by_text_size,
)
from tallyhouse.llm.bilinear import LogBilinear
from tallyhouse.llm.documents import select_texts, sanitize_text
from tallyhouse.llm.words import WordSpans, dictionary_encode
from tallyhouse.operators.parallelism import ensure_min_partitions
from tallyhouse.operators.skew import join_lookup
from tallyhouse.scratch import materialize

END = ""
SMOOTHING = 0.1
NUM_SPELLING_CLASSES = 256

# Longer tokens stay in the tail regardless of frequency, which bounds the broadcast size.
_MAX_HEAD_TOKEN_BYTES = 64
_MIN_SYMBOL_COUNT = 10
_BATCH_BYTES = 4 * MEGABYTE


@dataclass(frozen=True)
class Lexicon:
    """The vocabulary head, by descending count. ``symbols`` covers the top tokens, then the spelling classes."""

    tokens: pa.Array
    counts: np.ndarray
    symbols: np.ndarray
    symbol_weights: np.ndarray

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol and count of each distinct token. Tokens outside the head have count 0."""
        positions = pc.index_in(self.tokens, tokens)
        head_indices = np.flatnonzero(positions.is_valid())
        positions = positions.drop_null().to_numpy()
        counts = np.zeros(len(tokens), np.int64)
        symbol_indices = _spellings(tokens) - NUM_SPELLING_CLASSES
        counts[positions] = self.counts[head_indices]
        has_symbol = head_indices < len(self.symbols) - NUM_SPELLING_CLASSES
        symbol_indices[positions[has_symbol]] = head_indices[has_symbol]
        return self.symbols[symbol_indices], counts


@dataclass(frozen=True)
class TextModel:
    """A fitted language model. ``vocabulary`` holds the ``count`` of each distinct training ``token``."""

    vocabulary: DataFrame
    total_tokens: int
    distinct_tokens: int
    lexicon: Lexicon
    network: LogBilinear


def fit_text_model(
    docs: DataFrame,
    text_column: str = "text",
    max_symbols: int = 4096,
    context_size: int = 3,
    embedding_dim: int = 16,
    epochs: int = 1,
    head_tokens: int = 2**18,
) -> TextModel:
    """Build the vocabulary and train the network on every token of every row, including duplicate rows.

    In each epoch, every task trains a copy of the network on its partition, and the copies are averaged, weighted by
    token count. Vocabulary counts are exact, but the network parameters depend slightly on the partitioning.
    """
    if max_symbols < NUM_SPELLING_CLASSES:
        raise ValueError(
            f"symbols includes the {NUM_SPELLING_CLASSES} spellings and cannot be less"
        )
    texts = docs.select(sanitize_text(docs[text_column]))
    partial_counts = map_texts(
        ensure_min_partitions(texts),
        _count_tokens,
        "token string, spelling int, count long",
        2 * _BATCH_BYTES,
    )
    vocabulary = materialize(
        partial_counts.groupBy("token", "spelling").agg(F.sum("count").alias("count"))
    )
    totals = np.zeros((2, NUM_SPELLING_CLASSES), np.int64)
    for spelling, *counts in (
        vocabulary.groupBy("spelling").agg(F.sum("count"), F.count("*")).collect()
    ):
        totals[:, spelling] = counts
    total_tokens, distinct_tokens = totals.sum(axis=1).tolist()

    spelling_weights = totals[0] + SMOOTHING * (totals[1] + 1)
    lexicon = _build_lexicon(
        _get_top_tokens(vocabulary, head_tokens),
        spelling_weights,
        max_symbols - NUM_SPELLING_CLASSES,
    )
    network = LogBilinear(lexicon.symbol_weights, context_size, embedding_dim)
    for epoch in range(epochs if total_tokens else 0):
        deltas = map_partitions(
            texts,
            partial(_train_partition, lexicon, network, epoch),
            MATRIX_ENTRY_SCHEMA,
        )
        network.parameters += (
            sum_matrix_entries(deltas, network.parameters.shape) / total_tokens
        )
    return TextModel(vocabulary, total_tokens, distinct_tokens, lexicon, network)


def score_texts(
    docs: DataFrame,
    model: TextModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score``.

    ``score`` is the model's log10 probability of the whole text, and ``base_score`` is the same under a smoothed
    unigram baseline. Returns one row per input row, including duplicates and null ids. A text that is null or has
    no words is scored as just the end token.
    """
    schema = "doc_id long, n_tokens long, log_weight double, log_per_weight double, tail array<string>"
    score_batch = partial(_score_batch, model.lexicon, model.network)
    scored = map_texts(
        ensure_min_partitions(select_texts(docs, id_column, text_column)),
        score_batch,
        schema,
        _BATCH_BYTES,
    )
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))

    # Tail tokens were scored as unseen, so correct the scores of those found in the full vocabulary.
    tail_tokens = scored.select("row", F.explode("tail").alias("token"))
    seen_by_row = join_lookup(
        tail_tokens, model.vocabulary.select("token", "count"), "token"
    ).groupBy("row")
    corrections = seen_by_row.agg(
        F.count("*").alias("n_seen"),
        F.sum(F.log10(1 + F.col("count") / SMOOTHING)).alias("gain"),
    )

    def zero_if_null(name: str) -> Column:
        return F.coalesce(name, F.lit(0))

    log_weight = F.col("log_weight") + zero_if_null("gain")
    log_total = math.log10(model.total_tokens + SMOOTHING * (model.distinct_tokens + 1))
    raw_scores = scored.withColumn("n_head", F.col("n_tokens") - F.size("tail")).drop(
        "tail"
    )
    return raw_scores.join(corrections, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_head") + zero_if_null("n_seen")).alias("n_known"),
        (log_weight - F.col("n_tokens") * log_total).alias("base_score"),
        (log_weight + F.col("log_per_weight")).alias("score"),
    )


def _tokenise(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return the token ids, the distinct tokens with ``END`` last, and each text's offsets into the ids."""
    words = WordSpans(pc.ascii_lower(texts))
    token_ids, distinct = dictionary_encode(words.strings())
    tokens = pa.concat_arrays([distinct, pa.array([END], distinct.type)])
    return (
        np.insert(token_ids, words.offsets[1:], len(distinct)),
        tokens,
        words.offsets + np.arange(len(texts) + 1),
    )


def _spellings(tokens: pa.Array) -> np.ndarray:
    """Hash each token's last three bytes to a spelling class. Suffixes best predict language and part of speech."""
    data, offsets = to_byte_buffer(tokens)
    suffixes = np.zeros(len(tokens), np.int64)
    lengths = np.diff(offsets)
    for i in (1, 2, 3):
        suffixes[lengths >= i] += data[offsets[1:][lengths >= i] - i] * np.int64(256**i)
    return (mix64(suffixes) % NUM_SPELLING_CLASSES).view(np.int64)


def _count_tokens(batch: pa.RecordBatch) -> Columns:
    token_ids, tokens, _ = _tokenise(batch["text"])
    return {
        "token": tokens,
        "spelling": _spellings(tokens),
        "count": np.bincount(token_ids),
    }


def _get_top_tokens(vocabulary: DataFrame, max_tokens: int) -> pa.Table:
    """Return up to ``max_tokens`` of the most frequent tokens, using a count threshold to avoid a global sort."""
    eligible = vocabulary.where(F.octet_length("token") <= _MAX_HEAD_TOKEN_BYTES)
    histogram = (
        eligible.groupBy("count")
        .agg(F.count("*").alias("tokens"))
        .orderBy(F.desc("count"))
        .limit(max_tokens)
        .toArrow()
    )
    thresholds = histogram["count"].to_numpy()[
        np.cumsum(histogram["tokens"].to_numpy()) <= max_tokens
    ]
    head = (
        eligible.where(F.col("count") >= int(thresholds[-1]))
        if len(thresholds)
        else eligible.limit(0)
    )
    return head.toArrow().sort_by([("count", "descending"), ("token", "ascending")])


def _build_lexicon(
    head: pa.Table, spelling_weights: np.ndarray, max_token_symbols: int
) -> Lexicon:
    counts = head["count"].to_numpy()
    token_weights = counts[counts >= _MIN_SYMBOL_COUNT][:max_token_symbols] + SMOOTHING
    allocated_weights = np.bincount(
        head["spelling"].to_numpy()[: len(token_weights)],
        token_weights,
        NUM_SPELLING_CLASSES,
    )
    weights = np.concatenate(
        [token_weights, np.maximum(spelling_weights - allocated_weights, SMOOTHING)]
    )
    sort_order = np.argsort(-weights, kind="stable")
    tokens = head["token"].combine_chunks().cast(pa.large_string())
    return Lexicon(
        tokens, counts, np.argsort(sort_order).astype(np.int32), weights[sort_order]
    )


def _train_partition(
    lexicon: Lexicon, start: LogBilinear, epoch: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Train a copy of ``start`` on one partition and yield the parameter deltas, multiplied by the token count."""
    network = copy.deepcopy(start)
    rng = np.random.default_rng([epoch, TaskContext.get().partitionId()])
    squared_gradients = np.zeros(len(network.parameters), np.float32)
    num_tokens = 0
    for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
        token_ids, tokens, offsets = _tokenise(batch["text"])
        token_to_symbol, _ = lexicon.look_up(tokens)
        symbols = token_to_symbol[token_ids]
        network.train(
            network.contexts(symbols, offsets, token_to_symbol[-1]),
            symbols,
            squared_gradients,
            rng,
        )
        num_tokens += len(symbols)
    yield matrix_to_entries((network.parameters - start.parameters) * num_tokens)


def _score_batch(
    lexicon: Lexicon, network: LogBilinear, batch: pa.RecordBatch
) -> Columns:
    """Score a batch of texts, where P(token) = token weight (smoothed count) * P(symbol) / symbol weight."""
    token_ids, tokens, offsets = _tokenise(batch["text"])
    token_to_symbol, counts = lexicon.look_up(tokens)
    symbols = token_to_symbol[token_ids]
    log_probabilities = network.log_probabilities(
        network.contexts(symbols, offsets, token_to_symbol[-1]), symbols
    )
    log_per_weight = log_probabilities - np.log(lexicon.symbol_weights)[symbols]
    tail_positions = np.flatnonzero((counts == 0)[token_ids])
    return {
        "doc_id": batch["doc_id"],
        "n_tokens": np.diff(offsets),
        "log_weight": row_sums(
            np.log10(counts + SMOOTHING)[token_ids], offsets, np.float64
        ),
        "log_per_weight": row_sums(log_per_weight, offsets, np.float64) / math.log(10),
        "tail": lists(
            tokens.take(token_ids[tail_positions]),
            np.searchsorted(tail_positions, offsets),
        ),
    }
