"""SentencePiece encoding and decoding, using a Viterbi search that reuses work across common word prefixes.

The ``sentencepiece`` package only reads the model file and normalises text; segmentation is implemented here.
"""

from collections.abc import Iterator
from itertools import pairwise
from math import inf
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.llm.batches import (
    MEGABYTE,
    Columns,
    binaries,
    to_byte_buffer,
    lists,
    map_partitions,
    slices,
    rebatch_by_text_size,
)
from tallyhouse.llm.documents import select_texts
from tallyhouse.llm.words import WordEncoder
from tallyhouse.operators.parallelism import ensure_min_partitions

WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
MODEL_TYPES = ("bpe", "unigram")

# Larger batches contain more unseen words, which increases prefix reuse.
_BATCH_BYTES = 2 * MEGABYTE
_UNKNOWN_PENALTY = 10.0


class PieceVocabulary:
    """A SentencePiece model's vocabulary, with pre-tokenisation and decoding."""

    def __init__(self, model: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self._byte_ids: dict[int, int] = {}
        piece_bytes = []
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                self._byte_ids[int(piece[1:-1], 16)] = piece_id
                piece_bytes.append(bytes.fromhex(piece[3:-1]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                piece_bytes.append(processor.decode([piece_id]).encode())
            else:
                self.ids[piece], self.scores[piece] = piece_id, processor.get_score(
                    piece_id
                )
                piece_bytes.append(piece.encode())
        self._spellings = pa.array(piece_bytes, pa.large_binary())
        self._added_prefix = processor.normalize("a").removesuffix("a")

    def fallback(self, character: str) -> tuple[int, ...]:
        """Return byte-fallback IDs for an out-of-vocabulary character, or the unknown ID if the model has none."""
        if self._byte_ids:
            return tuple(self._byte_ids[byte] for byte in character.encode())
        return (self._processor.unk_id(),)

    def marked_words(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Normalise texts, split before each run of boundary markers, and return the words and per-text offsets."""
        data, text_offsets = to_byte_buffer(
            pa.array(map(self._processor.normalize, texts), pa.large_string())
        )
        first, second, third = WORD_BOUNDARY_MARKER.encode()
        is_marker = np.zeros(len(data) + 1, bool)
        is_marker[:-3] = (
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        is_boundary = is_marker.copy()
        is_boundary[3:] &= ~is_marker[:-3]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return binaries(data, boundaries).view(pa.large_string()), np.searchsorted(
            boundaries, text_offsets
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each row of token IDs to text."""
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self._spellings)), ids, self._processor.unk_id()
        )
        data, byte_offsets = to_byte_buffer(self._spellings.take(valid_ids))
        return [
            str(data[start:end], "utf-8", "replace")
            .removeprefix(self._added_prefix)
            .replace(WORD_BOUNDARY_MARKER, " ")
            for start, end in pairwise(byte_offsets[offsets])
        ]


class MergeRule(dict):
    """Lazily populated cache of whether BPE merging leaves a pair of adjacent pieces unchanged.

    A sequence of pieces is the byte-pair encoding of its text if and only if this holds for every adjacent pair.
    The empty string represents the start of the sequence.
    """

    _MAX_PAIRS = 500_000

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self._scores = scores
        self._histories: dict[str, list[tuple[str, str, float]]] = {}

    def __missing__(self, pair: tuple[str, str]) -> bool:
        if len(self) >= self._MAX_PAIRS:
            self.clear()
        left, right = pair
        is_reachable = self._history(right)[-1][0] == right
        self[pair] = is_valid = is_reachable and (
            not left or self._stay_apart(left, right)
        )
        return is_valid

    def _history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) for each step of merging ``piece`` in isolation."""
        if piece not in self._histories:
            symbols, steps, best_score = list(piece), [], inf
            while best_score > -inf:
                merge_scores = [
                    self._scores.get(left + right, -inf)
                    for left, right in pairwise(symbols)
                ] or [-inf]
                best_score = max(merge_scores)
                steps.append((symbols[0], symbols[-1], best_score))
                position = merge_scores.index(best_score)
                symbols[position : position + 2] = [
                    "".join(symbols[position : position + 2])
                ]
            self._histories[piece] = steps
        return self._histories[piece]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Replay both merge histories to check that no merge crosses the boundary. Ties go to the leftmost merge."""
        left_steps = iter(self._history(left))
        right_steps = iter(self._history(right))
        (_, left_symbol, left_score), (right_symbol, _, right_score) = next(
            left_steps
        ), next(right_steps)
        while True:
            boundary_score = self._scores.get(left_symbol + right_symbol, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if right_score > left_score:
                right_symbol, _, right_score = next(right_steps)
            elif left_score > -inf:
                _, left_symbol, left_score = next(left_steps)
            else:
                return True


class SharedPrefixViterbi:
    """Viterbi search for the highest-scoring segmentation of each word.

    In a unigram model, any piece may follow any other. In a BPE model, each transition must also satisfy
    :class:`MergeRule`, so the only valid path is the standard BPE segmentation.
    """

    def __init__(self, vocabulary: PieceVocabulary, model_type: str):
        self._vocabulary = vocabulary
        self._may_follow = MergeRule(vocabulary.scores) if model_type == "bpe" else None
        self._unknown_score = min(vocabulary.scores.values()) - _UNKNOWN_PENALTY
        # Index every piece suffix so that the backward scan for pieces ending at a node can stop early.
        self._endings: dict[str, tuple] = {
            piece[i:]: () for piece in vocabulary.ids for i in range(1, len(piece))
        }
        self._endings |= {
            piece: (piece, vocabulary.scores[piece], (piece_id,))
            for piece, piece_id in vocabulary.ids.items()
        }

    def __call__(self, sorted_words: list[str]) -> Iterator[list[int]]:
        """Yield the token IDs of each word. Sorted order is equivalent to a depth-first traversal of the word trie.

        ``path`` holds the nodes from the root down, each a tuple of (forward score, last piece, that piece's IDs in
        reverse, backpointer). Each word backtracks only to its common prefix with the previous word, so every node
        is computed once.
        """
        path, prev_word = [(0.0, "", (), None)], ""
        for word in sorted_words:
            prefix_length = 0
            for prev_char, char in zip(prev_word, word):
                if prev_char != char:
                    break
                prefix_length += 1
            del path[prefix_length + 1 :]
            self._descend(word, path)
            prev_word, node, ids = word, path[-1], []
            while node:
                ids += node[2]
                node = node[3]
            yield ids[::-1]

    def _descend(self, word: str, path: list[tuple]) -> None:
        suffixes = self._endings
        merge_rule = self._may_follow
        for end in range(len(path), len(word) + 1):
            best, start = None, end - 1
            while start >= 0 and (entry := suffixes.get(word[start:end])) is not None:
                if entry:
                    piece, score, piece_id = entry
                    prev_node = path[start]
                    if merge_rule is None:
                        if best is None or prev_node[0] + score >= best[0]:
                            best = prev_node[0] + score, piece, piece_id, prev_node
                    elif merge_rule[prev_node[1], piece]:
                        best = prev_node[0] + score, piece, piece_id, prev_node
                        break
                start -= 1
            if best is None:
                best = (
                    path[-1][0] + self._unknown_score,
                    "",
                    self._vocabulary.fallback(word[end - 1])[::-1],
                    path[-1],
                )
            path.append(best)


def encode_pieces(
    docs: DataFrame,
    model_file: str | Path,
    model_type: str = "bpe",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode documents as SentencePiece token IDs.

    Returns ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip`` (whether decoding reproduces the original text).

    ``model_type`` must match how the model was trained, and pieces must not span words. Each input row produces one
    output row, including duplicates and rows with a null ID. Null or empty texts produce no tokens. Score ties are
    broken in favour of the longer last piece. A literal ``WORD_BOUNDARY_MARKER`` in the text decodes to a space.
    """
    if model_type not in MODEL_TYPES:
        raise ValueError(f"model_type is one of {MODEL_TYPES}, unlike {model_type!r}")
    model = Path(model_file).read_bytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        vocabulary = PieceVocabulary(model)
        encoder = WordEncoder(SharedPrefixViterbi(vocabulary, model_type))
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            texts = batch["text"].to_pylist()
            words, word_offsets = vocabulary.marked_words(texts)
            ids, id_offsets = encoder(words)
            offsets = id_offsets[word_offsets]
            yield {
                "doc_id": batch["doc_id"],
                "ids": lists(ids, offsets),
                "n_tokens": np.diff(offsets),
                "round_trip": [
                    decoded == text
                    for decoded, text in zip(vocabulary.decode(ids, offsets), texts)
                ],
            }

    schema = "doc_id long, ids array<int>, n_tokens long, round_trip boolean"
    return map_partitions(
        ensure_min_partitions(select_texts(docs, id_column, text_column)),
        encode,
        schema,
    )


def decode_pieces(
    encoded: DataFrame,
    model_file: str | Path,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> DataFrame:
    """Decode each row's token IDs and return ``doc_id`` and ``text``.

    Null arrays, null token IDs and control tokens produce no text. Out-of-vocabulary IDs decode as the unknown
    piece, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    model = Path(model_file).read_bytes()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        vocabulary = PieceVocabulary(model)
        for input_batch in batches:
            for batch in slices(
                input_batch,
                pc.list_value_length(input_batch["ids"]).to_numpy(),
                MEGABYTE,
            ):
                offsets = lengths_to_offsets(
                    pc.list_value_length(batch["ids"]).to_numpy()
                )
                yield {
                    "doc_id": batch["doc_id"],
                    "text": vocabulary.decode(
                        batch["ids"].flatten().to_numpy(), offsets
                    ),
                }

    ids = F.coalesce(F.array_compact(encoded[ids_column]), F.array()).cast(
        "array<long>"
    )
    input_df = encoded.select(
        encoded[id_column].cast("long").alias("doc_id"), ids.alias("ids")
    )
    return map_partitions(input_df, decode, "doc_id long, text string")
