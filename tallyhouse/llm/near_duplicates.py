"""Near-duplicate detection using a multi-index Hamming join over b-bit MinHash signatures.

A signature stores eight bits of each MinHash value (Li and König, 2010). The Hamming distance between two signatures
is the number of values that differ. By the pigeonhole principle, two signatures within the maximum distance have at
least one chunk with no more than the allowed number of mismatches (Norouzi et al., 2012). Each chunk is therefore
indexed once per combination of mismatch positions, with those positions masked, so every such pair shares a join key.
"""

import hashlib
import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    GOLDEN_RATIO,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    offsets_to_row_indices,
    run_offsets,
)
from tallyhouse.llm.batches import (
    MEGABYTE,
    Columns,
    map_texts,
    list_array_to_matrix,
    matrix_to_list_array,
)
from tallyhouse.llm.documents import select_texts_with_id
from tallyhouse.llm.families import find_families
from tallyhouse.llm.linking import CandidateFilter, link_groups
from tallyhouse.llm.words import WordSpans, dictionary_encode, sequence_hashes
from tallyhouse.operators.parallelism import ensure_min_partitions
from tallyhouse.operators.skew import SALT_COLUMN, Salting, join_lookup
from tallyhouse.scratch import materialize

# Six 8-bit values leave room for the sub-index ID in a 64-bit join key.
CHUNK_VALUES = 6
MAX_CHUNKS = 64

MAX_DOCS_PER_CELL = 2048

# A document uses one slot of a cell's capacity, plus one more per this many bytes of text.
_BYTES_PER_PLACE = 1024

# A shingle is rare if its document frequency is at most the cell capacity divided by this value.
_FAMILIES_PER_CELL = 8


@dataclass(frozen=True)
class SignatureIndex:
    """Multi-index hashing scheme with ``chunks`` chunks per signature and up to ``errors`` mismatches per chunk."""

    chunks: int
    errors: int

    @classmethod
    def for_similarity(
        cls, similarity: float, miss_probability: float
    ) -> "SignatureIndex":
        """Return the most selective index that stays within ``miss_probability`` at the given Jaccard similarity."""
        for errors in range(1, CHUNK_VALUES - 1):
            for chunks in range(1, MAX_CHUNKS + 1):
                if cls(chunks, errors).miss_probability(similarity) <= miss_probability:
                    return cls(chunks, errors)
        raise ValueError(f"A similarity of {similarity} is too low for this index")

    @property
    def max_distance(self) -> int:
        return self.chunks * (self.errors + 1) - 1

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that the Hamming distance exceeds ``max_distance`` for sets of this similarity."""
        num_hashes = self.chunks * CHUNK_VALUES
        return sum(
            math.comb(num_hashes, distance)
            * (1 - similarity) ** distance
            * similarity ** (num_hashes - distance)
            for distance in range(self.max_distance + 1, num_hashes + 1)
        )

    def sign(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each set's MinHash signature as one integer per chunk. Empty sets get an all-zero signature."""
        non_empty = np.diff(offsets) > 0
        starts = offsets[:-1][non_empty]
        high_bits = (shingles >> 32).astype(np.uint32)
        multipliers = mix64(np.arange(self.chunks * CHUNK_VALUES)).astype(np.uint32) | 1
        minima = np.array(
            [
                np.minimum.reduceat(high_bits * multiplier, starts)
                for multiplier in multipliers
            ]
        )
        values = np.zeros((len(non_empty), self.chunks, 8), np.uint8)
        values[non_empty, :, :CHUNK_VALUES] = (
            mix64(minima.T).astype(np.uint8).reshape(-1, self.chunks, CHUNK_VALUES)
        )
        return values.view("<i8")[:, :, 0]

    def keys(self, signatures: DataFrame) -> DataFrame:
        """Return a join ``key`` and ``doc_id`` for each ``signature`` chunk and combination of masked positions."""
        masked_positions = combinations(range(CHUNK_VALUES), self.errors)
        masks = [
            ~sum(0xFF << 8 * position for position in positions)
            for positions in masked_positions
        ]
        chunks = signatures.select(
            "doc_id", F.posexplode("signature").alias("chunk_no", "chunk")
        )
        variants = chunks.select(
            "*",
            F.posexplode(F.lit(masks).cast("array<long>")).alias("blank_no", "blank"),
        )
        subindex_id = (F.col("chunk_no") * len(masks) + F.col("blank_no")).cast("long")
        key = F.shiftleft(subindex_id, 8 * CHUNK_VALUES) + F.col("chunk").bitwiseAND(
            F.col("blank")
        )
        return variants.select(key.alias("key"), "doc_id")

    def closeness_test(
        self, rows: pa.Table
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        values = list_array_to_matrix(rows["signature"]).view(np.uint8)

        def is_within_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            mismatches = values.take(left, axis=0) != values.take(right, axis=0)
            return (
                np.bitwise_count(mismatches.view(np.uint64)).sum(axis=1)
                <= self.max_distance
            )

        return is_within_distance


def hamming_components(
    signatures: DataFrame,
    index: SignatureIndex,
    cell_docs: int = MAX_DOCS_PER_CELL,
    prefilter: CandidateFilter | None = None,
) -> DataFrame:
    """Find the connected components of documents whose signatures are within ``index.max_distance``.

    Returns ``doc_id`` and ``component_id``, omitting unmatched documents. Most join keys are unique and are dropped
    after one shuffle of narrow rows. Pairs rejected by ``prefilter`` are not guaranteed to be connected.
    """
    keys = index.keys(ensure_min_partitions(signatures))
    salting = Salting.plan(keys, F.col("key"))
    key_count = F.count("*").over(Window.partitionBy("key", SALT_COLUMN))
    collisions = (
        salting.deal(keys)
        .withColumn("shared", (key_count > 1) | F.col("key").isin(salting.hot))
        .where("shared")
    )
    members = materialize(
        collisions.select(F.col("key").alias("group"), "doc_id", F.lit(1).alias("size"))
    )
    return link_groups(
        members,
        signatures.select("doc_id", "signature"),
        index.closeness_test,
        cell_docs,
        prefilter,
    )


def find_near_duplicates(
    docs: DataFrame,
    similarity: float = 0.8,
    shingle_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    miss_probability: float = 1e-5,
    cell_docs: int = MAX_DOCS_PER_CELL,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID in the component) and ``kept`` (true for
    the document with that ID).

    Each document is represented by its set of ``shingle_words``-word shingles after ASCII lowercasing; a shorter
    text forms a single shingle. Two documents match if the exact Jaccard similarity of their sets is at least
    ``similarity``. The false negative rate is at most ``miss_probability`` at the threshold and far lower above it.

    Null texts and texts without words never match. Rows with a null ID are dropped. Every other input row produces
    one output row, so duplicate rows are preserved. Texts that share an ID may be connected through that ID.
    """
    index = SignatureIndex.for_similarity(similarity, miss_probability)
    threshold = Fraction(similarity).limit_denominator(10**6)
    texts = select_texts_with_id(docs, id_column, text_column)
    schema = "doc_id long, n_shingles long, digest string, signature array<long>"
    sketches = materialize(
        map_texts(
            ensure_min_partitions(texts),
            partial(_compute_sketches, index, shingle_words),
            schema,
        )
    )

    # Deduplicate identical shingle sets before the join, keeping the smallest ID.
    by_digest = sketches.where(F.col("n_shingles") > 0).groupBy("digest", "signature")
    unique_sets = materialize(by_digest.agg(F.min("doc_id").alias("doc_id")))
    prefilter = partial(
        _filter_candidates_by_family,
        shingle_words,
        threshold,
        max(cell_docs // _FAMILIES_PER_CELL, 1),
        sketches,
    )
    matches = hamming_components(
        unique_sets, index, cell_docs, partial(prefilter, texts)
    )

    num_slots = 1 + F.floor(F.octet_length("text") / _BYTES_PER_PLACE)
    candidates = materialize(
        texts.join(matches.join(unique_sets, "doc_id"), "doc_id")
        .distinct()
        .withColumn("size", num_slots)
    )
    components = link_groups(
        candidates.select(F.col("component_id").alias("group"), "doc_id", "size"),
        candidates.select("doc_id", "signature", "text"),
        partial(_make_similarity_predicate, index, shingle_words, threshold),
        cell_docs,
        partial(prefilter, candidates.select("doc_id", "text")),
    )

    lookup = unique_sets.join(components, "doc_id", "left")
    lookup = materialize(
        lookup.select(
            "digest", F.coalesce("component_id", "doc_id").alias("component_id")
        )
    )
    component_id = F.coalesce("component_id", "doc_id")
    return join_lookup(sketches, lookup, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def _build_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit shingle hashes, sorted and deduplicated per text, and the per-text offsets."""
    words = WordSpans(pc.ascii_lower(texts))
    # Pad short texts with a non-word sentinel so that each produces exactly one shingle.
    padding = np.where(words.counts > 0, np.maximum(shingle_words - words.counts, 0), 0)
    hashes = np.insert(
        words.hashes(), np.repeat(words.offsets[1:], padding), GOLDEN_RATIO
    )
    counts = np.maximum(words.counts + padding - shingle_words + 1, 0)
    shingles = sequence_hashes(hashes, shingle_words)[
        concat_ranges(lengths_to_offsets(words.counts + padding)[:-1], counts)
    ]

    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    unique_indices = run_offsets(shingles, offsets_to_row_indices(offsets))[:-1]
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)


def _compute_sketches(
    index: SignatureIndex, shingle_words: int, batch: pa.RecordBatch
) -> Columns:
    shingles, offsets = _build_shingle_sets(batch["text"], shingle_words)
    shingle_sets = (shingles[start:end] for start, end in pairwise(offsets.tolist()))
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": np.diff(offsets),
        "digest": [
            hashlib.sha256(shingle_set).hexdigest()[:32] for shingle_set in shingle_sets
        ],
        "signature": matrix_to_list_array(index.sign(shingles, offsets)),
    }


def _filter_candidates_by_family(
    shingle_words: int,
    threshold: Fraction,
    max_holders: int,
    sketches: DataFrame,
    texts: DataFrame,
    ids: DataFrame,
) -> DataFrame:
    """Prune candidates that share only boilerplate, using the shingles exclusive to each family among ``ids``.

    A Jaccard similarity of t requires an overlap of at least t of each set and 2t / (1 + t) of the smaller set
    (Xiao et al., 2008). ``leads`` is true if a document could be the smaller set of such a pair, and is always true
    for an ID with multiple shingle sets.
    """
    candidates = ensure_min_partitions(texts).join(ids, "doc_id", "left_semi")
    build_postings = partial(_build_shingle_postings, shingle_words, max_holders)
    families = find_families(
        map_texts(
            candidates, build_postings, "shingle long, doc_id long", 2 * MEGABYTE
        ),
        max_holders,
    )
    sizes = sketches.join(ids, "doc_id", "left_semi").groupBy("doc_id")
    sizes = sizes.agg(
        F.max("n_shingles").alias("size"),
        (F.min("digest") == F.max("digest")).alias("has_one_set"),
    )

    size, (numerator, denominator) = F.col("size"), threshold.as_integer_ratio()
    max_overlap = size - F.coalesce(
        F.when(F.col("has_one_set"), F.col("own")), F.lit(0)
    )
    can_be_smaller = F.when(
        max_overlap * denominator >= size * numerator,
        max_overlap * (denominator + numerator) >= 2 * size * numerator,
    )
    family = F.coalesce("family", "doc_id")
    return sizes.join(families, "doc_id", "left").select(
        "doc_id", family.alias("family"), can_be_smaller.alias("leads")
    )


def _build_shingle_postings(
    shingle_words: int, max_holders: int, batch: pa.RecordBatch
) -> Columns:
    """Return a batch's (shingle, doc_id) postings. A shingle in over ``max_holders`` rows gets one null-ID posting."""
    hashes, offsets = _build_shingle_sets(batch["text"], shingle_words)
    order = np.argsort(hashes)
    runs = run_offsets(hashes[order])
    is_common = np.diff(runs) > max_holders
    posting_counts = np.where(is_common, 1, np.diff(runs))
    positions = order[concat_ranges(runs[:-1], posting_counts)]
    row_indices = pa.array(
        offsets_to_row_indices(offsets)[positions],
        mask=np.repeat(is_common, posting_counts),
    )
    return {
        "shingle": hashes[positions].view(np.int64),
        "doc_id": batch["doc_id"].take(row_indices),
    }


def _make_similarity_predicate(
    index: SignatureIndex, shingle_words: int, threshold: Fraction, rows: pa.Table
) -> Callable:
    """Build a predicate that verifies signature matches by exact Jaccard similarity, using integer arithmetic."""
    is_within_distance = index.closeness_test(rows)
    hashes, offsets = _build_shingle_sets(rows["text"], shingle_words)
    shingle_ids, unique_hashes = dictionary_encode(pa.array(hashes))
    sizes = np.diff(offsets)
    in_probe = np.zeros(len(unique_hashes), bool)

    def meets_threshold(
        overlap: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        return (
            overlap * threshold.denominator
            >= (sizes[left] + sizes[right] - overlap) * threshold.numerator
        )

    def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_candidate = meets_threshold(
            np.minimum(sizes[left], sizes[right]), left, right
        ) & is_within_distance(left, right)
        candidates = np.flatnonzero(is_candidate)
        overlap = np.zeros(len(left), np.int64)
        for start, end in pairwise(run_offsets(left[candidates])):
            pairs = candidates[start:end]
            probe, targets = left[pairs[0]], right[pairs]
            probe_shingles = shingle_ids[offsets[probe] : offsets[probe + 1]]
            in_probe[probe_shingles] = True
            hits = in_probe.take(
                shingle_ids.take(concat_ranges(offsets[targets], sizes[targets]))
            )
            overlap[pairs] = row_sums(
                hits, lengths_to_offsets(sizes[targets]), np.int64
            )
            in_probe[probe_shingles] = False
        return meets_threshold(overlap, left, right)

    return is_similar
