"""Substring deduplication: remove passages that appear in an earlier document, using one FM-index per shard.

Querying every shard with every document would cost O(documents * shards), so the data is sharded by content:

1. Documents are hash-partitioned into blocks. The *anchor* of a window of words is its minimizer: the smallest hash
   of its half-length n-grams. Identical windows have the same anchor, and adjacent windows usually do too.
2. Each anchor found in multiple documents gets a routing key (*route*) derived from one of those documents. The
   windows of a duplicated passage therefore get the same route and are shuffled together as one passage.
3. Each shard indexes the passages routed to it, queries the index with them, and emits the spans where the matching
   statistics against earlier documents reach the window length.
4. Those spans are removed from each block.

Hashes are only used for routing. A collision adds work but never changes the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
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
    binaries,
    to_byte_buffer,
    lists,
    map_cogroups,
    map_groups,
)
from tallyhouse.llm.documents import select_texts_with_id, estimate_num_partitions
from tallyhouse.llm.fm_index import SEPARATOR, FmIndex
from tallyhouse.llm.words import WordSpans, dictionary_encode, sequence_hashes

# Anchors are small and numerous, so they are shuffled as packed records, one row per source and destination.
_ANCHOR_DTYPE = np.dtype(
    [("anchor", "<u8"), ("route", "<u4"), ("windows", "<u2"), ("shared", "?")]
)
_MAX_COUNT = 2**16 - 1

# Start a new route after this many words, so that copies of a long document are spread across shards.
_ROUTE_WORDS = 256

_SPAN_SCHEMA = "block long, row long, first_word long, end_word long"
_PASSAGE_SCHEMA = f"shard long, doc_id long, {_SPAN_SCHEMA}, passage string"
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<first_word: long, end_word: long>>, text string"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = 4 * MEGABYTE,
    crowd: int = 4096,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also appears in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (half-open ranges of word positions) and ``text``
    (the remaining words joined by single spaces). Windows are matched against the original input, before any removal.

    No words are removed from texts that are null, empty or shorter than the window. Rows with a null id are dropped.
    Every other row produces one output row, and rows with the same id are not deduplicated against each other.

    ``crowd`` is the skew threshold: if more windows than that share an anchor, each is routed by its own hash.
    Identical passages are deduplicated both before and after the shuffle, keeping the earliest, so heavily
    duplicated content cannot overload a shard.
    """
    if window < 1 or not 0 < crowd < _MAX_COUNT:
        raise ValueError(
            f"window must be positive, and crowd between 1 and {_MAX_COUNT - 1}"
        )
    texts = select_texts_with_id(docs, id_column, text_column)
    job = _SubstringDedupJob(
        window, estimate_num_partitions(texts, block_bytes), crowd, block_bytes
    )
    blocks = texts.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(job.parts)))

    anchors = map_groups(
        blocks, ["block"], job.list_anchors, "bucket long, block long, anchors binary"
    )
    shared_anchors = map_groups(
        anchors, ["bucket"], _find_shared_anchors, "block long, anchors binary"
    )
    passages = map_cogroups(
        blocks, shared_anchors, ["block"], job.route_passages, _PASSAGE_SCHEMA
    )
    spans = map_groups(passages, ["shard"], job.search_shard, _SPAN_SCHEMA)
    return map_cogroups(blocks, spans, ["block"], _remove_spans, _RESULT_SCHEMA)


@dataclass(frozen=True)
class _SubstringDedupJob:
    """The stages that depend on the job parameters. ``parts`` is the number of blocks, anchor buckets and shards."""

    window: int
    parts: int
    crowd: int
    block_bytes: int

    def list_anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield the distinct anchors of a block, packed by bucket."""
        block = pa.Table.from_batches(batches)
        words = WordSpans(block["text"])
        first_word, row, anchor = self._windows(words, words.hashes())
        runs = run_offsets(anchor, row)
        order = np.argsort(anchor[runs[:-1]])
        starts = runs[:-1][order]
        window_counts = np.diff(runs)[order]
        doc_id = block["doc_id"].to_numpy()[row[starts]]
        route = (mix64(doc_id) >> 33).view(np.int64) + (
            first_word[starts] - words.offsets[row[starts]]
        ) // _ROUTE_WORDS
        records, _ = _merge_anchors(anchor[starts], route, window_counts, doc_id)

        bucket = (mix64(records["anchor"]) % self.parts).view(np.int64)
        buckets, payloads = _pack_by_destination(records, bucket)
        yield {
            "bucket": buckets,
            "block": np.full(len(buckets), block["block"][0].as_py()),
            "anchors": payloads,
        }

    def route_passages(self, block: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        """Assign a shard to each passage with shared anchors. A null ``passage`` marks a known duplicate."""
        block = _sort_block(block)
        words = WordSpans(block["text"])
        hashes = words.hashes()
        first_word, row, anchor = self._windows(words, hashes)
        records = to_byte_buffer(shared_anchors["anchors"])[0].view(_ANCHOR_DTYPE)
        indices = pc.index_in(anchor, pa.array(records["anchor"].copy()))
        is_shared = indices.is_valid().to_numpy(zero_copy_only=False)
        first_word = first_word[is_shared]
        row = row[is_shared]
        records = records.take(indices.drop_null().to_numpy())
        window_hash = sequence_hashes(hashes, self.window)[first_word]
        route = np.where(records["windows"] > self.crowd, window_hash, records["route"])

        runs = run_offsets(route, row, first_word - np.arange(len(first_word)))
        first_word = first_word[runs[:-1]]
        row = row[runs[:-1]]
        route = route[runs[:-1]]
        lengths = np.diff(runs) + self.window - 1
        passages = pa.table(
            {
                "shard": (mix64(route) % self.parts).view(np.int64),
                "doc_id": block["doc_id"].take(row),
                "block": block["block"].take(row),
                "row": row,
                "first_word": first_word - words.offsets[row],
                "end_word": first_word - words.offsets[row] + lengths,
                "passage": _join_words(
                    words.strings().take(concat_ranges(first_word, lengths)),
                    lengths_to_offsets(lengths),
                ),
            }
        )
        earliest, duplicates = _split_duplicate_passages(passages)
        duplicates = _merge_spans(duplicates.drop_columns(["shard", "passage"]))
        return pa.concat_tables(
            [earliest, duplicates.append_column("shard", duplicates["block"])],
            promote_options="default",
        )

    def search_shard(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield the spans of a shard's passages that also appear in an earlier document."""
        buffer = []
        buffer_bytes = 0
        limit = self.block_bytes
        for batch in batches:
            yield batch.filter(batch["passage"].is_null())
            buffer.append(pa.table(batch.drop_null()))
            buffer_bytes += buffer[-1].nbytes
            if buffer_bytes > limit:
                earliest, duplicates = _split_duplicate_passages(
                    pa.concat_tables(buffer)
                )
                buffer = [earliest]
                buffer_bytes = earliest.nbytes
                limit = max(limit, 2 * earliest.nbytes)
                yield duplicates
        if len(passages := pa.concat_tables(buffer)):
            yield _find_matching_spans(passages, self.window)

    def _windows(
        self, words: WordSpans, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first word index, row index and anchor of each window."""
        ngram_size = (self.window + 1) // 2
        ngram_hashes = sequence_hashes(hashes, ngram_size)
        anchors = ngram_hashes.copy()
        for step in range(1, self.window - ngram_size + 1):
            np.minimum(anchors[:-step], ngram_hashes[step:], out=anchors[:-step])
        first_word, offsets = words.windows(self.window)
        return first_word, offsets_to_row_indices(offsets), anchors[first_word]


def _merge_anchors(
    anchor: np.ndarray,
    route: np.ndarray,
    window_counts: np.ndarray,
    source_id: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return one aggregated record per distinct anchor, and the run offsets. ``anchor`` must be sorted."""
    runs = run_offsets(anchor)
    records = np.empty(len(runs) - 1, _ANCHOR_DTYPE)
    records["anchor"] = anchor[runs[:-1]]
    records["route"] = np.minimum.reduceat(route, runs[:-1])
    records["windows"] = np.minimum(
        np.diff(lengths_to_offsets(window_counts)[runs]), _MAX_COUNT
    )
    records["shared"] = (
        np.diff(np.searchsorted(run_offsets(anchor, source_id), runs)) > 1
    )
    return records, runs


def _pack_by_destination(
    records: np.ndarray, destination: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct destinations and, for each, its records packed into one binary value."""
    order = np.argsort(destination)
    runs = run_offsets(destination[order])
    return destination[order[runs[:-1]]], binaries(records.take(order), runs)


def _find_shared_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield the anchors in this bucket that occur in multiple documents, packed by source block."""
    bucket = pa.Table.from_batches(batches)
    data, offsets = to_byte_buffer(bucket["anchors"])
    order = np.argsort(data.view(_ANCHOR_DTYPE)["anchor"])
    records = data.view(_ANCHOR_DTYPE).take(order)
    source_block = np.repeat(
        bucket["block"].to_numpy(), np.diff(offsets) // _ANCHOR_DTYPE.itemsize
    )[order]
    merged, runs = _merge_anchors(
        records["anchor"], records["route"], records["windows"], source_block
    )
    merged_indices = offsets_to_row_indices(runs)
    is_shared = records["shared"] | merged["shared"][merged_indices]
    blocks, payloads = _pack_by_destination(
        merged.take(merged_indices[is_shared]), source_block[is_shared]
    )
    yield {"block": blocks, "anchors": payloads}


def _split_duplicate_passages(passages: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split passages into earliest occurrences and exact duplicates of a passage with a smaller ``doc_id``."""
    codes, distinct = dictionary_encode(passages["passage"].combine_chunks())
    doc_id = passages["doc_id"].to_numpy()
    min_doc_id = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_id, codes, doc_id)
    is_duplicate = doc_id > min_doc_id[codes]
    return passages.filter(~is_duplicate), passages.filter(is_duplicate)


def _find_matching_spans(passages: pa.Table, window: int) -> pa.Table:
    """Index the passages and return the spans that match an earlier document for at least ``window`` words."""
    words = WordSpans(passages["passage"])
    text = np.insert(
        dictionary_encode(words.strings())[0] + 1, words.offsets[1:], SEPARATOR
    )
    offsets = lengths_to_offsets(words.counts + 1)
    passage_indices = offsets_to_row_indices(offsets)
    doc_ranks = np.unique(passages["doc_id"].to_numpy(), return_inverse=True)[1].astype(
        np.int32
    )[passage_indices]

    matches = np.flatnonzero(
        FmIndex(text, doc_ranks, window).matching_statistics(text, doc_ranks) >= window
    )
    runs = run_offsets(matches - np.arange(len(matches)))
    passage = passage_indices[matches[runs[:-1]]]
    first_word = (
        passages["first_word"].to_numpy()[passage]
        + matches[runs[:-1]]
        - offsets[passage]
    )
    spans = (
        passages.select(["block", "row"])
        .take(passage)
        .append_column("first_word", [first_word])
    )
    return spans.append_column("end_word", [first_word + np.diff(runs) + window - 1])


def _merge_spans(spans: pa.Table) -> pa.Table:
    """Sort the spans of one block and merge those that are adjacent or overlapping."""
    spans = spans.sort_by([("row", "ascending"), ("first_word", "ascending")])
    row_start = spans["row"].to_numpy() << 32
    max_end = np.maximum.accumulate(row_start + spans["end_word"].to_numpy())
    is_boundary = np.ones(len(spans) + 1, bool)
    is_boundary[1:-1] = (row_start + spans["first_word"].to_numpy())[1:] > max_end[:-1]
    end_word = (max_end - row_start)[is_boundary[1:]]
    return (
        spans.filter(is_boundary[:-1])
        .drop_columns("end_word")
        .append_column("end_word", [end_word])
    )


def _remove_spans(block: pa.Table, spans: pa.Table) -> Columns:
    block, spans = _sort_block(block), _merge_spans(spans)
    words = WordSpans(block["text"])
    row, first_word, end_word = (
        spans[name].to_numpy() for name in ("row", "first_word", "end_word")
    )
    keep_mask = np.ones(len(words.start), bool)
    keep_mask[concat_ranges(words.offsets[row] + first_word, end_word - first_word)] = (
        False
    )
    span_offsets = np.searchsorted(row, np.arange(len(block) + 1))
    n_removed = row_sums(end_word - first_word, span_offsets, np.int64)
    return {
        "doc_id": block["doc_id"],
        "n_words": words.counts,
        "n_removed": n_removed,
        "removed": lists(
            pa.StructArray.from_arrays(
                [first_word, end_word], ["first_word", "end_word"]
            ),
            span_offsets,
        ),
        "text": _join_words(
            words.strings().filter(keep_mask),
            lengths_to_offsets(words.counts - n_removed),
        ),
    }


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block deterministically so that row indices are stable across stages and task retries."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(lists(words, offsets), pa.scalar(" ", pa.large_string()))
