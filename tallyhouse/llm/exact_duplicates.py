"""Skew-aware exact deduplication that avoids shuffling large duplicate groups."""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import Columns, map_partitions, map_texts
from tallyhouse.llm.documents import select_texts_with_id
from tallyhouse.llm.words import dictionary_encode
from tallyhouse.operators.parallelism import get_shuffle_partitions
from tallyhouse.scratch import materialize

# Each heavy hitter takes about 100 bytes, which caps the broadcast at roughly 26 MB.
MAX_COUNTERS = 2**18


def find_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    counters: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every document.

    Texts are duplicates if they are identical after ASCII lowercasing, with null treated as empty. The document with
    the largest id in each group is kept. Rows with a null id are dropped. Repeated input rows count towards
    ``group_size`` and are repeated in the output.

    Aggregates for frequent digests (heavy hitters) are broadcast, so their rows are joined without a shuffle. The
    other digests are shuffled; each covers at most ``1 / (counters + 1)`` of the rows, by default a quarter of a
    shuffle partition.
    """
    counters = min(counters or 4 * get_shuffle_partitions(docs), MAX_COUNTERS)
    texts = select_texts_with_id(docs, id_column, text_column)
    digests = materialize(
        map_texts(texts, _hash_texts, "doc_id long, text_sha256 string")
    )
    aggregates = {"keep_id": F.max("doc_id"), "group_size": F.count("*")}

    candidates = digests.join(
        F.broadcast(find_frequent_digests(digests, counters)),
        "text_sha256",
        "left_semi",
    )
    candidate_stats = candidates.groupBy("text_sha256").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    heavy_hitters = F.broadcast(
        materialize(candidate_stats.where(F.col("group_size") > 1))
    )

    digest_window = Window.partitionBy("text_sha256")
    rare_digests = digests.join(heavy_hitters, "text_sha256", "left_anti")
    annotated = digests.join(heavy_hitters, "text_sha256").unionByName(
        rare_digests.withColumns(
            {name: expr.over(digest_window) for name, expr in aggregates.items()}
        )
    )
    return annotated.select(
        "doc_id",
        *aggregates,
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        "text_sha256"
    )


def _hash_texts(batch: pa.RecordBatch) -> Columns:
    texts = (
        pc.ascii_lower(batch["text"])
        .cast(pa.large_binary())
        .to_numpy(zero_copy_only=False)
    )
    return {
        "doc_id": batch["doc_id"],
        "text_sha256": [hashlib.sha256(text).hexdigest() for text in texts],
    }


def find_frequent_digests(digests: DataFrame, counters: int) -> DataFrame:
    """Return up to ``counters`` ``text_sha256`` values, including all with frequency above ``1 / (counters + 1)``.

    Each task builds a Misra-Gries sketch, and the sketches are merged by summing counts (Agarwal et al., 2012). They
    have twice the requested capacity, so a frequent digest retains over half its count and any digest below half the
    threshold can be filtered out before the sort.
    """
    capacity = 2 * counters + 1

    def build_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        keys = pa.array([], pa.string())
        counts = np.empty(0)
        for batch in batches:
            indices, keys = dictionary_encode(
                pa.concat_arrays([keys, batch["text_sha256"].cast(pa.string())])
            )
            counts = np.bincount(indices, np.concatenate([counts, np.ones(len(batch))]))
            if len(counts) > capacity:
                counts -= np.partition(counts, -capacity - 1)[-capacity - 1]
                keys = keys.filter(counts > 0)
                counts = counts[counts > 0]
        yield {"text_sha256": keys, "count": counts}

    sketches = map_partitions(
        digests.select("text_sha256"), build_sketch, "text_sha256 string, count long"
    )
    merged = sketches.groupBy("text_sha256").agg(F.sum("count").alias("count"))
    candidates = merged.where(F.col("count") > digests.count() // (capacity + 1))
    return (
        candidates.orderBy(F.desc("count"), "text_sha256")
        .limit(counters)
        .select("text_sha256")
    )
