import json
import random
import struct
import zlib
from itertools import accumulate

import pytest
from tokenizers import Tokenizer

from tallyhouse.llm.documents import resolve_tokenizer_path
from tallyhouse.llm.queries import WORD_TOKENIZER, token_id_files
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_random_words, table
from tests.support.compare import assert_rows
from tests.support.datasets import read_table_rows


def reference_token_rows(
    rows: list[tuple], tokenizer_name: str, end_id: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    rows = sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    encoded = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, end_id]
        for _, text in rows
    ]
    offsets = accumulate(map(len, encoded), initial=0)
    return [
        (doc_id, offset, len(token_ids), token_ids)
        for (doc_id, _), offset, token_ids in zip(rows, offsets, encoded)
    ]


def read_token_rows(spark, path, **options) -> list[tuple]:
    return sorted(map(tuple, read_token_files(spark, str(path), **options).collect()))


@pytest.mark.parametrize(
    ("tokenizer_name", "by_word", "end_id"),
    [(WORD_TOKENIZER, True, 1), ("byte_bpe_50k.json", False, 70_000)],
)
def test_edge_cases_round_trip_across_parts_and_segments(
    spark, tmp_path, tokenizer_name, by_word, end_id
):
    rng = random.Random(1)
    fragments = [
        *"abAZ  \t\n.,'s!=_|\u03381é漢\xa0\x1ć İΣ",
        "'re",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(50))) for _ in range(1000)
    ]
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *random_texts,
                " ".join(generate_random_words(rng, 30_000)),
            ],
            start=-5,
        )
    ]
    rows += [
        (None, "no id"),
        (2**63 - 1, "last"),
        (-(2**63), "first"),
        (7, "twice"),
        (7, "twice"),
    ]
    rng.shuffle(rows)
    path = tmp_path / "ids"
    tokenizer_path = resolve_tokenizer_path(tokenizer_name)
    write_token_files(
        table(spark, rows),
        str(path),
        tokenizer_path,
        end_id,
        by_word,
        part_bytes=60_000,
        segment_tokens=500,
    )

    expected = reference_token_rows(rows, tokenizer_name, end_id)
    assert read_token_rows(spark, path) == expected
    assert read_token_rows(spark, path, id_range=(7, 400)) == [
        row for row in expected if 7 <= row[0] <= 400
    ]
    assert read_token_rows(spark, path, id_range=(10**6, 10**7)) == []


def test_checksums_match_reference_tokenizer(spark, corpus_dir):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(corpus_dir, "documents")
    ]
    token_rows = reference_token_rows(rows, WORD_TOKENIZER, 1)
    expected = [
        (*metadata, zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)))
        for *metadata, token_ids in token_rows
    ]
    assert_rows(token_id_files(spark, corpus_dir), expected)


def test_ignores_tokenizer_truncation_config(spark, tmp_path):
    tokenizer_config = json.loads(resolve_tokenizer_path(WORD_TOKENIZER).read_text())
    tokenizer_config["truncation"] = {
        "direction": "Right",
        "max_length": 2,
        "strategy": "LongestFirst",
        "stride": 0,
    }
    (tmp_path / "short.json").write_text(json.dumps(tokenizer_config))
    rows = [(1, "one two three four")]
    write_token_files(table(spark, rows), f"{tmp_path}/ids", tmp_path / "short.json", 1)
    assert read_token_rows(spark, tmp_path / "ids") == reference_token_rows(
        rows, WORD_TOKENIZER, 1
    )


def test_empty_input_round_trips_and_overwrite_raises(spark, tmp_path):
    args = (
        table(spark, []),
        f"{tmp_path}/ids",
        resolve_tokenizer_path(WORD_TOKENIZER),
        1,
    )
    write_token_files(*args)
    assert read_token_rows(spark, tmp_path / "ids") == []
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_token_files(*args)
