"""Small test corpora. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for their own intermediate and result columns.
CONFLICTING_COLUMN_NAMES = (
    "block component_id count digest dimension group ids is_target keep_id kept key language n_tokens "
    "n_words part probability rank row rows score shard signature size text_sha256 token tokens topic vector weight "
    "_salt _slice _winner"
).split()

# Synthetic edge cases for tokenization, case folding and encoding.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "  leading and   trailing  ",
    "no\N{NO-BREAK SPACE}break\x1cor\x85others",
    "\0",
    "ÉCOLE École école İstanbul ΟΔΟΣ ﬁ",
    "e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}",
    "😀 漢字かな 𝔘",
    "it's 1,234.5 -- <s> </s> <unk> <0x41> <|endoftext|>x",
    "a" * 300,
]

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER_ASCII)


def generate_random_words(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(num_words)
    ]


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    edit_indices = set(rng.sample(range(len(words)), num_edits))
    return [
        f"edit{rng.random()}" if index in edit_indices else word
        for index, word in enumerate(words)
    ]


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from ``rows``, adding columns whose names collide with those the operators use."""
    return spark.createDataFrame(list(rows), schema).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("clash"))
    )
