"""Column expressions for cleaning, tokenizing, validating and formatting strings."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, plus the four separator control characters that Python's str.strip also removes.
_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
_WORD = r"[\p{L}\p{N}_]+"
_SEARCH_TOKEN = r"[\p{L}\p{N}]+"


def null_to_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def strip(text: Column) -> Column:
    """``text`` without leading and trailing Unicode white space; ``trim`` removes only plain spaces."""
    return F.regexp_replace(text, rf"\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z", "")


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is null, empty or whitespace-only."""
    return null_to_empty(text).rlike(rf"\A{_SPACE}*+\z")


def item_count(text: Column, separator: str = ",") -> Column:
    """Count the items in a delimited string, including empty ones. Return 0 for null."""
    separator_count = (
        F.length(text) - F.length(F.replace(text, F.lit(separator)))
    ) / len(separator)
    return F.coalesce(separator_count.cast("int") + 1, F.lit(0))


def word_count(text: Column) -> Column:
    """Count words, defined as runs of Unicode letters, numbers and underscores."""
    return F.regexp_count(null_to_empty(text), F.lit(_WORD))


def split_words(text: Column) -> Column:
    """Split ``text`` into words on spaces, tabs and line breaks. Return an empty array for null."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(r"[^ \t\n\r]+"), 0)


def search_tokens(text: Column) -> Column:
    """Tokenize ``text`` into lowercase runs of Unicode letters and numbers. Return an empty array for null."""
    return F.transform(
        F.regexp_extract_all(null_to_empty(text), F.lit(_SEARCH_TOKEN), 0),
        lambda token: F.lower(token),
    )


def letter_score(text: Column, weights: Mapping[str, int]) -> Column:
    """Sum the weights of all characters. Characters missing from ``weights`` count as 0."""
    letter_pattern = (
        "[" + "".join(f"\\x{{{ord(letter):x}}}" for letter in weights) + "]"
    )
    weight_map = F.map_from_arrays(F.lit(list(weights)), F.lit(list(weights.values())))
    letters = F.regexp_extract_all(null_to_empty(text), F.lit(letter_pattern), 0)
    return F.aggregate(
        letters, F.lit(0).cast("bigint"), lambda acc, letter: acc + weight_map[letter]
    )


def luhn_valid(number: Column) -> Column:
    """Check whether a string of ASCII digits has a valid Luhn checksum. Return null for any other input."""
    reversed_digits = F.reverse(number)
    undoubled_digits = F.regexp_replace(reversed_digits, "(.).?", "$1")
    # Double every second digit and replace it with the digit sum of the result.
    doubled_digits = F.translate(
        F.regexp_replace(reversed_digits, ".(.?)", "$1"), "0123456789", "0246813579"
    )
    digits = F.split(F.concat(undoubled_digits, doubled_digits), "").cast(
        "array<bigint>"
    )
    digit_sum = F.aggregate(
        digits, F.lit(0).cast("bigint"), lambda acc, digit: acc + digit
    )
    return F.when(number.rlike(r"\A[0-9]+\z"), digit_sum % 10 == 0)


def one_decimal(value: Column) -> Column:
    """Format a number to one decimal place using half-even rounding."""
    return F.format_string("%.1f", F.bround(value.cast("double"), 1))
