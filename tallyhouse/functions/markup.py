"""Column expressions for extracting links, elements and text from HTML.

A page is tokenized into text, tags and non-rendered content (comments, declarations, scripts and styles).
Every pattern consumes whole tokens from a known boundary, so markup inside a comment, script or attribute value
is never parsed as an element. No pattern backtracks into a token, so runtime is linear in the size of the input
and output. Unclosed constructs extend to the end of the page, and malformed input never raises an error.
"""

import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.entities import decode_entities
from tallyhouse.functions.nested import bind_once

# Per-page limit on the markup duplicated by unclosed elements.
MAX_REPEATED_BYTES = 8 * 2**20

_NAME_END = r"(?=[\s/>])"
_VALUE = r"""(?>"[^"]*"?|'[^']*'?|[^\s>]*)"""
_ATTRIBUTE = rf"[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_VALUE})?+"
# Matches the rest of a tag up to its ">". A quote starts a value only after an equals sign.
_ATTRIBUTES = rf"(?>[^=>]*(?:=\s*{_VALUE}[^=>]*)*+)"


def _raw_text_element_pattern(tag: str) -> str:
    return rf"(?i:{tag}){_NAME_END}{_ATTRIBUTES}>[^<]*(?:<(?!/(?i:{tag}){_NAME_END})[^<]*)*+"


# Matches the rest of a non-text token after its opening "<".
_AFTER_BRACKET = "|".join(
    [
        rf"/[A-Za-z]{_ATTRIBUTES}>?",
        _raw_text_element_pattern("script"),
        _raw_text_element_pattern("style"),
        rf"[A-Za-z]{_ATTRIBUTES}>?",
        r"!--(?:-?>|[^-]*(?:-(?!-!?>)[^-]*)*+(?:--!?>)?)",
        r"[!?/][^>]*>?",
    ]
)
_TEXT_NODE = r"[^<]*(?:<(?![A-Za-z!?/])[^<]*)*+"


def _tokens_before_pattern(stop_pattern: str) -> str:
    """Build a regex that consumes whole tokens until ``stop_pattern`` matches or the input ends."""
    return rf"(?>[^<]*(?:(?!{stop_pattern})<(?:{_AFTER_BRACKET})?[^<]*)*+)"


def _attribute_prefix_pattern(tag: str, attribute: str) -> str:
    """Build a regex that matches a start tag through the first occurrence of the ``attribute`` name."""
    name_pattern = rf"(?i:{attribute})(?=[\s/>=])"
    return rf"<(?i:{tag}){_NAME_END}(?:[\s/]++|(?!{name_pattern}){_ATTRIBUTE})*+{name_pattern}"


def _start_tag_pattern(tag: str) -> str:
    return rf"<(?i:{tag}){_NAME_END}{_ATTRIBUTES}>"


def has_start_tag(html: Column, tag: str) -> Column:
    return html.rlike(rf"\A{_tokens_before_pattern(_start_tag_pattern(tag))}<")


def extract_attribute_values(html: Column, tag: str, attribute: str) -> Column:
    """Extract the decoded, untrimmed ``attribute`` value from each ``tag`` element that has it, in document order."""
    prefix_pattern = _attribute_prefix_pattern(tag, attribute)
    # Group 1 captures the value without its enclosing single or double quotes.
    value_pattern = (
        r"""(?:\s*+=\s*+["']?+(?>((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+))["']?+)?+"""
    )
    pattern = rf"\G{_tokens_before_pattern(prefix_pattern)}{prefix_pattern}{value_pattern}{_ATTRIBUTES}>"
    values = F.regexp_extract_all(html, F.lit(pattern), 1)
    return F.transform(values, lambda raw: decode_entities(raw, in_attribute=True))


def extract_element_by_id(html: Column, tag: str, element_id: str) -> Column:
    """Extract the markup of the first ``tag`` element with this id, including nested elements; empty if not found."""
    escaped_id = re.escape(element_id)
    start_tag = rf"""{_attribute_prefix_pattern(tag, "id")}\s*+=\s*+(?:"{escaped_id}"|'{escaped_id}'|{escaped_id}(?=[\s>]))"""

    # Split before every start and end tag with this name; the element ends where the tags balance.
    boundary = rf"</?(?i:{tag}){_NAME_END}"
    segment_pattern = rf"{boundary}{_ATTRIBUTES}>?+{_tokens_before_pattern(boundary)}"
    # Capture the rest of the page only if the element contains a nested element with the same tag name.
    fragment = F.regexp_extract(
        html,
        rf"\A{_tokens_before_pattern(start_tag)}({segment_pattern}(?:(?=</)|(?s:.*)))",
        1,
    )
    return bind_once(
        F.regexp_extract_all(fragment, F.lit(segment_pattern), 0), _take_until_balanced
    )


def _take_until_balanced(stretches: Column) -> Column:
    """Concatenate the segments before the matching end tag. Depth becomes null at 0, so later segments are ignored."""

    def update_depth(acc: Column, segment: Column) -> Column:
        depth = acc["depth"] + F.when(segment.startswith("</"), -1).otherwise(1)
        segment_count = acc["taken"] + F.when(depth > 0, 1).otherwise(0)
        return F.struct(
            F.when(depth > 0, depth).alias("depth"), segment_count.alias("taken")
        )

    initial_state = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("taken"))
    return F.array_join(
        F.slice(
            stretches, 1, F.aggregate(stretches, initial_state, update_depth)["taken"]
        ),
        "",
    )


def elements(html: Column, tag: str) -> Column:
    """Extract the inner HTML of each element with a non-nesting ``tag``, such as ``a``, in document order.

    Each unclosed element includes a copy of the markup that follows it. Return null if these copies would exceed
    ``MAX_REPEATED_BYTES``; this check runs in linear time.
    """
    start_tag = _start_tag_pattern(tag)
    end_tag = rf"</(?i:{tag}){_NAME_END}"
    inner_html_pattern = rf"\G{_tokens_before_pattern(start_tag)}{start_tag}(?=({_tokens_before_pattern(end_tag)}))"
    boundary = f"{start_tag}|{end_tag}"
    segment_pattern = rf"\G{_tokens_before_pattern(boundary)}((?:{start_tag}|{end_tag}{_ATTRIBUTES}>?+){_tokens_before_pattern(boundary)})"

    def accumulate_bytes(acc: Column, segment: Column) -> Column:
        open_before = F.when(segment.startswith("</"), 0).otherwise(acc["open"])
        open_after = F.when(segment.startswith("</"), 0).otherwise(acc["open"] + 1)
        return F.struct(
            open_after.alias("open"),
            (acc["bytes"] + open_before * F.octet_length(segment)).alias("bytes"),
        )

    def extract_if_within_limit(markup: Column) -> Column:
        initial_state = F.struct(
            *(F.lit(0).cast("bigint").alias(name) for name in ("open", "bytes"))
        )
        repeated_bytes = F.aggregate(
            F.regexp_extract_all(markup, F.lit(segment_pattern), 1),
            initial_state,
            accumulate_bytes,
        )["bytes"]
        within_limit = (F.octet_length(markup) <= math.isqrt(MAX_REPEATED_BYTES)) | (
            repeated_bytes <= MAX_REPEATED_BYTES
        )
        return F.when(
            within_limit, F.regexp_extract_all(markup, F.lit(inner_html_pattern), 1)
        )

    return bind_once(html, extract_if_within_limit)


def extract_text(html: Column) -> Column:
    """Extract and decode the text nodes, then concatenate them without a separator."""
    nodes = F.regexp_extract_all(
        html, F.lit(f"(?:<(?:{_AFTER_BRACKET}))*+({_TEXT_NODE})"), 1
    )
    return F.array_join(F.transform(nodes, lambda node: decode_entities(node)), "")
