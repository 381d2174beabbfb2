"""Decode HTML character references according to the HTML5 specification."""

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.nested import bind_once

# Spark map lookups are linear scans, so put the most common entities first.
_COMMON_ENTITIES = ("amp;", "nbsp;", "quot;", "lt;", "gt;")
_NAMED_ENTITIES = {
    name: html5[name] for name in (*_COMMON_ENTITIES, *sorted(html5, key=html5.get))
}

# Legacy entities may omit the trailing semicolon, as in "&copy 1999".
_BARE_NAMES = "|".join(
    sorted((name for name in html5 if not name.endswith(";")), key=len, reverse=True)
)

# Browsers decode code points 128 to 159 as Windows-1252 rather than as control characters.
_WINDOWS_1252 = "".join(
    bytes([code]).decode("cp1252", "ignore") or chr(code) for code in range(128, 160)
)

_NUMERIC_ENTITY = r"\A&#(?:[0-9]++|[xX][0-9A-Fa-f]++);?"


def decode_entities(text: Column, in_attribute: bool = False) -> Column:
    """Decode character references such as ``&amp;``, ``&#160;`` and ``&#xE9;`` in ``text``.

    In an attribute, a named entity without a semicolon is not decoded when followed by ``=``, a letter or a digit.
    This preserves query strings such as ``?a=1&copy=2``.
    """
    segments = F.regexp_extract_all(text, F.lit("&[^&]*+|[^&]++"), 0)
    decoded = F.array_join(
        F.transform(
            segments, lambda segment: _decode_leading_entity(segment, in_attribute)
        ),
        "",
    )
    return F.when(text.contains("&"), decoded).otherwise(text)


def _decode_leading_entity(segment: Column, in_attribute: bool) -> Column:
    """Decode the entity at the start of ``segment``, if any, leaving the rest unchanged."""
    entity_map = F.from_json(F.lit(json.dumps(_NAMED_ENTITIES)), "map<string,string>")
    legacy_pattern = rf"\A&(?:{_BARE_NAMES})" + (
        "(?![=A-Za-z0-9])" if in_attribute else ""
    )

    def replace_reference(reference: Column) -> Column:
        character = F.when(
            reference.startswith("&#"),
            bind_once(_parse_code_point(reference), _decode_code_point),
        ).when(
            reference != "", F.try_element_at(entity_map, F.substr(reference, F.lit(2)))
        )
        return F.concat(character, F.substr(segment, F.length(reference) + 1))

    candidates = F.array(
        F.regexp_extract(segment, rf"{_NUMERIC_ENTITY}|\A&[A-Za-z0-9]++;", 0),
        F.regexp_extract(segment, legacy_pattern, 0),
    )
    decoded = F.get(F.array_compact(F.transform(candidates, replace_reference)), 0)
    return F.when(segment.startswith("&"), F.coalesce(decoded, segment)).otherwise(
        segment
    )


def _parse_code_point(reference: Column) -> Column:
    """Parse the code point of a numeric reference, returning null if it has too many significant digits."""
    decimal = F.regexp_extract(reference, r"#0*([0-9]{1,7});?\z", 1)
    hexadecimal = F.regexp_extract(reference, r"#[xX]0*([0-9A-Fa-f]{1,6});?\z", 1)
    return (
        F.when(decimal != "", decimal)
        .otherwise(F.conv(hexadecimal, 16, 10))
        .cast("int")
    )


def _decode_code_point(code: Column) -> Column:
    is_valid = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    # Prepend a byte order mark (BOM) so the decoder does not consume a literal U+FEFF as one.
    utf32 = F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(F.hex(code), 8, "0")))
    return (
        F.when(
            code.between(128, 159), F.substr(F.lit(_WINDOWS_1252), code - 127, F.lit(1))
        )
        .when(is_valid, F.decode(utf32, "UTF-32"))
        .otherwise("\N{REPLACEMENT CHARACTER}")
    )
