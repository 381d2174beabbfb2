"""Strict RFC 4180 parsing of delimited text in a string column.

Spark's CSV reader requires the same header in every file and silently repairs malformed quoting. These expressions
support a different header per row and detect malformed records.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r'(?:"[^"]*+")++'
# A carriage return is part of a record unless it belongs to a CRLF line ending.
_RECORD = r'(?:[^"\r\n]++|"[^"]*+"?+|\r(?!\n))++'


def _field_pattern(separator: str) -> str:
    return rf'(?>{_QUOTED}|[^"{separator}]*+)'


def strip_bom(text: Column) -> Column:
    return F.when(
        text.startswith("\N{BYTE ORDER MARK}"), F.substr(text, F.lit(2))
    ).otherwise(text)


def split_records(text: Column) -> Column:
    """Split ``text`` into non-empty records. A line break inside quotes does not end a record."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def first_record(text: Column) -> Column:
    """Return the first record as defined by :func:`split_records`, or an empty string if there is none."""
    return F.regexp_extract(text, _RECORD, 0)


def is_tab_separated(header: Column) -> Column:
    """Check whether a header record contains a tab and no comma."""
    return header.contains("\t") & ~header.contains(",")


def split_fields(
    record: Column, separator: str = ",", keep_empty_text: bool = False
) -> Column:
    """Split a record into fields, unquoted but otherwise verbatim. Return null if the quoting is malformed.

    Empty fields become null. With ``keep_empty_text``, a quoted empty field (``""``) becomes an empty string.
    """
    field_regex = _field_pattern(separator)
    quoted_fields = F.regexp_extract_all(
        F.concat(record, F.lit(separator)), F.lit(f"({field_regex})[{separator}]"), 1
    )
    raw_fields = F.when(~record.contains('"'), F.split(record, f"\\{separator}")).when(
        record.rlike(rf"\A{field_regex}(?:[{separator}]{field_regex})*+\z"),
        quoted_fields,
    )
    null_values = [""] if keep_empty_text else ["", '""']

    def unquote(raw: Column) -> Column:
        unquoted = F.replace(
            F.substr(raw, F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"')
        )
        return (
            F.when(raw.isin(null_values), None)
            .when(raw.startswith('"'), unquoted)
            .otherwise(raw)
        )

    return F.transform(raw_fields, unquote)
