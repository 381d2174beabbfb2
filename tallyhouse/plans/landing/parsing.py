"""Parsing of delivered files, each with its own header and delimiter.

Output rows have ``object_key``, ``last_modified``, ``columns``, ``records`` and ``first_record_no``. An invalid file
is rejected entirely and yields a single row with its ``problem``. Blank files produce no rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.delimited import (
    first_record,
    is_tab_separated,
    split_fields,
    split_records,
    strip_bom,
)
from tallyhouse.functions.text import is_blank, item_count, null_to_empty
from tallyhouse.operators.groups import join_groups, union_by_name
from tallyhouse.operators.ordering import running_totals
from tallyhouse.scratch import materialize
from tallyhouse.sources.folders import FILE_KEY_COLUMNS, SLICE_NO

_SLICE_KEY = [*FILE_KEY_COLUMNS, SLICE_NO]

_UNREADABLE = "cannot be read"
_INVALID_UTF8 = "not UTF-8 text"
_BROKEN_QUOTING = "broken quoting"


def parse_whole_files(files: DataFrame, keep_empty_text: bool = False) -> DataFrame:
    """Parse each ``file_text`` within its own row to avoid a shuffle."""
    text = F.col("file_text")
    non_blank_files = files.withColumn("file_text", strip_bom(text)).where(
        text.isNull() | ~is_blank(text)
    )
    return _parse_chunks(
        non_blank_files.withColumn("first_record_no", F.lit(0).cast("bigint")),
        keep_empty_text,
    )


def _parse_chunks(chunks: DataFrame, keep_empty_text: bool) -> DataFrame:
    text, lines, rows, columns = map(F.col, ("file_text", "lines", "rows", "columns"))

    def parse_rows(delimiter: str) -> Column:
        return F.transform(
            lines, lambda record: split_fields(record, delimiter, keep_empty_text)
        )

    max_field_count = F.array_max(F.transform(rows, lambda row: F.array_size(row)))
    problem = (
        F.when(text.isNull(), _UNREADABLE)
        .when(rows.isNull(), _INVALID_UTF8)
        .when(F.exists(rows, lambda row: row.isNull()), _BROKEN_QUOTING)
        .when(
            F.exists(columns, lambda name: name.isNull() | (name == "")),
            "empty column name",
        )
        .when(
            F.array_size(F.array_distinct(columns)) < F.array_size(columns),
            "repeated column name",
        )
        .when(max_field_count > F.array_size(columns), "surplus fields")
    )
    return (
        chunks.withColumn("lines", split_records(F.try_validate_utf8(text)))
        .withColumn(
            "rows",
            F.when(is_tab_separated(F.get(lines, 0)), parse_rows("\t")).otherwise(
                parse_rows(",")
            ),
        )
        .withColumn("columns", F.get(rows, 0))
        .withColumn("problem", problem)
        .withColumn(
            "records",
            F.when(F.col("problem").isNull(), F.slice(rows, 2, F.array_size(rows))),
        )
        .drop("file_text", "lines", "rows")
    )


def parse_slices(slices: DataFrame, keep_empty_text: bool = False) -> DataFrame:
    """Parse files that are too large for one task, from slices whose ``text`` holds complete lines.

    Quotes and records are counted per slice, and only those counts are sorted. Each slice is then combined with its
    file's header and the remainder of its last record, and is parsed like a small file.
    """
    text = F.col("text")
    slices = slices.withColumn(
        "text", F.when(F.col(SLICE_NO) == 0, strip_bom(text)).otherwise(text)
    )
    counts = materialize(_count_quotes_and_records(slices))
    # An unclosed quote turns the rest of the file into one record, so exclude such files before reassembling records.
    problem = (
        F.when(F.bool_or(F.col("is_text").isNull()), _UNREADABLE)
        .when(~F.bool_and("is_text"), _INVALID_UTF8)
        .when(F.sum("quotes") % 2 == 1, _BROKEN_QUOTING)
    )
    files = materialize(
        counts.groupBy(*FILE_KEY_COLUMNS).agg(
            problem.alias("problem"), F.bool_and("blank").alias("blank")
        )
    )
    valid_counts = join_groups(
        counts,
        files.where(F.col("problem").isNull() & ~F.col("blank")),
        FILE_KEY_COLUMNS,
        "left_semi",
    )
    parsed_chunks = materialize(
        _parse_chunks(
            _pieces(slices, materialize(_places(valid_counts))), keep_empty_text
        )
    )

    problems = union_by_name(
        df.select(*FILE_KEY_COLUMNS, "problem") for df in (files, parsed_chunks)
    )
    rejected_files = materialize(
        problems.dropna()
        .groupBy(*FILE_KEY_COLUMNS)
        .agg(F.min("problem").alias("problem"))
    )
    return union_by_name(
        [
            join_groups(parsed_chunks, rejected_files, FILE_KEY_COLUMNS, "left_anti"),
            rejected_files,
        ]
    )


def _prepend_opening_quote(text: Column) -> Column:
    """Prepend a quote to text that starts inside a quoted field, so that its leading fragment parses as a record."""
    return F.concat(F.lit('"'), text)


def _count_quotes_and_records(slices: DataFrame) -> DataFrame:
    """Count quotes and record starts per slice. It may or may not begin inside quotes, so both cases are counted."""
    text = F.col("text")
    return slices.select(
        *_SLICE_KEY,
        F.is_valid_utf8(text).alias("is_text"),
        is_blank(text).alias("blank"),
        (item_count(text, '"') - 1).alias("quotes"),
        F.array_size(split_records(text)).alias("starts_if_outside"),
        (F.array_size(split_records(_prepend_opening_quote(text))) - 1).alias(
            "starts_if_inside"
        ),
    )


def _places(counts: DataFrame) -> DataFrame:
    """Compute each slice's quote state and record offset within its file.

    ``in_quotes`` is whether the slice begins inside a quoted field, ``starts`` is the number of records that start in
    it, and ``last_record`` is the file's running total of those records. The header is record 1.
    """
    quote_totals = running_totals(
        counts, [SLICE_NO], {"quotes_so_far": F.col("quotes")}, FILE_KEY_COLUMNS
    )
    in_quotes = (F.col("quotes_so_far") - F.col("quotes")) % 2 == 1
    record_starts = F.when(in_quotes, F.col("starts_if_inside")).otherwise(
        F.col("starts_if_outside")
    )
    record_counts = quote_totals.select(
        *_SLICE_KEY, in_quotes.alias("in_quotes"), record_starts.alias("starts")
    )
    return running_totals(
        record_counts, [SLICE_NO], {"last_record": F.col("starts")}, FILE_KEY_COLUMNS
    )


def _pieces(slices: DataFrame, offsets: DataFrame) -> DataFrame:
    """Build a ``file_text`` chunk from the header and the records starting in each slice, with ``first_record_no``."""
    text = F.col("text")
    record_starts = F.col("starts")
    in_quotes = F.col("in_quotes")
    records_before = F.col("last_record") - record_starts
    has_header = (record_starts > 0) & (records_before == 0)
    continuation = F.when(
        in_quotes, F.substr(first_record(_prepend_opening_quote(text)), F.lit(2))
    )

    # Only these text fragments are shuffled: the start of each header, and record continuations across slices.
    boundary_slices = join_groups(
        slices, offsets.where(in_quotes | has_header), _SLICE_KEY
    )
    fragment = F.coalesce(continuation, first_record(text))
    fragments = materialize(
        boundary_slices.select(
            *_SLICE_KEY, records_before.alias("last_record"), fragment.alias("bit")
        )
    )
    merged_text = F.array_join(
        F.sort_array(F.collect_list(F.struct(SLICE_NO, "bit")))["bit"], ""
    )
    headers = (
        fragments.where(F.col("last_record") <= 1)
        .groupBy(*FILE_KEY_COLUMNS)
        .agg(merged_text.alias("header"))
    )
    remainders = (
        fragments.where(F.col("last_record") >= 1)
        .groupBy(*FILE_KEY_COLUMNS, "last_record")
        .agg(merged_text.alias("rest"))
    )

    slice_context = join_groups(
        join_groups(offsets.where(record_starts > 0), headers, FILE_KEY_COLUMNS),
        remainders,
        [*FILE_KEY_COLUMNS, "last_record"],
        "left",
    )
    header = F.when(~has_header, F.concat("header", F.lit("\r\n")))
    file_text = F.concat_ws(
        "", header, F.substr(text, F.length(null_to_empty(continuation)) + 1), "rest"
    )
    return join_groups(slices, slice_context, _SLICE_KEY).select(
        *FILE_KEY_COLUMNS,
        F.greatest(records_before - 1, F.lit(0)).alias("first_record_no"),
        file_text.alias("file_text"),
    )


def explode_records(parsed_df: DataFrame) -> DataFrame:
    """Return one row per record of the readable files, with its 0-based ``record_no`` and ``fields`` by column name."""
    # posexplode_outer keeps the optimizer from adding a filter that would parse every file a second time.
    records = parsed_df.select(
        *FILE_KEY_COLUMNS,
        "columns",
        "first_record_no",
        F.posexplode_outer("records").alias("place", "record"),
    )
    return records.where(F.col("place").isNotNull()).select(
        *FILE_KEY_COLUMNS,
        (F.col("first_record_no") + F.col("place")).alias("record_no"),
        F.map_from_entries(F.arrays_zip("columns", "record")).alias("fields"),
    )


def unreadable_files(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where(F.col("problem").isNotNull()).select(
        *FILE_KEY_COLUMNS, "problem"
    )
