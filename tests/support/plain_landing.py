"""Naive reference implementation of landing file ingestion, using the standard library's CSV reader."""

import csv
import io
import re
from collections import defaultdict
from datetime import datetime


def select_data_files(files: list[dict]) -> list[dict]:
    """Return the data files, oldest first."""
    data_files = [
        file for file in files if file["object_key"].endswith((".csv", "-00000"))
    ]
    return sorted(
        data_files, key=lambda file: (file["last_modified"], file["object_key"])
    )


def parse_csv_strict(text: str, separator: str = ",") -> list[list[str]] | None:
    """Return the non-empty rows, or ``None`` if a quote is unclosed or does not enclose an entire field."""
    boundary = f"[{separator}\n]"
    if '"' in re.sub(
        rf'(?:\A|(?<={boundary}))"(?:[^"]|"")*+"(?={boundary}|\r\n|\Z)', "", text
    ):
        return None
    return [
        row
        for row in csv.reader(
            io.StringIO(text, newline=""), delimiter=separator, strict=True
        )
        if row
    ]


def records(text: str) -> list[dict] | None:
    """Parse CSV or TSV text into records, or return ``None`` if it is malformed."""
    text = text.removeprefix("\N{BYTE ORDER MARK}")
    first_line = text.lstrip("\r\n").partition("\n")[0]
    if not text.strip():
        return []
    rows = parse_csv_strict(
        text, "\t" if "\t" in first_line and "," not in first_line else ","
    )
    if rows is None:
        return None
    header, *data_rows = rows
    if (
        "" in header
        or len(set(header)) < len(header)
        or any(len(row) > len(header) for row in data_rows)
    ):
        return None
    return [
        dict.fromkeys(header)
        | {name: value or None for name, value in zip(header, row)}
        for row in data_rows
    ]


def reference_stored_attributes(files: list[dict]) -> list[tuple]:
    store = {}
    for file in select_data_files(files):
        stem = file["object_key"].rpartition("/")[2].partition(".")[0]
        for row_index, record in enumerate(records(file["file_text"]) or []):
            store[record.pop("id", f"{stem}_{row_index}")] = (
                record,
                file["object_key"],
            )
    store.pop(None, None)
    return [
        (key, name, value, source)
        for key, (record, source) in store.items()
        for name, value in record.items()
    ]


def _infer_type(values: list[str]) -> str:
    if values and all(
        re.fullmatch("[+-]?[0-9]+", value) and -(2**63) <= int(value) < 2**63
        for value in values
    ):
        return "bigint"
    return (
        "double"
        if values
        and all(re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", value) for value in values)
        else "string"
    )


def reference_inferred_columns(files: list[dict]) -> list[tuple]:
    values_by_column = defaultdict(list)
    for file in select_data_files(files):
        folder, slash, _ = file["object_key"].partition("/")
        rows = records(file["file_text"])
        for name in rows[0] if rows else []:
            values_by_column[folder if slash else "", name].append(
                [row[name] for row in rows if row[name] is not None]
            )
    return [
        (*key, _infer_type(sum(per_file, [])), len(per_file), sum(map(len, per_file)))
        for key, per_file in values_by_column.items()
    ]


def _parse_play(line: str) -> tuple | None:
    (fields,) = parse_csv_strict(line) or [[]]
    if len(fields) != 3:
        return None
    user_id, track_id, raw_timestamp = fields
    if not (
        re.fullmatch("[0-9]+", user_id)
        and int(user_id) < 2**63
        and 1 <= len(track_id) <= 255
    ):
        return None
    try:
        timestamp = (
            datetime.strptime(raw_timestamp, "%Y-%m-%d %H:%M:%S")
            if raw_timestamp
            else None
        )
    except ValueError:
        return None
    return (
        (int(user_id), track_id, timestamp)
        if not raw_timestamp or str(timestamp) == raw_timestamp
        else None
    )


def _list_data_lines(files: list[dict]) -> list[tuple]:
    return [
        (file["object_key"], line_number, line)
        for file in select_data_files(files)
        for line_number, line in enumerate(re.split("\r?\n", file["file_text"]))
        if line_number and line
    ]


def reference_copied_plays(files: list[dict]) -> list[tuple]:
    return [play for *_, line in _list_data_lines(files) if (play := _parse_play(line))]


def reference_rejected_lines(files: list[dict]) -> list[tuple]:
    return [entry for entry in _list_data_lines(files) if not _parse_play(entry[-1])]
