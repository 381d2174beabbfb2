import math
import random
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse.sources.csv_files import (
    publish_csv_file,
    read_csv,
    read_csv_as_text,
    read_csv_if_present,
    write_csv,
)
from tallyhouse.sources.exports import CsvExport
from tests.support.compare import assert_rows, settings

# Synthetic edge-case strings that are easily corrupted in a CSV round trip.
TEXTS = [
    None,
    "",
    " ",
    " a ",
    "a,b",
    '"',
    '""',
    "\\",
    'a\\"',
    "a\nb",
    "a\r\nb",
    "\r",
    "#x",
    "\0",
    "\t",
    "null",
    "😀",
]

SMALL_BLOCK_SETTINGS = {"spark.sql.files.maxPartitionBytes": "700"}


def test_round_trip_preserves_values(spark, tmp_path):
    rows = [
        (text, text, math.nan, datetime(2024, 3, 10, 2, 30, 0, 1)) for text in TEXTS
    ] + [(None,) * 4]
    df = spark.createDataFrame(
        rows, "first string, second string, x double, at timestamp_ntz"
    )
    write_csv(df, f"{tmp_path}/out")
    assert_rows(read_csv(spark, f"{tmp_path}/out", df.schema), rows)


def count_non_empty_partitions(df) -> int:
    return df.select(F.spark_partition_id()).distinct().count()


@pytest.mark.parametrize(
    ("start", "line_end"), [("", "\n"), ("\N{BYTE ORDER MARK}", "\r\n")]
)
def test_large_multiline_file_is_split_across_partitions(
    spark, tmp_path, start, line_end
):
    def quote_field(text: str | None) -> str:
        return "" if text is None else '"' + text.replace('"', '""') + '"'

    # With CRLF line endings, Spark's built-in parser drops a leading NUL from a quoted field.
    rng = random.Random(1)
    texts = [text for text in TEXTS if line_end == "\n" or text != "\0"]
    rows = [
        (row_id, *rng.choices([*texts, 'n,a,b\n1,"x",y\n' * 60], k=2))
        for row_id in range(300)
    ]
    records = [
        f"{row_id},{quote_field(first)},{quote_field(second)}"
        for row_id, first, second in rows
    ]
    (tmp_path / "large %41 é.csv").write_bytes(
        (start + line_end.join(['n,"a",b', "", *records[1:]])).encode()
    )
    (tmp_path / "small.csv").write_bytes(f"n,a,b\n{records[0]}\n".encode())
    rows[1:] = [
        (row_id, *(text and text.replace(line_end, "\n") for text in texts))
        for row_id, *texts in rows[1:]
    ]
    assert_rows(read_csv(spark, str(tmp_path), "n int, a string, b string"), rows)
    inferred_rows = read_csv(spark, str(tmp_path)).collect()
    with settings(spark, SMALL_BLOCK_SETTINGS):
        for schema, expected in {
            "n int, a string, b string": rows,
            None: inferred_rows,
        }.items():
            assert_rows(df := read_csv(spark, str(tmp_path), schema), expected)
            assert count_non_empty_partitions(df) > 10


def test_large_nonconforming_file_is_parsed_like_small_file(spark, tmp_path):
    (tmp_path / "inches.csv").write_text(
        "n,t\n" + "".join(f'{row_id},5" disk\n' for row_id in range(400))
    )
    with settings(spark, SMALL_BLOCK_SETTINGS):
        assert_rows(
            read_csv(spark, str(tmp_path), "n int, t string"),
            [(row_id, '5" disk') for row_id in range(400)],
        )
        (tmp_path / "swapped.csv").write_text("t,n\n" + "1,2\n" * 1000)
        with pytest.raises(Exception, match="header does not conform"):
            read_csv(spark, str(tmp_path), "n int, t string").collect()


def test_malformed_value_in_large_file_raises(spark, tmp_path):
    (tmp_path / "large.csv").write_text("n,t\n" + "1,a\n" * 1000 + "seven,a\n")
    with settings(spark, SMALL_BLOCK_SETTINGS), pytest.raises(
        Exception, match="MALFORMED_RECORD"
    ):
        read_csv(spark, str(tmp_path), "n int, t string").collect()


def test_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text(",b,extra,a\n0,x,y,1\n")
    assert_rows(read_csv(spark, str(tmp_path), "a int, b string"), [(1, "x")])
    with pytest.raises(ValueError, match=r"lacks the columns \['c'\]"):
        read_csv(spark, str(tmp_path), "a int, c int")


def test_types_are_inferred_or_read_as_strings(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n;x;t\n07;1.5;a,b\n")
    assert read_csv(spark, str(tmp_path), separator=";").dtypes == [
        ("n", "int"),
        ("x", "double"),
        ("t", "string"),
    ]
    assert_rows(
        read_csv_as_text(spark, str(tmp_path), separator=";"), [("07", "1.5", "a,b")]
    )


def test_header_mismatch_raises(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), "a int, b int").collect()


def test_read_csv_if_present_ignores_only_missing_files(spark, tmp_path):
    assert read_csv_if_present(spark, f"{tmp_path}/absent.csv", "a int") is None
    (tmp_path / "bad.csv").write_text("a\nseven\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_csv_if_present(spark, f"{tmp_path}/bad.csv", "a int").collect()


def test_publish_writes_one_sorted_file_per_run(spark, tmp_path):
    first_path = publish_csv_file(
        spark.range(0, 4, 1, 4), str(tmp_path), "report.csv", [F.desc("id")]
    )
    second_path = publish_csv_file(spark.range(0), str(tmp_path), "report.csv", ["id"])
    assert Path(first_path).read_text() == "id\n3\n2\n1\n0\n"
    assert Path(second_path).read_text() == "id\n"


def test_export_is_replaced_atomically(spark, tmp_path):
    export = CsvExport(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        export.path("a")
    export.write({"a": spark.range(5), "b": spark.range(5)})
    export.write({"a": spark.range(1), "b": None})
    with pytest.raises(Exception, match="on purpose"):
        export.write(
            {
                "a": spark.range(9),
                "b": spark.range(1).select(F.raise_error("on purpose").cast("int")),
            }
        )
    assert_rows(export.read("a", "id bigint"), [(0,)])
    assert not Path(export.path("b")).exists()
