import random

from pyspark.sql import functions as F

from tallyhouse.functions.delimited import split_fields, split_records
from tests.support.compare import evaluate
from tests.support.plain_landing import parse_csv_strict


def test_split_records_preserves_quoted_newlines(spark):
    texts = ['a\r\n\n"b\r\n\nc",d\n \ne\rf', 'a\n"open\nb', ""]
    assert evaluate(spark, split_records, texts) == [
        ["a", '"b\r\n\nc",d', " ", "e\rf"],
        ["a", '"open\nb'],
        [],
    ]


def test_split_fields_keeps_empty_strings_only_when_enabled(spark):
    record = ['a,,"", b ,"say ""x"", \\",']
    assert evaluate(spark, split_fields, record) == [
        ["a", None, None, " b ", 'say "x", \\', None]
    ]
    with_empty_strings = evaluate(
        spark, lambda line: split_fields(line, keep_empty_text=True), record
    )
    assert with_empty_strings == [["a", None, "", " b ", 'say "x", \\', None]]


def test_split_fields_returns_null_for_malformed_quoting(spark):
    assert (
        evaluate(spark, split_fields, ['"open', 'a"b', '"a"b', 'a, "b"', '"""'])
        == [None] * 5
    )


def test_parsing_matches_stdlib_on_random_input(spark):
    rng = random.Random(2)
    fragments = [
        "a",
        " ",
        ",",
        "\t",
        "\t",
        "\n",
        "\r\n",
        '"',
        '""',
        '"x"',
        '"\t\n"',
        "\\",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(5000)]
    actual = evaluate(
        spark,
        lambda text: F.transform(split_records(text), lambda r: split_fields(r, "\t")),
        texts,
    )
    for text, rows in zip(texts, actual):
        expected = parse_csv_strict(text, "\t")
        if expected is None:
            assert None in rows, text
        else:
            assert rows == [[field or None for field in row] for row in expected], text
