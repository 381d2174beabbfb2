import json
import math
import random

from pyspark.sql import functions as F

from tallyhouse.functions import nested
from tests.support.compare import evaluate


def test_rotate_left(spark):
    arrays = [[7, 8, 9], [7], [], [None, 1], None]
    assert evaluate(spark, nested.rotate_left, arrays, "array<int>") == [
        [8, 9, 7],
        [7],
        [],
        [1, None],
        None,
    ]


def test_even_squares_do_not_overflow(spark):
    arrays = [[3, 10, -4, 0, None], [-(2**31)], []]
    assert evaluate(spark, nested.even_squares, arrays, "array<int>") == [
        [100, 16, 0],
        [2**62],
        [],
    ]


def test_numeric_strings_sort_by_value(spark):
    ascending = [str(-(2**60) - 1), str(-(2**60)), "-7", "0.5", "9", "9", "10", "ten"]
    assert evaluate(
        spark, nested.sort_numeric_texts, [ascending[::-1], []], "array<string>"
    ) == [ascending, []]


def test_remove_values_preserves_order_and_duplicates(spark):
    actual = evaluate(
        spark,
        lambda words: nested.remove_values(words, {"b"}),
        [["c", "b", None, "a", "c"]],
        "array<string>",
    )
    assert actual == [["c", None, "a", "c"]]


def test_common_values(spark):
    actual = evaluate(
        spark,
        lambda left: nested.common_values(left, F.lit([9, 5, 5])),
        [[9, 5, 9, 1], []],
        "array<int>",
    )
    assert actual == [[5, 9], []]


def test_map_functions(spark):
    prices = [{3: 20.0, 1: 50.0, 2: 20.0}, {}]
    data_type = "map<int,double>"
    assert evaluate(
        spark, lambda m: nested.sort_entries_by_value(m)["key"], prices, data_type
    ) == [[2, 3, 1], []]
    assert evaluate(
        spark, nested.distinct_values, [*prices, {1: 0.0, 2: -0.0}], data_type
    ) == [[20.0, 50.0], [], [0.0]]
    assert evaluate(
        spark, lambda m: nested.scale_values(m, 0.9), prices, data_type
    ) == [{3: 18.0, 1: 45.0, 2: 18.0}, {}]


def test_json_strings_returns_only_string_elements(spark):
    mixed_json = json.dumps(
        ["007", 7, 1.5, True, None, ["inner"], {"k": "v"}, "", 'é "q"\n', "null", "007"]
    )
    actual = evaluate(
        spark, nested.json_strings, [mixed_json, "[1]", "[]", '"text"', "[oops", None]
    )
    assert actual == [["007", "", 'é "q"\n', "null", "007"], [], [], None, None, None]


def test_converts_rows_to_string_maps_and_json(spark):
    df = spark.createDataFrame(
        [("a", 2, 0.5, None)], "name string, plays int, share double, note string"
    )
    string_map, document = df.select(
        nested.to_string_map(df.schema), nested.to_json_document(df.columns)
    ).first()
    assert string_map == {"name": "a", "plays": "2", "share": "0.5", "note": None}
    assert json.loads(document) == {"name": "a", "plays": 2, "share": 0.5, "note": None}


def test_double_formatting_matches_python_repr(spark):
    rng = random.Random(1)
    numbers = [
        0.0,
        -0.0,
        1e7,
        12345678.5,
        1e-4,
        9.9e-5,
        1e-5,
        1e15,
        1e16,
        1.5e16,
        2e23,
        5e-324,
        math.inf,
        -math.inf,
    ]
    numbers += [rng.uniform(-1, 1) * 10 ** rng.randint(-30, 30) for _ in range(2000)]
    numbers += [round(number, rng.randrange(8)) for number in numbers]
    actual = evaluate(spark, nested.shortest_text, [None, math.nan, *numbers], "double")
    assert actual == [None, None, *map(repr, numbers)]
