import pytest

from tallyhouse.operators.ranking import top_per_group, with_dense_rank
from tests.support.compare import assert_rows

pytestmark = pytest.mark.usefixtures("many_partitions")

ROWS = [
    ("a", 9),
    ("a", 9),
    ("a", 5),
    ("a", -1),
    ("a", None),
    ("A", 5),
    (None, 0),
    (None, 7),
    (None, 3),
]


def test_dense_rank_gives_ties_equal_rank_without_gaps(spark):
    expected_ranks = {9: 1, 7: 2, 5: 3, 3: 4, 0: 5, -1: 6, None: None}
    ranked_df = with_dense_rank(
        spark.createDataFrame(ROWS, "g string, v int"), "v", "rank"
    )
    assert_rows(
        ranked_df, [(group, value, expected_ranks[value]) for group, value in ROWS]
    )


def test_top_per_group_keeps_ties(spark):
    top_df = top_per_group(
        spark.createDataFrame(ROWS, "g string, v int"), "v", 2, "rank", by=["g"]
    )
    assert_rows(
        top_df,
        [
            ("a", 9, 1),
            ("a", 9, 1),
            ("a", 5, 2),
            ("A", 5, 1),
            (None, 7, 1),
            (None, 3, 2),
        ],
    )
