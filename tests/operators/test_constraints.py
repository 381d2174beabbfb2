import pytest

from tallyhouse.operators.constraints import (
    MaxLength,
    ForeignKey,
    NotNull,
    Unique,
    audit_constraints,
    cascade_delete,
    enforce_constraints,
)
from tests.support.compare import assert_rows

FOREIGN_KEY_CHAIN = {
    "plot_owner": ForeignKey("plots", "farmer_id", "farmers"),
    "crop_plot": ForeignKey("crops", "plot_id", "plots"),
}


@pytest.fixture
def tables(spark):
    return {
        "farmers": spark.createDataFrame(
            [(1, "😀😀"), (1, "abc"), (2, None), (3, None)],
            "farmer_id int, name string",
        ),
        "plots": spark.createDataFrame(
            [(10, 1), (11, 2), (12, 9), (13, 9), (14, None)],
            "plot_id int, farmer_id int",
        ),
        "crops": spark.createDataFrame(
            [("rye", 10), ("oat", 11)], "crop string, plot_id int"
        ),
    }


def test_audit_counts_violations_per_constraint(tables):
    constraints = {
        "key": Unique("farmers", ["farmer_id"]),
        "nulls_never_clash": Unique("farmers", ["name"]),
        "named": NotNull("farmers", ["farmer_id", "name"]),
        "short": MaxLength("farmers", "name", 2),
        **FOREIGN_KEY_CHAIN,
    }
    expected = [
        ("key", 4, 1),
        ("nulls_never_clash", 4, 0),
        ("named", 4, 2),
        ("short", 4, 1),
    ]
    assert_rows(
        audit_constraints(tables, constraints),
        [*expected, ("plot_owner", 5, 2), ("crop_plot", 2, 0)],
    )


def test_enforce_reports_violated_constraints(tables):
    with pytest.raises(ValueError, match="{'plot_owner': 2}"):
        enforce_constraints(tables, FOREIGN_KEY_CHAIN)


def test_delete_cascades_transitively(spark, tables):
    remaining = cascade_delete(
        tables,
        FOREIGN_KEY_CHAIN,
        "farmers",
        spark.createDataFrame([(1,)], "farmer_id int"),
    )
    assert_rows(remaining["farmers"], [(2, None), (3, None)])
    assert_rows(remaining["plots"], [(11, 2), (12, 9), (13, 9), (14, None)])
    assert_rows(remaining["crops"], [("oat", 11)])
