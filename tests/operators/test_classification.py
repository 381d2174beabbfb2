import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.classification import evaluate, train


def outcome():
    return F.col("colour").isNull() | (F.col("size") > 70)


@pytest.fixture
def examples(spark):
    colour = F.when(F.col("id") % 3 == 1, "red").when(F.col("id") % 3 == 2, "blue")
    return spark.range(1200).select(
        (F.col("id") % 100).alias("size"),
        colour.alias("colour"),
        F.col("id").alias("serial"),
    )


def test_learns_deterministic_rule_with_null_as_category(examples):
    metrics = evaluate(
        train(examples, outcome(), ["size"], ["colour"]).predict(examples), outcome()
    )
    assert metrics.rows == 1200
    assert metrics.roc_area > 0.99
    assert metrics.accuracy > 0.95


def test_predicts_valid_probabilities_for_null_extreme_and_unseen_values(
    spark, examples
):
    edge_cases_df = spark.createDataFrame(
        [(None, None), (10**15, "green"), (-(10**15), "")], "size bigint, colour string"
    )
    predictions = (
        train(examples, outcome(), ["size"], ["colour"])
        .predict(edge_cases_df)
        .collect()
    )
    assert [0 <= row.probability <= 1 for row in predictions] == [True] * 3


def test_unique_categories_do_not_increase_model_size(examples):
    assert len(train(examples, outcome(), [], ["serial"]).weights) == 1


def test_learns_signal_in_rare_categories_of_high_cardinality_feature(spark):
    common_df = spark.range(600 * 30).selectExpr(
        "id", "id % 600 AS level", "false AS hit"
    )
    rare_df = spark.range(600 * 20).selectExpr(
        "id", "600 + id % 600 AS level", "id % 2 = 0 AS hit"
    )
    classifier = train(common_df.union(rare_df), F.col("hit"), [], ["level"])
    assert evaluate(classifier.predict(rare_df), F.col("hit")).accuracy == 1


def test_does_not_overfit_unique_id_feature(examples):
    classifier = train(
        examples.where("serial < 600"), outcome(), ["size"], ["colour", "serial"]
    )
    assert (
        evaluate(
            classifier.predict(examples.where("serial >= 600")), outcome()
        ).accuracy
        > 0.95
    )


@pytest.mark.parametrize(
    ("answer", "probability"), [(True, 1.0), (False, 0.0), (None, 0.5)]
)
def test_single_class_or_null_labels_give_constant_probability(
    examples, answer, probability
):
    constant_label = F.lit(answer).cast("boolean")
    predictions = train(examples, constant_label, ["size"], ["colour"]).predict(
        examples
    )
    assert {row.probability for row in predictions.collect()} == {probability}
    assert evaluate(predictions, constant_label).roc_area is None
