"""Check that the models meet a logistic regression baseline on the test split, without label leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.plans.campaign import deposits
from tallyhouse.plans.campaign.queries import deposit_prediction
from tallyhouse.plans.education.activity import predict_dropout
from tallyhouse.plans.education.queries import dropout_prediction
from tallyhouse.plans.education.schemas import COURSE_KEY, ENROLMENT_KEY
from tallyhouse.sources.tables import read_table, read_tables
from tests.support.compare import assert_matches_sql, assert_rows

DEPOSIT_SPLITS_SQL = """
SELECT contact_id, CASE WHEN deposit IS NULL OR deposit NOT IN ('yes', 'no') THEN 'unlabelled'
                        WHEN contact_id % 5 = 0 THEN 'test' ELSE 'train' END AS split_name
FROM bank_contacts
"""
DROPOUT_SPLITS_SQL = """
SELECT id_student, code_module, code_presentation,
       CASE WHEN coalesce(final_result, '') NOT IN ('Fail', 'Withdrawn', 'Pass', 'Distinction') THEN 'unlabelled'
            WHEN id_student % 5 = 0 THEN 'test' ELSE 'train' END AS split_name,
       coalesce(sum(sum_click) FILTER (activity_day <= 30), 0) AS early_clicks
FROM student_info LEFT JOIN vle_activity USING (id_student, code_module, code_presentation) GROUP BY ALL
"""


def roc_area(scores, labels: pd.Series) -> float:
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    n_pos = labels.sum()
    return (ranks[labels.to_numpy()].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(labels) - n_pos)
    )


def reference_roc_auc(
    pdf: pd.DataFrame,
    labels: pd.Series,
    numeric_cols: list[str],
    categorical_cols: list[str],
) -> float:
    """Return the test ROC AUC of a logistic regression fitted by Newton's method."""
    train_mask = pdf["split_name"] == "train"
    test_mask = pdf["split_name"] == "test"
    scaled = (
        (pdf[numeric_cols] - pdf.loc[train_mask, numeric_cols].mean())
        / pdf.loc[train_mask, numeric_cols].std()
    ).fillna(0)
    features = np.hstack(
        [scaled, pd.get_dummies(pdf[categorical_cols], dummy_na=True)]
    ).astype(float)
    train_features = features[train_mask]
    weights = np.zeros(features.shape[1])
    for _ in range(15):
        probs = 1 / (1 + np.exp(-train_features @ weights))
        hessian = (train_features.T * (probs * (1 - probs))) @ train_features + np.eye(
            len(weights)
        )
        weights += np.linalg.solve(
            hessian,
            train_features.T @ (labels[train_mask].to_numpy() - probs) - weights,
        )
    return roc_area(features[test_mask] @ weights, labels[test_mask])


def assert_auc_meets_baseline(pdf, labels, numeric_cols, categorical_cols, metrics):
    test_mask = pdf["split_name"] == "test"
    auc = roc_area(pdf.loc[test_mask, "probability"], labels[test_mask])
    assert (
        auc
        >= reference_roc_auc(pdf, labels, list(numeric_cols), list(categorical_cols))
        - 0.01
    )
    assert (metrics.rows, metrics.roc_area) == (
        test_mask.sum(),
        pytest.approx(auc, abs=1e-3),
    )


def test_deposit_model_quality(spark, data_root):
    contacts_df = read_table(spark, f"{data_root}/sf0.1", "bank_contacts")
    predictions_df, metrics = deposits.predict_deposits(contacts_df)
    pdf = predictions_df.join(contacts_df, "contact_id").toPandas()
    assert_auc_meets_baseline(
        pdf,
        pdf["deposit"] == "yes",
        deposits.NUMERIC_COLUMNS,
        deposits.CATEGORICAL_COLUMNS,
        metrics,
    )
    assert (pdf["predicted_deposit"] == (pdf["probability"] >= 0.5)).all()


def test_dropout_model_quality(spark, data_root):
    enrolments_df, activity_df = read_tables(
        spark, f"{data_root}/sf0.1", "student_info", "vle_activity"
    )
    predictions_df, metrics = predict_dropout(enrolments_df, activity_df)
    pdf = predictions_df.join(enrolments_df, ENROLMENT_KEY).toPandas()
    numeric_cols = ["early_clicks", "num_of_prev_attempts"]
    categorical_cols = [*COURSE_KEY, "age_band", "highest_education"]
    assert_auc_meets_baseline(
        pdf,
        pdf["final_result"].isin(["Fail", "Withdrawn"]),
        numeric_cols,
        categorical_cols,
        metrics,
    )
    assert (
        pdf.groupby(numeric_cols + categorical_cols, dropna=False)["probability"]
        .nunique()
        .max()
        == 1
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir):
    contacts_df = read_table(spark, sample_dir, "bank_contacts")
    is_held_out = (F.col("contact_id") % 5 == 0) & deposits.deposited().isNotNull()
    relabelled_df = contacts_df.withColumn(
        "deposit", F.when(is_held_out, "yes").otherwise(F.col("deposit"))
    )
    assert_rows(
        deposits.predict_deposits(relabelled_df)[0],
        deposits.predict_deposits(contacts_df)[0].collect(),
    )


@pytest.mark.parametrize(
    ("query", "splits"),
    [
        (deposit_prediction, DEPOSIT_SPLITS_SQL),
        (dropout_prediction, DROPOUT_SPLITS_SQL),
    ],
    ids=[
        "deposit",
        "dropout",
    ],
)
def test_every_row_has_expected_split_and_valid_probability(
    result_of, data_dir, query, splits
):
    predictions_df = result_of(query).where(F.col("probability").between(0, 1))
    assert_matches_sql(
        predictions_df.drop("probability", "predicted_deposit"), data_dir, splits
    )
