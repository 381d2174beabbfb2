"""Test campaign jobs against hand-computed results for synthetic clients."""

from tallyhouse.plans.campaign import deposits
from tallyhouse.plans.campaign.features import open_feature_tables, prepare_features
from tallyhouse.plans.campaign.queries import higher_education_accounts
from tests.support.compare import assert_rows

ANSWERS_SCHEMA = "balance bigint, age int, deposit string"
CONTACTS_SCHEMA = (
    "contact_id bigint, account_no string, age int, job string, marital string, education string, balance bigint, "
    "housing string, loan string, duration int, campaign int, prior_outcome string, deposit string"
)


def test_cumulative_rates_group_tied_values(spark):
    rows = [(10, 30, "yes"), (10, None, "no"), (20, 30, "yes"), (5, 20, "YES")]
    expected = [
        ("balance", 10, 2, 1, 0.5),
        ("balance", 20, 3, 2, 2 / 3),
        ("age", 30, 2, 2, 1.0),
    ]
    assert_rows(
        deposits.compute_cumulative_rates(
            spark.createDataFrame(rows, ANSWERS_SCHEMA), ["balance", "age"]
        ),
        expected,
    )


def test_cumulative_rate_grid_includes_all_percentile_pairs(spark):
    rows = [
        (1, 60, "yes"),
        (2, 50, "no"),
        (3, 40, "yes"),
        (4, 30, "yes"),
        (0, None, "yes"),
        (0, 0, None),
    ]
    expected = [
        (2, 40, 0, 0, None),
        (2, 60, 2, 1, 0.5),
        (4, 40, 2, 2, 1.0),
        (4, 60, 4, 3, 0.75),
    ]
    assert_rows(
        deposits.compute_cumulative_rate_grid(
            spark.createDataFrame(rows, ANSWERS_SCHEMA), "balance", "age", steps=2
        ),
        expected,
    )


def test_rerun_overwrites_features_codebook_and_imputation_report(spark, tmp_path):
    rows = [
        {"contact_id": 1, "age": 20, "job": "unknown", "deposit": "yes"},
        {"contact_id": 2, "age": 25, "job": "Zoo", "deposit": "YES"},
        {"contact_id": 3, "loan": "", "deposit": "no"},
    ]
    tables = open_feature_tables(spark, str(tmp_path))
    for contacts in ([{"contact_id": 9, "job": "old"}], rows):
        prepare_features(spark.createDataFrame(contacts, CONTACTS_SCHEMA), tables)
    features_df = tables.read("features").select(
        "contact_id", "age", "balance", "job_code", "loan_code", "label"
    )
    assert_rows(
        features_df,
        [
            (1, 20.0, None, 1, 1, 1),
            (2, 25.0, None, 0, 1, None),
            (3, 22.5, None, 1, 0, 0),
        ],
    )
    assert_rows(
        tables.read("codebook").where("column_name = 'job'"),
        [("job", "Zoo", 0), ("job", "unknown", 1)],
    )
    imputations_df = tables.read("fills").where(
        "column_name IN ('age', 'balance', 'job')"
    )
    assert_rows(
        imputations_df,
        [("age", "22.5", 1), ("balance", None, 0), ("job", "unknown", 1)],
    )


def test_higher_education_filter_requires_exact_match(spark, tmp_path):
    rows = [
        (1, "007", "higher"),
        (2, None, "higher"),
        (3, "007", "higher"),
        (4, "1", "Higher"),
        (5, "1", None),
    ]
    contacts_df = spark.createDataFrame(
        rows, "contact_id bigint, account_no string, education string"
    )
    contacts_df.write.parquet(f"{tmp_path}/bank_contacts.parquet")
    assert_rows(
        higher_education_accounts(spark, str(tmp_path)),
        [(1, "007"), (2, None), (3, "007")],
    )
