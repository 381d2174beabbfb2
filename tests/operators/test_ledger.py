import random

import pytest

from tallyhouse.operators.ledger import MAX_SPECULATIVE_PASSES, replay_transactions
from tests.support import plain_ledger
from tests.support.compare import NO_COALESCE_SETTINGS, assert_rows, settings


def make_transactions_df(spark, transactions):
    rows = [(*transaction, step) for step, transaction in enumerate(transactions)]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(
        rows, "account_id int, is_deposit boolean, amount bigint, step int"
    )


def test_rejected_withdrawal_leaves_balance_unchanged(spark):
    transactions = [
        (1, False, 0),
        (1, False, 4),
        (1, True, 20),
        (2, True, 9),
        (1, False, 21),
        (1, False, 20),
    ]
    result = replay_transactions(
        make_transactions_df(spark, transactions), ["step"]
    ).select("account_id", "seq", "accepted", "balance")
    expected = [
        (1, 1, True, 0),
        (1, 2, False, 0),
        (1, 3, True, 20),
        (1, 4, False, 20),
        (1, 5, True, 0),
        (2, 1, True, 9),
    ]
    assert_rows(result, expected)


def test_no_transactions(spark):
    assert_rows(replay_transactions(make_transactions_df(spark, []), ["step"]), [])


@pytest.mark.parametrize(
    ("deposit_share", "largest_amount"),
    [(0.3, 20), (0.8, 20), (0.5, 1000), (0.4, 10**12)],
    ids=["draining", "growing", "drifting", "never forgetting its opening"],
)
def test_hot_accounts_are_split_across_partitions_and_match_reference(
    spark, deposit_share, largest_amount
):
    rng = random.Random(3)
    account_ids = rng.choices(
        [1, 2, 3, *range(10, 40)], weights=[60, 25, 5, *[0.3] * 30], k=4000
    )
    transactions = [
        (account_id, rng.random() < deposit_share, rng.randrange(largest_amount))
        for account_id in account_ids
    ]
    with settings(
        spark,
        {**NO_COALESCE_SETTINGS, "spark.sql.execution.arrow.maxRecordsPerBatch": "64"},
    ):
        result = replay_transactions(
            make_transactions_df(spark, transactions), ["step"], busy_account_rows=100
        )
        assert_rows(result, plain_ledger.reference_ledger_entries(transactions))
        assert max(result.rdd.glom().map(len).collect()) < len(transactions) / 4


def test_many_accounts_with_insufficient_funds_match_reference(spark):
    rng = random.Random(5)
    account_ids = [int(rng.paretovariate(0.3)) % 300 for _ in range(9000)]
    transactions = [
        (account_id, rng.random() < 0.4, rng.randrange(9)) for account_id in account_ids
    ]
    assert_rows(
        replay_transactions(make_transactions_df(spark, transactions), ["step"]),
        plain_ledger.reference_ledger_entries(transactions),
    )


def test_partition_rescans_are_bounded_when_replay_depends_on_opening_balance(
    spark, monkeypatch
):
    rng = random.Random(3)
    num_partitions = 24
    scanned_partitions = []
    transactions = [(1, rng.random() < 0.4, rng.randrange(10**12)) for _ in range(2400)]
    original_run_job = spark.sparkContext.runJob

    def spy_run_job(rdd, partition_func, partitions):
        scanned_partitions.extend(partitions)
        return original_run_job(rdd, partition_func, partitions)

    monkeypatch.setattr(spark.sparkContext, "runJob", spy_run_job)
    with settings(
        spark,
        {**NO_COALESCE_SETTINGS, "spark.sql.shuffle.partitions": str(num_partitions)},
    ):
        result = replay_transactions(
            make_transactions_df(spark, transactions), ["step"], busy_account_rows=100
        )
        assert_rows(result, plain_ledger.reference_ledger_entries(transactions))
    assert (
        2 * num_partitions
        < len(scanned_partitions)
        <= (MAX_SPECULATIVE_PASSES + 1) * num_partitions
    )


def test_int64_balance_overflow_raises(spark):
    with pytest.raises(Exception, match="OverflowError"):
        replay_transactions(
            make_transactions_df(spark, [(1, True, 2**62)] * 2), ["step"]
        ).collect()


def test_duplicate_transactions_are_split_across_partitions(spark):
    rows = [(1, True, 700, 0)] + [(1, False, 1, 1)] * 2000
    df = spark.createDataFrame(
        rows, "account_id int, is_deposit boolean, amount bigint, step int"
    ).repartition(8)
    with settings(
        spark, {**NO_COALESCE_SETTINGS, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        result = replay_transactions(df, ["step"], busy_account_rows=100)
        assert_rows(
            result, plain_ledger.reference_ledger_entries(row[:3] for row in rows)
        )
        assert max(result.rdd.glom().map(len).collect()) < len(rows) / 2
