"""Maintain account balances from a stream of deposits and withdrawals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.groups import union_by_name
from tallyhouse.operators.ledger import replay_transactions
from tallyhouse.operators.ordering import SortOrder
from tallyhouse.scratch import checkpoint, materialize
from tallyhouse.sources.durable import KeyedTable
from tallyhouse.streaming.runner import for_each_batch


class AccountBalances:
    """Per-account balances and counts of accepted and rejected transactions, stored in ``folder``.

    Balances are stored in a table because per-key streaming state would send all transactions for a hot account
    to a single task.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        schema = "account_id bigint, balance bigint, accepted_count bigint, rejected_count bigint"
        self._table = KeyedTable(
            spark, f"{folder}/balances", schema, key=["account_id"]
        )

    def start(
        self, transactions: DataFrame, order_by: SortOrder, every: str | None = None
    ) -> StreamingQuery:
        """Start the query. Batches must follow ``order_by`` for each account; rows within a batch may be unordered."""
        return for_each_batch(
            transactions,
            lambda batch, label: self.apply(batch, order_by, label),
            f"{self.folder}/checkpoint",
            every,
        )

    def apply(
        self, transactions: DataFrame, order_by: SortOrder, label: str | None = None
    ) -> None:
        """Apply one batch of transactions, unless ``label`` is already committed.

        See :func:`tallyhouse.operators.ledger.replay_transactions` for how transactions are applied.
        """
        if self._table.commits.has_label(label):
            return
        # Materialize so that Spark knows when a batch is small and filters the table to its accounts before shuffling.
        batch_accounts = materialize(transactions.select("account_id").distinct())
        stored_balances = self.read().join(batch_accounts, "account_id", "left_semi")
        opening_balances = checkpoint(
            batch_accounts.join(stored_balances, "account_id", "left").fillna(0)
        )
        # Seed each account with a synthetic deposit of its stored balance, which is excluded from the counts below.
        opening_deposits = opening_balances.select(
            "account_id",
            F.lit(True).alias("is_deposit"),
            F.col("balance").alias("amount"),
            F.lit(True).alias("_opens"),
        )
        batch_summary = (
            replay_transactions(
                union_by_name([transactions, opening_deposits]),
                [F.desc_nulls_last("_opens"), *order_by],
            )
            .groupBy("account_id")
            .agg(
                F.max_by("balance", "seq").alias("closing"),
                (F.count_if("accepted") - 1).alias("accepted"),
                F.count_if(~F.col("accepted")).alias("rejected"),
            )
        )
        closing_balances = opening_balances.join(batch_summary, "account_id").select(
            "account_id",
            F.col("closing").alias("balance"),
            (F.col("accepted_count") + F.col("accepted")).alias("accepted_count"),
            (F.col("rejected_count") + F.col("rejected")).alias("rejected_count"),
        )
        self._table.upsert(closing_balances, label, unique_keys=True)

    def read(self) -> DataFrame:
        return self._table.read()
