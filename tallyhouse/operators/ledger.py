"""Replay deposits and withdrawals, rejecting any withdrawal that exceeds the balance.

A running sum is not enough, because whether a transaction is accepted depends on all earlier ones. Regular accounts
are each replayed within one task, many per task. Hot accounts are range-partitioned into slices that are replayed
in parallel from estimated opening balances. The estimates are refined until each slice's opening balance equals
the previous slice's closing balance.
"""

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import accumulate, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.operators.ordering import SLICE_COLUMN, SortOrder, range_partition
from tallyhouse.operators.skew import join_lookup
from tallyhouse.scratch import checkpoint, materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HOT_ACCOUNT_ROWS = 50_000

# After this many passes over all pending slices, a slice is replayed only once its opening balance is final.
MAX_SPECULATIVE_PASSES = 3

# Below this many accounts, vectorising across accounts costs more than it saves.
_MIN_VECTORISED_ACCOUNTS = 16

_ENTRY_SCHEMA = "account_id bigint, is_deposit boolean, amount bigint, seq bigint, accepted boolean, balance bigint"
_SLICE_SUMMARY_SCHEMA = (
    "number int, opened_with bigint, first_account bigint, last_account bigint, "
    "last_seq bigint, last_balance bigint, all_accepted boolean"
)


class _ReplayState(NamedTuple):
    """The account being replayed, the number of its transactions processed so far, and its balance."""

    account: int | None = None
    seq: int = 0
    balance: int = 0


def replay_transactions(
    transactions: DataFrame,
    order_by: SortOrder,
    busy_account_rows: int = HOT_ACCOUNT_ROWS,
) -> DataFrame:
    """Apply each account's transactions, sorted by ``order_by``, starting from a balance of 0.

    ``transactions`` must have a non-null integer ``account_id``, ``is_deposit`` and a non-negative integer ``amount``.
    The result has these columns plus ``seq`` (the 1-based position within the account), ``accepted`` and the
    ``balance`` after the transaction.
    """
    transactions = transactions.withColumns(
        {name: F.col(name).cast("bigint") for name in ("account_id", "amount")}
    )
    row_counts = transactions.groupBy("account_id").count()
    hot_accounts = materialize(
        row_counts.where(F.col("count") > busy_account_rows).select("account_id")
    )
    if hot_accounts.isEmpty():
        return _replay_by_account(transactions, order_by)
    regular_df, hot_df = (
        join_lookup(transactions, hot_accounts, "account_id", how)
        for how in ("left_anti", "left_semi")
    )
    return _replay_by_account(regular_df, order_by).unionByName(
        _replay_in_slices(hot_df, order_by)
    )


def _replay_by_account(transactions: DataFrame, order_by: SortOrder) -> DataFrame:
    sorted_df = transactions.repartition("account_id").sortWithinPartitions(
        "account_id", *order_by
    )
    input_df = sorted_df.select(
        "account_id", "is_deposit", "amount", F.lit(0).alias(SLICE_COLUMN)
    )
    return input_df.mapInArrow(partial(_entries, openings={}), _ENTRY_SCHEMA)


def _replay_in_slices(transactions: DataFrame, order_by: SortOrder) -> DataFrame:
    sorted_df = range_partition(
        transactions, ["account_id", *order_by]
    ).sortWithinPartitions("account_id", *order_by)
    sliced_df = checkpoint(
        sorted_df.select("account_id", "is_deposit", "amount", SLICE_COLUMN)
    )
    # Each pass finalises at least one more slice per account. Two or three passes usually converge, because
    # a balance either stays well above zero or, once near zero, soon becomes independent of its opening value.
    summaries: dict[int, Row] = {}
    openings: dict[int, _ReplayState] = {}
    pending = list(range(sliced_df.rdd.getNumPartitions()))
    for num_passes in count(1):
        summary_df = sliced_df.mapInArrow(
            partial(_summarise_slice, openings=openings), _SLICE_SUMMARY_SCHEMA
        )
        # Each slice is one partition of the checkpoint, so this job reads only the pending slices.
        summaries.update(
            (row.number, row)
            for row in sliced_df.sparkSession.sparkContext.runJob(
                summary_df.rdd, list, pending
            )
        )
        openings = _estimate_opening_states(
            [summaries[slice_id] for slice_id in sorted(summaries)]
        )
        pending = [
            slice_id
            for slice_id, opening in openings.items()
            if opening.account == summaries[slice_id].last_account
            and opening.balance != summaries[slice_id].opened_with
        ]
        if not pending:
            return sliced_df.mapInArrow(
                partial(_entries, openings=openings), _ENTRY_SCHEMA
            )
        if num_passes >= MAX_SPECULATIVE_PASSES:
            pending = list(
                {
                    openings[slice_id].account: slice_id
                    for slice_id in reversed(pending)
                }.values()
            )


def _estimate_opening_states(summaries: Sequence[Row]) -> dict[int, _ReplayState]:
    """Estimate the opening state of each slice that continues an account, given one summary row per slice."""
    openings, previous = {}, _ReplayState()
    for summary in summaries:
        seq = summary.last_seq
        balance = summary.last_balance
        if previous.account == summary.first_account:
            openings[summary.number] = previous
        if previous.account == summary.last_account:
            seq += previous.seq
            if summary.all_accepted:
                balance = max(balance + previous.balance - summary.opened_with, 0)
        previous = _ReplayState(summary.last_account, seq, balance)
    return openings


def _entries(
    batches: Iterable[pa.RecordBatch], openings: Mapping[int, _ReplayState]
) -> Iterator[pa.RecordBatch]:
    """Replay one sorted partition, yielding the ledger entries for each batch."""
    state = None
    for batch in batches:
        entries, state = _replay_batch(
            batch, state or openings.get(batch[SLICE_COLUMN][0].as_py(), _ReplayState())
        )
        yield entries


def _summarise_slice(
    batches: Iterable[pa.RecordBatch], openings: Mapping[int, _ReplayState]
) -> Iterator[pa.RecordBatch]:
    """Replay one slice and yield a single row summarising its opening and closing state."""
    summary, state = {}, None
    for batch in batches:
        if state is None:
            slice_id = batch[SLICE_COLUMN][0].as_py()
            account_id = batch["account_id"][0].as_py()
            state = _ReplayState(
                account_id, 0, openings.get(slice_id, _ReplayState()).balance
            )
            summary = {
                "number": slice_id,
                "opened_with": state.balance,
                "first_account": account_id,
            }
        entries, state = _replay_batch(batch, state)
        all_accepted = (
            summary.get("all_accepted", True) and entries["accepted"].false_count == 0
        )
        summary.update(
            last_account=state.account, last_seq=state.seq, last_balance=state.balance
        )
        summary.update(all_accepted=all_accepted)
    if summary:
        yield pa.RecordBatch.from_pylist(
            [{**summary, "number": pa.scalar(summary["number"], pa.int32())}]
        )


def _replay_batch(
    batch: pa.RecordBatch, state: _ReplayState
) -> tuple[pa.RecordBatch, _ReplayState]:
    transactions = batch.select(["account_id", "is_deposit", "amount"])
    account_id, is_deposit, amount = (
        column.to_numpy(zero_copy_only=False) for column in transactions.columns
    )
    starts = np.flatnonzero(np.append(True, account_id[1:] != account_id[:-1]))
    lengths = np.diff(starts, append=len(account_id))
    seq_offsets, openings = np.zeros((2, len(starts)), np.int64)
    if account_id[0] == state.account:
        seq_offsets[0], openings[0] = state.seq, state.balance

    change = np.where(is_deposit, amount, -amount)
    balance = _compute_balances(change, starts, lengths, openings)
    prev_balance = np.roll(balance, 1)
    prev_balance[starts] = openings
    if (is_deposit & (prev_balance + change < 0)).any():
        raise OverflowError("A balance does not fit into 64 bits")
    seq = np.arange(1, len(account_id) + 1) + np.repeat(seq_offsets - starts, lengths)
    new_columns = {
        "seq": seq,
        "accepted": balance == prev_balance + change,
        "balance": balance,
    }
    entries = pa.record_batch(
        dict(zip(transactions.column_names, transactions.columns)) | new_columns
    )
    return entries, _ReplayState(int(account_id[-1]), int(seq[-1]), int(balance[-1]))


def _compute_balances(
    change: np.ndarray, starts: np.ndarray, lengths: np.ndarray, openings: np.ndarray
) -> np.ndarray:
    """Compute the balance after each transaction, using a running sum up to each account's first overdraft.

    From there, the affected accounts advance by one row per vectorised step. Once only a few accounts remain,
    each is finished sequentially.
    """
    running_sums = np.cumsum(change)
    balance = running_sums + np.repeat(
        openings - (running_sums - change)[starts], lengths
    )
    row_idx = np.minimum.reduceat(
        np.where(balance < 0, np.arange(len(change)), len(change)), starts
    )
    row_idx, end_idx = (
        row_idx[row_idx < len(change)],
        (starts + lengths)[row_idx < len(change)],
    )
    current = balance[row_idx] - change[row_idx]
    while len(row_idx) >= _MIN_VECTORISED_ACCOUNTS:
        candidate = current + change[row_idx]
        balance[row_idx] = current = np.where(candidate < 0, current, candidate)
        has_next = row_idx + 1 < end_idx
        row_idx = row_idx[has_next] + 1
        end_idx = end_idx[has_next]
        current = current[has_next]
    for start, stop, opening in zip(row_idx, end_idx, current.tolist()):
        balance[start:stop] = list(
            accumulate(
                change[start:stop].tolist(), _apply_unless_overdrawn, initial=opening
            )
        )[1:]
    return balance


def _apply_unless_overdrawn(balance: int, change: int) -> int:
    return balance + change if balance + change >= 0 else balance
