"""Naive pure-Python reference implementation of the ledger."""

from collections import Counter
from collections.abc import Iterable


def reference_ledger_entries(transactions: Iterable[tuple]) -> list[tuple]:
    """Append ``(seq, accepted, balance)`` to each ordered ``(account, is_deposit, amount)``, rejecting overdrafts."""
    balances = Counter()
    counts = Counter()
    entries = []
    for account, is_deposit, amount in transactions:
        new_balance = balances[account] + (amount if is_deposit else -amount)
        if new_balance >= 0:
            balances[account] = new_balance
        counts[account] += 1
        entries.append(
            (
                account,
                is_deposit,
                amount,
                counts[account],
                new_balance >= 0,
                balances[account],
            )
        )
    return entries


def reference_final_balances(transactions: Iterable[tuple]) -> list[tuple]:
    """Return ``(account, balance, accepted, rejected)`` for each account after all transactions."""
    entries = reference_ledger_entries(transactions)
    status_counts = Counter((entry[0], entry[4]) for entry in entries)
    balances = {entry[0]: entry[5] for entry in entries}
    return [
        (
            account,
            balances[account],
            status_counts[account, True],
            status_counts[account, False],
        )
        for account in balances
    ]
