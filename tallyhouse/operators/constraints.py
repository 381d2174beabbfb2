"""Batch validation of relational integrity constraints on DataFrames."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.aggregates import total, sum_if
from tallyhouse.operators.groups import union_by_name
from tallyhouse.operators.skew import join_lookup

Tables = Mapping[str, DataFrame]


def _all_not_null(columns: Sequence[str]) -> Column:
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def _summarise_violations(
    df: DataFrame, rows_checked: Column, violations: Column
) -> DataFrame:
    return df.agg(rows_checked.alias("rows_checked"), violations.alias("violations"))


@dataclass(frozen=True)
class NotNull:
    """NOT NULL constraint. A row with a null in any of the columns counts as one violation."""

    table: str
    columns: Sequence[str]

    def check(self, tables: Tables) -> DataFrame:
        return _summarise_violations(
            tables[self.table], F.count("*"), F.count_if(~_all_not_null(self.columns))
        )


@dataclass(frozen=True)
class MaxLength:
    """VARCHAR(n) length constraint, measured in characters."""

    table: str
    column: str
    limit: int

    def check(self, tables: Tables) -> DataFrame:
        return _summarise_violations(
            tables[self.table],
            F.count("*"),
            F.count_if(F.length(self.column) > self.limit),
        )


@dataclass(frozen=True)
class Unique:
    """UNIQUE constraint. Each row after the first for a key is a violation; keys containing a null are exempt."""

    table: str
    columns: Sequence[str]

    def check(self, tables: Tables) -> DataFrame:
        key_counts = (
            tables[self.table].groupBy(*self.columns).agg(F.count("*").alias("_rows"))
        )
        return _summarise_violations(
            key_counts,
            total("_rows"),
            sum_if(_all_not_null(self.columns), F.col("_rows") - 1),
        )


@dataclass(frozen=True)
class ForeignKey:
    """FOREIGN KEY constraint. Each row whose non-null key is missing from the parent table is a violation."""

    table: str
    column: str
    parent: str

    def check(self, tables: Tables) -> DataFrame:
        key_counts = (
            tables[self.table].groupBy(self.column).agg(F.count("*").alias("_rows"))
        )
        parent_keys = (
            tables[self.parent]
            .select(self.column)
            .distinct()
            .withColumn("_known", F.lit(True))
        )
        is_orphan = F.col(self.column).isNotNull() & F.col("_known").isNull()
        return _summarise_violations(
            key_counts.join(parent_keys, self.column, "left"),
            total("_rows"),
            sum_if(is_orphan, F.col("_rows")),
        )


Constraint = NotNull | MaxLength | Unique | ForeignKey


def audit_constraints(tables: Tables, rules: Mapping[str, Constraint]) -> DataFrame:
    """Check all constraints and return one row per ``rule_name`` with ``rows_checked`` and ``violations``."""
    return union_by_name(
        rule.check(tables).select(F.lit(name).alias("rule_name"), "*")
        for name, rule in rules.items()
    )


def enforce_constraints(tables: Tables, rules: Mapping[str, Constraint]) -> None:
    """Raise ``ValueError`` if any constraint is violated."""
    violations = {
        row.rule_name: row.violations
        for row in audit_constraints(tables, rules).collect()
        if row.violations
    }
    if violations:
        raise ValueError(f"Constraints are violated: {violations}")


def cascade_delete(
    tables: Tables, rules: Mapping[str, Constraint], table: str, delete_keys: DataFrame
) -> dict[str, DataFrame]:
    """Return the tables after deleting the rows of ``table`` that match ``delete_keys``, as in ON DELETE CASCADE.

    ``delete_keys`` must have exactly one column, which is the join key. Foreign keys must not form a cycle.
    """
    (key,) = delete_keys.columns
    retained_df = join_lookup(tables[table], delete_keys, key, "left_anti").select(
        *tables[table].columns
    )
    updated_tables = {**tables, table: retained_df}
    for rule in rules.values():
        if isinstance(rule, ForeignKey) and rule.parent == table:
            deleted_df = join_lookup(tables[table], delete_keys, key, "left_semi")
            updated_tables = cascade_delete(
                updated_tables, rules, rule.table, deleted_df.select(rule.column)
            )
    return updated_tables
