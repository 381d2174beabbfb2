"""Persistent Parquet tables that support appends and upserts across job runs."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.groups import last_per_key
from tallyhouse.session import run_concurrently
from tallyhouse.sources.commits import CommitLog
from tallyhouse.sources.filesystem import FileSystem, escape_glob

_COMMIT_NO = "commit_no"


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return (
        spark.range(0)
        .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )


def _read(spark: SparkSession, schema: StructType, paths: Sequence[str]) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(*map(escape_glob, paths))
        if paths
        else empty_table(spark, schema)
    )


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(*(F.col(field.name).cast(field.dataType) for field in schema))


class TableSet:
    """Tables that are committed atomically: readers see a write in all of them or in none.

    The tables are compacted into one commit every ``compact_after`` appends, which caps the commits a reader opens.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: Mapping[str, str],
        compact_after: int = 32,
    ):
        self.spark = spark
        self.schemas = {name: StructType.fromDDL(ddl) for name, ddl in schemas.items()}
        self.commits = CommitLog(spark, root)
        self._files = FileSystem(spark, root)
        self._compact_after = compact_after

    def read(self, table: str, latest_only: bool = False) -> DataFrame:
        """Read ``table``, optionally from the latest commit only. After a compaction, that commit holds all rows."""
        commits = self.commits.current()
        commit_names = ",".join(
            commit.name for commit in (commits[-1:] if latest_only else commits)
        )
        paths = (
            self._files.glob(self.commits.root, f"{{{commit_names}}}/{table}")
            if commit_names
            else []
        )
        return _read(self.spark, self.schemas[table], paths)

    def append(self, tables: Mapping[str, DataFrame], label: str | None = None) -> None:
        """Append rows to the given tables. The write is skipped if ``label`` is already committed."""
        if self.commits.has_label(label):
            return
        self._write(tables, label, full=False)
        if len(self.commits.current()) >= self._compact_after:
            self.compact()

    def replace(
        self, tables: Mapping[str, DataFrame], label: str | None = None
    ) -> None:
        """Overwrite the given tables, leaving the others unchanged. The new data may be derived from the old."""
        if not self.commits.has_label(label):
            unchanged_tables = {
                table: self.read(table) for table in self.schemas if table not in tables
            }
            self._write({**unchanged_tables, **tables}, label, full=True)

    def compact(self) -> None:
        """Rewrite the tables as one commit, so that readers open fewer files."""
        self.replace({})

    def _write(
        self, tables: Mapping[str, DataFrame], label: str | None, full: bool
    ) -> None:
        with self.commits.commit(label, full) as commit:
            writes = [
                partial(
                    _cast_to_schema(df, self.schemas[table]).write.parquet,
                    f"{commit.path}/{table}",
                )
                for table, df in tables.items()
            ]
            run_concurrently(self.spark, writes)


class KeyedTable:
    """Merge-on-read table that keeps the row with the highest ``version`` per ``key``, breaking ties by last write.

    Upserts are append-only, so their cost depends on the incoming rows and not on the table size. Reads deduplicate
    by key, and compaction removes superseded rows every ``compact_after`` upserts.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        key: Sequence[str],
        version: Sequence[str] = (),
        compact_after: int = 64,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self.key = list(key)
        self.commits = CommitLog(spark, root)
        self._stored_schema = StructType.fromDDL(f"{schema}, {_COMMIT_NO} int")
        self._precedence = [*version, _COMMIT_NO]
        self._compact_after = compact_after

    def read(self) -> DataFrame:
        df, needs_dedup = self._stored()
        return (
            last_per_key(df, self.key, self._precedence) if needs_dedup else df
        ).drop(_COMMIT_NO)

    def count(self) -> int:
        """Return the row count, reading only the key columns."""
        df, needs_dedup = self._stored()
        return (df.select(*self.key).distinct() if needs_dedup else df).count()

    def upsert(
        self, df: DataFrame, label: str | None = None, unique_keys: bool = False
    ) -> None:
        """Upsert ``df``, replacing the entire existing row for each key unless that row has a higher version.

        The write is skipped if ``label`` is already committed. Set ``unique_keys`` to avoid a shuffle when ``df``
        is guaranteed to have no duplicate keys.
        """
        if self.commits.has_label(label):
            return
        self._write(df, label, unique_keys, full=False)
        if len(self.commits.current()) > self._compact_after:
            self.compact()

    def replace_where(
        self, condition: Column, df: DataFrame, label: str | None = None
    ) -> None:
        """Delete the rows matching ``condition`` and upsert ``df``, in one commit that rewrites the table."""
        if self.commits.has_label(label):
            return
        with self.commits.commit(label, full=True) as commit:
            retained_df = (
                self.read()
                .where(~condition.eqNullSafe(True))
                .withColumn(_COMMIT_NO, F.lit(0))
            )
            updates_df = _cast_to_schema(df, self.schema).withColumn(
                _COMMIT_NO, F.lit(commit.number)
            )
            last_per_key(
                retained_df.union(updates_df), self.key, self._precedence
            ).write.parquet(commit.path)

    def compact(self) -> None:
        """Rewrite the table as one commit, dropping superseded rows."""
        self._write(self.read(), label=None, unique_keys=True, full=True)

    def _stored(self) -> tuple[DataFrame, bool]:
        """Return all stored rows and whether they span multiple commits, in which case keys may be duplicated."""
        paths = [commit.path for commit in self.commits.current()]
        return _read(self.spark, self._stored_schema, paths), len(paths) > 1

    def _write(
        self, df: DataFrame, label: str | None, unique_keys: bool, full: bool
    ) -> None:
        with self.commits.commit(label, full) as commit:
            commit_df = _cast_to_schema(df, self.schema).withColumn(
                _COMMIT_NO, F.lit(commit.number)
            )
            deduplicated_df = (
                commit_df
                if unique_keys
                else last_per_key(commit_df, self.key, self._precedence)
            )
            deduplicated_df.write.parquet(commit.path)
