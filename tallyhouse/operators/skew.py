"""Skew-aware joins between a large table that may have hot keys and a lookup table of any size."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tallyhouse.operators.parallelism import get_shuffle_partitions

# A key is hot if it exceeds this fraction of an average shuffle partition, so there are at most two per partition.
HOT_KEY_PARTITION_FRACTION = 0.5
SAMPLE_FRACTION = 0.02

SALT_COLUMN = "_salt"
FIRST_OF_PAIR = "first_of_pair"

# Hot values, keyed by column name or by a (join key, paired column) tuple.
HotKeys = Mapping[str | tuple[str, str], list]


@dataclass(frozen=True)
class Salting:
    """A plan to spread the ``hot`` values of ``key`` over ``salts`` tasks by joining on the key and ``SALT_COLUMN``."""

    key: Column
    hot: list
    salts: int

    @classmethod
    def plan(cls, df: DataFrame, key: Column, hot: list | None = None) -> "Salting":
        """Build a salting plan, detecting hot keys (including null) from a sample unless ``hot`` is provided.

        The hot keys affect only partitioning, never the join result.
        """
        if hot is None:
            counts = (
                df.select(key.alias("key"))
                .sample(SAMPLE_FRACTION, seed=0)
                .groupBy("key")
                .count()
            )
            hot = [row.key for row in _collect_hot_key_counts(counts)]
        return cls(key, hot, get_shuffle_partitions(df))

    def deal(self, df: DataFrame) -> DataFrame:
        """Assign a salt to each row with a hot or null key. All other rows get salt 0."""
        needs_salt = self.key.isin(self.hot) | self.key.isNull()
        # Salting by partition ID spreads even exact duplicates and is stable across task retries.
        return df.withColumn(
            SALT_COLUMN,
            F.when(needs_salt, F.spark_partition_id() % self.salts).otherwise(0),
        )

    def repeat(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row with a hot key once per salt."""
        max_salt = F.when(self.key.isin(self.hot), self.salts - 1).otherwise(0)
        return lookup.withColumn(SALT_COLUMN, F.explode(F.sequence(F.lit(0), max_salt)))


def find_hot_keys(df: DataFrame, *keys: str | tuple[str, str]) -> HotKeys:
    """Detect the hot values of several columns or column pairs in a single pass over ``df``."""
    aliases = [f"key_{index}" for index in range(len(keys))]
    key_values = df.select(
        *(key if isinstance(key, str) else _pair_hash(*key) for key in keys)
    ).toDF(*aliases)
    sample = key_values.sample(SAMPLE_FRACTION, seed=0).withColumn(
        "counted", F.explode(F.lit(aliases))
    )
    masked_keys = [
        F.when(F.col("counted") == alias, F.col(alias)).alias(alias)
        for alias in aliases
    ]
    hot_key_counts = _collect_hot_key_counts(
        sample.groupBy("counted", *masked_keys).count(), len(keys)
    )
    return {
        key: [row[alias] for row in hot_key_counts if row.counted == alias]
        for key, alias in zip(keys, aliases)
    }


def _collect_hot_key_counts(counts: DataFrame, key_count: int = 1) -> list[Row]:
    """Collect the hot-key rows of ``counts``, assuming each sampled row was counted under ``key_count`` keys."""
    sample_size = counts.agg(F.sum("count")).scalar() / key_count
    threshold = F.greatest(
        HOT_KEY_PARTITION_FRACTION / get_shuffle_partitions(counts) * sample_size,
        F.lit(1),
    )
    return counts.where(F.col("count") > threshold).collect()


def _pair_hash(key: str, paired_with: str) -> Column:
    return F.xxhash64(key, paired_with)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df``. For a plain scan, this is the total file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Whether Spark's estimate of the size of ``table`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    keys_from: DataFrame | None = None,
    paired_with: str | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Perform a skew-aware equivalent of ``df.join(lookup, key, how)`` for an inner join or any left join.

    If ``lookup`` is small enough for Spark to broadcast it, nothing is shuffled; otherwise the hot keys are salted.
    They are detected in ``df``, or in ``keys_from`` if given, which should have the same keys and be cheaper to read.
    To reuse detection across several joins of one table, pass the result of :func:`find_hot_keys` as ``hot``.

    Setting ``paired_with`` to a column of ``df`` always causes a shuffle, which is reused to count distinct pairs
    of that column and the join key, treating null as a value. ``FIRST_OF_PAIR`` is then true for one row per pair and
    false for the rest. It is null for all rows of the few pairs that are too frequent for a single task.
    """
    keys_from = df if keys_from is None else keys_from
    hot = hot or {}
    if paired_with:
        return _join_with_first_of_pair_flag(
            df, lookup, key, how, keys_from, paired_with, hot
        )
    if not is_broadcastable(lookup):
        salting = Salting.plan(keys_from, F.col(key), hot.get(key))
        if salting.hot:
            return (
                salting.deal(df)
                .join(salting.repeat(lookup), [key, SALT_COLUMN], how)
                .drop(SALT_COLUMN)
            )
    return df.join(lookup, key, how)


def _join_with_first_of_pair_flag(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str,
    keys_from: DataFrame,
    paired_with: str,
    hot: HotKeys,
) -> DataFrame:
    salting = Salting.plan(keys_from, F.col(key), hot.get(key))
    if not salting.hot:
        joined = df.join(lookup, key, how)
        return joined.withColumn(
            FIRST_OF_PAIR, _is_first_in_group(joined, key, paired_with)
        )

    # Salt hot keys by pair hash to keep each pair in one partition; only pairs that are themselves hot are split.
    pair_hash = _pair_hash(key, paired_with)
    needs_salt = F.col(key).isin(salting.hot) | F.col(key).isNull()
    is_hot_pair = needs_salt & pair_hash.isin(
        Salting.plan(keys_from, pair_hash, hot.get((key, paired_with))).hot
    )
    salt = (
        F.when(is_hot_pair, F.spark_partition_id())
        .when(needs_salt, pair_hash)
        .otherwise(0)
    )
    salted = df.withColumn(SALT_COLUMN, F.pmod(salt, F.lit(salting.salts)).cast("int"))
    joined = salted.join(salting.repeat(lookup), [key, SALT_COLUMN], how)
    is_first_of_pair = F.when(is_hot_pair, None).otherwise(
        _is_first_in_group(joined, key, SALT_COLUMN, paired_with)
    )
    return joined.withColumn(FIRST_OF_PAIR, is_first_of_pair).drop(SALT_COLUMN)


def _is_first_in_group(df: DataFrame, *group_columns: str) -> Column:
    # Order by all remaining columns so that a retried task picks the same row.
    order_columns = [
        name for name in df.columns if name not in group_columns
    ] or group_columns
    return (
        F.row_number().over(Window.partitionBy(*group_columns).orderBy(*order_columns))
        == 1
    )
