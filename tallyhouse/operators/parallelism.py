"""Helpers for partition counts and parallelism."""

from pyspark.sql import DataFrame


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it has fewer partitions than the cluster has cores. Use before expensive per-row work.

    Streams and DataFrames with enough partitions are returned unchanged, so this never shuffles at scale.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= num_cores:
        return df
    return df.repartition(num_cores)
