"""Intermediate results, kept in the shared folder ``spark.checkpoint.dir`` so that they outlive an executor."""

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.filesystem import FileSystem

# Thread-local Spark property, inherited by the threads that ``run_concurrently`` starts.
_SCOPE = "tallyhouse.scratchScope"


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``.

    Only a local session may do without that setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or posixpath.normpath(urlsplit(configured_dir).path) not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new shared folder, scoped to the enclosing :func:`scratch_scope` or else to the application."""
    if scope := spark.sparkContext.getLocalProperty(_SCOPE):
        return f"{scope}/{prefix}-{uuid.uuid4().hex}"
    root = get_scratch_root(spark)
    return FileSystem(spark, root).create_temporary_folder(root, prefix)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so they do not accumulate in a long-running application."""
    sc = spark.sparkContext
    root = get_scratch_root(spark)
    outer_scope = sc.getLocalProperty(_SCOPE)
    with FileSystem(spark, root).temporary_folder(root, "scope") as folder:
        sc.setLocalProperty(_SCOPE, folder)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE, outer_scope)


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage, preserving its partitions and the row order within them."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a scratch Parquet table.

    Unlike a checkpoint, the result supports column pruning and gives Spark accurate size statistics for join
    planning.
    """
    path = f"{create_scratch_folder(df.sparkSession, 'table')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
