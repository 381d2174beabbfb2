from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyhouse.scratch import (
    checkpoint,
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_scratch_root,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.filesystem import FileSystem


def make_session_stub(master: str, settings: dict):
    dirs = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=dirs.append,
        getCheckpointDir=lambda: dirs[-1] if dirs else None,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_uses_configured_checkpoint_dir():
    assert (
        get_scratch_root(
            make_session_stub("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )


def test_config_overrides_existing_checkpoint_dir():
    session = make_session_stub("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    session.sparkContext.setCheckpointDir("file:/elsewhere")
    assert get_scratch_root(session) == "hdfs:///shared/"


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_session_stub("yarn", {}))


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = create_scratch_folder(spark, "test")
    second = create_scratch_folder(spark, "test")
    assert first != second
    assert first.startswith(spark.sparkContext.getCheckpointDir())


@pytest.mark.parametrize("keep", [checkpoint, materialize])
def test_materialized_rows_are_computed_once(spark, keep):
    materialized_df = keep(spark.range(5).select(F.current_timestamp().alias("at")))
    assert (
        materialized_df.select("at").collect() == materialized_df.select("at").collect()
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    before_df = materialize(spark.range(1))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, [lambda: materialize(spark.range(1))])
        assert scoped_df.count() == 1
    after_df = materialize(spark.range(1))
    fs = FileSystem(spark, get_scratch_root(spark))
    assert [
        fs.exists(df.inputFiles()[0]) for df in (before_df, scoped_df, after_df)
    ] == [True, False, True]
