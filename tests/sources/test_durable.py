import json

import pytest
from pyspark.sql import functions as F

from tallyhouse.sources.commits import CommitLog
from tallyhouse.sources.documents import DocumentStore
from tallyhouse.sources.durable import KeyedTable, TableSet
from tests.support.compare import assert_rows

ITEMS_SCHEMA = "k string, version int, v string"


def items(spark, *rows):
    return spark.createDataFrame(list(rows), ITEMS_SCHEMA)


def test_multi_table_append_is_atomic_and_idempotent(spark, tmp_path):
    tables = TableSet(
        spark, f"{tmp_path}/odd [name]", {"a": "id bigint", "b": "id bigint"}
    )
    assert_rows(tables.read("a"), [])
    failing_df = spark.range(1).select(F.raise_error("on purpose").alias("id"))
    with pytest.raises(Exception, match="on purpose"):
        tables.append({"a": spark.range(2), "b": failing_df}, label="batch-1")
    assert_rows(tables.read("a"), [])
    for _ in range(2):
        tables.append({"a": spark.range(2), "b": spark.range(1)}, label="batch-1")
    assert (tables.read("a").count(), tables.read("b").count()) == (2, 1)


def test_replacing_one_table_preserves_other_tables(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path), {"a": "id bigint", "b": "id bigint"})
    tables.append({"a": spark.range(2), "b": spark.range(1)}, label="first")
    tables.append({"a": spark.range(5, 6)})
    assert_rows(tables.read("a", latest_only=True), [(5,)])
    tables.replace({"a": tables.read("a").where("id > 0")})
    tables.append({"a": spark.range(2)}, label="first")
    assert_rows(tables.read("a"), [(1,), (5,)])
    assert_rows(tables.read("b"), [(0,)])
    assert [commit.number for commit in tables.commits.superseded()] == [1, 2]


def test_appends_trigger_auto_compaction(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path), {"a": "id bigint"}, compact_after=3)
    for batch_id in [0, 1, 2, 3, 0]:
        tables.append(
            {"a": spark.range(batch_id, batch_id + 1)}, label=f"batch-{batch_id}"
        )
    assert len(tables.commits.current()) == 2
    assert_rows(tables.read("a"), [(batch_id,) for batch_id in range(4)])


def test_concurrent_writer_is_detected(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="Another job"), commit_log.commit(
        "slow"
    ), commit_log.commit("fast"):
        pass
    assert [commit.label for commit in commit_log.history()] == ["fast"]


def test_upsert_keeps_highest_version_and_breaks_ties_by_latest_write(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ITEMS_SCHEMA, key=["k"], version=["version"]
    )
    table.upsert(
        items(
            spark,
            ("a", 2, "kept"),
            ("a", 1, "older"),
            ("b", 1, "first"),
            (None, 1, "null key"),
        )
    )
    table.upsert(items(spark, ("a", 1, "late"), ("b", 1, None), ("c", 1, "new")))
    assert_rows(
        table.read(),
        [("a", 2, "kept"), ("b", 1, None), ("c", 1, "new"), (None, 1, "null key")],
    )
    assert table.count() == 4


def test_compaction_preserves_rows_and_labels(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ITEMS_SCHEMA, key=["k"], compact_after=2)
    for batch_id in [0, 1, 2, 3, 0]:
        table.upsert(
            items(spark, ("a", batch_id, "x"), (f"only {batch_id}", 0, "y")),
            label=f"batch-{batch_id}",
        )
    assert len(table.commits.current()) == 2
    assert_rows(
        table.read().select("k", "version"),
        [("a", 3), *((f"only {batch_id}", 0) for batch_id in range(4))],
    )


def test_document_store_keeps_duplicates_and_unmapped_fields(spark, tmp_path):
    df = spark.createDataFrame(
        [("", 2**40, "extra"), (None, 7, None)], "name string, age bigint, note string"
    )
    DocumentStore(spark, str(tmp_path), "name string, age int").append(df)
    reopened_store = DocumentStore(spark, str(tmp_path), "other string")
    reopened_store.append(df)
    assert_rows(reopened_store.read(), [("", None), (None, 7)] * 2)
    documents = [
        json.loads(line)
        for file in tmp_path.glob("0*/*.json")
        for line in file.read_text().splitlines()
    ]
    assert {"name": None, "age": 7, "note": None} in documents


def test_opening_missing_store_without_mapping_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        DocumentStore(spark, str(tmp_path))
