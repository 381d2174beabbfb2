"""Tests for the landing jobs. All input files are synthetic, and many are intentionally malformed."""

import os
import random
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from queue import Queue

import pytest

from tallyhouse.plans.landing import bulk_copy
from tallyhouse.plans.landing.bulk_copy import (
    CopyResult,
    copy_plays,
    get_rejects_table_name,
)
from tallyhouse.plans.landing.delivery import Delivery
from tallyhouse.plans.landing.inference import infer_column_types
from tallyhouse.plans.landing.parsing import explode_records, unreadable_files
from tallyhouse.plans.landing.store import ItemStore, load_files, load_latest_file
from tallyhouse.scratch import materialize
from tallyhouse.sources.catalog import insert_rows
from tallyhouse.sources.folders import FILES_SCHEMA
from tallyhouse.sources.tables import read_table
from tallyhouse.streaming.ingest import FolderWatch
from tests.support import plain_landing
from tests.support.compare import assert_rows, settings
from tests.support.datasets import read_table_rows

VALID_FILES = {
    "d/a.csv": "x,y\n1,one\n2,two\n3,three\n",
    "d/a.17.csv": "z\n\n9223372036854775808\n",
    "d/tabs-00000": '\N{BYTE ORDER MARK}\r\nid\tnote\r\n7\t"a,b\r\n\r\n""c"""\r\n\tno id\r\n8\r\n7 \t padded ',
    "d/again.csv": "note,id,n\nfirst,9,+1\nlast,9,-2\n",
    "d/id_only.csv": "id\n8\n",
    "d/many.csv": '"two\nline",ID\n'
    + "".join(f'"row\n{number}",{number}.5\n' for number in range(25)),
    "top.csv": 'empty\n""\n',
    "d/header_only.csv": "x,y",
    "d/blank.csv": " \n \n",
    "d/ignored.CSV": "x\n1\n",
}
MALFORMED_FILES = {
    "d/open.csv": ('x,y\n1,2\n3,"open\n4,5\n', "broken quoting"),
    "d/stray.csv": ("x\n" + "1\n" * 9 + 'a"b"\n', "broken quoting"),
    "d/unnamed.csv": ("x,,y\n1,2,3\n", "empty column name"),
    "d/twice.csv": ("x,x\n", "repeated column name"),
    "d/long.csv": ("x,y\n" + "1,2\n" * 9 + "1,2,\n", "surplus fields"),
}


def make_file_rows(contents: dict[str, str]) -> list[dict]:
    start = datetime(2024, 2, 1)
    return [
        {
            "object_key": key,
            "last_modified": start + timedelta(minutes=minute),
            "file_text": text,
        }
        for minute, (key, text) in enumerate(contents.items())
    ]


def write_folder(folder, files: list[dict]) -> str:
    for file in files:
        path = folder / file["object_key"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["file_text"].encode(errors="surrogateescape"))
        os.utime(path, (file["last_modified"].replace(tzinfo=UTC).timestamp(),) * 2)
    return str(folder)


@pytest.fixture(params=["table", "folder", "table in pieces", "folder in pieces"])
def deliver(request, spark, tmp_path):
    """Yield a ``Delivery`` factory for each read mode: table or folder, whole-file or chunked."""

    def make_delivery(files: list[dict]) -> Delivery:
        if request.param.startswith("table"):
            delivery = Delivery.from_table(
                spark.createDataFrame(files, FILES_SCHEMA), piece_size=3
            )
        else:
            delivery = Delivery.from_folder(
                spark, write_folder(tmp_path / "drop", files)
            )
        return (
            replace(delivery, large_file_bytes=3, piece_size=4)
            if "pieces" in request.param
            else delivery
        )

    with settings(
        spark,
        (
            {"spark.sql.files.maxPartitionBytes": "100"}
            if request.param == "folder in pieces"
            else {}
        ),
    ):
        yield make_delivery


def test_loads_valid_files_and_reports_malformed_files(spark, tmp_path, deliver):
    files = make_file_rows(
        VALID_FILES | {key: text for key, (text, _) in MALFORMED_FILES.items()}
    )
    store = ItemStore(spark, f"{tmp_path}/store")
    assert load_files(deliver(files), store) == 33
    assert_rows(store.attributes(), plain_landing.reference_stored_attributes(files))
    errors_df = store.unreadable_files.read().drop("last_modified")
    assert_rows(
        errors_df, [(key, error) for key, (_, error) in MALFORMED_FILES.items()]
    )


def test_copy_rejects_invalid_lines_individually(spark, tmp_path, deliver):
    valid_lines = [
        '007,"a,""b""",2024-03-10 02:30:00',
        f'"9223372036854775807",{"😀" * 255},',
        '1, ,""',
    ]
    invalid_lines = {
        '1,"open,': "broken quoting",
        " ": "wrong number of fields",
        "1,t,,": "wrong number of fields",
        "+1,t,": "bad user_id",
        "9223372036854775808,t,": "bad user_id",
        "1,,": "bad track_id",
        f"1,{'t' * 256},": "bad track_id",
        "1,t,2023-02-29 00:00:00": "bad listen_time",
    }
    files = make_file_rows(
        {"p.csv": "\r\n".join(["1,header,", *invalid_lines, "", *valid_lines])}
    )
    assert copy_plays(
        deliver(files), "copied", str(tmp_path), recreate=True
    ) == CopyResult(len(valid_lines), len(invalid_lines))
    assert_rows(spark.table("copied"), plain_landing.reference_copied_plays(files))
    expected = [
        ("p.csv", line_no, line, reason)
        for line_no, (line, reason) in enumerate(invalid_lines.items(), start=1)
    ]
    assert_rows(spark.table(get_rejects_table_name("copied")), expected)


def test_chunked_load_of_sample_files_matches_reference(spark, sample_dir, tmp_path):
    delivery = replace(
        Delivery.from_table(read_table(spark, sample_dir, "landing_files"), 50),
        large_file_bytes=400,
    )
    store = ItemStore(spark, str(tmp_path))
    store.load(delivery)
    assert_rows(
        store.attributes(),
        plain_landing.reference_stored_attributes(
            read_table_rows(sample_dir, "landing_files")
        ),
    )


def test_chunked_parsing_matches_whole_file_parsing(spark, tmp_path):
    rng = random.Random(1)
    tokens = [*"aab,,\t\n\n\r \N{BYTE ORDER MARK}", "\r\n", '"', '"q\n"']
    contents = ["".join(rng.choices(tokens, k=rng.randrange(12))) for _ in range(300)]
    contents += [
        "h\n1,x,\r",
        "x\n1\r",
        "\N{BYTE ORDER MARK}" * 2 + "x\n1\n",
        " \n \n \n \nx\n",
    ]
    multiline = '"' + "line\r\n" * 7 + '""end"'
    contents += [
        f"\n\n\n{multiline},b\n1,{multiline}\n{multiline},{multiline}\n\n2,3",
        "h\r\r\n1\n2\n3\n",
        f"h\n1\n{multiline}\n{multiline[:-1]}\n",
    ]
    files = make_file_rows(
        {f"{index}.csv": text for index, text in enumerate(contents)}
    )

    def build_outputs(delivery: Delivery) -> list:
        parsed_df = materialize(delivery.parse())
        records_df = explode_records(parsed_df).selectExpr(
            "object_key", "record_no", "map_entries(fields)"
        )
        return [records_df, unreadable_files(parsed_df), delivery.lines()]

    table_delivery = Delivery.from_table(
        spark.createDataFrame(files, FILES_SCHEMA), piece_size=2
    )
    whole_file_results = [df.collect() for df in build_outputs(table_delivery)]
    for delivery in (
        table_delivery,
        Delivery.from_folder(spark, write_folder(tmp_path, files)),
    ):
        for df, expected in zip(
            build_outputs(replace(delivery, large_file_bytes=0, piece_size=2)),
            whole_file_results,
        ):
            assert_rows(df, expected)


@pytest.mark.parametrize("deliver", ["table", "folder"], indirect=True)
def test_file_above_default_size_threshold_preserves_record_numbers(deliver):
    row_count = 80_000
    note = "x" * 100 + "\n" + "y" * 110
    delivery = deliver(
        make_file_rows(
            {
                "large.csv": "id,note\n"
                + "".join(f'{n},"{note}"\n' for n in range(row_count))
            }
        )
    )
    assert (
        delivery.files.listing.select("size_bytes").first()[0]
        > delivery.large_file_bytes
    )
    df = explode_records(delivery.parse())
    is_correct = (df["fields"]["id"] == df["record_no"].cast("string")) & (
        df["fields"]["note"] == note
    )
    assert_rows(df.groupBy(is_correct).count(), [(True, row_count)])


def test_loads_hidden_files_and_reports_files_deleted_after_listing(spark, tmp_path):
    names = ["a.csv", "_b.csv", ".c.csv", "_late/d.csv"]
    contents = {name: f"id,n\n{name},1\n" for name in names} | {
        "gone.csv": "x",
        "gone_large.csv": "x" * 99,
    }
    delivery = Delivery.from_folder(
        spark, write_folder(tmp_path / "drop", make_file_rows(contents))
    )
    for path in tmp_path.glob("drop/gone*"):
        path.unlink()
    store = ItemStore(spark, f"{tmp_path}/store")
    store.load(replace(delivery, large_file_bytes=50))
    assert_rows(store.attributes(), [(name, "n", "1", name) for name in names])
    errors_df = store.unreadable_files.read().drop("last_modified")
    assert_rows(
        errors_df,
        [("gone.csv", "cannot be read"), ("gone_large.csv", "cannot be read")],
    )


def test_folder_watch_emits_only_new_and_modified_files(spark, tmp_path):
    batches = []
    folder = write_folder(
        tmp_path / "drop", make_file_rows({"a.csv": "1", "b.csv": "1"})
    )
    watcher = FolderWatch(
        spark,
        folder,
        f"{tmp_path}/state",
        lambda files: batches.append(files.listing.collect()),
    )
    watcher.poll()
    watcher.poll()
    write_folder(
        tmp_path / "drop", make_file_rows({"a.csv": "1", "b.csv": "22", "_c.csv": "1"})
    )
    watcher.poll()
    assert [sorted(row.object_key for row in batch) for batch in batches] == [
        ["a.csv", "b.csv"],
        ["_c.csv", "b.csv"],
    ]


def test_streaming_folder_watch_detects_new_files(spark, tmp_path):
    received_keys = Queue()
    folder = write_folder(tmp_path / "drop", make_file_rows({"a.csv": "1"}))
    watcher = FolderWatch(
        spark,
        folder,
        f"{tmp_path}/state",
        lambda files: received_keys.put(files.listing.first().object_key),
    )
    query = watcher.start("1 second")
    try:
        assert received_keys.get(timeout=120) == "a.csv"
        (tmp_path / "drop/b.csv").touch()
        assert received_keys.get(timeout=120) == "b.csv"
    finally:
        query.stop()


@pytest.mark.parametrize("appends_before_failure", [0, 1, 2])
def test_copy_retry_completes_without_duplicates(
    spark, tmp_path, monkeypatch, appends_before_failure
):
    delivery = Delivery.from_table(
        spark.createDataFrame(
            make_file_rows({"p.csv": "header\n1,t,\nbad\n"}), FILES_SCHEMA
        )
    )
    completed_appends = []

    def append_until_failure(df, table_name: str) -> None:
        if appends_before_failure:
            completed_appends.append(insert_rows(df, table_name))
        if len(completed_appends) == appends_before_failure:
            raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(bulk_copy, "insert_rows", append_until_failure)
        copy_plays(delivery, "retried", str(tmp_path), recreate=True)
    assert copy_plays(delivery, "retried", str(tmp_path)) == CopyResult(1, 1)
    assert (
        spark.table("retried").count(),
        spark.table(get_rejects_table_name("retried")).count(),
    ) == (1, 1)


def test_second_copy_appends_rows(spark, tmp_path):
    delivery = Delivery.from_table(
        spark.createDataFrame(make_file_rows({"p.csv": "header\n1,t,\n"}), FILES_SCHEMA)
    )
    copy_plays(delivery, "appended", str(tmp_path))
    copy_plays(delivery, "appended")
    assert_rows(spark.table("appended"), [(1, "t", None)] * 2)


def test_infers_column_types_for_edge_case_files(spark):
    delivery = Delivery.from_table(
        spark.createDataFrame(make_file_rows(VALID_FILES), FILES_SCHEMA)
    )
    assert_rows(
        infer_column_types(explode_records(delivery.parse())),
        plain_landing.reference_inferred_columns(make_file_rows(VALID_FILES)),
    )


def test_store_upserts_are_order_independent_and_idempotent(spark, tmp_path):
    files = make_file_rows(
        {
            "old.csv": "id,a\n1,old\n2,old\n",
            "new.csv": "id,b\n1,new\n",
            "newer/_SUCCESS": "x",
            "n.json": "{}",
        }
    )
    delivery = Delivery.from_folder(spark, write_folder(tmp_path / "drop", files))
    store = ItemStore(spark, f"{tmp_path}/store")
    assert load_latest_file(delivery, store) == "new.csv"
    assert_rows(store.attributes(), [("1", "b", "new", "new.csv")])
    for object_key in ("old.csv", None):
        assert load_files(delivery, store, object_key) == 2
        assert_rows(
            store.attributes(),
            [("1", "b", "new", "new.csv"), ("2", "a", "old", "old.csv")],
        )

    store.put(spark.createDataFrame([(2, 0.5), (3, None)], "key int, a double"), "key")
    assert_rows(store.typed("a double"), [("1", None), ("2", 0.5), ("3", None)])


def test_reports_non_utf8_file_as_unreadable(spark, tmp_path):
    folder = write_folder(
        tmp_path / "drop", make_file_rows({"latin.csv": "id\ncaf\udce9\n"})
    )
    store = ItemStore(spark, f"{tmp_path}/store")
    assert load_files(Delivery.from_folder(spark, folder), store) == 0
    assert store.unreadable_files.read().first().problem == "not UTF-8 text"


def test_latest_file_breaks_timestamp_ties_by_greatest_key(spark):
    files = [
        (key, datetime(2024, 2, 1), "x\n1\n")
        for key in ("ｚ.csv", "😀.csv", "a.csv", "😀.json")
    ]
    assert (
        Delivery.from_table(spark.createDataFrame(files, FILES_SCHEMA)).newest()
        == "😀.csv"
    )
    assert (
        Delivery.from_table(spark.createDataFrame(files[-1:], FILES_SCHEMA)).newest()
        is None
    )
