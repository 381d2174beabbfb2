import json
import uuid
from contextlib import contextmanager
from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.plans.landing.publishing import send_table
from tallyhouse.sources.batches import ItemLog, write_in_batches
from tallyhouse.sources.catalog import (
    copy_into,
    create_table,
    drop_table,
    insert_values,
    register_views,
)
from tests.support.compare import assert_rows

HARVESTS_SCHEMA = "harvest_id int, day date, yield_kg decimal(10,2)"


def test_typed_table_lifecycle(spark, tmp_path):
    create_table(spark, "harvests", HARVESTS_SCHEMA, str(tmp_path))
    insert_values(
        spark,
        "harvests",
        [(1, date(2024, 7, 1), Decimal("10.25")), (2, None, Decimal("0.50"))],
    )
    create_table(spark, "harvests", HARVESTS_SCHEMA, str(tmp_path))
    (tmp_path / "more.csv").write_text("yield_kg,harvest_id,day\n4.25,3,2024-08-01\n")
    copy_into(spark, "harvests", f"{tmp_path}/more.csv")
    register_views({"dated_harvests": spark.table("harvests").where("day is not null")})
    assert_rows(
        spark.sql("SELECT count(*), sum(yield_kg) FROM dated_harvests"),
        [(2, Decimal("14.50"))],
    )

    create_table(spark, "harvests", HARVESTS_SCHEMA, str(tmp_path), recreate=True)
    assert spark.table("harvests").isEmpty()
    for _ in range(2):
        drop_table(spark, "harvests")
    assert not spark.catalog.tableExists("harvests")
    assert list(tmp_path.glob("harvests-*/*.parquet"))


def test_managed_table_is_never_dropped(spark):
    spark.range(3).write.saveAsTable("precious")
    with pytest.raises(ValueError, match="managed"):
        create_table(spark, "precious", HARVESTS_SCHEMA, recreate=True)
    assert spark.table("precious").count() == 3


def test_write_in_batches_writes_all_rows_and_respects_batch_size(spark, tmp_path):
    @contextmanager
    def connect():
        yield lambda batch: (tmp_path / uuid.uuid4().hex).write_text(json.dumps(batch))

    write_in_batches(spark.range(0, 103, 1, 2), connect, batch_size=25)
    batches = [json.loads(file.read_text()) for file in tmp_path.iterdir()]
    assert sorted(map(len, batches)) == [1, 2, 25, 25, 25, 25]
    assert sorted(item["id"] for batch in batches for item in batch) == list(range(103))


def test_put_overwrites_entire_item_and_is_idempotent(spark, tmp_path):
    rows = [("b", 1e7), (None, float("nan")), ("", 0.0001), ("b", 1e7)]
    store = ItemLog(spark, f"{tmp_path}/store")
    df = spark.createDataFrame(rows, "name string, x double")
    assert_rows(store.read(), [])
    for batch_size in (1, 3):
        with store.writing() as connect:
            send_table(df, "t", connect, batch_size)
    with store.writing() as connect, connect() as put:
        for attributes in ({"old": "1"}, {"new": "2"}, {"new": "2"}):
            put([{"id": "t_2", "attributes": attributes}])
    assert dict(store.read().collect()) == {
        "t_0": {"name": "", "x": "0.0001"},
        "t_1": {"name": "b", "x": "10000000.0"},
        "t_2": {"new": "2"},
        "t_3": {"name": None, "x": None},
    }
