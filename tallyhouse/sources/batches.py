"""Batched writes to stores without a Spark connector, and a file-backed key-value store that accepts them."""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.groups import last_per_key
from tallyhouse.sources.blocks import resolve_arrow_path, iter_rows
from tallyhouse.sources.commits import CommitLog
from tallyhouse.sources.filesystem import FileSystem, escape_glob

BATCH_SIZE = 25

BatchWriter = Callable[[list[dict]], None]
WriterFactory = Callable[[], AbstractContextManager[BatchWriter]]


def write_in_batches(
    df: DataFrame, connect: WriterFactory, batch_size: int = BATCH_SIZE
) -> None:
    """Write rows as batches of dicts, using a writer that each task opens once through ``connect``.

    A retried task writes its rows again, so the writer should upsert by key.
    """
    if batch_size < 1:
        raise ValueError("A batch holds at least one row")

    def write_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        items = iter_rows(record_batches)
        with connect() as write:
            while batch := list(islice(items, batch_size)):
                write(batch)
        return iter(())

    df.mapInArrow(write_partition, "nothing boolean").write.format("noop").mode(
        "append"
    ).save()


class ItemLog:
    """A key-value store in a shared folder that accepts batches of items, each a dict of ``id`` and ``attributes``.

    Each connection appends to its own file. Reads keep only the latest put per ID, without merging attributes, so
    replaying a batch or an entire run creates no duplicates.
    """

    _PUTS = "id string, attributes map<string,string>, run_no int, put_no bigint"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._files = FileSystem(spark, folder)
        self._runs = CommitLog(spark, folder)

    @contextmanager
    def writing(self) -> Iterator[WriterFactory]:
        """Yield a writer factory for tasks. Their writes are committed atomically if the block exits without error."""
        with self._runs.commit() as run:
            uri = self._files.qualified(run.path)
            run_no = run.number
            self._files.create_folder(run.path)

            def connect() -> Iterator[BatchWriter]:
                filesystem, folder = resolve_arrow_path(uri)
                name, put_counter = uuid.uuid4().hex, count()

                def write_batch(items: list[dict]) -> None:
                    entries = (
                        item | {"run_no": run_no, "put_no": next(put_counter)}
                        for item in items
                    )
                    stream.write(
                        "".join(f"{json.dumps(entry)}\n" for entry in entries).encode()
                    )

                # Readers skip underscore-prefixed files, so a failed task's partial file is never read.
                with filesystem.open_output_stream(f"{folder}/_{name}") as stream:
                    yield write_batch
                filesystem.move(f"{folder}/_{name}", f"{folder}/{name}.json")

            yield lambda: contextmanager(connect)()

    def read(self) -> DataFrame:
        """Return the ``id`` and latest ``attributes`` of every item."""
        entries = self.spark.read.schema(self._PUTS).json(
            [escape_glob(run.path) for run in self._runs.current()]
        )
        return last_per_key(entries, ["id"], ["run_no", "put_no"]).select(
            "id", "attributes"
        )
