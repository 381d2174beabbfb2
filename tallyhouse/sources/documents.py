"""A document store of unkeyed JSON Lines records, with a mapping that defines the field types."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.sources.commits import CommitLog
from tallyhouse.sources.durable import empty_table
from tallyhouse.sources.filesystem import FileSystem, escape_glob


class DocumentStore:
    """Document store at ``root``, created from ``mapping`` if missing. An existing store keeps its saved mapping."""

    def __init__(
        self, spark: SparkSession, root: str, mapping: StructType | str | None = None
    ):
        self.spark = spark
        self.commits = CommitLog(spark, root)
        filesystem = FileSystem(spark, root)
        mapping_file = f"{root}/_mapping.json"
        if not filesystem.exists(mapping_file):
            if mapping is None:
                raise FileNotFoundError(f"There is no document store at {root}")
            schema = (
                StructType.fromDDL(mapping) if isinstance(mapping, str) else mapping
            )
            filesystem.create_file(mapping_file, schema.json())
        self.mapping = StructType.fromJson(
            json.loads(filesystem.read_file(mapping_file))
        )

    def append(self, df: DataFrame) -> None:
        """Append one document per row, keeping all columns, including nulls.

        Values that cannot be cast to their mapped type become null. Documents have no key, so appending the same
        rows again creates duplicates.
        """
        cast_columns = {
            f.name: F.col(f.name).try_cast(f.dataType)
            for f in self.mapping
            if f.name in df.columns
        }
        with self.commits.commit() as commit:
            df.withColumns(cast_columns).write.options(
                ignoreNullFields=False,
                timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
            ).json(commit.path)

    def read(self) -> DataFrame:
        """Read the mapped fields of all documents."""
        paths = [escape_glob(commit.path) for commit in self.commits.current()]
        if not paths:
            return empty_table(self.spark, self.mapping)
        return self.spark.read.schema(self.mapping).json(paths, mode="FAILFAST")
