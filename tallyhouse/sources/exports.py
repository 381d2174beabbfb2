"""Sets of named CSV outputs that each run overwrites atomically."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.session import run_concurrently
from tallyhouse.sources.commits import CommitLog
from tallyhouse.sources.csv_files import read_csv, write_csv


class CsvExport:
    """A job's CSV outputs. A rerun replaces them all atomically; a failed run leaves the previous export intact."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.commits = CommitLog(spark, folder)

    def write(self, outputs: Mapping[str, DataFrame | None]) -> None:
        """Write each output as a folder of CSV files with headers, skipping outputs that are ``None``."""
        with self.commits.commit(full=True) as commit:
            output_dfs = {name: df for name, df in outputs.items() if df is not None}
            run_concurrently(
                self.spark,
                [
                    partial(write_csv, df, f"{commit.path}/{name}")
                    for name, df in output_dfs.items()
                ],
            )

    def path(self, name: str) -> str:
        """Return the path of the named output in the latest export."""
        commits = self.commits.current()
        if not commits:
            raise FileNotFoundError(f"Nothing has been exported to {self.commits.root}")
        return f"{commits[-1].path}/{name}"

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        return read_csv(self.spark, self.path(name), schema)
