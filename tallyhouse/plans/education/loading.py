"""Load the education CSV files and register them as SQL views."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.groups import union_by_name
from tallyhouse.plans.education.schemas import SCHEMAS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.catalog import register_views
from tallyhouse.sources.csv_files import read_csv_if_present

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5

Datasets = Mapping[str, DataFrame | None]


def load_datasets(spark: SparkSession, data_dir: str) -> Datasets:
    """Read ``<data_dir>/<name>.csv`` for every dataset and register it as a view of that name.

    A missing file logs a warning and its dataset maps to ``None``; any other read error fails the job.
    """

    def load_dataset(name: str) -> DataFrame | None:
        df = read_csv_if_present(spark, f"{data_dir}/{name}.csv", SCHEMAS[name])
        if df is None:
            log.warning("There is no file for %s in %s", name, data_dir)
        else:
            log.info(
                "Loaded %s as %s, starting with %s",
                name,
                df.schema.simpleString(),
                df.take(PREVIEW_ROWS),
            )
        return df

    datasets = dict(
        zip(
            SCHEMAS,
            run_concurrently(spark, [partial(load_dataset, name) for name in SCHEMAS]),
        )
    )
    register_views({name: df for name, df in datasets.items() if df is not None})
    return datasets


def build_load_summary(spark: SparkSession, datasets: Datasets) -> DataFrame:
    """Return each dataset's load status and counts of rows, columns, null or empty values and distinct students."""

    def summarize_dataset(name: str, df: DataFrame) -> DataFrame:
        normalized_cols = [
            F.nullif(column, F.lit("")) if dtype == "string" else column
            for column, dtype in df.dtypes
        ]
        student_count = (
            F.count_distinct("id_student")
            if "id_student" in df.columns
            else F.lit(None).cast("bigint")
        )
        return df.agg(
            F.lit(name).alias("dataset"),
            F.lit(True).alias("is_loaded"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
            sum(F.count("*") - F.count(col) for col in normalized_cols).alias(
                "missing_cells"
            ),
            student_count.alias("student_count"),
        )

    missing_dataset_rows = [
        (name, False, None, None, None, None)
        for name, df in datasets.items()
        if df is None
    ]
    schema = (
        "dataset string, is_loaded boolean, row_count bigint, column_count int, missing_cells bigint, "
        "student_count bigint"
    )
    loaded_summaries = [
        summarize_dataset(name, df) for name, df in datasets.items() if df is not None
    ]
    return union_by_name(
        [spark.createDataFrame(missing_dataset_rows, schema), *loaded_summaries]
    )
