"""Find runs of rows with consecutive integer IDs (gaps and islands)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ordering import with_row_number
from tallyhouse.operators.skew import join_lookup


def consecutive_runs(
    df: DataFrame, id_column: str, condition: Column, min_length: int = 3
) -> DataFrame:
    """Return the rows matching ``condition`` whose IDs form a run of at least ``min_length``, with ``run_start``
    and ``run_length``. IDs must be unique.

    The difference between ID and row number is constant within a run, so it serves as the run's key. A single run
    may span the entire table.
    """
    numbered_df = with_row_number(df.where(condition), "_row_no", [id_column], first=0)
    keyed_df = numbered_df.withColumn("_run", F.col(id_column) - F.col("_row_no"))
    runs = keyed_df.groupBy("_run").agg(
        F.min(id_column).alias("run_start"), F.count("*").alias("run_length")
    )
    long_runs = runs.where(F.col("run_length") >= min_length)
    return join_lookup(keyed_df, long_runs, "_run").drop("_run", "_row_no")
