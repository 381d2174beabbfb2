"""Schema inference for delivered files with differing headers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import to_integer, to_number


def infer_column_types(records: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values per top-level folder and column, with file and value counts."""
    value = F.col("value")
    inferred_type = (
        F.when(F.count(value) == 0, "string")
        .when(F.count(to_integer(value)) == F.count(value), "bigint")
        .when(F.count(to_number(value)) == F.count(value), "double")
        .otherwise("string")
    )
    folder = F.when(
        F.col("object_key").contains("/"), F.substring_index("object_key", "/", 1)
    ).otherwise("")
    return (
        records.select(
            folder.alias("folder"),
            "record_no",
            F.explode("fields").alias("column_name", "value"),
        )
        .groupBy("folder", "column_name")
        .agg(
            inferred_type.alias("inferred_type"),
            F.count_if(F.col("record_no") == 0).alias("file_count"),
            F.count(value).alias("value_count"),
        )
    )
