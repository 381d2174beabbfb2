"""Missing value handling and imputation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType

from tallyhouse.functions.numbers import nan_to_null
from tallyhouse.operators.quantiles import quantiles, value_counts


def columns_of_type(df: DataFrame, *data_types: type[DataType]) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, data_types)]


def without_nan(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all float and double columns."""
    return df.withColumns(
        {
            name: nan_to_null(F.col(name))
            for name in columns_of_type(df, FloatType, DoubleType)
        }
    )


def unpivot_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to ``column_name`` and ``value`` rows, so that all columns can be processed in a single pass."""
    numeric_df = df.select(*(F.col(name).cast("double") for name in columns))
    return numeric_df.unpivot([], list(columns), "column_name", "value")


def column_value_counts(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute value counts per ``column_name``, excluding null and NaN. Defaults to all numeric columns.

    Pass the result as ``tallied`` to other functions to avoid rescanning ``df``. It must cover the columns they use.
    """
    columns = columns_of_type(df, NumericType) if columns is None else columns
    return value_counts(
        unpivot_numeric_columns(df, columns),
        nan_to_null(F.col("value")),
        ["column_name"],
    )


def compute_medians(
    df: DataFrame, columns: Sequence[str], tallied: DataFrame | None = None
) -> dict[str, float]:
    """Return the exact median of each column, omitting columns whose values are all missing."""
    counts = (
        column_value_counts(df, columns)
        if tallied is None
        else tallied.where(F.col("column_name").isin(*columns))
    )
    return dict(quantiles(counts, {"median": 0.5}, ["column_name"]).collect())


def impute_median(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    tallied: DataFrame | None = None,
) -> DataFrame:
    """Replace null and NaN with the column's exact median. Defaults to all numeric columns.

    The columns are cast to double, since a median may be fractional. A column with only missing values stays null.
    """
    columns = columns_of_type(df, NumericType) if columns is None else columns
    if not columns:
        return df
    medians = compute_medians(df, columns, tallied)
    return df.withColumns(
        {
            name: F.coalesce(
                nan_to_null(F.col(name).cast("double")), F.lit(medians.get(name))
            )
            for name in columns
        }
    )


def fill_null_strings(df: DataFrame, placeholder: str = "unknown") -> DataFrame:
    """Replace null with ``placeholder`` in all string columns. Empty strings are left unchanged."""
    return df.fillna(placeholder, columns_of_type(df, StringType))
