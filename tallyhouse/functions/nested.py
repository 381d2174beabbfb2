"""Column expressions for arrays, maps and JSON values."""

from collections.abc import Callable, Collection, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField, StructType


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once even if it is used repeatedly or in nested lambdas."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def rotate_left(values: Column) -> Column:
    """Move the first element of the array to the end."""
    return F.concat(F.slice(values, 2, F.array_size(values)), F.slice(values, 1, 1))


def even_squares(values: Column) -> Column:
    """Return the squares of the even elements, preserving order."""
    return F.transform(
        F.filter(values, lambda x: x % 2 == 0), lambda x: x.cast("bigint") * x
    )


def sort_numeric_texts(texts: Column) -> Column:
    """Sort strings by ascending numeric value, so ``9`` precedes ``10``. Non-numeric strings sort last."""

    def build_sort_key(text: Column) -> Column:
        approx = text.try_cast("double")
        exact = text.try_cast("decimal(38,0)")
        return F.struct(
            approx.isNull().alias("other"),
            approx.alias("rough"),
            exact.alias("exact"),
            text.alias("text"),
        )

    return F.sort_array(F.transform(texts, build_sort_key))["text"]


def remove_values(values: Column, excluded: Collection) -> Column:
    """Remove the ``excluded`` values from the array. Unlike ``array_except``, this does not deduplicate the rest."""
    return F.filter(values, lambda value: value.isNull() | ~value.isin(list(excluded)))


def common_values(left: Column, right: Column) -> Column:
    """Return the deduplicated intersection of two arrays in ascending order."""
    return F.sort_array(F.array_intersect(left, right))


def sort_entries_by_value(mapping: Column) -> Column:
    """Return the map entries as ``(value, key)`` structs, sorted ascending by value, then key."""
    entries = F.arrays_zip(
        F.map_values(mapping).alias("value"), F.map_keys(mapping).alias("key")
    )
    return F.sort_array(entries)


def distinct_values(mapping: Column) -> Column:
    """Return the distinct values of a map in ascending order."""

    def deduplicate(sorted_values: Column) -> Column:
        # array_distinct would keep both 0.0 and -0.0.
        return F.filter(
            sorted_values,
            lambda value, i: (i == 0) | ~value.eqNullSafe(F.get(sorted_values, i - 1)),
        )

    return bind_once(F.sort_array(F.map_values(mapping)), deduplicate)


def scale_values(mapping: Column, factor: float) -> Column:
    """Multiply every map value by ``factor``."""
    return F.transform_values(mapping, lambda _, value: value * factor)


def json_strings(json_array: Column) -> Column:
    """Extract the decoded top-level strings from a mixed-type JSON array, in order. Return null for non-arrays."""
    elements = F.try_variant_get(F.try_parse_json(json_array), "$", "array<variant>")
    return F.filter(
        elements, lambda element: F.schema_of_variant(element) == "STRING"
    ).cast("array<string>")


def shortest_text(number: Column) -> Column:
    """Format a double as its shortest round-trip string, such as ``0.0001``, ``10000000.0``, ``1e-05`` or ``-inf``.

    NaN becomes null. Uses NumPy because the JVM would emit ``1.0E7``, and sometimes more digits than necessary.
    """

    def format_doubles(numbers: pa.Array) -> pa.Array:
        values = numbers.to_numpy(zero_copy_only=False)
        return pa.array(values.astype(str), pa.string(), mask=np.isnan(values))

    return F.arrow_udf(format_doubles, "string")(number)


def to_string_map(schema: StructType) -> Column:
    """Build a map from each column name in ``schema`` to its value as a string. Null and NaN become null."""

    def format_field(field: StructField) -> Column:
        value = F.col(field.name)
        if isinstance(field.dataType, FloatType):
            # Cast via string, since widening the float 0.1 directly to double gives 0.10000000149011612.
            return shortest_text(value.cast("string").cast("double"))
        return (
            shortest_text(value)
            if isinstance(field.dataType, DoubleType)
            else value.cast("string")
        )

    return F.map_from_arrays(F.lit(schema.names), F.array(*map(format_field, schema)))


def to_json_document(columns: Sequence[str]) -> Column:
    """Serialize the columns as one JSON object, including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
