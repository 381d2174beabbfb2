"""Measures of association between columns: correlation and mutual information."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import clip, finite
from tallyhouse.operators.quantiles import with_cumulative_counts
from tallyhouse.scratch import checkpoint


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson ``correlation`` of every ordered pair of columns in a single pass.

    Each pair uses the ``pair_count`` rows where both values are finite. The correlation is null if either column is
    constant on those rows.
    """
    numeric_df = df.select(
        *(finite(F.col(name).cast("double")).alias(name) for name in columns)
    )

    def build_cell(name_a: str, name_b: str) -> Column:
        # Sort the names so that (a, b) and (b, a) use the same aggregates, which Spark computes only once.
        first, second = map(F.col, sorted([name_a, name_b]))
        x = F.when(second.isNotNull(), first)
        y = F.when(first.isNotNull(), second)
        # Detect constant columns by min and max, since rounding can leave a tiny variance; corr() would raise.
        both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        pearson = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        return F.struct(
            F.lit(name_a).alias("column_a"),
            F.lit(name_b).alias("column_b"),
            F.count(x).alias("pair_count"),
            F.when(
                both_vary, 1.0 if name_a == name_b else clip(pearson, -1.0, 1.0)
            ).alias("correlation"),
        )

    cells = F.array(
        *(build_cell(name_a, name_b) for name_a, name_b in product(columns, repeat=2))
    )
    return numeric_df.agg(cells.alias("cells")).select(F.inline("cells"))


def mutual_information(
    df: DataFrame,
    label: Column,
    categorical_columns: Sequence[str],
    numeric_columns: Sequence[str],
    num_bins: int = 10,
) -> DataFrame:
    """Compute the mutual information (``information_bits``) between each ``feature`` and a boolean label.

    Rows with a null label are ignored. Each categorical value is one level. Numeric columns are discretized into
    ``num_bins`` equal-frequency bins, with ties in the same bin. Null feature values form a separate level.
    """

    def build_cell(name: str) -> Column:
        category, value = (
            (None, F.col(name)) if name in numeric_columns else (F.col(name), None)
        )
        return F.struct(
            F.lit(name).alias("feature"),
            F.lit(category).cast("string").alias("level"),
            F.lit(value).alias("value"),
        )

    unpivoted = df.where(label.isNotNull()).select(
        label.alias("outcome"),
        F.inline(F.array(*map(build_cell, [*categorical_columns, *numeric_columns]))),
    )
    counts = checkpoint(
        unpivoted.groupBy("feature", "level", "value").agg(
            F.count("*").alias("count"), F.count_if("outcome").alias("hits")
        )
    )
    ranked = with_cumulative_counts(
        counts.where(F.col("value").isNotNull()), ["feature"]
    )
    bin_index = F.call_function(
        "div", F.col("smaller") * num_bins, F.col("group_size")
    ).cast("string")
    binned = counts.where(F.col("value").isNull()).unionByName(
        ranked.withColumn("level", bin_index).select(*counts.columns)
    )
    level_counts = binned.groupBy("feature", "level").agg(
        F.sum("count").alias("count"), F.sum("hits").alias("hits")
    )

    label_entropy = _total_entropy(F.sum("hits"), F.sum("count"))
    conditional_entropy = F.sum(_total_entropy(F.col("hits"), F.col("count")))
    return level_counts.groupBy("feature").agg(
        F.count("*").cast("int").alias("level_count"),
        clip((label_entropy - conditional_entropy) / F.sum("count"), low=0.0).alias(
            "information_bits"
        ),
    )


def _total_entropy(positives: Column, count: Column) -> Column:
    """Return the binary entropy of ``positives / count`` in bits, multiplied by ``count``."""
    pos_bits, neg_bits = (
        F.when(n > 0, -n * F.log2(n / count)).otherwise(0.0)
        for n in (positives, count - positives)
    )
    return pos_bits + neg_bits
