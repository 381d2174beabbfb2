"""Distribution aggregates for charts, so that plotting a table of any size needs only a few hundred rows."""

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.aggregates import total, sum_if
from tallyhouse.functions.numbers import clip, equal_width_bin, finite
from tallyhouse.operators.groups import join_groups
from tallyhouse.operators.quantiles import QUARTILES, quantiles

# Distance, in bandwidths, at which the Gaussian kernel underflows to exactly 0 in double precision.
_KERNEL_CUTOFF = 39
_MIN_DENSITY = 1e-30


def _get_column_bounds(df: DataFrame, columns: Sequence[str]) -> dict[str, list]:
    """Return the minimum and maximum finite value of each column, both ``None`` if it has no finite values."""
    bound_exprs = [
        F.array(F.min(finite(F.col(name))), F.max(finite(F.col(name)))).alias(name)
        for name in columns
    ]
    return df.agg(*bound_exprs).first().asDict()


def histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Compute the edges, ``count`` and ``density`` of equal-width bins, including empty bins.

    The result is empty if the column has no finite values.
    """
    low, high = _get_column_bounds(df, [column])[column]
    all_bins = df.sparkSession.range(0 if low is None else bins).select(
        F.col("id").cast("int").alias("bin_no")
    )
    if low == high:
        bin_no = F.lit(bins // 2)
        start = (low or 0) - 0.5
        width = 1 / bins
    else:
        bin_no = equal_width_bin(F.col(column), low, high, bins)
        start = float(low)
        width = float(high - low) / bins

    counts = (
        df.where(finite(F.col(column)).isNotNull())
        .groupBy(bin_no.alias("bin_no"))
        .count()
    )
    filled_df = all_bins.join(counts, "bin_no", "left").fillna(0, ["count"])
    return join_groups(
        filled_df, counts.agg(F.sum("count").alias("_values")), []
    ).select(
        "bin_no",
        (start + F.col("bin_no") * width).alias("lower_edge"),
        (start + (F.col("bin_no") + 1) * width).alias("upper_edge"),
        "count",
        (F.col("count") / F.col("_values") / width).alias("density"),
    )


def kernel_density(df: DataFrame, column: str, num_points: int = 200) -> DataFrame:
    """Compute a Gaussian kernel density estimate at evenly spaced points over the range of ``column``.

    The bandwidth follows Scott's rule. The result is empty if there are fewer than two distinct finite values.
    """
    values_df = df.select(finite(F.col(column).cast("double")).alias("value")).dropna()
    n, stddev, low, high = values_df.agg(
        F.count("*"), F.stddev_samp("value"), F.min("value"), F.max("value")
    ).first()
    if low == high:
        return df.sparkSession.createDataFrame(
            [], f"point_no int, `{column}` double, density double"
        )
    bandwidth = stddev * n**-0.2
    step = (high - low) / (num_points - 1)

    # Evaluate each distinct value's kernel only at the grid points within the cutoff.
    value = F.col("value")
    grid_x = low + F.col("point_no") * step
    nearest = F.round((value - low) / step).cast("int")
    radius = math.ceil(_KERNEL_CUTOFF * bandwidth / step)
    points_in_range = F.sequence(
        clip(nearest - radius, low=0), clip(nearest + radius, high=num_points - 1)
    )
    kernel = F.exp(-(((grid_x - value) / bandwidth) ** 2) / 2) / (
        bandwidth * math.sqrt(math.tau)
    )
    densities = (
        values_df.groupBy("value")
        .count()
        .withColumn("point_no", F.explode(points_in_range))
        .groupBy("point_no")
        .agg((F.sum(F.col("count") * kernel) / n).alias("density"))
    )
    all_points = df.sparkSession.range(num_points).select(
        F.col("id").cast("int").alias("point_no")
    )
    density = F.when(F.col("density") >= _MIN_DENSITY, F.col("density")).otherwise(0.0)
    return all_points.join(densities, "point_no", "left").select(
        "point_no", grid_x.alias(column), density.alias("density")
    )


def box_stats(
    counts_df: DataFrame, by: Sequence[str] = (), iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute the quartiles, whiskers and outlier count for each group of a frequency table.

    Whiskers end at the furthest values within ``iqr_multiplier`` interquartile ranges of the box.
    """
    value, count = F.col("value"), F.col("count")
    margin = iqr_multiplier * (F.col("p75") - F.col("p25"))
    is_inlier = value.between(F.col("p25") - margin, F.col("p75") + margin)
    return (
        join_groups(counts_df, quantiles(counts_df, QUARTILES, by), by)
        .groupBy(*by, *QUARTILES)
        .agg(
            total(count).alias("value_count"),
            F.least(F.min(F.when(is_inlier, value)), F.col("p25")).alias("whisker_low"),
            F.greatest(F.max(F.when(is_inlier, value)), F.col("p75")).alias(
                "whisker_high"
            ),
            sum_if(~is_inlier, count).alias("outlier_count"),
        )
    )


def pairwise_histograms(
    df: DataFrame, columns: Sequence[str], bins: int = 30
) -> DataFrame:
    """Compute a ``bins`` by ``bins`` histogram for each column pair, with the ``count`` of each non-empty cell."""
    bounds = _get_column_bounds(df, columns)
    binned_df = df.select(
        *(
            equal_width_bin(finite(F.col(name)), *bounds[name], bins).alias(name)
            for name in columns
        )
    )
    cells = [
        F.struct(
            F.lit(x).alias("x_column"),
            F.lit(y).alias("y_column"),
            F.col(x).alias("x_bin"),
            F.col(y).alias("y_bin"),
        )
        for x, y in combinations(columns, 2)
    ]
    return (
        binned_df.select(F.inline(F.array(*cells)))
        .dropna()
        .groupBy("x_column", "y_column", "x_bin", "y_bin")
        .count()
    )
