"""Column expressions for cleaning, parsing and binning numbers."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_BIGINT = 2**63 - 1


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return F.when(~F.isnan(value), value)


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value.cast("double")) < float("inf"), value)


def clip(value: Column, low: float | None = None, high: float | None = None) -> Column:
    """Clip ``value`` to the given bounds. Unlike ``least`` and ``greatest``, this preserves nulls."""
    clipped = value if low is None else F.greatest(value, F.lit(low))
    clipped = clipped if high is None else F.least(clipped, F.lit(high))
    return F.when(value.isNotNull(), clipped)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null on division by zero."""
    return F.try_divide(numerator * 100.0, denominator)


def to_number(text: Column) -> Column:
    """Parse a plain decimal string such as ``-3`` or ``2.0``. Return null for ``1,234``, ``1e3`` or ``n/a``."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+(\.[0-9]+)?\z"), text).cast("double")


def to_integer(text: Column, signed: bool = True) -> Column:
    """Parse ASCII digits as a ``bigint``, returning null on invalid input or overflow."""
    return F.when(text.rlike(rf"\A{'[+-]?' if signed else ''}[0-9]+\z"), text).try_cast(
        "bigint"
    )


@dataclass(frozen=True)
class Bands:
    """Labelled bins between ascending ``edges``: ``(a, b]`` if ``right_closed``, otherwise ``[a, b)``."""

    edges: Sequence[float]
    labels: Sequence[str]
    right_closed: bool = True

    def __post_init__(self) -> None:
        if len(self.edges) != len(self.labels) + 1:
            raise ValueError("Bands need one edge more than labels")

    def number(self, value: Column) -> Column:
        """Return the 1-based index of the bin containing ``value``, or null if out of range."""
        return self._pick(value, range(1, len(self.labels) + 1))

    def label(self, value: Column) -> Column:
        """Return the label of the bin containing ``value``, or null if out of range."""
        return self._pick(value, self.labels)

    def _pick(self, value: Column, results: Sequence) -> Column:
        case_expr = F.when(value.isNull(), None)
        for (low, high), result in zip(pairwise(self.edges), results):
            in_bin = (
                (value > low) & (value <= high)
                if self.right_closed
                else (value >= low) & (value < high)
            )
            case_expr = case_expr.when(in_bin, result)
        return case_expr


def equal_width_bin(value: Column, low: float, high: float, num_bins: int) -> Column:
    """Return the 0-based bin of ``value`` among ``num_bins`` equal-width bins from ``low`` to ``high``, inclusive.

    Integer bounds imply an integer column, which is binned with exact arithmetic so that rounding errors never put
    a boundary value in the lower bin. If the bounds are equal, the bin is 0.
    """
    if low == high:
        bin_index = F.when(value.isNotNull(), 0)
    elif isinstance(low, int) and isinstance(high, int):
        exact_type = (
            "bigint" if (high - low) * num_bins <= _MAX_BIGINT else "decimal(20,0)"
        )
        start, span = (
            F.lit(str(number)).cast(exact_type) for number in (low, high - low)
        )
        bin_index = F.call_function(
            "div", (value.cast(exact_type) - start) * num_bins, span
        )
    else:
        bin_index = F.floor((value - low) * num_bins / (high - low))
    return clip(bin_index, high=num_bins - 1).cast("int")


def signed_log(value: Column) -> Column:
    """Apply a signed ``log1p`` transform to compress long tails. Defined for zero and negative values."""
    return F.signum(value) * F.log1p(F.abs(value))
