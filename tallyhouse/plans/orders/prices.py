"""Sale price calculations for orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.nested import (
    distinct_values,
    sort_entries_by_value,
    scale_values,
)

SALE_FACTOR = 0.9


def build_sale_price_arrays(
    orders: DataFrame, factor: float = SALE_FACTOR
) -> DataFrame:
    """Replace each order's ``prices`` map with three arrays sorted by ascending price: its parts, their sale
    prices, and its distinct original prices.
    """
    prices = F.col("prices")
    return orders.withColumns(
        {
            "parts_by_price": sort_entries_by_value(prices)["key"],
            "sale_prices": F.sort_array(F.map_values(scale_values(prices, factor))),
            "distinct_prices": distinct_values(prices),
        }
    ).drop("prices")
