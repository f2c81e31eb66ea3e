"""Detect unusually large deliveries using the interquartile range (IQR)."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfill.operators.joins import join_summary
from tierfill.operators.quantiles import exact_quantiles

_GROUP_KEYS = ("site", "product_type")
_QUARTILES = {"lower_quartile": Fraction(1, 4), "upper_quartile": Fraction(3, 4)}


def find_delivery_outliers(deliveries: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return deliveries more than ``iqr_multiplier`` times the IQR above the upper quartile.

    Quartiles are exact and per site and product; ``excess`` is the quantity above the threshold.
    """
    positive_deliveries = deliveries.filter("quantity > 0")
    quartiles = exact_quantiles(
        positive_deliveries, _GROUP_KEYS, "quantity", _QUARTILES
    )
    # A threshold that overflows 64 bits evaluates to null, so no quantity exceeds it.
    margin = F.try_multiply(
        F.expr("upper_quartile - lower_quartile"), F.lit(iqr_multiplier)
    )
    return (
        join_summary(positive_deliveries, quartiles, _GROUP_KEYS)
        .withColumn("excess", F.col("quantity") - F.try_add("upper_quartile", margin))
        .filter("excess > 0")
        .select(*_GROUP_KEYS, "week", "booked_at", "quantity", *_QUARTILES, "excess")
    )
