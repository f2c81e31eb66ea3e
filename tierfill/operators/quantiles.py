"""Exact quantiles of integer columns, computed from a histogram to avoid sorting all rows."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfill.operators.joins import null_safe_join
from tierfill.operators.running import SumBefore, with_running_aggregates
from tierfill.sources.scratch import materialize


def cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Build a cumulative histogram with one row per group and distinct value of ``value_col``.

    ``rows_at`` counts the rows with that value, ``rows_below`` and ``sum_below`` are the count and
    sum of all smaller values, and ``group_rows`` is the row count of the group.
    """
    histogram = materialize(
        df.groupBy(*keys, value_col).agg(F.count("*").alias("rows_at"))
    )
    group_sizes = histogram.groupBy(*keys).agg(F.sum("rows_at").alias("group_rows"))
    measures = {
        "rows_below": SumBefore("rows_at"),
        "sum_below": SumBefore(F.col("rows_at") * F.col(value_col)),
    }
    return null_safe_join(
        with_running_aggregates(histogram, keys, [value_col], measures),
        group_sizes,
        keys,
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, Fraction],
) -> DataFrame:
    """Return the value at rank ceil(p * n) for each named probability p and group of n rows."""
    quantiles = []
    for name, probability in probabilities.items():
        rank_reached = f"(rows_below + rows_at) * {probability.denominator} >= group_rows * {probability.numerator}"
        quantiles.append(
            F.min(F.when(F.expr(rank_reached), F.col(value_col))).alias(name)
        )
    return cumulative_histogram(df, keys, value_col).groupBy(*keys).agg(*quantiles)
