"""Arithmetic on integer quantities."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierfill.functions.columns import ColumnOrName, as_column

# Order statuses shown in reports.
FULL = "Full"
PARTIAL = "Partial"
UNFULFILLED = "Unfulfilled"


def truncate_units(amount: ColumnOrName) -> Column:
    """Truncate ``amount`` toward zero."""
    return as_column(amount).cast("long")


def zero_fill(amount: ColumnOrName) -> Column:
    """Replace nulls in ``amount`` with 0."""
    return F.coalesce(amount, F.lit(0))


def row_min(columns: Sequence[ColumnOrName]) -> Column:
    """Return the row-wise minimum of one or more columns."""
    return F.least(*columns) if len(columns) > 1 else as_column(columns[0])


def sum_where(condition: Column, amount: ColumnOrName = "quantity") -> Column:
    """Sum ``amount`` over the rows matching ``condition``, returning 0 if none match."""
    return zero_fill(F.sum(F.when(condition, as_column(amount))))


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its original name."""
    return [F.sum(column).alias(column) for column in columns]


def allocated_quantity(
    demand: ColumnOrName, supply: ColumnOrName, prior_demand: ColumnOrName
) -> Column:
    """Return the quantity allocated to ``demand`` from the ``supply`` left after ``prior_demand``.

    This is the closed form of sequential allocation to non-negative demands.
    """
    return F.least(
        demand, F.greatest(as_column(supply) - as_column(prior_demand), F.lit(0))
    )


def fill_rate(allocated: ColumnOrName, demand: ColumnOrName) -> Column:
    """Return the fraction of ``demand`` that is allocated, or 1 when there is no demand."""
    return F.coalesce(F.try_divide(allocated, demand), F.lit(1.0))


def pro_rata(demand: ColumnOrName, rate: ColumnOrName) -> Column:
    """Multiply ``demand`` by ``rate`` and round down to whole units.

    The product is subject to double-precision rounding error: 22 at a rate of 15/22 gives 14.
    """
    return F.floor(as_column(demand) * as_column(rate))


def exact_product(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Multiply two 64-bit integers as decimals with enough precision to avoid overflow."""
    return as_column(left).cast("decimal(19,0)") * as_column(right).cast(
        "decimal(19,0)"
    )


def floor_divide(dividend: Column, divisor: ColumnOrName) -> Column:
    """Perform exact integer floor division. ``divisor`` must be positive."""
    divisor = as_column(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def percent_of(amount: ColumnOrName, percent: ColumnOrName) -> Column:
    """Return ``percent`` percent of ``amount``, rounded down.

    A null percentage defaults to 100, and a negative one is clamped to 0.
    """
    percent = F.greatest(F.coalesce(percent, F.lit(100)), F.lit(0))
    return floor_divide(exact_product(amount, percent), F.lit(100))


def order_status(allocated: ColumnOrName, quantity: ColumnOrName) -> Column:
    """Whether an order is full, partly filled or unfulfilled. An order for nothing is full."""
    allocated = as_column(allocated)
    return (
        F.when(allocated == as_column(quantity), FULL)
        .when(allocated == 0, UNFULFILLED)
        .otherwise(PARTIAL)
    )


def status_counts() -> list[Column]:
    """Count ``status`` values as ``full_count``, ``partial_count`` and ``unfulfilled_count``."""
    return [
        F.count_if(F.col("status") == status).alias(f"{status.lower()}_count")
        for status in (FULL, PARTIAL, UNFULFILLED)
    ]
