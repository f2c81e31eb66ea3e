"""Helpers for arguments that may be a column or its name."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def asc_nulls_last(columns: Iterable[ColumnOrName]) -> list[Column]:
    """Return ascending, nulls-last sort expressions, as used by every queue and report."""
    return [F.asc_nulls_last(column) for column in columns]
