"""Paginated iteration over a DataFrame on the driver."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

PAGE_ROWS = 10_000


def iter_rows_descending(df: DataFrame, keys: Sequence[str]) -> Iterator[Row]:
    """Yield the rows of ``df`` in descending order of ``keys``, using keyset pagination.

    The columns in ``keys`` must form a unique, non-null key. Each page is fetched lazily with a
    top-k query below the last key seen.
    """
    remaining = df
    while True:
        page = remaining.orderBy(*map(F.desc, keys)).take(PAGE_ROWS)
        yield from page
        if len(page) < PAGE_ROWS:
            return
        # Pass values as strings so that naive timestamps are not shifted by the local time zone.
        last_key = (
            F.lit(str(page[-1][name])).cast(df.schema[name].dataType).alias(name)
            for name in keys
        )
        remaining = df.filter(F.struct(*keys) < F.struct(*last_key))
