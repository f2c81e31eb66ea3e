"""Helpers for comparing Spark results with the reference SQL queries."""

import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tierfill.sources.schemas import TABLE_SCHEMAS
from tierfill.specs import load_spec_sql

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection loaded with the tables in ``data_dir``."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        files = str(path / "*.parquet" if path.is_dir() else path)
        connection.execute(
            f"CREATE TABLE {table} AS SELECT * FROM read_parquet(?)", [files]
        )
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df``, or only the given ``columns``, as sorted tuples with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return ``rows`` as sorted tuples with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_matches_sql(
    result_df: DataFrame, spec_name: str, connection: duckdb.DuckDBPyConnection
):
    """Assert that ``result_df`` matches the columns, types and rows of the named SQL spec."""
    expected = connection.sql(load_spec_sql(spec_name))
    expected_types = [_SPARK_TYPES[str(dtype)] for dtype in expected.types]
    assert result_df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(collect_sorted_rows(result_df), expected.fetchall())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]):
    """Assert that two multisets of rows are equal within floating-point tolerance."""
    actual = Counter(actual)
    expected = Counter(expected)
    extra = sort_rows((actual - expected).elements())
    missing = sort_rows((expected - actual).elements())
    message = f"{len(extra)} extra, like {extra[:3]}; {len(missing)} missing, like {missing[:3]}"
    assert len(extra) == len(missing), message
    for got, wanted in zip(extra, missing):
        assert all(map(_is_close, got, wanted)), f"{got} is not {wanted}. {message}"


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-6)
    return got == wanted
