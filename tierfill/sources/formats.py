"""Readers and writers for the supported file formats, configured for lossless round trips."""

import hashlib
import re
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierfill.sources.location import Location

PARQUET = "parquet"
CSV = "csv"
GZIP_CSV = "csv.gz"
TEXT_LINES = "text"

# Standard CSV: a header row, quotes escaped by doubling, and no whitespace trimming.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # Without this, Spark treats a NUL character inside quotes as an escape and drops it.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_SAFE_NAME_PATTERN = r"[A-Za-z0-9][A-Za-z0-9_.-]{0,99}"
_NULL_PARTITION_NAME = "~null"


def save(df: DataFrame, folder: Location, file_format: str) -> None:
    """Write ``df`` as part files to ``folder``, which must not exist yet."""
    writer = df.write
    if file_format == GZIP_CSV:
        writer = writer.option("compression", "gzip")
        file_format = CSV
    writer.format(file_format).options(
        **(_CSV_OPTIONS if file_format == CSV else {})
    ).save(str(folder))


def write_partitioned(df: DataFrame, folder: Location, column: str) -> None:
    """Write ``df`` as Parquet, partitioned by the string ``column``.

    Spark's native partition folders cannot distinguish null from an empty string or hold long
    values. The column therefore stays in the data, and each folder is named after the value if
    it is path-safe, or after its hash otherwise.
    """
    value = F.col(column)
    partition_key = f"{column}_key"
    partition_name = (
        F.when(value.isNull(), _NULL_PARTITION_NAME)
        .when(value.rlike(rf"\A{_SAFE_NAME_PATTERN}\z"), value)
        .otherwise(F.concat(F.lit("~"), F.sha2(value, 256)))
    )
    df.withColumn(partition_key, partition_name).write.partitionBy(
        partition_key
    ).parquet(str(folder))


def get_partition_dir_name(column: str, value: str | None) -> str:
    """Return the partition folder name that :func:`write_partitioned` uses for ``value``."""
    if value is None:
        return f"{column}_key={_NULL_PARTITION_NAME}"
    if re.fullmatch(_SAFE_NAME_PATTERN, value):
        return f"{column}_key={value}"
    return f"{column}_key=~{hashlib.sha256(value.encode()).hexdigest()}"


def load(
    folders: Sequence[Location], schema: StructType, file_format: str
) -> DataFrame:
    """Read data written by :func:`save`.

    In CSV, ``""`` is an empty string and an unquoted empty field is null.
    """
    file_format = CSV if file_format == GZIP_CSV else file_format
    reader = folders[0].spark.read.format(file_format).schema(schema)
    if file_format == CSV:
        # Spark also reads quoted empty strings as null unless nullValue is set to a sentinel.
        reader.options(
            **_CSV_OPTIONS, nullValue=uuid4().hex, multiLine=True, mode="FAILFAST"
        )
    return reader.load([folder.literal for folder in folders])
