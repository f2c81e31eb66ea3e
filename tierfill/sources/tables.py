"""Readers that load the input tables with their declared schemas."""

from collections.abc import Iterable, Mapping
from datetime import date
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from tierfill.functions.dates import as_datetime
from tierfill.sources import schemas
from tierfill.sources.location import Location

# Cap the files per micro-batch to limit reprocessing when a job restarts during a backlog.
FILES_PER_BATCH = 1000
# By default, a file stream ignores files more than a week older than the latest one it has seen.
UNLIMITED_FILE_AGE = "36500d"


def from_records(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from in-memory records, which may be empty. Missing values become null.

    Dates may be passed as strings, dates or timestamps and are coerced to the column's type.
    """

    def coerce_record(record: Mapping[str, Any]) -> dict[str, Any]:
        return {
            field.name: _coerce_value(record.get(field.name), field.dataType)
            for field in schema
        }

    table = pa.Table.from_pylist(
        list(map(coerce_record, records)), to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def _coerce_value(value: Any, data_type: DataType) -> Any:
    if data_type == schemas.TIMESTAMP_NTZ:
        return as_datetime(value)
    return (
        date.isoformat(value)
        if data_type == schemas.TEXT and isinstance(value, date)
        else value
    )


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    source = Location(spark, path)
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    )
    if source.is_folder():
        return reader.parquet(source.literal)
    # A file stream can read a single file only through a glob pattern.
    return reader.parquet(f"{source.parent.literal}/{{{source.name}}}")


class Tables:
    """Reader for input tables stored in ``folder`` as ``<table>.parquet`` files or directories.

    ``paths`` overrides the location of individual tables.
    """

    def __init__(
        self, spark: SparkSession, folder: str, paths: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.folder = folder
        self.paths = dict(paths or {})

    def read(self, table: str) -> DataFrame:
        """Read ``table`` as a batch DataFrame."""
        return self.spark.read.schema(schemas.TABLE_SCHEMAS[table]).parquet(
            self._path(table)
        )

    def stream(self, table: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read ``table`` as a streaming DataFrame."""
        return read_stream(
            self.spark, self._path(table), schemas.TABLE_SCHEMAS[table], files_per_batch
        )

    @property
    def orders(self) -> DataFrame:
        """Raw order lines exported by the ordering system."""
        return self.read("demand_orders")

    @property
    def deliveries(self) -> DataFrame:
        """Component deliveries."""
        return self.read("supply_deliveries")

    @property
    def master(self) -> DataFrame:
        """The customer master: priority and market segment by customer name."""
        return self.read("customer_tiers")

    @property
    def planning_records(self) -> DataFrame:
        """Raw supply and demand records for weekly planning."""
        return self.read("planning_records")

    @property
    def order_changes(self) -> DataFrame:
        """New, amended and cancelled orders not yet merged into the order book."""
        return self.read("order_changes")

    @property
    def tier_changes(self) -> DataFrame:
        """Changes not yet merged into the customer master."""
        return self.read("tier_changes")

    @property
    def bill(self) -> DataFrame:
        """The multi-level bill of materials."""
        return self.read("bill_of_materials")

    @property
    def scenarios(self) -> DataFrame:
        """What-if supply scenarios defined by planners."""
        return self.read("supply_scenarios")

    @property
    def lead_times(self) -> DataFrame:
        """Build or purchase lead time in weeks for each product, assembly or component."""
        return self.read("product_lead_times")

    @property
    def lanes(self) -> DataFrame:
        """Component transfer lanes between sites, with transit times in weeks."""
        return self.read("site_lanes")

    def _path(self, table: str) -> str:
        return self.paths.get(table, f"{self.folder}/{table}.parquet")
