"""Parquet tables partitioned by a string column, with per-partition overwrite."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierfill.sources.formats import get_partition_dir_name, write_partitioned
from tierfill.sources.location import Location
from tierfill.sources.sinks import (
    resolve_current_version,
    list_current_names,
    new_staging_path,
    replacing,
    commit_staged,
)
from tierfill.sources.tables import from_records


class PartitionedTable:
    """A table with one partition folder ``<column>_key=<name>`` for each value of ``column``."""

    def __init__(self, spark: SparkSession, path: str, column: str):
        self.spark = spark
        self.column = column
        self._folder = Location(spark, path)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        with replacing(self._folder) as staging_dir:
            write_partitioned(df, staging_dir, self.column)

    def replace(
        self,
        df: DataFrame,
        values: Iterable[str | None],
        metadata: Mapping[str | None, dict] | None = None,
    ) -> None:
        """Overwrite the partitions for ``values``, emptying any that have no rows in ``df``.

        Each partition's ``metadata`` is committed together with its rows.
        """
        folder = resolve_current_version(self._folder)
        staging_dir = new_staging_path(folder)
        write_partitioned(df, staging_dir, self.column)
        for value in dict.fromkeys(values):
            name = self._division(value)
            commit_staged(
                staging_dir / name, folder / name, metadata and metadata.get(value)
            )

    def notes(self, value: str | None) -> dict:
        """Return the metadata that :meth:`replace` last committed for ``value``, if any."""
        return (resolve_current_version(self._folder) / self._division(value)).notes()

    def read(
        self, schema: StructType, values: Iterable[str | None] | None = None
    ) -> DataFrame:
        """Read all partitions, or only those for ``values``."""
        folder = resolve_current_version(self._folder)
        names = list_current_names(folder)
        if values is not None:
            names.intersection_update(map(self._division, values))
        if not names:
            return from_records(self.spark, [], schema)
        root = folder.literal
        existing = set(folder.names())
        paths = (
            (
                f"{root}/{x}"
                if x in existing
                else resolve_current_version(folder / x).literal
            )
            for x in names
        )
        return self.spark.read.schema(schema).parquet(*sorted(paths))

    def _division(self, value: str | None) -> str:
        return get_partition_dir_name(self.column, value)
