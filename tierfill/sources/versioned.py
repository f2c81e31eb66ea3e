"""Versioned tables with snapshot isolation for readers, each backed by its own commit log.

A DataFrame stays pinned to the latest version at the time it was created. ``keep`` is the number
of older versions to retain, as in :class:`~tierfill.sources.commits.CommitLog`.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierfill.operators.upsert import latest_per_key, upsert
from tierfill.sources.commits import CommitLog
from tierfill.sources.schemas import FLAG, build_schema
from tierfill.sources.scratch import materialize

ROWS = "rows"


class VersionedTable:
    """A Parquet table that each write fully replaces. It reads as empty before the first write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keep: int | None = None,
    ):
        self.schema = schema
        self._commits = CommitLog(spark, path, keep)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._commits.newest())

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        return self._commits.newest().read(ROWS, self.schema)

    def write(self, df: DataFrame) -> DataFrame:
        """Commit ``df`` as the next version and return it. ``df`` may derive from this table."""
        with self._commits.committing() as txn:
            return txn.replace(ROWS, df.select(*self.schema.names))


class LogTable(VersionedTable):
    """A merge-on-read table: a base and a log of later batches, combined by ``merge_fn``.

    The cost of an append depends only on the batch size. After ``fold_every`` batches, the table
    is compacted into a new base to bound read cost. ``merge_fn`` must therefore accept its own
    output, and must leave a base or a single batch unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge_fn: Callable[[DataFrame], DataFrame],
        fold_every: int = 32,
        keep: int | None = None,
    ):
        super().__init__(spark, path, schema, keep)
        self._fold = merge_fn
        self._fold_every = fold_every

    def has_log(self) -> bool:
        """Return whether there are uncompacted batches to merge on read."""
        return len(self._commits.newest().versions(ROWS)) > 1

    def read(self) -> DataFrame:
        """Read the base merged with all logged batches."""
        state = self._commits.newest()
        df = state.read(ROWS, self.schema)
        return self._fold(df) if len(state.versions(ROWS)) > 1 else df

    def add(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append ``df`` to the log. Replaying the last ``batch_id`` after a restart is a no-op."""
        if (
            batch_id is not None
            and self._commits.newest().notes.get("batch_id") == batch_id
        ):
            return
        df = df.select(*self.schema.names)
        with self._commits.committing({"batch_id": batch_id}) as txn:
            if len(txn.versions(ROWS)) < self._fold_every:
                txn.extend(ROWS, df)
            else:
                combined_df = txn.read(ROWS, self.schema).union(df)
                txn.replace(ROWS, self._fold(combined_df).select(*self.schema.names))


class ChangeLogTable:
    """A full export and its subsequent changes, stored in a :class:`LogTable`.

    The latest change per key, by the ``order`` columns, is retained, including tombstones. The
    result is therefore the same however a change feed is batched, reordered or replayed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        order: StructType,
        fold_every: int = 16,
        keep: int | None = None,
    ):
        self.schema = schema
        self._keys = keys
        self._order = order
        log_schema = StructType([*schema, *build_schema(change=order, removes=FLAG)])
        self._log = LogTable(spark, path, log_schema, self._merged, fold_every, keep)

    def exists(self) -> bool:
        """Return whether an export or a change has been committed."""
        return self._log.exists()

    def read(self) -> DataFrame:
        """Read the export with all changes applied."""
        return self._log.read().filter("removes IS NOT TRUE").select(*self.schema.names)

    def snapshot(self, apart: Column | None = None) -> DataFrame:
        """Like :meth:`read`, but apply the changes only once, for jobs that scan repeatedly.

        If this requires a materialized copy, it is partitioned by the ``apart`` predicate, so
        queries for matching rows can skip all other files using Parquet statistics.
        """
        if not self._log.has_log():
            return self.read()
        if apart is None:
            return materialize(self.read())
        return materialize(self.read().withColumn("_apart", apart), ["_apart"]).drop(
            "_apart"
        )

    def write(self, export: DataFrame) -> DataFrame:
        """Overwrite the table with ``export``, discarding all changes, and return the result."""
        self._log.write(self._logged(export, F.lit(None), F.lit(None)))
        return self.read()

    def merge(self, changes: DataFrame, is_delete: Column) -> None:
        """Upsert ``changes``. Each replaces all rows for its key, or deletes them if ``is_delete``."""
        if not self.exists():
            self.write(self.read())
        self._log.add(
            self._logged(
                changes, F.struct(*self._order.names), is_delete.eqNullSafe(True)
            )
        )

    def _logged(self, df: DataFrame, sort_key: Column, is_delete: Column) -> DataFrame:
        log_df = df.withColumns({"change": sort_key, "removes": is_delete})
        return log_df.select(
            [log_df[field.name].cast(field.dataType) for field in self._log.schema]
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        """Return the latest change for each changed key and the exported rows for all others."""
        latest = latest_per_key(
            df.filter("removes IS NOT NULL"), self._keys, ["change"]
        )
        return upsert(df.filter("removes IS NULL"), latest, self._keys, F.lit(False))
