"""Atomic multi-table appends for streaming batches, at a cost independent of table size."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierfill.session import run_concurrently
from tierfill.sources.commits import CommitLog

_MERGE_LEVELS = 2


class AppendTables:
    """Append-only tables in ``folder``. Each batch is written to all of them in a single commit.

    To limit small files, every ``merge_every`` batches are compacted into one version, and every
    ``merge_every`` such versions are compacted again. No row is written more than three times.
    """

    def __init__(self, spark: SparkSession, folder: str, merge_every: int = 16):
        if merge_every < 2:
            raise ValueError("It takes at least two batches to merge")
        self._commits = CommitLog(spark, folder)
        self._merge_every = merge_every

    def append(self, batch_id: int, tables: Mapping[str, DataFrame]) -> None:
        """Append one batch to ``tables``. Replaying the last batch is a no-op.

        Any other out-of-sequence batch raises ``ValueError``, as rows would be lost or duplicated.
        """
        state = self._commits.newest()
        last_batch_id = state.notes.get("batch_id", -1)
        if batch_id == last_batch_id:
            return
        if batch_id != last_batch_id + 1:
            raise ValueError(
                f"{state.folder} expects batch {last_batch_id + 1}, not batch {batch_id}"
            )
        with self._commits.committing({"batch_id": batch_id}, state) as txn:
            extend = partial(txn.extend, absorb=self._versions_to_merge(batch_id + 1))
            run_concurrently(
                state.folder.spark,
                *(partial(extend, *table) for table in tables.items()),
            )

    def read(self, table: str, schema: StructType) -> DataFrame:
        """Read all committed rows of ``table``."""
        return self._commits.newest().read(table, schema)

    def _versions_to_merge(self, batch_count: int) -> int:
        """Return how many versions to compact. Levels carry like digits in base ``merge_every``."""
        levels = range(1, _MERGE_LEVELS + 1)
        full_levels = sum(
            batch_count % self._merge_every**level == 0 for level in levels
        )
        return full_levels * (self._merge_every - 1)
