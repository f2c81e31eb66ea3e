"""Shared streaming job logic: triggers, checkpointing, micro-batch writes and reading results."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from tierfill.sources.versioned import LogTable, VersionedTable

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with a micro-batch writer and a reader for the stored result.

    The checkpoint is stored in ``folder``, so a job recreated with the same folder resumes from it.
    """

    rows: DataFrame
    folder: str
    store_batch: Callable[[DataFrame, int], object]
    result: Callable[[], DataFrame]

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start with trigger interval ``every``, e.g. "5 minutes", or ``availableNow`` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.rows.writeStream.foreachBatch(self.store_batch)
            .option("checkpointLocation", f"{self.folder}/_progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start().awaitTermination()
        return self.result()

    def summarised(self, table: str, summarise: Transform) -> StreamJob:
        """Return a job that also rebuilds ``table`` from this job's small result after each batch.

        ``summarise`` runs in batch mode, so it can use window functions that streaming does not
        support, and late rows update all dependent output. Readers get snapshot isolation.
        """
        schema = summarise(self.result()).schema
        summary = VersionedTable(
            self.rows.sparkSession, f"{self.folder}/{table}", schema
        )

        def store_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.store_batch(batch_df, batch_id)
            summary.write(summarise(self.result()))

        return StreamJob(self.rows, self.folder, store_batch, summary.read)


def build_aggregate_job(
    stream_df: DataFrame,
    folder: str,
    table: str,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    prepare: Transform = lambda batch_df: batch_df,
) -> StreamJob:
    """Build a job that applies ``prepare`` to each batch and aggregates by ``keys`` into ``table``.

    ``agg_exprs`` must also merge their own partial results, as sum, min and max do. Each batch is
    aggregated separately and appended to a :class:`LogTable`. The stream is therefore stateless
    regardless of key cardinality or late data, and a batch's cost depends only on its size.
    """

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(*agg_exprs)

    def store_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink.add(aggregate(prepare(batch_df)), batch_id)

    sink = LogTable(
        stream_df.sparkSession,
        f"{folder}/{table}",
        aggregate(prepare(stream_df)).schema,
        aggregate,
    )
    return StreamJob(stream_df, folder, store_batch, sink.read)
