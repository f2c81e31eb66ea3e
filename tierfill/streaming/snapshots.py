"""Poll a drop folder and rerun allocation when a newer extract arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierfill.plans.allocation.engine import REPORT_SCHEMA
from tierfill.plans.allocation.jobs import REPORT_FILE
from tierfill.plans.snapshots.jobs import allocate_latest, get_latest_file_metadata
from tierfill.rules import DEFAULT_FALLBACK, ORDER_RECIPE, FallbackTier, Recipe
from tierfill.sources.commits import CommitLog
from tierfill.sources.drop_folder import DropFolder
from tierfill.sources.extracts import KINDS
from tierfill.sources.scratch import scratch_scope
from tierfill.streaming.job import StreamJob


def build_snapshot_allocation_job(
    spark: SparkSession,
    drop_folder: str,
    folder: str,
    recipe: Recipe = ORDER_RECIPE,
    fallback: FallbackTier = DEFAULT_FALLBACK,
) -> StreamJob:
    """Build a job that refreshes the order report in ``folder`` from extracts in ``drop_folder``.

    Each micro-batch lists the drop folder and reallocates only if the latest extracts differ from
    those used for the stored report. A rate source drives the polling because a file stream detects
    only new paths, and would miss an overwritten customer master or a late marker file.
    The file listing is also stored in ``folder``, so each poll opens only new or modified files.

    The job's result is the stored report with its ``demand_file`` and ``supply_file``.
    """
    commits = CommitLog(spark, folder)
    rate_stream = (
        spark.readStream.format("rate-micro-batch").options(rowsPerBatch=1).load()
    )

    def reallocate() -> None:
        with scratch_scope(spark):
            source = DropFolder.indexed(spark, drop_folder, folder)
            has_all_extracts = all(source.count(kind) for kind in KINDS)
            if (
                has_all_extracts
                and get_latest_file_metadata(source) != commits.newest().notes
            ):
                allocate_latest(source, folder, recipe, fallback)

    def read_report() -> DataFrame:
        state = commits.newest()
        file_columns = ("demand_file", "supply_file")
        source_files = {
            name: F.lit(state.notes.get(name)).cast("string") for name in file_columns
        }
        return state.read(REPORT_FILE, REPORT_SCHEMA).withColumns(source_files)

    return StreamJob(
        rate_stream, folder, lambda _batch_df, _batch_id: reallocate(), read_report
    )
