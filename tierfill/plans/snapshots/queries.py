"""Snapshot jobs over a directory of input tables that includes an archived drop folder.

Jobs that simulate the nightly file-based run first restore the archive to real files. Comparisons
and audits read the archive directly. All underlying functions accept either source.
"""

from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from tierfill.plans.snapshots import comparison, history, jobs, loading
from tierfill.plans.snapshots.archiving import SnapshotArchive
from tierfill.plans.snapshots.publishing import publish
from tierfill.sources.archive import ExtractArchive
from tierfill.sources.drop_folder import DropFolder
from tierfill.sources.extracts import DEMAND, SUPPLY
from tierfill.sources.scratch import new_scratch_path
from tierfill.sources.tables import Tables


def publish_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish orders, deliveries and the customer master as CSV extracts and return their rows."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "published")
    return publish(tables.orders, tables.deliveries, tables.master, output_dir)


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the supply, demand and master files that an allocation would currently use."""
    return loading.get_latest_files_with_line_counts(
        _restore_drop_folder(spark, data_dir)
    )


def extract_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each file is usable and how many of its lines can be loaded."""
    quarantine_path = f"{new_scratch_path(spark, 'audit')}/malformed_lines"
    return loading.audit_extracts(_open_archive(spark, data_dir), quarantine_path)


def scan_demand_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every order snapshot into one typed table."""
    return loading.load_snapshots(
        _restore_drop_folder(spark, data_dir), DEMAND, new_scratch_path(spark, "loaded")
    )


def scan_supply_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every delivery snapshot into one typed table. Line endings and date formats may vary."""
    return loading.load_snapshots(
        _restore_drop_folder(spark, data_dir), SUPPLY, new_scratch_path(spark, "loaded")
    )


def allocation_from_drop_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the allocation on the latest CSV extracts and write the order report."""
    return jobs.allocate_latest(
        _restore_drop_folder(spark, data_dir), new_scratch_path(spark, "allocation")
    )


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly supply, demand and commitment summary for the latest order report."""
    output_dir = f"{new_scratch_path(spark, 'executive')}/pack"
    return jobs.write_executive_pack(_open_archive(spark, data_dir), output_dir)


def allocation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an allocation for every demand snapshot and aggregate each run by tier."""
    reports = history.backfill(
        _open_archive(spark, data_dir), new_scratch_path(spark, "history")
    )
    return history.aggregate_run_totals(reports)


def allocation_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which customers gained or lost allocated units between the last two runs."""
    return history.compute_allocation_churn(_open_archive(spark, data_dir))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders that differ between the two latest demand snapshots."""
    archive = _open_archive(spark, data_dir)
    files = list(islice(archive.newest_first(DEMAND), 2))
    new_file = files[0].name if files else None
    return comparison.diff_orders(archive.records(DEMAND, files), new_file)


def order_slip_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each order was pushed out or pulled in across all demand snapshots."""
    archive = _open_archive(spark, data_dir)
    return comparison.count_order_reschedules(archive.records(DEMAND), archive.listing)


def supply_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each supply snapshot added, removed or delayed deliveries."""
    archive = _open_archive(spark, data_dir)
    return comparison.compute_delivery_revisions(archive.records(SUPPLY))


def snapshot_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all snapshots into a deduplicated history from which any of them can be restored."""
    archive = SnapshotArchive(spark, new_scratch_path(spark, "snapshot-archive"))
    return archive.history(archive.update(_restore_drop_folder(spark, data_dir).path))


def snapshot_retention(spark: SparkSession, data_dir: str, keep: int = 2) -> DataFrame:
    """Archive snapshots, retire all but the latest ``keep`` per kind and return the inventory."""
    archive = SnapshotArchive(spark, new_scratch_path(spark, "snapshot-archive"))
    drop_folder = _restore_drop_folder(spark, data_dir).path
    archive.update(drop_folder)
    archive.retire(drop_folder, keep)
    archive.update(drop_folder)
    return archive.inventory()


def _open_archive(spark: SparkSession, data_dir: str) -> ExtractArchive:
    return ExtractArchive(Tables(spark, data_dir))


def _restore_drop_folder(spark: SparkSession, data_dir: str) -> DropFolder:
    return _open_archive(spark, data_dir).restore(
        new_scratch_path(spark, "drop-folder")
    )
