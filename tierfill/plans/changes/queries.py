"""Change-feed jobs that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tierfill.plans.allocation import revisions
from tierfill.plans.allocation.engine import Allocation
from tierfill.plans.allocation.jobs import write_allocation_report
from tierfill.plans.changes import retiering
from tierfill.plans.changes.merging import (
    as_order_book,
    merge_order_changes,
    merge_tier_changes,
)
from tierfill.plans.changes.sites import refresh_sites
from tierfill.plans.changes.store import AllocationStore
from tierfill.sources.scratch import materialize, new_scratch_path
from tierfill.sources.sinks import write_table
from tierfill.sources.tables import Tables


def order_book_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the order book, merge the pending order changes into it, and return it."""
    tables = Tables(spark, data_dir)
    store = _create_scratch_store(spark)
    store.load_orders(tables.orders)
    store.merge_orders(tables.order_changes)
    return store.order_book


def tier_master_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the customer master, merge the pending tier changes into it, and return it."""
    tables = Tables(spark, data_dir)
    store = _create_scratch_store(spark)
    store.load_master(tables.master)
    store.merge_master(tables.tier_changes)
    return store.master


def allocation_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store an allocation, then refresh it from both change feeds."""
    tables = Tables(spark, data_dir)
    store = _create_scratch_store(spark)
    store.load(tables.orders, tables.master)
    supply = store.condense(tables.deliveries)
    store.allocate(supply)
    return store.refresh(tables.order_changes, tables.tier_changes, supply)


def report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit the report before and after both change feeds, and return the orders that differ."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "allocation")
    original_inputs = tables.orders, tables.deliveries, tables.master
    write_allocation_report(*original_inputs, output_dir, compressed=True)
    write_allocation_report(
        *_apply_pending_changes(tables), output_dir, compressed=True
    )
    return revisions.diff_report_commits(spark, output_dir)


def site_allocation_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every site's allocation, then recompute only the sites affected by the change feeds."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "site-allocation")
    refresh_sites(
        as_order_book(tables.orders), tables.deliveries, tables.master, output_dir
    )
    return refresh_sites(*_apply_pending_changes(tables), output_dir).report


def tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each customer's priority history, which is lost when the master is overwritten."""
    tables = Tables(spark, data_dir)
    history = retiering.build_priority_history(tables.master, tables.tier_changes)
    return write_table(history, f"{new_scratch_path(spark, 'store')}/tier_history")


def orders_at_booked_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the orders whose customer has been demoted since booking."""
    tables = Tables(spark, data_dir)
    return retiering.with_booked_priority(
        tables.orders, tables.master, tables.tier_changes
    )


def retiering_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which customers would gain or lose units from the pending tier changes."""
    tables = Tables(spark, data_dir)
    allocation = Allocation(tables.orders, tables.deliveries, tables.master)
    new_master = merge_tier_changes(tables.master, tables.tier_changes)
    return retiering.master_swap_impact(allocation, new_master)


def _create_scratch_store(spark: SparkSession) -> AllocationStore:
    return AllocationStore(spark, new_scratch_path(spark, "store"))


def _apply_pending_changes(tables: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the orders, deliveries and master after applying both change feeds."""
    merged = merge_order_changes(as_order_book(tables.orders), tables.order_changes)
    order_book = materialize(merged, compression="zstd")
    master = materialize(merge_tier_changes(tables.master, tables.tier_changes))
    return order_book, tables.deliveries, master
