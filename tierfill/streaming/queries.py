"""Queries that run the streaming jobs over all available data in a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierfill.sources.archive import ExtractArchive
from tierfill.sources.scratch import new_scratch_path
from tierfill.sources.tables import Tables
from tierfill.streaming import orders, supply
from tierfill.streaming.snapshots import build_snapshot_allocation_job


def stream_order_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and enrich incoming orders into a table ready for allocation."""
    tables = Tables(spark, data_dir)
    folder = new_scratch_path(spark, "order-intake")
    job = orders.order_intake(tables.stream("demand_orders"), tables.master, folder)
    return job.catch_up().drop("delivery_date")


def stream_dedupe_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate re-sent orders so they are not allocated supply twice."""
    tables = Tables(spark, data_dir)
    folder = new_scratch_path(spark, "distinct-orders")
    return orders.distinct_orders(tables.stream("demand_orders"), folder).catch_up()


def stream_order_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each changed order's state from a feed with duplicate and out-of-order changes."""
    tables = Tables(spark, data_dir)
    folder = new_scratch_path(spark, "order-states")
    return orders.order_states(tables.stream("order_changes"), folder).catch_up()


def stream_booking_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track four-week order intake per tier to detect rising demand before it displaces others."""
    tables = Tables(spark, data_dir)
    folder = new_scratch_path(spark, "booking-rate")
    return orders.booking_rate(
        tables.stream("demand_orders"), tables.master, folder
    ).catch_up()


def stream_commit_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the weekly commit board from the order and delivery streams."""
    tables = Tables(spark, data_dir)
    folder = new_scratch_path(spark, "commit-board")
    streams = tables.stream("demand_orders"), tables.stream("supply_deliveries")
    return supply.commit_board(*streams, folder).catch_up()


def stream_delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise and retract alerts for multi-day delivery gaps per site and component."""
    tables = Tables(spark, data_dir)
    folder = new_scratch_path(spark, "delivery-gaps")
    return supply.delivery_gaps(tables.stream("supply_deliveries"), folder).catch_up()


def stream_snapshot_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate from the drop folder's latest extracts and aggregate by tier and customer."""
    archive = ExtractArchive(Tables(spark, data_dir))
    drop_folder = archive.restore(new_scratch_path(spark, "drop-folder"))
    job = build_snapshot_allocation_job(
        spark, drop_folder.path, new_scratch_path(spark, "allocation")
    )
    customer_keys = ["priority", "customer_name"]
    file_columns = ["demand_file", "supply_file"]
    return (
        job.catch_up()
        .groupBy(*customer_keys, *file_columns)
        .agg(
            F.count("*").alias("order_count"),
            F.sum("quantity").alias("demand"),
            F.sum("allocated_qty").alias("allocated"),
        )
        .select(*customer_keys, "order_count", "demand", "allocated", *file_columns)
    )
