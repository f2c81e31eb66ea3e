"""Audits for data quality issues that pass validation but still distort an allocation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfill.functions.dates import iso_week, parse_date
from tierfill.functions.units import zero_fill
from tierfill.operators.near_match import fuzzy_match_names
from tierfill.plans.curves import as_transactions
from tierfill.plans.quality.screening import accepted_orders
from tierfill.rules import DEFAULT_FALLBACK, FallbackTier
from tierfill.sources.schemas import ORDER_COLUMNS
from tierfill.sources.scratch import materialize

_LABEL_STATUS_EXPR = """CASE
    WHEN derived_week IS NULL THEN 'no_date'
    WHEN stated_week IS NULL THEN 'no_label'
    WHEN stated_week = derived_week THEN 'match'
    ELSE 'mismatch'
END AS verdict"""


def audit_week_labels(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count rows by their stated week label and the week derived from their delivery date.

    Rows are pre-aggregated by date string, so dates are parsed once per group instead of per row.
    """
    totals_by_date = (
        as_transactions(orders, deliveries)
        .groupBy(
            F.col("feed").alias("fact"),
            F.col("week").alias("stated_week"),
            "delivery_date",
        )
        .agg(F.count("*").alias("row_count"), F.sum("quantity").alias("units"))
    )
    return (
        totals_by_date.groupBy(
            "fact",
            "stated_week",
            iso_week(parse_date("delivery_date")).alias("derived_week"),
        )
        .agg(
            F.sum("row_count").alias("row_count"),
            zero_fill(F.sum("units")).alias("units"),
        )
        .selectExpr(
            "fact",
            "stated_week",
            "derived_week",
            _LABEL_STATUS_EXPR,
            "row_count",
            "units",
        )
    )


def find_duplicate_order_ids(orders: DataFrame) -> DataFrame:
    """Count the rows, distinct orders and customers for each duplicated order ID.

    ``queue_tie`` is true when two distinct orders also share a customer and week, where the ID
    is supposed to be the tiebreaker for allocation order.
    """
    duplicate_ids = (
        orders.groupBy("order_id").count().filter("order_id IS NOT NULL AND count > 1")
    )
    # Spark splits a skewed key in this join only if no aggregate relies on its partitioning.
    duplicate_rows = materialize(
        orders.join(materialize(duplicate_ids), "order_id", "left_semi")
    )
    customer_week_counts = (
        duplicate_rows.groupBy(*ORDER_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .groupBy("order_id", "customer_name", "week")
        .agg(F.sum("copies").alias("copies"), F.count("*").alias("orders"))
    )
    is_tied = F.expr("orders > 1 AND customer_name IS NOT NULL AND week IS NOT NULL")
    return customer_week_counts.groupBy("order_id").agg(
        F.sum("copies").alias("row_count"),
        F.sum("orders").alias("distinct_orders"),
        F.count_distinct("customer_name").alias("customer_count"),
        F.bool_or(is_tied).alias("queue_tie"),
    )


def find_duplicate_master_keys(
    master: DataFrame, orders: DataFrame, fallback: FallbackTier = DEFAULT_FALLBACK
) -> DataFrame:
    """Return duplicate customers in the master and the extra demand caused by join fan-out."""
    priority = F.coalesce("priority", F.lit(fallback.priority))
    duplicates = (
        master.groupBy("customer_name")
        .agg(
            F.count("*").alias("master_rows"),
            F.count_distinct(priority).alias("tier_count"),
            F.min(priority).alias("best_priority"),
        )
        .filter("customer_name IS NOT NULL AND master_rows > 1")
    )
    return duplicates.join(
        _aggregate_orders_by_customer(orders), "customer_name", "left"
    ).selectExpr(
        *duplicates.columns,
        "coalesce(units, 0) AS ordered_units",
        "coalesce(units, 0) * (master_rows - 1) AS phantom_units",
    )


def find_customers_missing_from_master(
    orders: DataFrame, master: DataFrame
) -> DataFrame:
    """Return customers with orders but no master record, with any fuzzy-matched master name."""
    master_names = master.select("customer_name").distinct()
    unmatched = materialize(
        _aggregate_orders_by_customer(orders).join(
            master_names, "customer_name", "left_anti"
        )
    )
    return unmatched.join(
        fuzzy_match_names(unmatched, master, "customer_name"), "customer_name", "left"
    )


def _aggregate_orders_by_customer(orders: DataFrame) -> DataFrame:
    return (
        accepted_orders(orders)
        .groupBy("customer_name")
        .agg(F.count("*").alias("order_count"), F.sum("quantity").alias("units"))
    )
