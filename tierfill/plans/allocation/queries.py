"""Allocation queries over a directory of input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tierfill.plans.allocation import (
    jobs,
    policies,
    promising,
    sequence,
    service,
    tiers,
)
from tierfill.plans.allocation.engine import Allocation
from tierfill.plans.allocation.scenarios import tier_fill_by_scenario
from tierfill.plans.allocation.waterfall import Waterfall
from tierfill.sources.scratch import new_scratch_path
from tierfill.sources.tables import Tables


def allocation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the CSV report of each order's allocated quantity and status."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "allocation")
    return jobs.write_allocation_report(
        tables.orders, tables.deliveries, tables.master, output_dir
    )


def site_allocation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate all sites in one job, each from its own supply."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "site-allocation")
    return jobs.allocate_sites(
        tables.orders, tables.deliveries, tables.master, output_dir
    )


def enrich_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich all orders, including invalid ones, with their tier and market segment."""
    tables = Tables(spark, data_dir)
    return tiers.enrich_demand(tables.orders, tables.master).drop("site", "booked_at")


def orders_for_tier(
    spark: SparkSession, data_dir: str, priority: int = 1, customer: str | None = None
) -> DataFrame:
    """Return the orders in one tier, optionally filtered to a single customer."""
    tables = Tables(spark, data_dir)
    orders = tiers.filter_orders_by_tier(
        tables.orders, tables.master, priority, customer
    )
    return orders.drop("site", "booked_at")


def tier_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each tier's customers with orders and the sequence in which tiers are served."""
    tables = Tables(spark, data_dir)
    return tiers.tier_members(tables.orders, tables.master)


def weekly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly component deliveries with orders for the finished product."""
    return _build_waterfall(spark, data_dir).balance.orderBy("week")


def commit_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clear-to-build curve that limits the allocation."""
    return (
        _build_waterfall(spark, data_dir)
        .commit()
        .select(
            "week",
            "demand",
            "next_demand",
            "target",
            "supply_1_cum",
            "supply_2_cum",
            "target_cum",
            "commit_cum",
        )
    )


def lookahead_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain why the allocation and the weekly plan commit different amounts."""
    return _build_waterfall(spark, data_dir).lookahead_comparison()


def tier_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each week's cumulative commit is allocated to tiers in priority order."""
    curves = _build_waterfall(spark, data_dir).tier_curves()
    return curves.select(
        "priority", "week", "demand", "demand_cum", "available_cum", "allocated_cum"
    )


def weekly_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly shipments by tier without reallocating units that have already shipped."""
    return _build_waterfall(spark, data_dir).shipments()


def pool_clawbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how much of each customer's pool is reallocated to later demand."""
    return _build_waterfall(spark, data_dir).pool_clawbacks()


def tier_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tier's demand, grant and fill rate at the end of the horizon."""
    return _allocation(spark, data_dir).tiers.select(
        "priority", "demand", "allocated", "fill_rate"
    )


def customer_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's pro-rata share of their tier's grant, in whole units."""
    pools = _allocation(spark, data_dir).pools
    return pools.select("priority", "customer_name", "demand", "fill_rate", "pool")


def fifo_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's position in its customer's FIFO queue and the units ahead of it."""
    tables = Tables(spark, data_dir)
    return sequence.build_fifo_sequence(tables.orders, tables.master).select(
        "priority",
        "customer_name",
        "queue_no",
        "week",
        "order_id",
        "delivery_date",
        "quantity",
        "units_ahead",
    )


def first_come_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's gain or loss from tiering versus first come, first served."""
    return policies.first_come_comparison(_allocation(spark, data_dir))


def largest_remainder_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each grant pro rata by the largest remainder method, leaving no unit unallocated."""
    return policies.largest_remainder_pools(_allocation(spark, data_dir))


def max_min_fair_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each grant using max-min fairness, so that inflating an order has no benefit."""
    return policies.max_min_fair_pools(_allocation(spark, data_dir))


def whole_order_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate orders in full or not at all, for customers who refuse partial shipments."""
    return policies.whole_order_fill(_allocation(spark, data_dir))


def service_level_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up statuses and fill rates for dashboards, from single weeks to the grand total."""
    allocation = _allocation(spark, data_dir)
    return service.compute_service_levels(allocation.report(), allocation.order_count)


def top_shorted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the twenty customers with the largest shortfall in each tier."""
    return service.rank_customers_by_shortfall(_allocation(spark, data_dir))


def stranded_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the granted units left unallocated because pools are rounded down to whole units."""
    return service.stranded_units(_allocation(spark, data_dir))


def backlog_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each customer's unfilled units into aging buckets."""
    return service.backlog_aging(_allocation(spark, data_dir))


def supply_needed_per_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the supply needed to fill each tier completely."""
    return service.compute_supply_needed(_allocation(spark, data_dir))


def order_promise_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each order the week in which supply covers it, serving past-due orders first."""
    allocation = _allocation(spark, data_dir)
    return promising.assign_promise_weeks(
        allocation.counted_orders, Waterfall(allocation).commit()
    )


def available_to_promise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many more units each site can promise a tier without delaying any order."""
    return promising.compute_available_to_promise(
        _allocation(spark, data_dir, keys=["site"])
    )


def delivery_pegging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peg deliveries to orders to identify the customers affected by a late or faulty delivery."""
    allocation = _allocation(spark, data_dir)
    return promising.peg_deliveries(allocation.report(), allocation.deliveries)


def what_if_tier_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tier's allocated units and order statuses across the supply scenarios."""
    return tier_fill_by_scenario(
        _allocation(spark, data_dir), Tables(spark, data_dir).scenarios
    )


def _allocation(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = ()
) -> Allocation:
    tables = Tables(spark, data_dir)
    return Allocation(tables.orders, tables.deliveries, tables.master, keys=keys)


def _build_waterfall(spark: SparkSession, data_dir: str) -> Waterfall:
    return Waterfall(_allocation(spark, data_dir))
