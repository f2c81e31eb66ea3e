"""Assign orders and customers to priority tiers.

An order is counted once per matching customer master row, so a customer listed twice has their
demand counted twice. A customer missing from the master is counted once, in the fallback tier.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierfill.operators.joins import join_summary
from tierfill.operators.skew import (
    NO_HOT_GROUPS,
    HotGroups,
    skew_aware_join,
    can_broadcast,
    find_hot_groups,
    repartition_by_row_count,
)
from tierfill.plans.quality.screening import accepted_orders
from tierfill.rules import DEFAULT_FALLBACK, FallbackTier
from tierfill.sources.scratch import materialize


def fill_default_tier(
    df: DataFrame, fallback: FallbackTier = DEFAULT_FALLBACK
) -> DataFrame:
    """Fill nulls in ``priority`` and ``market_segment`` independently from the fallback tier."""
    return df.fillna(
        {"priority": fallback.priority, "market_segment": fallback.segment}
    )


def enrich_demand(
    orders: DataFrame,
    master: DataFrame,
    fallback: FallbackTier = DEFAULT_FALLBACK,
    hot: HotGroups | None = None,
) -> DataFrame:
    """Add ``priority``, ``market_segment`` and ``in_master`` to every order.

    The master grows with the business, so it is broadcast only while it is small. Otherwise the
    join is salted for ``hot`` customers, which are detected automatically if not provided.
    """
    tier_lookup = master.selectExpr(
        "customer_name", "priority", "market_segment", "true AS in_master"
    )
    joined = skew_aware_join(orders, tier_lookup, ["customer_name"], "left", hot)
    joined = joined.fillna({"in_master": False})
    return fill_default_tier(joined, fallback).select(
        *orders.columns, *tier_lookup.columns[1:]
    )


def counted_orders(
    orders: DataFrame,
    master: DataFrame,
    fallback: FallbackTier = DEFAULT_FALLBACK,
    hot: HotGroups | None = None,
) -> DataFrame:
    """Return the orders eligible for allocation, enriched with their tier and segment."""
    return enrich_demand(accepted_orders(orders), master, fallback, hot).drop(
        "in_master"
    )


def split_counted_orders_by_skew(
    orders: DataFrame,
    master: DataFrame,
    hot: HotGroups,
    fallback: FallbackTier = DEFAULT_FALLBACK,
    row_count: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Return :func:`counted_orders` separately for non-skewed and ``hot`` customers.

    Hot customers' master rows are materialized separately so that Spark knows their small size
    and broadcasts them instead of shuffling their orders to one task. If the master is too large
    to broadcast, an approximate ``row_count`` bounds the partition size for the other orders.
    """
    non_skewed_orders = orders.filter(~hot.member)
    hot_master = master.filter(hot.member)
    if hot:
        hot_master = materialize(hot_master)
    if not can_broadcast(master):
        non_skewed_orders = repartition_by_row_count(
            non_skewed_orders, ["customer_name"], row_count
        )
    return (
        counted_orders(non_skewed_orders, master, fallback, NO_HOT_GROUPS),
        counted_orders(orders.filter(hot.member), hot_master, fallback, hot),
    )


def with_listing_counts(
    df: DataFrame, master: DataFrame, fallback: FallbackTier = DEFAULT_FALLBACK
) -> DataFrame:
    """Return one row per input row and customer ``priority``, weighted by ``listings``.

    Aggregations multiply by this master row count, so duplicate master rows cause no join fan-out.
    """
    listing_counts = (
        master.fillna({"priority": fallback.priority})
        .groupBy("customer_name", "priority")
        .agg(F.count("*").alias("listings"))
    )
    defaults = {"priority": fallback.priority, "listings": 1}
    return df.join(listing_counts, "customer_name", "left").fillna(defaults)


def hot_customers(orders: DataFrame, master: DataFrame) -> HotGroups:
    """Find customers with too many counted orders for one task, without an order-level join."""
    order_counts = accepted_orders(orders).groupBy("customer_name").count()
    weighted_counts = with_listing_counts(order_counts, master).withColumn(
        "count", F.expr("count * listings")
    )
    return find_hot_groups(weighted_counts, ["customer_name"], "count")


def filter_orders_by_tier(
    orders: DataFrame,
    master: DataFrame,
    priority: int,
    customer: str | None = None,
    fallback: FallbackTier = DEFAULT_FALLBACK,
) -> DataFrame:
    """Return the counted orders for one tier, optionally filtered to a single customer."""
    if customer is not None:
        is_customer = F.col("customer_name") == customer
        # Materialize the customer's few master rows so that Spark knows they are small.
        orders = orders.filter(is_customer)
        master = materialize(master.filter(is_customer))
    in_tier = F.col("priority") == priority
    if priority == fallback.priority:
        return counted_orders(orders, master, fallback).filter(in_tier)
    # Only customers in the master can be in this tier, so push the filter down to the master scan.
    members = master.filter(in_tier).select(
        "customer_name", "priority", "market_segment"
    )
    if not can_broadcast(members):
        members = materialize(members)
    joined = skew_aware_join(accepted_orders(orders), members, ["customer_name"])
    return fill_default_tier(joined, fallback).select(
        *orders.columns, "priority", "market_segment"
    )


def tier_members(
    orders: DataFrame, master: DataFrame, fallback: FallbackTier = DEFAULT_FALLBACK
) -> DataFrame:
    """Return each tier's customers with valid orders, plus the tier's service rank and size."""
    customers = accepted_orders(orders).select("customer_name").distinct()
    members = materialize(
        with_listing_counts(customers, master, fallback).select(
            "priority", "customer_name"
        )
    )
    tiers = members.groupBy("priority").agg(
        F.row_number().over(Window.orderBy("priority")).alias("service_rank"),
        F.count("*").alias("tier_customers"),
    )
    return join_summary(members, tiers, ["priority"])
