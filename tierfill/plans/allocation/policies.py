"""Alternative policies for allocating the same supply, for comparison with the default."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfill.functions.units import exact_product, floor_divide, order_status, pro_rata
from tierfill.operators.joins import join_summary, null_safe_join
from tierfill.operators.quantiles import cumulative_histogram
from tierfill.operators.queues import (
    select_claims_greedily,
    allocate_long_queues,
    split_pool_by_step,
)
from tierfill.operators.running import SumBefore, with_running_aggregates, rows_before
from tierfill.operators.skew import HotGroups
from tierfill.plans.allocation.engine import Allocation
from tierfill.sources.scratch import materialize


def first_come_comparison(allocation: Allocation) -> DataFrame:
    """Compare each account's tiered allocation with first come, first served across all orders."""
    keys = allocation.keys
    account_keys = [*keys, "priority", "customer_name"]
    week_keys = [*keys, "week"]
    orders = allocation.counted_orders.select(
        *account_keys, "week", "order_id", "quantity"
    )
    weekly_demand = orders.groupBy(*week_keys).agg(
        F.sum("quantity").alias("demand"), F.count("*").alias("order_count")
    )
    capacity = allocation.tiers.groupBy(*keys).agg(F.max("capacity").alias("pool"))
    pools = materialize(
        split_pool_by_step(
            join_summary(weekly_demand, capacity, keys), keys, "week"
        ).filter("pool > 0")
    )
    allocated_orders = allocate_long_queues(
        orders, pools, week_keys, ["order_id", "customer_name", "priority"]
    )
    first_come_totals = allocated_orders.groupBy(*account_keys).agg(
        F.sum("allocated_qty").alias("first_come_qty")
    )
    return (
        null_safe_join(
            allocation.pools, first_come_totals, account_keys, "left", nullable=keys
        )
        .fillna({"first_come_qty": 0})
        .selectExpr(
            *account_keys,
            "demand",
            "first_come_qty",
            "handed_out AS tiered_qty",
            "handed_out - first_come_qty AS gain",
        )
    )


def largest_remainder_pools(allocation: Allocation) -> DataFrame:
    """Compute exact pro-rata pools, assigning each tier's leftover units by largest remainder."""
    tier_keys = [*allocation.keys, "priority"]
    numerator = exact_product("demand", "granted")
    denominator = F.greatest("tier_demand", F.lit(1))
    shares = materialize(
        allocation.pools.select(
            *tier_keys,
            "customer_name",
            "demand",
            "granted",
            floor_divide(numerator, denominator).alias("base_pool"),
            (numerator % denominator).cast("long").alias("remainder"),
        )
    )
    leftovers = shares.groupBy(*tier_keys).agg(
        F.expr("max(granted) - sum(base_pool) AS leftover")
    )
    ranked_shares = with_running_aggregates(
        shares.filter("remainder > 0"),
        tier_keys,
        [-F.col("remainder"), "customer_name"],
        {"ahead": rows_before()},
    )
    columns = [*tier_keys, "customer_name", "demand", "base_pool"]
    return (
        join_summary(ranked_shares, leftovers, tier_keys)
        .selectExpr(*columns, "base_pool + IF(ahead < leftover, 1, 0) AS pool")
        .union(shares.filter("remainder = 0").selectExpr(*columns, "base_pool AS pool"))
    )


def max_min_fair_pools(allocation: Allocation) -> DataFrame:
    """Compute max-min fair pools using the highest per-customer cap each tier's grant allows."""
    tier_keys = [*allocation.keys, "priority"]
    columns = [*tier_keys, "granted", "customer_name", "demand", "pool"]
    pools = materialize(allocation.pools.select(*columns))
    # At each demand level, fill all smaller demands and split the rest equally among the others.
    # Every candidate cap is feasible, and the level just above the optimal cap attains it.
    candidate_cap = F.expr(
        "least(demand, (granted - sum_below) DIV (group_rows - rows_below))"
    )
    caps = (
        cumulative_histogram(pools, [*tier_keys, "granted"], "demand")
        .filter("sum_below <= granted")
        .groupBy(*tier_keys)
        .agg(F.max(candidate_cap).alias("fair_cap"))
    )
    return join_summary(pools, caps, tier_keys).selectExpr(
        *tier_keys,
        "customer_name",
        "demand",
        "fair_cap",
        "least(demand, fair_cap) AS fair_pool",
        "pool AS pro_rata_pool",
    )


def whole_order_fill(allocation: Allocation) -> DataFrame:
    """Allocate each queue without partial fills, skipping orders that exceed the remaining pool."""
    tier_keys = [*allocation.keys, "priority"]
    queue_keys = [*tier_keys, "customer_name"]
    hot_groups = allocation.hot_customers
    sequenced_orders = materialize(
        null_safe_join(
            allocation.sequence(),
            allocation.tiers.select(*tier_keys, "fill_rate"),
            tier_keys,
        )
        .withColumn("pool", pro_rata("demand", "fill_rate"))
        .drop("delivery_date", "market_segment", "demand", "fill_rate")
    )

    # A running total is enough to allocate the orders before the first one that does not fit.
    allocated_prefix = sequenced_orders.filter(
        "units_ahead + quantity <= pool"
    ).withColumns(
        {
            "allocated_qty": F.col("quantity"),
            "pool_left": F.expr("pool - units_ahead - quantity"),
        }
    )
    first_skipped_orders = sequenced_orders.filter(
        "units_ahead <= pool AND units_ahead + quantity > pool"
    )
    remaining_orders = null_safe_join(
        sequenced_orders.filter("units_ahead + quantity > pool").drop("pool"),
        first_skipped_orders.selectExpr(*queue_keys, "pool - units_ahead AS pool"),
        queue_keys,
    )
    allocated_orders = allocated_prefix.unionByName(
        _allocate_remaining_orders(
            materialize(remaining_orders), queue_keys, hot_groups
        )
    )
    return allocated_orders.select(
        *queue_keys,
        "queue_no",
        "week",
        "order_id",
        "quantity",
        "allocated_qty",
        "pool_left",
        order_status("allocated_qty", "quantity").alias("status"),
    )


def _allocate_remaining_orders(
    orders: DataFrame, queue_keys: list[str], hot_groups: HotGroups
) -> DataFrame:
    """Greedily allocate the remaining ``pool``, starting at each queue's first skipped order."""
    empty_pool_orders = orders.filter("pool = 0")
    pending_orders = orders.filter("pool > 0")
    candidates = pending_orders.filter("quantity > 0").withColumnRenamed(
        "queue_no", "place"
    )
    selected_orders = select_claims_greedily(candidates, queue_keys).selectExpr(
        *queue_keys, "place AS queue_no", "quantity AS allocated_qty"
    )
    allocated_orders = null_safe_join(
        pending_orders, selected_orders, [*queue_keys, "queue_no"], "left"
    ).fillna({"allocated_qty": 0})
    return (
        with_running_aggregates(
            allocated_orders,
            queue_keys,
            ["queue_no"],
            {"spent": SumBefore("allocated_qty")},
            hot_groups,
        )
        .withColumn("pool_left", F.expr("pool - spent - allocated_qty"))
        .drop("spent")
        .unionByName(
            empty_pool_orders.selectExpr("*", "0L AS allocated_qty", "0L AS pool_left")
        )
    )
