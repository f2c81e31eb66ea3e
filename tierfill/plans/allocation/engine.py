"""Allocate supply by priority across tiers, pro rata within a tier, and FIFO per customer.

The only limit is the cumulative commit at the end of the horizon, so late supply counts as much as
early supply. That commit is the minimum of the component totals and the overlapping lookahead
target, which counts every finished-product unit twice except those in the plan's first week.

The first pass aggregates orders by customer to derive the accounts, grants and pools, and to detect
hot customers whose queues are too large for one task. The second pass joins each order to its tier.
At most one tier per plan is partially filled, and only its orders need FIFO sequencing. All other
orders pass directly to the report. Only orders in a hot customer's queue are materialized.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierfill.functions.units import (
    fill_rate,
    order_status,
    pro_rata,
    row_min,
    allocated_quantity,
    sum_where,
    sum_columns,
    zero_fill,
)
from tierfill.operators.joins import join_summary, null_safe_join, union_all
from tierfill.operators.queues import (
    allocate_long_queues,
    allocate_short_queues,
    split_pool_by_step,
)
from tierfill.operators.running import whole_group_window
from tierfill.operators.skew import (
    HotGroups,
    can_broadcast,
    find_hot_groups,
    hot_groups_among,
    repartition_by_row_count,
)
from tierfill.plans.allocation.sequence import (
    FIFO_SORT_KEYS,
    build_fifo_sequence,
    queue_key,
)
from tierfill.plans.allocation.tiers import (
    counted_orders,
    split_counted_orders_by_skew,
    with_listing_counts,
)
from tierfill.plans.quality.screening import accepted_deliveries, accepted_orders
from tierfill.rules import DEFAULT_FALLBACK, ORDER_RECIPE, FallbackTier, Recipe
from tierfill.session import run_concurrently
from tierfill.sources.schemas import INT, LONG, TEXT, build_schema
from tierfill.sources.scratch import materialize

REPORT_SCHEMA = build_schema(
    week=TEXT,
    order_id=TEXT,
    customer_name=TEXT,
    market_segment=TEXT,
    priority=INT,
    quantity=LONG,
    allocated_qty=LONG,
    status=TEXT,
)

# Doubles lose integer precision above this, so a fill rate of 1 may not cover the full demand.
_MAX_EXACT_UNITS = 2**53


class Allocation:
    """An allocation of deliveries to orders, with results at tier, customer and order level.

    Rows that fail validation are excluded. ``keys`` are columns in both orders and deliveries,
    such as the site. Each key combination is solved as an independent plan in the same job.
    """

    def __init__(
        self,
        orders: DataFrame,
        deliveries: DataFrame,
        master: DataFrame,
        recipe: Recipe = ORDER_RECIPE,
        fallback: FallbackTier = DEFAULT_FALLBACK,
        keys: Sequence[str] = (),
    ):
        self.orders = accepted_orders(orders)
        self.deliveries = accepted_deliveries(deliveries)
        self.master = master.select("customer_name", "priority", "market_segment")
        self.recipe = recipe
        self.fallback = fallback
        self.keys = list(keys)

    @property
    def counted_orders(self) -> DataFrame:
        """Orders with their tier and segment, repeated for each matching customer master row."""
        return counted_orders(self.orders, self.master, self.fallback)

    def order_totals(self, *group_cols: str | Column) -> DataFrame:
        """Aggregate orders by plan, customer and ``group_cols``.

        The totals are ``own_orders``, ``own_units`` and ``own_product_units``.
        """
        return self._totalled(self.orders, *group_cols)

    @property
    def weekly_supply(self) -> DataFrame:
        """Delivered units of each component by plan and week."""
        supply_aggs = (
            sum_where(F.col("product_type") == component).alias(column)
            for column, component in zip(
                self.recipe.supply_columns, self.recipe.components
            )
        )
        return self.deliveries.groupBy(*self.keys, "week").agg(*supply_aggs)

    @cached_property
    def supply_weeks(self) -> DataFrame:
        """Materialized :attr:`weekly_supply`."""
        return materialize(self.weekly_supply)

    @cached_property
    def weeks(self) -> DataFrame:
        """Each plan's distinct weeks with an order or delivery of any product, materialized."""
        fact_tables = (self.orders, self.deliveries)
        return materialize(
            union_all(df.select(*self.keys, "week") for df in fact_tables).distinct()
        )

    @property
    def supply(self) -> DataFrame:
        """Total supply of each component by plan. A plan without deliveries may have no row."""
        return self._supply.drop("first_delivery")

    @cached_property
    def _supply(self) -> DataFrame:
        agg_exprs = (
            *sum_columns(*self.recipe.supply_columns),
            F.min("week").alias("first_delivery"),
        )
        return materialize(self.weekly_supply.groupBy(*self.keys).agg(*agg_exprs))

    def _with_supply(self, df: DataFrame, *columns: str) -> DataFrame:
        supply = self._supply.select(*self.keys, *columns)
        return (
            null_safe_join(df, supply, self.keys, "left")
            if self.keys
            else join_summary(df, supply)
        )

    def _totalled(self, orders: DataFrame, *group_cols: str | Column) -> DataFrame:
        return orders.groupBy(*self.keys, "customer_name", *group_cols).agg(
            F.count("*").alias("own_orders"),
            F.sum("quantity").alias("own_units"),
            sum_where(F.col("product_type") == self.recipe.product).alias(
                "own_product_units"
            ),
        )

    @property
    def customer_totals(self) -> DataFrame:
        """Each customer's :meth:`order_totals` before the master join, plus an ``opening`` struct.

        ``opening`` holds the customer's first week and its product units, if that could be the
        plan's first week. Only weeks up to the first delivery qualify, so later weeks are collapsed
        into one group to reduce the shuffle.
        """
        early_week = F.expr("IF(week > first_delivery, NULL, week) AS early_week")
        opening = F.expr(
            "min(IF(early_week IS NULL, NULL, struct(early_week week, own_product_units units)))"
        )
        return (
            self._totalled(self._with_supply(self.orders, "first_delivery"), early_week)
            .groupBy(*self.keys, "customer_name")
            .agg(
                *sum_columns("own_orders", "own_units", "own_product_units"),
                opening.alias("opening"),
            )
        )

    @cached_property
    def accounts(self) -> DataFrame:
        """Counted ``demand`` and ``order_count`` by tier and customer, materialized."""
        return materialize(
            build_tier_accounts(self.customer_totals, self.master, self.fallback)
        )

    @cached_property
    def hot_customers(self) -> HotGroups:
        """The customers with too many counted orders for one task."""
        # With multiple plans, a customer's order counts must be summed across accounts.
        detect_hot_groups = find_hot_groups if self.keys else hot_groups_among
        return detect_hot_groups(self.accounts, ["customer_name"], "order_count")

    @cached_property
    def tiers(self) -> DataFrame:
        """Each tier's ``demand``, ``allocated`` and ``fill_rate``, with its plan's ``capacity``."""
        claims = compute_tier_claims(self.accounts, self.keys)
        claims_with_supply = self._with_supply(claims, *self.recipe.supply_columns)
        return materialize(compute_tier_grants(claims_with_supply, self.recipe))

    @cached_property
    def order_count(self) -> int:
        """The number of counted orders, which equals the report's row count."""
        return self.accounts.agg(zero_fill(F.sum("order_count"))).first()[0]

    @property
    def pools(self) -> DataFrame:
        """The accounts with their tier's ``fill_rate`` and their own ``pool``."""
        return compute_customer_pools(self.accounts, self.tiers, self.keys)

    def weekly_pools(self) -> DataFrame:
        """Return each account's ``demand`` and ``pool`` by week."""
        customer_keys = [*self.keys, "customer_name"]
        weekly_totals = self.order_totals("week")
        pools = self.pools.select(*customer_keys, "priority", "listings", "pool")
        weekly_demand = null_safe_join(
            weekly_totals, pools, customer_keys, nullable=self.keys
        ).selectExpr(
            *customer_keys,
            "priority",
            "week",
            "own_orders * listings AS order_count",
            "own_units * listings AS demand",
            "pool",
        )
        return split_pool_by_step(weekly_demand, [*customer_keys, "priority"], "week")

    def sequence(self) -> DataFrame:
        """Return each counted order's queue position; see :func:`build_fifo_sequence`."""
        return build_fifo_sequence(
            self.orders, self.master, self.fallback, self.keys, self.hot_customers
        )

    def report(self, customers: DataFrame | None = None) -> DataFrame:
        """Return every counted order with its ``allocated_qty`` and ``status``.

        If ``customers`` is given, only their orders are allocated, which is much cheaper.
        """
        orders = self.orders.select(*self.keys, "customer_name", *FIFO_SORT_KEYS[:-1])
        if customers is not None:
            orders = orders.join(customers, "customer_name", "left_semi")
        allocated_orders = union_all(self._lanes(orders))
        report = allocated_orders.withColumn(
            "status", order_status("allocated_qty", "quantity")
        )
        return report.select(*self.keys, *REPORT_SCHEMA.names)

    def side_by_side(self, *steps: Callable[[], Any]) -> list[Any]:
        """Materialize the accounts, then run the ``steps`` that depend on them concurrently."""
        accounts = self.accounts
        return run_concurrently(accounts.sparkSession, *steps)

    def _lanes(self, orders: DataFrame) -> Iterator[DataFrame]:
        """Yield disjoint subsets of the orders, each allocated with the cheapest strategy."""
        hot_groups, order_count, _ = self.side_by_side(
            lambda: self.hot_customers, lambda: self.order_count, lambda: self.tiers
        )
        orders_by_skew = split_counted_orders_by_skew(
            orders, self.master, hot_groups, self.fallback, order_count
        )
        regular_orders, hot_orders = map(self._rated, orders_by_skew)
        if can_broadcast(self.master):
            yield _allocate_all_or_nothing_tiers(
                self._rated(counted_orders(orders, self.master, self.fallback))
            )
            partial_tier_orders = repartition_by_row_count(
                regular_orders.filter("NOT settled"), ["customer_name"], order_count
            )
            yield self._fill_ordinary(partial_tier_orders)
        else:
            # The master join has already partitioned the orders by customer.
            yield self._fill_ordinary(regular_orders)
            if hot_groups and self._has_hot_account(_is_all_or_nothing("tier_demand")):
                yield _allocate_all_or_nothing_tiers(hot_orders)
        if hot_groups and self._has_hot_account(~_is_all_or_nothing("tier_demand")):
            yield self._fill_hot(hot_orders.filter("NOT settled"))

    def _has_hot_account(self, condition: Column) -> bool:
        return not self.pools.filter(self.hot_customers.member & condition).isEmpty()

    def _rated(self, orders: DataFrame) -> DataFrame:
        """Add the tier's ``fill_rate`` and all-or-nothing flag ``settled`` to counted orders."""
        tier_keys = [*self.keys, "priority"]
        rates = self.tiers.select(
            *tier_keys, "fill_rate", _is_all_or_nothing("demand").alias("settled")
        )
        return null_safe_join(orders, rates, tier_keys, nullable=self.keys)

    def _fill_ordinary(self, orders_with_rates: DataFrame) -> DataFrame:
        """Allocate non-skewed orders, using one shuffle for customer totals and FIFO ordering."""
        queue_keys = queue_key(self.keys)
        demand = F.sum("quantity").over(whole_group_window(queue_keys, FIFO_SORT_KEYS))
        orders_with_pools = orders_with_rates.withColumn(
            "pool", pro_rata(demand, "fill_rate")
        )
        return allocate_short_queues(orders_with_pools, queue_keys, FIFO_SORT_KEYS)

    def _fill_hot(self, orders_with_rates: DataFrame) -> DataFrame:
        """Allocate hot customers' orders by week, shuffling only the week that exhausts a pool."""
        orders = materialize(orders_with_rates)
        queue_keys = queue_key(self.keys)
        weekly_demand = orders.groupBy(*queue_keys, "week", "fill_rate").agg(
            F.count("*").alias("order_count"), F.sum("quantity").alias("demand")
        )
        pool = pro_rata(
            F.sum("demand").over(Window.partitionBy(*queue_keys)), "fill_rate"
        )
        pools = split_pool_by_step(
            weekly_demand.withColumn("pool", pool).drop("fill_rate"), queue_keys, "week"
        )
        return allocate_long_queues(
            orders, materialize(pools), [*queue_keys, "week"], FIFO_SORT_KEYS[1:]
        )


def _allocate_all_or_nothing_tiers(orders_with_rates: DataFrame) -> DataFrame:
    allocated_qty = F.expr("IF(fill_rate = 0, 0, quantity)")
    return orders_with_rates.filter("settled").withColumn(
        "allocated_qty", allocated_qty
    )


def _is_all_or_nothing(demand_col: str) -> Column:
    """Return a predicate for tiers that are either fully allocated or allocated nothing."""
    return F.expr(
        f"fill_rate = 0 OR (fill_rate = 1 AND {demand_col} <= {_MAX_EXACT_UNITS})"
    )


def build_tier_accounts(
    customer_totals: DataFrame, master: DataFrame, fallback: FallbackTier
) -> DataFrame:
    """Assign customer totals to tiers, multiplying them by the number of master listings."""
    return with_listing_counts(customer_totals, master, fallback).selectExpr(
        "*", "own_orders * listings AS order_count", "own_units * listings AS demand"
    )


def compute_tier_claims(accounts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute each tier's ``demand``, the higher tiers' ``demand_ahead`` and ``plan_target``."""
    plan_window = Window.partitionBy(*keys)
    first_week_units = F.when(
        F.col("week") == F.min("week").over(plan_window), F.col("opening_units")
    )
    tier_totals = (
        accounts.groupBy(*keys, "priority", "opening.week")
        .agg(
            F.sum("demand").alias("demand"),
            F.expr("sum(own_product_units * listings) AS product_units"),
            F.expr("sum(opening.units * listings) AS opening_units"),
        )
        .withColumn("target", 2 * F.col("product_units") - zero_fill(first_week_units))
        .groupBy(*keys, "priority")
        .agg(*sum_columns("demand", "target"))
    )
    return tier_totals.select(
        *keys,
        "priority",
        "demand",
        (F.sum("demand").over(plan_window.orderBy("priority")) - F.col("demand")).alias(
            "demand_ahead"
        ),
        F.sum("target").over(plan_window).alias("plan_target"),
    )


def compute_tier_grants(claims: DataFrame, recipe: Recipe) -> DataFrame:
    """Allocate each plan's capacity to its tiers in priority order.

    ``claims`` is the output of :func:`compute_tier_claims` joined to the plan's component totals.
    """
    capacity = row_min([*map(zero_fill, recipe.supply_columns), "plan_target"]).cast(
        "long"
    )
    return (
        claims.withColumn("capacity", capacity)
        .withColumn(
            "allocated", allocated_quantity("demand", "capacity", "demand_ahead")
        )
        .withColumn("fill_rate", fill_rate("allocated", "demand"))
    )


def compute_customer_pools(
    accounts: DataFrame, grants: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Split each tier's grant pro rata. Fractional units are truncated and not redistributed.

    ``handed_out`` is the total allocated to the customer's orders. It equals the pool unless a
    very large demand rounds up when cast to a double, so it is capped at the demand.
    """
    tier_keys = [*keys, "priority"]
    rates = grants.selectExpr(
        *tier_keys, "demand AS tier_demand", "allocated AS granted", "fill_rate"
    )
    return (
        null_safe_join(accounts, rates, tier_keys, nullable=keys)
        .withColumn("pool", pro_rata("demand", "fill_rate"))
        .withColumn("handed_out", F.least("pool", "demand"))
    )
