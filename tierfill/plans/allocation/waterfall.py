"""Weekly allocation time series: commit curves and per-tier allocations."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierfill.functions.units import exact_product, fill_rate, pro_rata, sum_columns
from tierfill.operators.joins import join_summary, fill_grid, null_safe_join, union_all
from tierfill.operators.skew import can_broadcast
from tierfill.plans import curves
from tierfill.plans.allocation.engine import Allocation
from tierfill.plans.allocation.tiers import with_listing_counts
from tierfill.rules import Lookahead
from tierfill.sources.scratch import materialize


class Waterfall:
    """Weekly view of an :class:`Allocation`, computed in one pass over orders and deliveries."""

    def __init__(self, allocation: Allocation):
        self._allocation = allocation
        self._recipe = allocation.recipe
        self._keys = allocation.keys

    @cached_property
    def ledger(self) -> DataFrame:
        """Totals by week and tier. Deliveries have no tier; ``ordered`` covers all products.

        A small master is broadcast, so only the aggregates are shuffled. With a large master,
        orders are pre-aggregated by customer and week, which also reduces skew from hot customers.
        """
        allocation = self._allocation
        if can_broadcast(allocation.master):
            demand = F.when(
                F.col("product_type") == self._recipe.product, F.col("quantity")
            )
            demand_columns = {"demand": demand, "ordered": F.col("quantity")}
            tiered_demand = allocation.counted_orders.withColumns(demand_columns)
        else:
            tiered_demand = self._listed_weeks().selectExpr(
                "*",
                "own_product_units * listings AS demand",
                "own_units * listings AS ordered",
            )
        tiered_demand = tiered_demand.select(
            *self._keys, "week", "priority", "demand", "ordered"
        )
        measure_columns = [*self._recipe.supply_columns, "demand", "ordered"]
        return materialize(
            union_all([tiered_demand, allocation.weekly_supply])
            .fillna(0, measure_columns)
            .groupBy(*self._keys, "week", "priority")
            .agg(*sum_columns(*measure_columns))
        )

    def _listed_weeks(self) -> DataFrame:
        customer_weeks = self._allocation.order_totals("week")
        return with_listing_counts(
            customer_weeks, self._allocation.master, self._allocation.fallback
        )

    @property
    def balance(self) -> DataFrame:
        """Weekly component supply and counted demand for the finished product."""
        totals = sum_columns(*self._recipe.supply_columns, "demand")
        return self.ledger.groupBy(*self._keys, "week").agg(*totals)

    def commit(self, lookahead: Lookahead = Lookahead.OVERLAP) -> DataFrame:
        """Return the clear-to-build curve."""
        return curves.commit_curve(self.balance, self._recipe, lookahead, self._keys)

    def lookahead_comparison(self) -> DataFrame:
        """Compare both lookahead modes on the same data, including how much more overlap commits."""

        def prefix_columns(curve: DataFrame, prefix: str) -> DataFrame:
            renames = {
                column: f"{prefix}_{column}" for column in ("target_cum", "commit_cum")
            }
            return curve.withColumnsRenamed(renames)

        shifted = prefix_columns(self.commit(Lookahead.SHIFTED), "shifted")
        overlap = curves.commit_curve(
            shifted, self._recipe, Lookahead.OVERLAP, self._keys
        )
        return prefix_columns(overlap, "overlap").selectExpr(
            *self._keys,
            "week",
            "demand_cum",
            "shifted_target_cum",
            "overlap_target_cum",
            "shifted_commit_cum",
            "overlap_commit_cum",
            "overlap_commit_cum - shifted_commit_cum AS commit_gap",
        )

    def tier_curves(self) -> DataFrame:
        """Return each tier's weekly ``demand`` and cumulative demand, availability and allocation.

        The entire cumulative commit is reallocated each week, so a tier's ``allocated_cum`` can
        decrease when higher-priority demand arrives.
        """
        tier_keys = [*self._keys, "priority"]
        tier_demand = self.ledger.filter("priority IS NOT NULL").withColumn(
            "demand", F.col("ordered")
        )
        commit = self.commit().select(*self._keys, "week", "week_no", "commit_cum")
        tiers = tier_demand.groupBy(*self._keys).agg(
            F.collect_set("priority").alias("tiers")
        )
        grid = join_summary(commit, tiers, self._keys).withColumn(
            "priority", F.explode("tiers")
        )
        dense_demand = fill_grid(
            grid.drop("tiers"), tier_demand, [*tier_keys, "week"], ["demand"]
        )
        priority_window = Window.partitionBy(*self._keys, "week").orderBy("priority")
        higher_tier_demand = F.sum("demand_cum").over(priority_window) - F.col(
            "demand_cum"
        )
        return (
            curves.with_running_totals(dense_demand, ["demand"], tier_keys)
            .withColumn(
                "available_cum",
                F.greatest(F.col("commit_cum") - higher_tier_demand, F.lit(0)),
            )
            .withColumn("allocated_cum", F.least("demand_cum", "available_cum"))
        )

    def shipments(self) -> DataFrame:
        """Return weekly shipments per tier, assuming shipped units are never clawed back."""
        return ship_by_priority(self.tier_curves(), "commit_cum", self._keys).select(
            *self._keys, "priority", "week", "shipped", "shipped_cum", "open_units"
        )

    def pool_clawbacks(self) -> DataFrame:
        """Summarize the peak and week-over-week decreases of each customer's pro-rata pool."""
        tier_keys = [*self._keys, "priority"]
        tier_week_keys = [*tier_keys, "week_no"]
        rate = fill_rate("allocated_cum", "demand_cum")
        rates = materialize(
            self.tier_curves().select(
                *tier_keys,
                "week",
                "week_no",
                rate.alias("rate"),
                F.lag(rate, 1, 0.0)
                .over(curves.week_window(*tier_keys))
                .alias("rate_before"),
                F.max("week_no").over(Window.partitionBy(*tier_keys)).alias("last_no"),
            )
        )
        pool = pro_rata("demand_cum", "rate")
        clawback = F.greatest(pro_rata("demand_before", "rate_before") - pool, F.lit(0))
        # Pack pool and week into one number, because a struct would force a sort-based aggregate.
        packed_peak = F.max(
            exact_product(pool, "last_no") + F.expr("last_no - week_no")
        )
        pool_stats = (
            null_safe_join(
                self._customer_curves(rates), rates, tier_week_keys, nullable=self._keys
            )
            .groupBy(*tier_keys, "customer_name")
            .agg(
                F.max(pool).alias("peak_pool"),
                (F.max("last_no") - packed_peak % F.max("last_no"))
                .cast("int")
                .alias("week_no"),
                F.max_by(pool, "week_no").alias("final_pool"),
                F.count_if(clawback > 0).alias("fall_count"),
                F.sum(clawback).alias("units_taken_back"),
            )
        )
        return null_safe_join(pool_stats, rates, tier_week_keys).selectExpr(
            *tier_keys,
            "customer_name",
            "peak_pool",
            "week AS peak_week",
            "final_pool",
            "fall_count",
            "units_taken_back",
        )

    def _customer_curves(self, tier_weeks: DataFrame) -> DataFrame:
        """Return each account's current and previous-week ``demand_cum`` for every week.

        Only weeks with orders are shuffled. Each is then forward-filled within its partition up to
        the next week with orders, and the first is also expanded back to the start of the plan.
        """
        tier_keys = [*self._keys, "priority"]
        account_keys = ["customer_name", *tier_keys]
        week_numbers = tier_weeks.selectExpr(
            *tier_keys, "week", "week_no AS own_no", "last_no"
        )
        week_window = curves.week_window(*account_keys)
        return (
            null_safe_join(self._listed_weeks(), week_numbers, [*tier_keys, "week"])
            .withColumn("units", F.expr("own_units * listings"))
            .withColumns(
                {
                    "through": F.sum("units").over(
                        curves.cumulative_week_window(*account_keys)
                    ),
                    "is_first": F.row_number().over(week_window) == 1,
                    "until_no": F.coalesce(
                        F.lead("own_no").over(week_window) - 1, "last_no"
                    ),
                }
            )
            .withColumn(
                "week_no",
                F.expr("explode(sequence(IF(is_first, 1, own_no), until_no))"),
            )
            .selectExpr(
                *account_keys,
                "week_no",
                "IF(week_no < own_no, through - units, through) AS demand_cum",
                "IF(week_no <= own_no, through - units, through) AS demand_before",
            )
        )


def ship_by_priority(
    tier_weeks: DataFrame, supply_cum_column: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Ship weekly stock to open demand in priority order, carrying stock and backlog forward.

    ``tier_weeks`` must contain ``demand_cum`` and the cumulative supply for every tier and week.
    Adds ``shipped``, ``shipped_cum`` and ``open_units`` without iterating over the weeks.
    Stock on hand does not depend on which tier was served, so a tier and all higher-priority tiers
    form one queue with known arrivals and service. Its length is a running total minus its running
    minimum (Lindley's recursion). A tier's open units are the difference between two such queues.
    """
    tier_keys = [*keys, "priority"]
    week_window = curves.week_window(*tier_keys)
    cumulative_window = curves.cumulative_week_window(*tier_keys)
    all_tiers_window = Window.partitionBy(*keys, "week")
    priority_window = all_tiers_window.orderBy("priority")
    all_shipped = F.least(supply_cum_column, F.sum("demand_cum").over(all_tiers_window))
    running_min = F.least(F.min("drift").over(cumulative_window), F.lit(0))
    return (
        tier_weeks.withColumns(
            {
                "arrived": F.sum("demand_cum").over(priority_window),
                "all_shipped": all_shipped,
            }
        )
        .withColumn(
            "on_hand",
            F.col(supply_cum_column) - F.lag("all_shipped", 1, 0).over(week_window),
        )
        .withColumn(
            "drift", F.col("arrived") - F.sum("on_hand").over(cumulative_window)
        )
        .withColumn("queued", F.col("drift") - running_min)
        .withColumn(
            "open_units", F.col("queued") - F.lag("queued", 1, 0).over(priority_window)
        )
        .withColumn("shipped_cum", F.expr("demand_cum - open_units"))
        .withColumn(
            "shipped",
            F.col("shipped_cum") - F.lag("shipped_cum", 1, 0).over(week_window),
        )
        .drop("arrived", "all_shipped", "on_hand", "drift", "queued")
    )
