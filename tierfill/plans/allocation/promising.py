"""Match orders to supply over time: promise weeks, available-to-promise and delivery pegging."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierfill.functions.units import row_min
from tierfill.operators.intervals import match_units_fifo, stored_queue
from tierfill.operators.joins import cross_join_axis, fill_grid
from tierfill.operators.running import (
    SumBefore,
    with_running_aggregates_by_step,
    rows_before,
)
from tierfill.plans.allocation.engine import Allocation
from tierfill.plans.allocation.waterfall import Waterfall
from tierfill.plans.curves import week_window, with_running_totals
from tierfill.rules import ORDER_RECIPE, Recipe
from tierfill.session import run_concurrently, use_unsorted_partition_writes
from tierfill.sources.scratch import materialize

# The commit curve is split into equal-width buckets so that a range lookup becomes an equi-join.
_CURVE_BUCKETS = 1024


def assign_promise_weeks(
    counted_orders: DataFrame, commit_curve: DataFrame
) -> DataFrame:
    """Sequence all counted orders, past-due first, and find the week in which supply covers each.

    An order is never promised before its own week. Its promise week is null if the cumulative
    commit never covers it.
    """
    sort_keys = ["priority", "order_id", "customer_name", "quantity"]
    sequenced_orders, curve = run_concurrently(
        counted_orders.sparkSession,
        lambda: _with_queue_position(
            counted_orders.select("week", *sort_keys), [], sort_keys, "quantity"
        ),
        lambda: materialize(_with_bucket_width(commit_curve)),
    )
    commit_intervals = curve.filter("commit_cum > commit_before").selectExpr(
        "explode(sequence((commit_before + 1) DIV width, commit_cum DIV width)) AS stretch",
        "commit_before",
        "commit_cum",
        "week AS covered_week",
        "week_no AS covered_no",
    )
    join_condition = F.expr(
        "units_through DIV width = stretch"
        " AND units_through > commit_before AND units_through <= commit_cum"
    )
    return (
        sequenced_orders.withColumn("units_through", F.expr("start + quantity"))
        .join(curve.select("week", "week_no", "width"), "week")
        .join(commit_intervals, join_condition, "left")
        .selectExpr(
            "place AS queue_no",
            "week",
            *sort_keys,
            "units_through",
            "IF(covered_no < week_no, week, covered_week) AS promise_week",
            "IF(covered_no < week_no, 0, covered_no - week_no) AS weeks_late",
        )
    )


def compute_available_to_promise(allocation: Allocation) -> DataFrame:
    """Compute each plan's available-to-promise units for every tier and week found in any plan.

    A unit promised in one week is also unavailable in all later weeks. ``available`` is therefore
    the minimum, from that week onward, of cumulative supply minus cumulative orders for this and
    all higher tiers. ``binding_week`` is the week in which that minimum occurs.
    """
    keys = allocation.keys
    supply_cols = allocation.recipe.supply_columns
    ledger = Waterfall(allocation).ledger
    weeks = ledger.select("week").distinct()
    plan_weeks = (
        cross_join_axis(ledger.select(*keys).distinct(), weeks) if keys else weeks
    )
    weekly_supply = fill_grid(
        plan_weeks, allocation.supply_weeks, [*keys, "week"], supply_cols
    )
    buildable = row_min([f"{column}_cum" for column in supply_cols]).alias(
        "buildable_cum"
    )
    supply_curve = with_running_totals(weekly_supply, supply_cols, keys).select(
        *keys, "week", buildable
    )
    grid_keys = [*keys, "priority", "week"]
    grid = cross_join_axis(supply_curve, ledger.select("priority").dropna().distinct())
    priority_window = Window.partitionBy(*keys, "week").orderBy("priority")
    remaining_weeks_window = Window.partitionBy(*keys, "priority").orderBy(
        F.desc("week")
    )
    surplus = F.struct(F.expr("buildable_cum - claimed_cum AS surplus"), "week")
    return (
        fill_grid(grid, ledger, grid_keys, ["ordered"])
        .withColumn("claimed", F.sum("ordered").over(priority_window))
        .transform(with_running_totals, ["claimed"], [*keys, "priority"])
        .withColumn("tightest", F.min(surplus).over(remaining_weeks_window))
        .selectExpr(
            *grid_keys,
            "buildable_cum",
            "claimed_cum",
            "greatest(tightest.surplus, 0) AS available",
            "tightest.week AS binding_week",
        )
    )


def peg_deliveries(
    report: DataFrame, deliveries: DataFrame, recipe: Recipe = ORDER_RECIPE
) -> DataFrame:
    """Match the nth allocated unit to the nth delivered unit of each component, in FIFO order."""
    order_sort_keys = ["priority", "customer_name", "order_id", "allocated_qty"]
    delivery_sort_keys = ["booked_at", "quantity"]
    allocated_orders = report.filter("allocated_qty > 0").select(
        "week", *order_sort_keys
    )
    receipts = (
        deliveries.filter("week IS NOT NULL AND quantity > 0")
        .filter(F.col("product_type").isin(*recipe.components))
        .selectExpr("product_type AS component", "week", "booked_at", "quantity")
    )

    def build_order_queue() -> DataFrame:
        # Sequencing takes two passes, so materialize the input to avoid recomputing the report.
        return _with_queue_position(
            materialize(allocated_orders), [], order_sort_keys, "allocated_qty"
        ).selectExpr(
            "start",
            "allocated_qty AS units",
            "place AS order_no",
            "week AS order_week",
            "order_id",
            "customer_name",
        )

    def build_delivery_queue() -> DataFrame:
        return _with_queue_position(
            receipts, ["component"], delivery_sort_keys, "quantity"
        ).selectExpr(
            "component",
            "start",
            "quantity AS units",
            "place AS delivery_no",
            "week AS delivery_week",
            "booked_at",
        )

    with use_unsorted_partition_writes(report.sparkSession):
        order_queue, delivery_queue = run_concurrently(
            report.sparkSession,
            lambda: stored_queue(build_order_queue()),
            lambda: stored_queue(build_delivery_queue()),
        )
    component_demand = order_queue.withColumn(
        "component", F.explode(F.lit(list(recipe.components)))
    )
    return match_units_fifo(
        delivery_queue, component_demand, ["component"], nullable=[]
    ).selectExpr(
        "component",
        "delivery_no",
        "order_no",
        "delivery_week",
        "booked_at",
        "order_week",
        "order_id",
        "customer_name",
        "units AS pegged_qty",
    )


def _with_queue_position(
    df: DataFrame, keys: list[str], order: list[str], quantity_col: str
) -> DataFrame:
    """Add a 1-based ``place`` and the preceding units as ``start``, by week and then ``order``."""
    running_aggs = {"place": rows_before(), "start": SumBefore(quantity_col)}
    sequenced_df = with_running_aggregates_by_step(
        df, keys, "week", order, running_aggs
    )
    return sequenced_df.withColumn("place", F.col("place") + 1)


def _with_bucket_width(commit_curve: DataFrame) -> DataFrame:
    # The lag defaults to -1 so that zero-quantity orders at the front of the queue also match.
    return commit_curve.select(
        "week",
        "week_no",
        "commit_cum",
        F.lag("commit_cum", 1, -1).over(week_window()).alias("commit_before"),
        F.max("commit_cum").over(Window.partitionBy()).alias("width"),
    ).withColumn("width", F.expr(f"width DIV {_CURVE_BUCKETS} + 1"))
