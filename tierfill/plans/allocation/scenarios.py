"""What-if analysis of the allocation under alternative supply scenarios."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierfill.functions.units import (
    order_status,
    percent_of,
    pro_rata,
    allocated_quantity,
    status_counts,
    zero_fill,
)
from tierfill.operators.joins import cross_join_axis, fill_grid
from tierfill.plans import curves
from tierfill.plans.allocation.engine import (
    Allocation,
    compute_tier_claims,
    compute_tier_grants,
)
from tierfill.sources.scratch import materialize


def tier_fill_by_scenario(allocation: Allocation, scenarios: DataFrame) -> DataFrame:
    """Compute demand, allocated units and order status counts by scenario and tier.

    Scenarios change tier fill rates but not queue order. Orders are therefore sequenced once and
    evaluated against each scenario's fill rate for their tier without another shuffle.
    """
    if allocation.keys:
        raise ValueError(
            "Scenarios apply to a single plan, so the allocation may have no keys"
        )
    claims = cross_join_axis(
        _supply_by_scenario(allocation, scenarios),
        compute_tier_claims(allocation.accounts),
    )
    rates = compute_tier_grants(claims, allocation.recipe).select(
        "scenario_id", "priority", "fill_rate"
    )
    return (
        allocation.sequence()
        .join(materialize(rates), "priority")
        .withColumn(
            "given",
            allocated_quantity(
                "quantity", pro_rata("demand", "fill_rate"), "units_ahead"
            ),
        )
        .withColumn("status", order_status("given", "quantity"))
        .groupBy("scenario_id", "priority")
        .agg(
            F.sum("quantity").alias("demand"),
            F.sum("given").alias("allocated"),
            *status_counts(),
        )
    )


def _supply_by_scenario(allocation: Allocation, scenarios: DataFrame) -> DataFrame:
    """Compute each scenario's scaled component totals, excluding weeks delayed past the horizon."""
    supply_cols = allocation.recipe.supply_columns
    weekly_supply = fill_grid(
        allocation.weeks, allocation.supply_weeks, ["week"], supply_cols
    )
    weeks_left = F.row_number().over(Window.orderBy(F.desc("week"))) - 1
    supply_curve = curves.with_running_totals(weekly_supply, supply_cols).withColumn(
        "weeks_left", weeks_left
    )
    scaled_totals = (
        percent_of(zero_fill(f"{column}_cum"), f"{column}_pct").alias(column)
        for column in supply_cols
    )
    is_cutoff_week = F.expr("weeks_left = greatest(delay_weeks, 0)")
    return scenarios.join(supply_curve, is_cutoff_week, "left").select(
        "scenario_id", *scaled_totals
    )
