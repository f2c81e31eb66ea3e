"""What-if analysis of the weekly plan under alternative supply scenarios."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfill.functions.units import percent_of, zero_fill
from tierfill.operators.joins import cross_join_axis
from tierfill.plans.curves import with_commit
from tierfill.rules import PLANNING_RECIPE, Recipe
from tierfill.sources.scratch import materialize


def plan_by_scenario(
    plan: DataFrame, scenarios: DataFrame, recipe: Recipe = PLANNING_RECIPE
) -> DataFrame:
    """Recompute the weekly plan with supply time-shifted and scaled for each scenario.

    Demand and targets are unchanged; ``commit_gain`` is the difference from the baseline ``plan``.
    """
    plan = materialize(plan.selectExpr("*", "max(week_no) OVER () AS last_no"))
    supply_cum_columns = [f"{column}_cum" for column in recipe.supply_columns]
    baseline = plan.selectExpr(
        "week",
        "week_no",
        "last_no",
        "demand_cum",
        "target_cum",
        "commit_cum AS planned_commit",
    )
    source_week_no = F.expr(
        "least(week_no - coalesce(bigint(delay_weeks), 0), last_no)"
    )
    scaled_supply = {
        f"{column}_cum": percent_of(zero_fill(f"{column}_cum"), f"{column}_pct")
        for column in recipe.supply_columns
    }
    scenario_plan = (
        cross_join_axis(scenarios, baseline)
        .withColumn("source_no", source_week_no)
        .join(
            plan.selectExpr("week_no AS source_no", *supply_cum_columns),
            "source_no",
            "left",
        )
        .withColumns(scaled_supply)
    )
    return with_commit(scenario_plan, recipe).selectExpr(
        "scenario_id",
        "week",
        *(
            f"{column} AS supply_{letter.lower()}_cum"
            for column, letter in zip(supply_cum_columns, recipe.letters)
        ),
        "commit_cum",
        "backlog",
        "primary_constraint",
        "commit_cum - planned_commit AS commit_gain",
    )
