"""Site-level planning: shortages, weeks of cover, daily commits, pooling and transfers."""

from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierfill.functions.units import row_min
from tierfill.operators.intervals import match_units_fifo
from tierfill.operators.joins import cross_join_axis, fill_grid
from tierfill.plans import curves
from tierfill.plans.planning.transactions import normalize, aggregate_weekly_totals
from tierfill.rules import PLANNING_RECIPE, Lookahead, Recipe
from tierfill.sources.scratch import materialize


def shortage_episodes(site_plan: DataFrame) -> DataFrame:
    """Return each maximal run of a site's plan weeks with the same limiting component."""
    constraint_window = curves.week_window("site", "primary_constraint")
    return (
        site_plan.withColumns(
            {
                # Gaps and islands: both counters rise together, so their difference identifies a run.
                "episode": F.col("week_no") - F.row_number().over(constraint_window),
                "is_last": F.lead("week").over(curves.week_window("site")).isNull(),
            }
        )
        .filter(F.col("primary_constraint") != curves.UNCONSTRAINED)
        .groupBy("site", "primary_constraint", "episode")
        .agg(
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
            F.count("*").alias("week_count"),
            F.min(F.struct("backlog", "week")).alias("worst"),
            F.count_if("is_backlogged").alias("backlogged_weeks"),
            F.bool_or("is_last").alias("ongoing"),
        )
        .selectExpr(
            "site",
            "first_week",
            "last_week",
            "primary_constraint",
            "week_count",
            "worst.backlog AS worst_backlog",
            "worst.week AS worst_week",
            "backlogged_weeks",
            "ongoing",
        )
    )


def weeks_of_cover(site_plan: DataFrame, recipe: Recipe = PLANNING_RECIPE) -> DataFrame:
    """Compute weeks of cover per site, component and week, assuming no further deliveries."""

    def with_runout(table: pa.Table) -> pa.Table:
        # Corrections can reduce cumulative demand, so it cannot be binary searched directly.
        # Iterate backwards and search a monotonic stack of demand peaks instead.
        table = table.sort_by("week")
        supply = table["supply_cum"].to_pylist()
        demand = table["demand_cum"].to_pylist()
        peak_indices = []
        runout_indices = []
        cover_weeks = []
        for i in reversed(range(len(table))):
            while peak_indices and demand[peak_indices[-1]] <= demand[i]:
                peak_indices.pop()
            peak_indices.append(i)
            num_uncovered = bisect_left(
                peak_indices, -supply[i], key=lambda j: -demand[j]
            )
            runout_indices.append(
                peak_indices[num_uncovered - 1] if num_uncovered else None
            )
            cover_weeks.append(
                max((runout_indices[-1] if num_uncovered else len(table)) - 1 - i, 0)
            )
        runout_weeks = table["week"].take(pa.array(runout_indices[::-1], pa.int64()))
        table = table.append_column("runout_week", runout_weeks)
        return table.append_column(
            "cover_weeks", pa.array(cover_weeks[::-1], pa.int32())
        )

    key_columns = ["site", "component", "week"]
    by_component = curves.unpivot_components(site_plan, recipe, "_cum")
    stock = by_component.select(*key_columns, "supply_cum", "demand_cum")
    schema = f"{stock.schema.toDDL()}, runout_week string, cover_weeks int"
    return (
        stock.groupBy("site", "component")
        .applyInArrow(with_runout, schema)
        .selectExpr(
            *key_columns,
            "supply_cum - demand_cum AS net_stock",
            "runout_week",
            "cover_weeks",
        )
    )


def daily_commit(
    records: DataFrame, recipe: Recipe = PLANNING_RECIPE, lookahead_days: int = 7
) -> DataFrame:
    """Compute each site's commit per calendar day, targeting demand through ``lookahead_days``."""
    quantity_columns = [*recipe.supply_columns, "demand"]
    date_window = Window.partitionBy("site").orderBy("delivery_date")
    fill_end_date = F.coalesce(
        F.lead("delivery_date").over(date_window) - 1, "delivery_date"
    )
    running_totals = (
        normalize(records)
        .groupBy("site", "delivery_date")
        .agg(*curves.recipe_totals(recipe))
        .withColumns(
            {
                **{
                    f"{column}_cum": F.sum(column).over(date_window)
                    for column in quantity_columns
                },
                "final_demand": F.sum("demand").over(Window.partitionBy("site")),
                "days": F.sequence("delivery_date", fill_end_date),
            }
        )
    )
    lookahead_demand = F.lead("demand_cum", lookahead_days).over(
        Window.partitionBy("site").orderBy("plan_date")
    )
    daily_plan = running_totals.withColumn("plan_date", F.explode("days")).withColumn(
        "target_cum", F.coalesce(lookahead_demand, "final_demand")
    )
    supply_exprs = (
        f"{column}_cum AS supply_{letter.lower()}_cum"
        for column, letter in zip(recipe.supply_columns, recipe.letters)
    )
    return curves.with_commit(daily_plan, recipe).selectExpr(
        "site",
        "plan_date",
        *supply_exprs,
        "demand_cum",
        "target_cum",
        "commit_cum",
        "backlog",
        "primary_constraint",
    )


def compute_pooling_gain(
    records: DataFrame, recipe: Recipe = PLANNING_RECIPE
) -> DataFrame:
    """Compare the sum of per-site commits with the commit from pooled components, by week."""
    totals = materialize(aggregate_weekly_totals(records, recipe, ["site"]))
    grid = cross_join_axis(
        totals.select("site").distinct(), totals.select("week").distinct()
    )
    dense_totals = fill_grid(
        grid, totals, ["site", "week"], [*recipe.supply_columns, "demand"]
    )
    pooled_limits = [
        F.sum(f"{column}_cum") for column in [*recipe.supply_columns, "target"]
    ]
    return (
        curves.commit_curve(dense_totals, recipe, Lookahead.SHIFTED, ["site"])
        .groupBy("week")
        .agg(
            F.sum("commit_cum").alias("separate_commit"),
            row_min(pooled_limits).alias("pooled_commit"),
            (row_min(pooled_limits) - F.sum("commit_cum")).alias("gain"),
            F.expr("count_if(commit_cum < target_cum) AS short_sites"),
        )
    )


def plan_transfers(records: DataFrame, recipe: Recipe = PLANNING_RECIPE) -> DataFrame:
    """Match each component's end-of-horizon site surpluses to deficits, largest first."""
    by_site = normalize(records).dropna(subset="site").groupBy("site")
    balances = curves.unpivot_components(
        by_site.agg(*curves.recipe_totals(recipe)), recipe
    ).selectExpr(
        "component",
        "site",
        "supply > demand AS has_surplus",
        "abs(supply - demand) AS units",
    )
    largest_first = Window.partitionBy("component", "has_surplus").orderBy(
        F.desc("units"), "site"
    )
    start_offset = F.sum("units").over(largest_first) - F.col("units")
    intervals = materialize(
        balances.filter("units > 0").withColumn("start", start_offset)
    )
    interval_columns = ["component", "start", "units"]
    surpluses = intervals.filter("has_surplus").selectExpr(
        *interval_columns, "site AS from_site"
    )
    deficits = intervals.filter("NOT has_surplus").selectExpr(
        *interval_columns, "site AS to_site"
    )
    return match_units_fifo(surpluses, deficits, ["component"])
