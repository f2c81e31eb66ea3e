"""Weekly and component summaries, in long format and in the wide format used by planners."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfill.functions.csv_lines import split_fields
from tierfill.plans.curves import commit_curve, unpivot_components
from tierfill.plans.planning.transactions import aggregate_weekly_totals
from tierfill.rules import PLANNING_RECIPE, Lookahead, Recipe


class SheetSpec(NamedTuple):
    """A wide report's name, label column header and mapping of row labels to plan expressions."""

    name: str
    heading: str
    metrics: Mapping[str, str]


def build_weekly_plan(
    records: DataFrame, recipe: Recipe = PLANNING_RECIPE, keys: Sequence[str] = ()
) -> DataFrame:
    """Build the weekly curves that the reports derive from, using the shifted lookahead."""
    return commit_curve(
        aggregate_weekly_totals(records, recipe, keys), recipe, Lookahead.SHIFTED, keys
    )


def weekly_summary(
    plan: DataFrame, recipe: Recipe = PLANNING_RECIPE, keys: Sequence[str] = ()
) -> DataFrame:
    """Return supply, demand, target, commit, backlog and the limiting component for each week."""
    supply_columns = (
        F.col(column).alias(f"supply_{letter.lower()}")
        for column, letter in zip(recipe.supply_columns, recipe.letters)
    )
    return plan.select(
        *keys,
        "week",
        *supply_columns,
        "demand",
        "target",
        "commit_qty",
        "demand_cum",
        "commit_cum",
        "backlog",
        "is_backlogged",
        "primary_constraint",
    )


def build_component_summary(
    plan: DataFrame, recipe: Recipe = PLANNING_RECIPE, keys: Sequence[str] = ()
) -> DataFrame:
    """Compare cumulative supply and target per component. A zero balance is not a shortage."""
    return unpivot_components(plan, recipe, "_cum").selectExpr(
        *keys,
        "week",
        "component",
        "target_cum",
        "supply_cum",
        "supply_cum - target_cum AS standing",
        "supply_cum < target_cum AS is_short",
    )


def get_sheet_specs(recipe: Recipe = PLANNING_RECIPE) -> list[SheetSpec]:
    """Return the specs for the summary sheet and the first component's analysis sheet."""
    product = recipe.product
    first_component = recipe.components[0]
    component_columns = zip(recipe.components, recipe.supply_columns)
    # Sheet names, headers, row labels and row order match the planners' workbook.
    summary_metrics = {
        **{
            f"{component}_Supply(Act)": column
            for component, column in component_columns
        },
        f"{product}_Demand(Act)": "demand",
        f"{product}_Demand(Prior: Special Logic)": "target",
        f"{product}_Commit(Based on demand prior)": "commit_qty",
        "Total Demand (Cumulative)": "demand_cum",
        "Total Commit (Cumulative)": "commit_cum",
        "Cumulative Backlog (Commit - Act Demand)": "backlog",
        "Primary Constraint": "primary_constraint",
    }
    component_metrics = {
        "Target (Cum Demand Prior)": "target_cum",
        f"Supply {first_component} (Cumulative)": "supply_1_cum",
        f"Supply {first_component} Standing (Net)": "supply_1_cum - target_cum",
    }
    return [
        SheetSpec("Summary", "Metric", summary_metrics),
        SheetSpec(
            "Component Commit Summary",
            f"Component {first_component} Analysis",
            component_metrics,
        ),
    ]


def pivot_metrics_by_week(plan: DataFrame, sheet: SheetSpec) -> DataFrame:
    """Pivot the plan into CSV ``line`` rows: a header of weeks, then one per ``sheet`` metric.

    Weeks are collected into an array instead of Spark columns, so any number of weeks is supported.
    """
    row_exprs = {sheet.heading: "week", **sheet.metrics}
    week_values = F.array(*(F.expr(expr).cast("string") for expr in row_exprs.values()))
    collected_weeks = plan.agg(
        F.sort_array(F.collect_list(week_values)).alias("columns")
    )
    lines = (
        F.concat_ws(
            ",",
            F.lit(_quote_csv_field(label)),
            F.expr(f"transform(columns, one -> one[{row_index}])"),
        )
        for row_index, label in enumerate(row_exprs)
    )
    return collected_weeks.select(F.explode(F.array(*lines)).alias("line"))


def unpivot_sheet(lines: DataFrame, sheet: SheetSpec) -> DataFrame:
    """Unpivot the CSV lines of a wide sheet into one row per metric and week."""
    fields = lines.select(split_fields(F.col("line")).alias("fields"))
    cells = fields.selectExpr(
        "fields[0] AS metric",
        "posexplode(slice(fields, 2, size(fields))) AS (place, cell)",
    )
    is_header = F.col("metric") == _quote_csv_field(sheet.heading)
    weeks = cells.filter(is_header).selectExpr("place", "cell AS week")
    metric_no = F.array_position(
        F.lit(list(map(_quote_csv_field, sheet.metrics))), F.col("metric")
    )
    cells_with_week = cells.filter(~is_header).join(weeks, "place")
    return cells_with_week.select(
        F.lit(sheet.name).alias("sheet"),
        metric_no.cast("int").alias("metric_no"),
        F.lit(list(sheet.metrics))[metric_no - 1].alias("metric"),
        "week",
        "cell",
    )


def _quote_csv_field(label: str) -> str:
    return (
        '"{}"'.format(label.replace('"', '""'))
        if "," in label or '"' in label
        else label
    )
