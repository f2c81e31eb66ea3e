"""Weekly aggregates and cumulative clear-to-build curves.

A plan only includes weeks with at least one record. Gaps are not filled, so "next week" means the
next row. ``keys`` are the columns that identify independent plans, such as the site. All windows
run over weekly aggregates, so partition size is bounded by the number of weeks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tierfill.functions.units import row_min, sum_where
from tierfill.operators.joins import union_all
from tierfill.rules import Lookahead, Recipe

SUPPLY_FEED, DEMAND_FEED = "supply", "demand"
UNCONSTRAINED = "-"


def week_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by week."""
    return Window.partitionBy(*keys).orderBy("week")


def cumulative_week_window(*keys: str) -> WindowSpec:
    """Return a window over a plan's rows up to and including the current week."""
    return week_window(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def as_transactions(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Union orders and deliveries, tagging each row with its source ``feed``."""
    return union_all(
        [
            orders.withColumn("feed", F.lit(DEMAND_FEED)),
            deliveries.withColumn("feed", F.lit(SUPPLY_FEED)),
        ]
    )


def recipe_totals(recipe: Recipe) -> list[Column]:
    """Return aggregate expressions for each component's supply and the product's ``demand``.

    Transactions for other products are not filtered out, as their weeks still belong in the plan.
    """
    feed = F.col("feed")
    product = F.col("product_type")
    supplies = [
        sum_where((feed == SUPPLY_FEED) & (product == component)).alias(column)
        for column, component in zip(recipe.supply_columns, recipe.components)
    ]
    demand = sum_where((feed == DEMAND_FEED) & (product == recipe.product))
    return [*supplies, demand.alias("demand")]


def weekly_balance(
    transactions: DataFrame, recipe: Recipe, keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate component supply and product demand by ``keys`` and week."""
    return transactions.groupBy(*keys, "week").agg(*recipe_totals(recipe))


def with_target(
    weekly: DataFrame, lookahead: Lookahead, keys: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``week_no``, ``next_demand`` and the build ``target`` to weekly totals."""
    window = week_window(*keys)
    demand_expr = (
        "demand" if lookahead is Lookahead.OVERLAP else "IF(week_no = 1, demand, 0)"
    )
    numbered = weekly.withColumns(
        {
            "week_no": F.row_number().over(window),
            "next_demand": F.lead("demand", 1, 0).over(window),
        }
    )
    return numbered.withColumn("target", F.expr(f"{demand_expr} + next_demand"))


def with_running_totals(
    weekly: DataFrame, amounts: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add a cumulative sum ``<amount>_cum`` for each column in ``amounts``."""
    window = cumulative_week_window(*keys)
    return weekly.withColumns(
        {f"{amount}_cum": F.sum(amount).over(window) for amount in amounts}
    )


def with_commit(curves: DataFrame, recipe: Recipe) -> DataFrame:
    """Derive the commit, backlog and constraint from cumulative supply, demand and target.

    ``commit_cum`` is the minimum of the cumulative supplies and target, so unused stock carries
    forward. ``backlog`` is the commit minus actual demand: negative is a shortage, positive is
    built ahead. ``primary_constraint`` is the first component that caps the commit below target.
    """
    supplies = [f"{column}_cum" for column in recipe.supply_columns]
    when_clauses = " ".join(
        f"WHEN {supply} THEN 'Supply {letter}'"
        for supply, letter in zip(supplies, recipe.letters)
    )
    return curves.withColumn(
        "commit_cum", row_min([*supplies, "target_cum"])
    ).withColumns(
        {
            "backlog": F.expr("commit_cum - demand_cum"),
            "is_backlogged": F.expr("commit_cum < demand_cum"),
            "primary_constraint": F.expr(
                f"CASE commit_cum WHEN target_cum THEN '{UNCONSTRAINED}' {when_clauses} END"
            ),
        }
    )


def commit_curve(
    weekly: DataFrame, recipe: Recipe, lookahead: Lookahead, keys: Sequence[str] = ()
) -> DataFrame:
    """Add target, running totals, commit and weekly ``commit_qty`` to a :func:`weekly_balance`."""
    amounts = [*recipe.supply_columns, "demand", "target"]
    curves = with_running_totals(with_target(weekly, lookahead, keys), amounts, keys)
    commit_delta = F.col("commit_cum") - F.lag("commit_cum", 1, 0).over(
        week_window(*keys)
    )
    return with_commit(curves, recipe).withColumn("commit_qty", commit_delta)


def unpivot_components(df: DataFrame, recipe: Recipe, suffix: str = "") -> DataFrame:
    """Unpivot ``supply_<n><suffix>`` into ``supply<suffix>``, with one row per ``component``."""
    supplies = (
        F.struct(
            F.lit(name).alias("component"),
            F.col(column + suffix).alias(f"supply{suffix}"),
        )
        for name, column in zip(recipe.components, recipe.supply_columns)
    )
    return df.select("*", F.inline(F.array(*supplies)))
