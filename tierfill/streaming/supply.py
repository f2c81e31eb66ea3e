"""Streaming jobs that monitor supply against demand."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierfill.functions.dates import parse_date
from tierfill.functions.units import sum_columns
from tierfill.plans import curves
from tierfill.plans.quality.screening import accepted_deliveries, accepted_orders
from tierfill.rules import ORDER_RECIPE, Lookahead, Recipe
from tierfill.streaming.job import StreamJob, build_aggregate_job


def commit_board(
    orders: DataFrame, deliveries: DataFrame, folder: str, recipe: Recipe = ORDER_RECIPE
) -> StreamJob:
    """Build a job that updates weekly commit, backlog and limiting component from both streams."""
    transactions = curves.as_transactions(
        accepted_orders(orders), accepted_deliveries(deliveries)
    )

    def build_board(weekly_totals: DataFrame) -> DataFrame:
        measures = [*recipe.supply_columns, "demand", "target", "commit"]
        return curves.commit_curve(weekly_totals, recipe, Lookahead.SHIFTED).select(
            "week",
            *(f"{measure}_cum" for measure in measures),
            "backlog",
            "primary_constraint",
        )

    compute_balance = partial(curves.weekly_balance, recipe=recipe)
    agg_exprs = sum_columns(*recipe.supply_columns, "demand")
    job = build_aggregate_job(
        transactions, folder, "weeks", ["week"], agg_exprs, compute_balance
    )
    return job.summarised("board", build_board)


def delivery_gaps(
    deliveries: DataFrame,
    folder: str,
    min_dry_days: int = 3,
    recipe: Recipe = ORDER_RECIPE,
) -> StreamJob:
    """Build a job that tracks gaps between consecutive deliveries per site and component.

    All delivery dates are stored, so a late-arriving record shortens or removes its gap.
    """
    keys = ["site", "product_type"]
    valid_deliveries = (
        deliveries.filter("site IS NOT NULL AND quantity > 0")
        .filter(F.col("product_type").isin(*recipe.components))
        .select(*keys, parse_date("delivery_date").alias("last_delivery"), "quantity")
    )

    def find_gaps(delivery_days: DataFrame) -> DataFrame:
        next_date = F.lead("last_delivery").over(
            Window.partitionBy(*keys).orderBy("last_delivery")
        )
        return (
            delivery_days.select(
                *keys, "last_delivery", next_date.alias("next_delivery")
            )
            .withColumn("dry_days", F.datediff("next_delivery", "last_delivery") - 1)
            .filter(F.col("dry_days") >= min_dry_days)
        )

    job = build_aggregate_job(
        valid_deliveries,
        folder,
        "days",
        [*keys, "last_delivery"],
        sum_columns("quantity"),
    )
    return job.summarised("gaps", find_gaps)
