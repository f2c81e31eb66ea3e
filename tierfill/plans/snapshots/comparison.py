"""Change detection for orders and deliveries across snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierfill.operators.joins import cross_join_axis, fill_grid
from tierfill.plans.curves import with_running_totals
from tierfill.plans.quality.screening import accepted_deliveries
from tierfill.rules import ORDER_RECIPE, Recipe
from tierfill.sources.schemas import ORDER_KEY
from tierfill.sources.scratch import materialize

_CHANGE_TYPE_EXPR = """CASE
    WHEN NOT in_old THEN 'added'
    WHEN NOT in_new THEN 'removed'
    WHEN NOT (old_week <=> new_week AND old_quantity <=> new_quantity) THEN 'changed'
END AS change_kind"""


def diff_orders(orders: DataFrame, new_file: str | None) -> DataFrame:
    """Return the orders added, removed or changed between the two snapshots in ``orders``.

    A multi-line order uses its earliest week and total quantity. A single conditional aggregation
    computes both sides, so the snapshots are shuffled once and never joined.
    """
    is_new = F.col("file_name") == F.lit(new_file)
    agg_exprs = []
    for side, in_snapshot in (("old", ~is_new), ("new", is_new)):
        agg_exprs += [
            F.bool_or(in_snapshot).alias(f"in_{side}"),
            F.min(F.when(in_snapshot, F.col("week"))).alias(f"{side}_week"),
            F.sum(F.when(in_snapshot, F.col("quantity"))).alias(f"{side}_quantity"),
        ]
    return (
        orders.dropna(subset=ORDER_KEY)
        .groupBy(*ORDER_KEY)
        .agg(*agg_exprs)
        .selectExpr(
            *ORDER_KEY,
            _CHANGE_TYPE_EXPR,
            "old_week",
            "new_week",
            "old_quantity",
            "new_quantity",
        )
        .filter("change_kind IS NOT NULL")
    )


def count_order_reschedules(orders: DataFrame, listing: DataFrame) -> DataFrame:
    """Count how often each order was rescheduled to a later or earlier week across snapshots.

    Snapshots are ordered by ``modified_at`` from ``listing``, then by file name.
    """
    order_versions = (
        orders.dropna(subset=[*ORDER_KEY, "week"])
        .join(listing.select("file_name", "modified_at"), "file_name")
        .groupBy(*ORDER_KEY, F.struct("modified_at", "file_name").alias("file"))
        .agg(F.min("week").alias("week"))
    )
    # Each order now has at most one row per file, which bounds the window partition size.
    previous_week = F.lag("week").over(Window.partitionBy(*ORDER_KEY).orderBy("file"))
    return (
        order_versions.withColumn("week_before", previous_week)
        .groupBy(*ORDER_KEY)
        .agg(
            F.count("*").alias("snapshot_count"),
            F.min("file")["file_name"].alias("first_file"),
            F.max("file")["file_name"].alias("last_file"),
            F.min_by("week", "file").alias("first_week"),
            F.max_by("week", "file").alias("last_week"),
            F.expr("count_if(week > week_before) AS slips"),
            F.expr("count_if(week < week_before) AS pull_ins"),
        )
    )


def compute_delivery_revisions(
    deliveries: DataFrame, recipe: Recipe = ORDER_RECIPE
) -> DataFrame:
    """Compare weekly units per component with the previous snapshot, by file name timestamp."""
    group_keys = ["file_name", "component", "week"]
    totals = materialize(
        accepted_deliveries(deliveries)
        .withColumnRenamed("product_type", "component")
        .filter(F.col("component").isin(*recipe.components))
        .groupBy(*group_keys)
        .agg(F.sum("quantity").alias("units"))
    )
    files = totals.select("file_name").distinct()
    grid = cross_join_axis(
        files.withColumn("component", F.explode(F.lit(list(recipe.components)))),
        totals.select("week").distinct(),
    )
    previous_units = F.lag("units").over(
        Window.partitionBy("component", "week").orderBy("file_name")
    )
    dense_totals = fill_grid(grid, totals, group_keys, ["units"])
    revisions = dense_totals.withColumn("revision", F.col("units") - previous_units)
    return with_running_totals(revisions, ["revision"], ["file_name", "component"])
