"""Service-level metrics for an allocation, and the additional supply needed to improve them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierfill.functions.units import (
    FULL,
    exact_product,
    fill_rate,
    floor_divide,
    status_counts,
    sum_where,
    sum_columns,
)
from tierfill.operators.joins import join_summary, null_safe_join
from tierfill.operators.skew import repartition_by_row_count
from tierfill.plans.allocation.engine import Allocation
from tierfill.sources.scratch import materialize

# Maps each backlog column to the age range it covers, in plan weeks.
AGE_BANDS = {
    "age_0_4": "age <= 4",
    "age_5_13": "age BETWEEN 5 AND 13",
    "age_14_26": "age BETWEEN 14 AND 26",
    "age_over_26": "age > 26",
}

_GRAIN_EXPR = """CASE grouping_id()
    WHEN 0 THEN 'week' WHEN 1 THEN 'segment' WHEN 3 THEN 'tier' ELSE 'total'
END AS grain"""


def compute_service_levels(report: DataFrame, row_count: int = 0) -> DataFrame:
    """Roll up an order report's status counts and fill rate by tier, segment and week.

    Distinct customers are counted by flagging their first row in each group, so no task holds a
    group's full set of names. The report's approximate ``row_count`` bounds the rows per task.
    """
    dimensions = ["priority", "market_segment", "week"]
    group_keys = ["customer_name", *dimensions]
    # The source partition ID acts as a salt, spreading out a hot customer's orders within a week.
    order_lines = report.withColumn("origin", F.spark_partition_id())
    salted_keys = [*group_keys, "origin"]
    totals = (
        repartition_by_row_count(order_lines, salted_keys, row_count)
        .groupBy(*salted_keys)
        .agg(
            F.count("*").alias("lines"),
            *status_counts(),
            *sum_columns("quantity", "allocated_qty"),
        )
    )
    customer_window = Window.partitionBy("customer_name").orderBy(*dimensions)
    groups = (F.struct(*group_keys[: depth + 1]) for depth in range(len(group_keys)))
    first_row_flags = F.array(
        *(~group.eqNullSafe(F.lag(group).over(customer_window)) for group in groups)
    )
    flagged = repartition_by_row_count(totals, ["customer_name"], row_count).withColumn(
        "firsts", first_row_flags
    )

    has_name = F.col("customer_name").isNotNull()
    counts_by_depth = F.array(
        *(
            F.count_if(has_name & F.col("firsts")[depth])
            for depth in range(len(group_keys))
        )
    )
    levels = flagged.rollup(*dimensions).agg(
        F.expr(_GRAIN_EXPR),
        F.sum("lines").alias("order_count"),
        *sum_columns("full_count", "partial_count", "unfulfilled_count"),
        counts_by_depth[len(dimensions) - F.bit_count(F.grouping_id())].alias(
            "customer_count"
        ),
        F.sum("quantity").alias("ordered"),
        F.sum("allocated_qty").alias("allocated"),
    )
    other_columns = [column for column in levels.columns if column != "grain"]
    return levels.select(
        "grain", *other_columns, fill_rate("allocated", "ordered").alias("fill_rate")
    )


def rank_customers_by_shortfall(allocation: Allocation, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` customers in each tier, ranked by shortfall in units.

    The ranking is computed from pools, so only the ranked customers' orders need to be allocated.
    """
    tier_keys = [*allocation.keys, "priority"]
    account_keys = [*tier_keys, "customer_name"]
    shortfall_window = Window.partitionBy(*tier_keys).orderBy(
        F.desc("shortfall"), "customer_name"
    )
    # Spark also applies the rank limit before the shuffle, so no task receives a whole tier.
    ranked = materialize(
        allocation.pools.selectExpr(
            *account_keys, "demand AS ordered", "demand - pool AS shortfall"
        )
        .filter("shortfall > 0")
        .withColumn("short_rank", F.row_number().over(shortfall_window))
        .filter(F.col("short_rank") <= top_n)
    )
    backlog = (
        allocation.report(ranked.select("customer_name"))
        .filter(F.col("status") != FULL)
        .groupBy(*account_keys)
        .agg(F.count("*").alias("open_orders"), F.min("week").alias("first_short_week"))
    )
    detail_columns = [
        "customer_name",
        "ordered",
        "shortfall",
        "open_orders",
        "first_short_week",
    ]
    return null_safe_join(backlog, ranked, account_keys).select(
        *tier_keys, "short_rank", *detail_columns
    )


def compare_customer_allocations(pools: DataFrame, is_new: Column) -> DataFrame:
    """Compare each customer's demand and allocated units across two allocations' ``pools``."""
    return (
        pools.groupBy("customer_name")
        .agg(
            sum_where(~is_new, "demand").alias("old_demand"),
            sum_where(is_new, "demand").alias("new_demand"),
            sum_where(~is_new, "handed_out").alias("old_allocated"),
            sum_where(is_new, "handed_out").alias("new_allocated"),
        )
        .withColumn("gain", F.expr("new_allocated - old_allocated"))
    )


def stranded_units(allocation: Allocation) -> DataFrame:
    """Compare each tier's grant with its allocated units and count pools affected by truncation."""
    denominator = F.greatest("tier_demand", F.lit(1))
    exact_pool = floor_divide(exact_product("demand", "granted"), denominator)
    return allocation.pools.groupBy(*allocation.keys, "priority", "granted").agg(
        F.sum("handed_out").alias("handed_out"),
        (F.col("granted") - F.sum("handed_out")).alias("stranded"),
        F.count("*").alias("customer_count"),
        F.expr("count_if(demand > 0 AND pool = 0) AS empty_pools"),
        F.count_if(F.col("pool") != exact_pool).alias("inexact_pools"),
    )


def backlog_aging(allocation: Allocation) -> DataFrame:
    """Bucket each account's unfilled units by age in plan weeks.

    Pools fill earlier weeks completely first, so weekly totals suffice and orders need no sort.
    """
    keys = allocation.keys
    recency_window = Window.partitionBy(*keys).orderBy(F.desc("week"))
    week_ages = allocation.weeks.withColumn(
        "age", F.row_number().over(recency_window) - 1
    )
    backlog = allocation.weekly_pools().filter("pool < demand")
    open_units = F.expr("demand - pool")
    return (
        join_summary(backlog, week_ages, [*keys, "week"])
        .groupBy(*keys, "priority", "customer_name")
        .agg(
            F.sum(open_units).alias("open_units"),
            *(
                sum_where(F.expr(band), open_units).alias(name)
                for name, band in AGE_BANDS.items()
            ),
            F.min("week").alias("oldest_week"),
            F.expr("sum(double(demand - pool) * age) / sum(demand - pool) AS mean_age"),
        )
    )


def compute_supply_needed(allocation: Allocation) -> DataFrame:
    """Compute the extra units per component needed to fill each tier and all higher-priority tiers.

    If ``within_target`` is false, the lookahead target caps the commit, so more supply cannot help.
    """
    extra_supply_exprs = (
        f"greatest(required - coalesce({supply_column}, 0), 0) AS extra_{index}"
        for index, supply_column in enumerate(allocation.recipe.supply_columns, start=1)
    )
    return allocation.tiers.withColumn(
        "required", F.expr("demand_ahead + demand")
    ).selectExpr(
        *allocation.keys,
        "priority",
        "required",
        *extra_supply_exprs,
        "required <= plan_target AS within_target",
    )
