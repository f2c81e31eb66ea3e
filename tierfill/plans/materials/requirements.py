"""Compare demand across all products with deliveries of their components.

``flat_bom`` is the flattened BOM from :func:`tierfill.plans.materials.bill.explode_bom`. Orders
are aggregated by product before joining to it, so a high-volume product does not skew the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfill.functions.units import exact_product, fill_rate, pro_rata, sum_where
from tierfill.operators.joins import cross_join_axis, join_summary, union_all
from tierfill.operators.packing import solve_packing
from tierfill.plans import curves
from tierfill.plans.materials.bill import BomExplosion
from tierfill.plans.quality.screening import accepted_deliveries, accepted_orders
from tierfill.sources.scratch import materialize


def aggregate_product_totals(
    orders: DataFrame, deliveries: DataFrame, *by: str
) -> DataFrame:
    """Sum ``delivered`` and ``ordered`` (null without orders) by ``product_type`` and ``by``."""
    is_order = F.col("feed") == curves.DEMAND_FEED
    return materialize(
        curves.as_transactions(accepted_orders(orders), accepted_deliveries(deliveries))
        .groupBy("product_type", *by)
        .agg(
            F.sum(F.when(is_order, F.col("quantity"))).alias("ordered"),
            sum_where(~is_order).alias("delivered"),
        )
    )


def compute_clear_to_build(totals: DataFrame, flat_bom: DataFrame) -> DataFrame:
    """Compute each ordered product's buildable quantity, allocating scarce components pro rata.

    Products without a valid BOM keep their demand and have nulls in the computed columns.
    """
    demand = _select_demand(totals)
    component_demand = materialize(_join_demand_to_components(totals, flat_bom))
    coverage = compute_component_balance(
        component_demand, _select_component_stock(totals)
    ).select(
        "component",
        F.least(fill_rate("delivered", "required"), F.lit(1.0)).alias("coverage"),
    )
    limiting_components = (
        join_summary(component_demand, coverage, ["component"])
        .groupBy("product_type")
        .agg(F.min(F.struct("coverage", "component")).alias("limit"))
    )
    return demand.join(limiting_components, "product_type", "left").select(
        "product_type",
        "demand",
        "limit.coverage",
        pro_rata("demand", "limit.coverage").alias("buildable"),
        F.expr("IF(limit.coverage < 1, limit.component, NULL) AS limiting_component"),
    )


def find_unbuildable_products(totals: DataFrame, explosion: BomExplosion) -> DataFrame:
    """Return ordered products that cannot be built at all, with a ``reason``.

    The reason is ``no_bill``, ``loop`` or ``undelivered`` (with the first ``missing_component``).
    """
    first_missing = F.min(F.expr("IF(delivered IS NULL, component, NULL)")).alias(
        "missing_component"
    )
    exploded_products = (
        _join_demand_to_components(totals, explosion.needs)
        .join(materialize(_select_component_stock(totals)), "component", "left")
        .groupBy("product_type")
        .agg(F.lit("undelivered").alias("reason"), first_missing)
    )
    cyclic_products = explosion.left_out.selectExpr(
        "parent_type AS product_type", "'loop' AS reason"
    )
    return (
        _select_demand(totals)
        .join(union_all([exploded_products, cyclic_products]), "product_type", "left")
        .fillna({"reason": "no_bill"})
        .filter("reason <> 'undelivered' OR missing_component IS NOT NULL")
    )


def compute_weekly_requirements(
    weekly_totals: DataFrame, flat_bom: DataFrame
) -> DataFrame:
    """Compute required units, delivered units and the running balance per component and week."""
    components = materialize(flat_bom.select("component").distinct())
    required = weekly_totals.filter("ordered > 0").join(
        flat_bom, F.col("product_type") == F.col("parent_type")
    )
    delivered = weekly_totals.selectExpr(
        "product_type AS component", "week", "delivered"
    )
    component_weeks = union_all(
        [
            cross_join_axis(components, weekly_totals.select("week").distinct()),
            required.selectExpr(
                "component", "week", "ordered * units_needed AS required"
            ),
            delivered.filter("delivered > 0").join(components, "component"),
        ]
    )
    running_balance = F.expr("sum(delivered - required)").over(
        curves.cumulative_week_window("component")
    )
    return (
        component_weeks.groupBy("component", "week")
        .agg(F.sum("required").alias("required"), F.sum("delivered").alias("delivered"))
        .fillna(0)
        .withColumn("standing", running_balance)
        .withColumn("is_short", F.col("standing") < 0)
    )


def optimize_build_mix(totals: DataFrame, flat_bom: DataFrame) -> DataFrame:
    """Choose a ``build_qty`` per product that approximately maximizes total units built."""
    component_demand = materialize(_join_demand_to_components(totals, flat_bom))
    products = component_demand.select("product_type", "demand").distinct()
    solution = solve_packing(
        products.toDF("item", "limit"),
        component_demand.selectExpr(
            "product_type AS item", "component AS resource", "units_needed AS units"
        ),
        _select_component_stock(totals).toDF("resource", "stock"),
    )
    return products.join(solution.toDF("product_type", "build_qty"), "product_type")


def compute_component_balance(
    component_demand: DataFrame, stock: DataFrame
) -> DataFrame:
    """Return each component's ``required`` units across products and its ``delivered`` units."""
    required = (
        F.sum(exact_product("demand", "units_needed")).cast("double").alias("required")
    )
    return (
        component_demand.groupBy("component")
        .agg(required)
        .join(stock, "component", "left")
        .fillna(0)
    )


def _select_demand(totals: DataFrame) -> DataFrame:
    return totals.selectExpr("product_type", "ordered AS demand").dropna()


def _join_demand_to_components(totals: DataFrame, flat_bom: DataFrame) -> DataFrame:
    product_components = flat_bom.selectExpr(
        "parent_type AS product_type", "component", "units_needed"
    )
    return _select_demand(totals).join(product_components, "product_type")


def _select_component_stock(totals: DataFrame) -> DataFrame:
    return totals.filter("delivered > 0").selectExpr(
        "product_type AS component", "delivered"
    )
