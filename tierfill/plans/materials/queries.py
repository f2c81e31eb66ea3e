"""Bill of materials (BOM) queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tierfill.plans.allocation.engine import Allocation
from tierfill.plans.materials import bill, releases, requirements
from tierfill.plans.materials.kits import compute_kit_shortages
from tierfill.session import run_concurrently
from tierfill.sources.scratch import new_scratch_path
from tierfill.sources.tables import Tables


def bom_explosion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the BOM to purchased components per unit and record items excluded by cycles."""
    return bill.write_bom_explosion(
        Tables(spark, data_dir).bill, new_scratch_path(spark, "bill")
    ).needs


def bom_build_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the build order of assemblies and products, and report cycles that prevent it."""
    return bill.compute_build_levels(Tables(spark, data_dir).bill)


def clear_to_build_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buildable quantity and limiting component for each ordered product."""
    totals, explosion = _load_totals_and_explosion(spark, data_dir)
    return requirements.compute_clear_to_build(totals, explosion.needs)


def unbuildable_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ordered products with a missing BOM, a BOM cycle or an undelivered component."""
    return requirements.find_unbuildable_products(
        *_load_totals_and_explosion(spark, data_dir)
    )


def component_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each purchased component's total weekly requirements with its deliveries."""
    totals, explosion = _load_totals_and_explosion(spark, data_dir, "week")
    return requirements.compute_weekly_requirements(totals, explosion.needs)


def shared_component_build_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Optimize the product mix for total units built from the delivered components."""
    totals, explosion = _load_totals_and_explosion(spark, data_dir)
    return requirements.optimize_build_mix(totals, explosion.needs)


def order_kit_shortages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each order's component shortages at its site and when its kit is complete."""
    tables = Tables(spark, data_dir)
    allocation = Allocation(tables.orders, tables.deliveries, tables.master)
    flat_bom = bill.explode_bom(tables.bill).needs
    orders = allocation.orders
    return compute_kit_shortages(
        allocation.counted_orders, allocation.deliveries, flat_bom, like=orders
    )


def planned_order_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan weekly production and purchase order releases for each site at every BOM level."""
    tables = Tables(spark, data_dir)
    plan = releases.plan_releases(
        tables.orders, tables.deliveries, tables.bill, tables.lead_times
    )
    return releases.write_releases(plan, new_scratch_path(spark, "releases")).releases


def _load_totals_and_explosion(
    spark: SparkSession, data_dir: str, *by: str
) -> tuple[DataFrame, bill.BomExplosion]:
    tables = Tables(spark, data_dir)
    totals, explosion = run_concurrently(
        spark,
        lambda: requirements.aggregate_product_totals(
            tables.orders, tables.deliveries, *by
        ),
        lambda: bill.explode_bom(tables.bill),
    )
    return totals, explosion
