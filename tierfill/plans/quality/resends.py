"""Measure the impact of duplicate orders on other customers' allocations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfill.plans.allocation.engine import Allocation
from tierfill.plans.allocation.service import compare_customer_allocations
from tierfill.session import run_concurrently
from tierfill.sources.schemas import ORDER_COLUMNS


def compute_duplicate_order_impact(allocation: Allocation) -> DataFrame:
    """Compare each customer's demand and allocated units before and after deduplicating orders.

    Every duplicate counts as demand, which inflates its customer's pro-rata share and delays
    allocation to lower-priority tiers.
    """
    deduplicated = Allocation(
        allocation.orders.select(*ORDER_COLUMNS).distinct(),
        allocation.deliveries,
        allocation.master,
        allocation.recipe,
        allocation.fallback,
        allocation.keys,
    )
    baseline_pools, deduplicated_pools = run_concurrently(
        allocation.orders.sparkSession,
        lambda: allocation.pools.withColumn("is_new", F.lit(False)),
        lambda: deduplicated.pools.withColumn("is_new", F.lit(True)),
    )
    return compare_customer_allocations(
        baseline_pools.union(deduplicated_pools), F.col("is_new")
    )
