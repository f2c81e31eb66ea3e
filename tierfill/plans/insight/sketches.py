"""Demand summaries whose memory usage does not grow with the number of orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfill.operators.joins import join_summary
from tierfill.plans.quality.screening import accepted_orders

# 2**13 hashes per sketch: exact up to that many customers, about 1.1% standard error beyond.
_SKETCH_BITS = 13
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000

_GRAIN_EXPR = """CASE grouping_id()
    WHEN 0 THEN 'site_week' WHEN 1 THEN 'site' WHEN 2 THEN 'week' ELSE 'total'
END AS grain"""


def estimate_active_customers(orders: DataFrame) -> DataFrame:
    """Count orders and estimate distinct customers by site-week, site, week and overall.

    Sketches are built once at the finest grain and merged for the rollups. A merged theta sketch
    depends only on the set of customers, so duplicates and row order do not affect the estimates.
    """
    sketch = F.theta_sketch_agg(F.xxhash64("customer_name"), _SKETCH_BITS)
    estimate = F.theta_sketch_estimate(F.theta_union_agg("customers", _SKETCH_BITS))
    return (
        accepted_orders(orders)
        .groupBy("site", "week")
        .agg(F.count("*").alias("orders"), sketch.alias("customers"))
        .cube("site", "week")
        .agg(
            F.expr(_GRAIN_EXPR),
            F.sum("orders").alias("order_count"),
            estimate.alias("customer_estimate"),
        )
        .select("grain", "site", "week", "order_count", "customer_estimate")
    )


def estimate_order_size_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order size by tier and segment."""
    quantiles = F.percentile_approx("quantity", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        orders.groupBy("priority", "market_segment")
        .agg(F.count("*").alias("order_count"), quantiles.alias("sizes"))
        .selectExpr(
            "* EXCEPT (sizes)", "sizes[0] AS p50", "sizes[1] AS p90", "sizes[2] AS p99"
        )
    )


def find_heavy_hitter_customers(
    orders: DataFrame, min_percent: float = 1.0
) -> DataFrame:
    """Return customers that account for at least ``min_percent`` of a site's ordered units.

    Spark's frequent-item sketches count rows rather than units, so this uses sums instead. Partial
    aggregation before the shuffle keeps the cost low, and ``units_estimate`` is exact.
    """
    valid_orders = accepted_orders(orders).filter("quantity > 0")
    units = F.sum("quantity")
    by_customer = valid_orders.groupBy("site", "customer_name").agg(
        units.alias("units_estimate")
    )
    by_site = valid_orders.groupBy("site").agg(units.alias("site_units"))
    is_heavy_hitter = F.col("units_estimate") * 100.0 >= F.col("site_units") * float(
        min_percent
    )
    return join_summary(by_customer, by_site, ["site"]).filter(is_heavy_hitter)
