"""Approximate and predictive queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tierfill.plans.allocation.tiers import counted_orders, hot_customers
from tierfill.plans.insight import outlook, sketches
from tierfill.plans.insight.cancellation import score_recent_orders
from tierfill.plans.insight.tier_suggestion import suggest_tiers
from tierfill.sources.tables import Tables


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers competing for supply, by site and week."""
    return sketches.estimate_active_customers(Tables(spark, data_dir).orders)


def approx_order_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order size quantiles to detect over-ordering under pro-rata allocation."""
    tables = Tables(spark, data_dir)
    orders = tables.orders.select("customer_name", "week", "quantity")
    hot_keys = hot_customers(orders, tables.master)
    return sketches.estimate_order_size_quantiles(
        counted_orders(orders, tables.master, hot=hot_keys)
    )


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers that account for at least 1% of a site's demand."""
    return sketches.find_heavy_hitter_customers(Tables(spark, data_dir).orders)


def supply_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit linear trends to each site's deliveries to identify growing and declining supply."""
    return outlook.fit_supply_trends(Tables(spark, data_dir).planning_records)


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a 13-week demand forecast for each site against the latest 13 weeks."""
    return outlook.backtest_demand(Tables(spark, data_dir).planning_records)


def shortage_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each site's shortage probability for the 13 weeks beyond the planning horizon."""
    return outlook.forecast_shortage_probabilities(
        Tables(spark, data_dir).planning_records
    )


def cancellation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score recent orders by how likely they are to be cancelled and release their units."""
    tables = Tables(spark, data_dir)
    return score_recent_orders(tables.orders, tables.order_changes)


def tier_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest priority tiers to classify unlisted customers and review existing assignments."""
    tables = Tables(spark, data_dir)
    return suggest_tiers(tables.orders, tables.master)
