"""Data quality checks over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tierfill.plans.allocation.engine import Allocation
from tierfill.plans.quality import audits
from tierfill.plans.quality.outliers import find_delivery_outliers
from tierfill.plans.quality.resends import compute_duplicate_order_impact
from tierfill.plans.quality.screening import validate_and_quarantine
from tierfill.sources.scratch import new_scratch_path
from tierfill.sources.tables import Tables


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine orders and deliveries that would corrupt an allocation, listing all reasons."""
    tables = Tables(spark, data_dir)
    return validate_and_quarantine(
        tables.orders, tables.deliveries, new_scratch_path(spark, "screened")
    ).quarantine


def week_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare week labels with dates: allocation uses the label, while planning derives it."""
    tables = Tables(spark, data_dir)
    return audits.audit_week_labels(tables.orders, tables.deliveries)


def order_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate order IDs, distinguishing exact duplicates from ID collisions."""
    return audits.find_duplicate_order_ids(Tables(spark, data_dir).orders)


def resent_order_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which customers would gain or lose units if orders were deduplicated."""
    tables = Tables(spark, data_dir)
    return compute_duplicate_order_impact(
        Allocation(tables.orders, tables.deliveries, tables.master)
    )


def master_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate customers in the master and the extra demand caused by join fan-out."""
    tables = Tables(spark, data_dir)
    return audits.find_duplicate_master_keys(tables.master, tables.orders)


def unmatched_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customers that default to the fallback tier, with any master name one edit away."""
    tables = Tables(spark, data_dir)
    return audits.find_customers_missing_from_master(tables.orders, tables.master)


def delivery_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag unusually large deliveries, since one outlier inflates every later week's commit."""
    return find_delivery_outliers(Tables(spark, data_dir).deliveries)
