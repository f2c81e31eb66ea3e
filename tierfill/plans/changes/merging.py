"""Apply change feeds to the order book and the customer master.

Only the latest change per key is applied, ordered by timestamp and then change ID, so duplicates
and arrival order within a feed do not matter. The allocation store extends this across feeds.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfill.operators.upsert import latest_per_key, upsert
from tierfill.sources.schemas import LONG, TIMESTAMP_NTZ, ORDER_KEY, build_schema

CHANGE_VERSION_SCHEMA = build_schema(changed_at=TIMESTAMP_NTZ, change_id=LONG)
CHANGE_SORT_KEYS = tuple(CHANGE_VERSION_SCHEMA.names)
CANCELS_ORDER = "change_type = 'cancel'"
DELETES_CUSTOMER = "change_type = 'delete'"


def as_order_book(orders: DataFrame) -> DataFrame:
    """Convert exported orders to an order book, using ``booked_at`` as ``updated_at``."""
    return orders.withColumnRenamed("booked_at", "updated_at")


def as_stored_master(master: DataFrame) -> DataFrame:
    """Add ``changed_at`` to the manually maintained master; it is null until the row changes."""
    return master.withColumn("changed_at", F.lit(None).cast(TIMESTAMP_NTZ))


def merge_order_changes(order_book: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert new and amended orders into the order book and delete cancelled ones."""
    latest = latest_per_key(changes, ORDER_KEY, CHANGE_SORT_KEYS)
    latest = latest.withColumnRenamed("changed_at", "updated_at")
    return upsert(order_book, latest, ORDER_KEY, removes=F.expr(CANCELS_ORDER))


def merge_tier_changes(master: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert new and re-tiered customers into the master and remove deleted ones."""
    latest = latest_per_key(changes, ["customer_name"], CHANGE_SORT_KEYS)
    return upsert(master, latest, ["customer_name"], removes=F.expr(DELETES_CUSTOMER))
