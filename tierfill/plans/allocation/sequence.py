"""FIFO sequencing of each customer's orders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfill.operators import running
from tierfill.operators.joins import join_summary
from tierfill.operators.skew import NO_HOT_GROUPS, HotGroups
from tierfill.plans.allocation.tiers import split_counted_orders_by_skew, hot_customers
from tierfill.rules import DEFAULT_FALLBACK, FallbackTier

# Within a week, sort by order ID before date. The later columns only break ties on duplicate IDs.
FIFO_SORT_KEYS = ("week", "order_id", "delivery_date", "quantity", "market_segment")


def queue_key(keys: Sequence[str] = ()) -> list[str]:
    """Return the columns that identify a queue, highest cardinality first for faster sorting."""
    return ["customer_name", *keys, "priority"]


def build_fifo_sequence(
    orders: DataFrame,
    master: DataFrame,
    fallback: FallbackTier = DEFAULT_FALLBACK,
    keys: Sequence[str] = (),
    hot_groups: HotGroups | None = None,
) -> DataFrame:
    """Return counted orders with ``queue_no``, ``units_ahead`` and their queue's total ``demand``.

    ``hot_groups`` identifies skewed customers whose queues must be split. If omitted, they are
    detected from the data.
    """
    if hot_groups is None:
        hot_groups = hot_customers(orders, master)
    queue_keys = queue_key(keys)
    regular_orders, hot_orders = (
        df.select(*queue_keys, *FIFO_SORT_KEYS)
        for df in split_counted_orders_by_skew(orders, master, hot_groups, fallback)
    )
    running_aggs = {
        "queue_no": running.rows_before(),
        "units_ahead": running.SumBefore("quantity"),
    }
    demand = F.sum("quantity")
    sequenced_orders = running.with_running_aggregates(
        regular_orders, queue_keys, FIFO_SORT_KEYS, running_aggs, NO_HOT_GROUPS
    ).withColumn(
        "demand", demand.over(running.whole_group_window(queue_keys, FIFO_SORT_KEYS))
    )
    if hot_groups:
        sequenced_hot_orders = running.with_running_aggregates_by_range(
            hot_orders, queue_keys, FIFO_SORT_KEYS, running_aggs, hot_groups.rows
        )
        hot_totals = hot_orders.groupBy(*queue_keys).agg(demand.alias("demand"))
        sequenced_orders = sequenced_orders.unionByName(
            join_summary(sequenced_hot_orders, hot_totals, queue_keys)
        )
    return sequenced_orders.withColumn("queue_no", F.col("queue_no") + 1)
