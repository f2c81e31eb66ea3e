"""Kit availability: whether a site has all components for each order, and from which week.

Each site's orders are queued by priority and age. Components are reserved FIFO: the nth unit
received goes to the nth unit required, even if that order is short of another component.

The queue is split into blocks of bounded size. Block totals provide the queue offsets and assign
a small set of deliveries to each block, so one shuffle by block resolves all orders regardless of
site size. Each order is shuffled as a single row and exploded into components only afterwards,
with a bounded number of component rows per task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierfill.operators.intervals import match_units_fifo
from tierfill.operators.joins import union_all
from tierfill.operators.running import (
    SumBefore,
    with_running_aggregates,
    materialize_sorted_blocks,
    with_block_offsets,
)
from tierfill.operators.skew import (
    NO_HOT_GROUPS,
    HotGroups,
    skew_aware_join,
    find_hot_groups,
    estimate_task_count,
)
from tierfill.sources.scratch import materialize

NO_BILL = "No bill"
SHORT = "Short"
LATE = "Late"
CLEAR = "Clear"

ORDERS_PER_BLOCK = 20_000

_QUEUE_SORT_KEYS = [
    "priority",
    "week",
    "order_id",
    "customer_name",
    "product_type",
    "quantity",
]
_INVENTORY_KEYS = ["site", "component"]


def compute_kit_shortages(
    orders: DataFrame,
    deliveries: DataFrame,
    requirements: DataFrame,
    orders_per_block: int = ORDERS_PER_BLOCK,
    like: DataFrame | None = None,
) -> DataFrame:
    """Return the per-site ``queue_no`` and kit status for each of the counted ``orders``.

    ``requirements`` is the flattened BOM. ``missing_units`` counts required units with no
    reservation, and ``missing_components`` lists their components. ``kit_week`` is the later of the
    order week and the last component's arrival, or null if any is missing. All three are null for
    products without a BOM. A null site is treated as its own site, and transfers and lead times are
    ignored. Partitioning is sized from order counts by product, or from ``like``, a cheaper
    DataFrame with a similar size and distribution, if provided.
    """
    counts = materialize(
        (orders if like is None else like).groupBy("product_type").count()
    )
    hot_keys = find_hot_groups(counts, ["product_type"], "count")
    sort_keys = ["site", *_QUEUE_SORT_KEYS]
    row_count = _sum_column(counts, "count")
    queue = materialize_sorted_blocks(
        orders.select(*sort_keys),
        sort_keys,
        row_count,
        orders_per_block,
        hot_keys.member,
    )
    kit = F.collect_list(F.struct("component", "units_needed")).alias("kit")
    bill = materialize(
        requirements.groupBy(F.col("parent_type").alias("product_type")).agg(kit)
    )

    reserved = F.coalesce(F.array_max("arrivals.through"), F.lit(0))
    missing = F.least(F.greatest(F.col("through") - reserved, F.lit(0)), "units")
    covering_lot = F.get(
        F.filter("arrivals", lambda lot: lot["through"] >= F.col("through")), 0
    )
    kits = (
        _build_component_queue(queue, hot_keys, bill, deliveries)
        .withColumns({"missing": missing, "ready": covering_lot["week"]})
        .groupBy("queue_no", *sort_keys, "task")
        .agg(
            F.expr("sum(IF(component IS NULL, NULL, missing)) AS missing_units"),
            F.expr(
                "sort_array(collect_list(IF(missing > 0, component, NULL))) AS lacking"
            ),
            F.expr("max(IF(units > 0, ready, NULL)) AS last_part"),
        )
    )
    is_short = F.col("missing_units") > 0
    status = F.when(is_short.isNull(), NO_BILL).when(is_short, SHORT)
    return kits.select(
        "site",
        "queue_no",
        *_QUEUE_SORT_KEYS,
        "missing_units",
        F.when(is_short.isNotNull(), F.array_join("lacking", ",")).alias(
            "missing_components"
        ),
        F.when(~is_short, F.greatest("week", "last_part")).alias("kit_week"),
        status.when(F.col("last_part") > F.col("week"), LATE)
        .otherwise(CLEAR)
        .alias("status"),
    )


def _build_component_queue(
    queue: DataFrame, hot_keys: HotGroups, bill: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Explode orders into one row per component with the required ``units``.

    ``through`` is the cumulative requirement within the block, and ``arrivals`` holds the block's
    reserved deliveries. An order without a BOM keeps one row with a null component. Orders for
    products in ``hot_keys`` are stored separately in ``queue`` and flagged ``apart``.
    """
    order_totals = materialize(
        queue.groupBy("site", "block", "product_type").agg(
            F.count("*").alias("orders"),
            F.sum("quantity").alias("ordered"),
            F.min("place").alias("first_place"),
        )
    )
    # Force a sort-merge join: component arrays look small enough on disk to trigger a broadcast,
    # but are far larger in memory.
    shuffled_bill = bill.hint("merge")
    block_demand = materialize(
        order_totals.join(shuffled_bill, "product_type")
        .select("*", F.inline("kit"))
        .groupBy(*_INVENTORY_KEYS, "block")
        .agg(
            F.sum("orders").alias("parts"),
            F.expr("sum(ordered * units_needed) AS units"),
        )
    )

    branches = [queue.filter("NOT apart").join(shuffled_bill, "product_type", "left")]
    if hot_keys:
        # Broadcast the few kits of hot products to avoid shuffling their orders.
        hot_kits = materialize(bill.filter(hot_keys.member))
        branches.append(
            skew_aware_join(
                queue.filter("apart"), hot_kits, ["product_type"], "left", hot_keys
            )
        )

    num_tasks = estimate_task_count(
        queue.sparkSession,
        _sum_column(order_totals, "orders") + _sum_column(block_demand, "parts"),
    )
    # Arrivals are a separate first row in each window partition, so the array is not carried on
    # every component row during the sort.
    window = Window.partitionBy("component", "block", "site", "task").orderBy(
        "queue_no"
    )
    frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running_columns = {
        "through": F.sum("units").over(frame),
        "arrivals": F.first("arrivals").over(frame),
    }
    arrivals = _reserve_arrivals_by_block(block_demand, deliveries).withColumnRenamed(
        "component", "delivered"
    )
    return (
        with_block_offsets(
            union_all([*branches, arrivals]), ["site"], order_totals, "orders"
        )
        .withColumns({"queue_no": F.col("ahead") + 1, "block": F.col("blocks_ahead")})
        .withColumn("task", F.expr(f"int(pmod(hash(site) + block, {num_tasks}))"))
        .repartitionById(num_tasks, "task")
        .select("*", F.inline_outer("kit"))
        .withColumn("component", F.coalesce("component", "delivered"))
        .withColumn("units", F.col("quantity") * F.col("units_needed"))
        .withColumns(running_columns)
        .filter("queue_no IS NOT NULL")
    )


def _sum_column(df: DataFrame, column: str) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def _reserve_arrivals_by_block(
    block_demand: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return each block's reserved ``arrivals`` with ``week`` and running total ``through``."""

    def with_start_offsets(lots: DataFrame, sort_key: str) -> DataFrame:
        totals = (
            lots.filter("units > 0")
            .groupBy(*_INVENTORY_KEYS, sort_key)
            .agg(F.sum("units").alias("units"))
        )
        aggregates = {"start": SumBefore("units")}
        return materialize(
            with_running_aggregates(
                totals, _INVENTORY_KEYS, [sort_key], aggregates, NO_HOT_GROUPS
            )
        )

    receipts = deliveries.selectExpr(
        "site", "product_type AS component", "week", "quantity units"
    )
    allocations = match_units_fifo(
        with_start_offsets(block_demand, "block"),
        with_start_offsets(receipts, "week"),
        _INVENTORY_KEYS,
    )
    running_total = F.sum("units").over(
        Window.partitionBy(*_INVENTORY_KEYS, "block").orderBy("week")
    )
    return materialize(
        allocations.withColumn("through", running_total)
        .groupBy(*_INVENTORY_KEYS, "block")
        .agg(
            F.sort_array(F.collect_list(F.struct("through", "week"))).alias("arrivals")
        )
    )
