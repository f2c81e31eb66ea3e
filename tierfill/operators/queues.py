"""Allocation of a limited supply pool to ordered queues of claims."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierfill.functions.columns import ColumnOrName
from tierfill.functions.units import allocated_quantity
from tierfill.operators.joins import join_summary, null_safe_join, union_all
from tierfill.operators.running import (
    SumBefore,
    with_running_aggregates,
    with_running_aggregates_by_range,
)
from tierfill.operators.skew import (
    NO_HOT_GROUPS,
    RANGE_COLUMN,
    assign_range_ids,
    find_hot_groups,
    hot_groups_among,
)
from tierfill.sources.scratch import materialize

# Claim order only matters in queues that are partially filled.
_PARTIAL_FILL_CONDITION = "pool > 0 AND pool < demand"


def allocate_short_queues(
    claims: DataFrame, queue_keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Allocate each queue's ``pool`` to its claims' ``quantity`` in ``order``, as ``allocated_qty``.

    Each queue is sorted in a single task, so the caller must ensure that no queue is hot.
    """
    cumulative = with_running_aggregates(
        claims, queue_keys, order, {"_ahead": SumBefore("quantity")}, NO_HOT_GROUPS
    )
    return cumulative.withColumn(
        "allocated_qty", allocated_quantity("quantity", "pool", "_ahead")
    ).drop("_ahead")


def allocate_long_queues(
    claims: DataFrame,
    pools: DataFrame,
    queue_keys: Sequence[str],
    order: Sequence[ColumnOrName],
) -> DataFrame:
    """Allocate like :func:`allocate_short_queues`, but for queues of any length.

    ``pools`` is a materialized table of each queue's ``pool``, total ``demand`` and
    ``order_count``. Queues that are fully filled or have no supply skip the sort. Any other hot
    queue is range-partitioned, and only the range in which the pool is exhausted is sorted.
    """
    claims = null_safe_join(claims, pools, queue_keys)
    hot_groups = hot_groups_among(
        pools.filter(_PARTIAL_FILL_CONDITION), queue_keys, "order_count"
    )
    allocated = _allocate_with_fast_path(
        claims.filter(~hot_groups.member), queue_keys, order
    )
    if not hot_groups:
        return allocated
    ranged_df = assign_range_ids(
        claims.filter(hot_groups.member), [*queue_keys, *order], hot_groups.rows
    )
    block_keys = [*queue_keys, RANGE_COLUMN]
    block_totals = ranged_df.groupBy(*block_keys, "pool").agg(
        F.sum("quantity").alias("demand")
    )
    block_claims = join_summary(
        ranged_df.drop("pool", "demand"),
        split_pool_by_step(block_totals, queue_keys, RANGE_COLUMN),
        block_keys,
    )
    return allocated.unionByName(
        _allocate_with_fast_path(block_claims, block_keys, order).drop(RANGE_COLUMN)
    )


def split_pool_by_step(
    step_totals: DataFrame, queue_keys: Sequence[str], step_col: str
) -> DataFrame:
    """Split each queue's ``pool`` across a small number of steps, such as weeks, in step order.

    Each step then acts as a separate queue with its own ``pool`` and ``demand``, and at most one
    of them is partially filled.
    """
    cumulative_demand = F.sum("demand").over(
        Window.partitionBy(*queue_keys).orderBy(step_col)
    )
    return step_totals.withColumn(
        "pool",
        allocated_quantity("demand", "pool", cumulative_demand - F.col("demand")),
    )


def select_claims_greedily(claims: DataFrame, queue_keys: Sequence[str]) -> DataFrame:
    """Scan each queue in order and select every claim that the remaining pool can fill in full.

    A claim has a unique ``place`` in its queue, a positive ``quantity`` and its queue's ``pool``.
    The scan is inherently sequential, so a queue is scanned in a single task only once it is short.
    Longer queues are first reduced by parallel passes that each at least halve the pool.
    """
    columns = [*queue_keys, "place", "quantity", "pool"]
    pending = materialize(claims.filter("quantity <= pool").select(*columns))
    selected_dfs, short_queues = [], []
    while hot_groups := find_hot_groups(pending, queue_keys):
        short_queues.append(pending.filter(~hot_groups.member))
        pass_result = _advance_to_half_pool(
            pending.filter(hot_groups.member), queue_keys, hot_groups.rows
        )
        selected_dfs.append(pass_result.filter("taken").select(*columns))
        pending = pass_result.filter("still_waiting AND quantity <= pool").select(
            *columns
        )
    scan_result = _scan_queues_greedily(union_all([*short_queues, pending]), queue_keys)
    return union_all([*selected_dfs, scan_result]).drop("pool")


def _allocate_with_fast_path(
    claims: DataFrame, queue_keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    fast_path_claims = claims.filter(f"NOT ({_PARTIAL_FILL_CONDITION})")
    return fast_path_claims.withColumn(
        "allocated_qty", F.least("quantity", "pool")
    ).unionByName(
        allocate_short_queues(claims.filter(_PARTIAL_FILL_CONDITION), queue_keys, order)
    )


def _advance_to_half_pool(
    claims: DataFrame, queue_keys: Sequence[str], row_count: int
) -> DataFrame:
    """Advance each queue's greedy scan to a cutoff claim after which at most half the pool remains.

    The cutoff is the first large claim that fits or small claim that does not, where small means
    at most half the pool. Before it, the scan selects exactly the small claims, so it can be
    computed as a running total.
    """
    is_small = F.expr("quantity <= pool DIV 2")
    measures = {"spent": SumBefore(F.when(is_small, F.col("quantity")))}
    cumulative = materialize(
        with_running_aggregates_by_range(
            claims, queue_keys, ["place"], measures, row_count
        )
    )
    fits_pool = F.expr("quantity <= pool - spent")
    remaining = F.expr("pool - spent") - F.when(fits_pool, F.col("quantity")).otherwise(
        0
    )
    cutoffs = (
        cumulative.filter(is_small != fits_pool)
        .groupBy(*queue_keys)
        .agg(F.min("place").alias("turn"), F.min_by(remaining, "place").alias("left"))
    )
    is_pending = F.expr("coalesce(place > turn, false)")
    return join_summary(cumulative, cutoffs, queue_keys).withColumns(
        {
            "taken": fits_pool & ~is_pending,
            "still_waiting": is_pending,
            "pool": F.col("left"),
        }
    )


def _scan_queues_greedily(claims: DataFrame, queue_keys: Sequence[str]) -> DataFrame:
    def select_claims(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remaining = 0
        for batch in batches:
            mask = []
            for initial_pool, quantity in zip(
                batch["refill"].to_pylist(), batch["quantity"].to_pylist()
            ):
                remaining = remaining if initial_pool is None else initial_pool
                mask.append(quantity <= remaining)
                if mask[-1]:
                    remaining -= quantity
            yield batch.filter(pa.array(mask, pa.bool_()))

    is_first = (
        F.row_number().over(Window.partitionBy(*queue_keys).orderBy("place")) == 1
    )
    sorted_claims = claims.withColumn("refill", F.when(is_first, F.col("pool")))
    sorted_claims = sorted_claims.sortWithinPartitions(*queue_keys, "place")
    return sorted_claims.mapInArrow(select_claims, sorted_claims.schema).drop("refill")
