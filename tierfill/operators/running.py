"""Running aggregates over ordered groups of any size.

A window function sorts each group in a single task, which adaptive query execution cannot split.
This module splits oversized groups into consecutive blocks. Each block is windowed independently
and then merged with the carry from preceding blocks, which gives the same result as one window.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tierfill.functions.columns import ColumnOrName, asc_nulls_last
from tierfill.functions.units import zero_fill
from tierfill.operators.joins import join_summary, null_safe_join
from tierfill.operators.skew import (
    RANGE_COLUMN,
    HotGroups,
    assign_range_ids,
    find_hot_groups,
    hot_groups_among,
    repartition_by_range_id,
    repartition_by_range_evenly,
)
from tierfill.session import use_unsorted_partition_writes
from tierfill.sources.scratch import materialize


@dataclass(frozen=True, eq=False)
class SumBefore:
    """Sum of ``value`` over the preceding rows of the group, or 0 for the first row."""

    value: ColumnOrName

    def aggregate(self) -> Column:
        """Return the sum over an entire block."""
        return F.sum(self.value)

    def over(self, window: WindowSpec) -> Column:
        """Return the sum over a window of preceding rows."""
        return zero_fill(self.aggregate().over(window))

    def merge(self, local_col: str, carry_col: str) -> Column:
        """Combine the block-local sum with the carry from preceding blocks, if any."""
        return F.col(local_col) + zero_fill(carry_col)


@dataclass(frozen=True, eq=False)
class MaxBefore:
    """Maximum non-null ``value`` over the preceding rows of the group, or null if there is none.

    On a struct whose first field is the sort key, this forward-fills the latest value.
    """

    value: ColumnOrName

    def aggregate(self) -> Column:
        """Return the maximum over an entire block."""
        return F.max(self.value)

    def over(self, window: WindowSpec) -> Column:
        """Return the maximum over a window of preceding rows."""
        return self.aggregate().over(window)

    def merge(self, local_col: str, carry_col: str) -> Column:
        """Combine the block-local maximum with the carry from preceding blocks, if any."""
        return F.greatest(local_col, carry_col)


Measures = Mapping[str, SumBefore | MaxBefore]


def rows_before() -> SumBefore:
    """Return a measure that counts the preceding rows in the group."""
    return SumBefore(F.lit(1))


def whole_group_window(
    keys: Sequence[str], order: Sequence[ColumnOrName]
) -> WindowSpec:
    """Return an unbounded window for groups that are not hot.

    It shares its sort with :func:`with_running_aggregates`.
    """
    window = Window.partitionBy(*keys).orderBy(*asc_nulls_last(order))
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    measures: Measures,
    hot_groups: HotGroups | None = None,
) -> DataFrame:
    """Add ``measures`` computed over the preceding rows in each group.

    ``order`` is ascending with nulls last; tied rows get consecutive positions. Regular groups
    cost one shuffle. Hot groups are detected unless ``hot_groups`` is given, and are split by range.
    """
    if hot_groups is None:
        hot_groups = find_hot_groups(df, keys)
    if not hot_groups:
        return _apply_window_measures(df, keys, order, measures)
    if not keys:
        return with_running_aggregates_by_range(
            df, keys, order, measures, hot_groups.rows
        )
    regular_df = _apply_window_measures(
        df.filter(~hot_groups.member), keys, order, measures
    )
    hot_df = with_running_aggregates_by_range(
        df.filter(hot_groups.member), keys, order, measures, hot_groups.rows
    )
    return regular_df.unionByName(hot_df)


def with_running_aggregates_by_step(
    df: DataFrame,
    keys: Sequence[str],
    step_col: str,
    order: Sequence[ColumnOrName],
    measures: Measures,
    decisive: DataFrame | None = None,
    nullable: Sequence[str] | None = None,
) -> DataFrame:
    """Add running aggregates for a few huge groups, ordered by a coarse step and then ``order``.

    This variant of :func:`with_running_aggregates` uses the values of ``step_col``, such as weeks,
    as blocks, so only steps that are themselves hot need range partitioning.

    Totals for steps that cannot be hot may be computed from a small set of ``decisive`` rows
    instead of all of ``df``. Those rows must cover every step that receives a carry. If neither
    ``keys`` nor ``step_col`` is listed in ``nullable``, the carry is joined without an extra
    shuffle; by default all of them are treated as nullable.
    """
    block_keys = [*keys, step_col]
    block_totals = materialize(
        _aggregate_blocks(df if decisive is None else decisive, block_keys, measures)
    )
    carry_df = materialize(
        with_running_aggregates(
            block_totals, keys, [step_col], _build_carry_measures(measures)
        )
    )
    windowed_df = with_running_aggregates(
        df,
        block_keys,
        order,
        measures,
        hot_groups_among(block_totals, block_keys, "_rows"),
    )
    return _merge_carry(windowed_df, carry_df, block_keys, measures, nullable)


def with_running_aggregates_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    measures: Measures,
    row_count: int,
) -> DataFrame:
    """Variant of :func:`with_running_aggregates` for about ``row_count`` rows, all in hot groups."""
    ranged_df = assign_range_ids(df, [*keys, *order], row_count)
    block_keys = [*keys, RANGE_COLUMN]
    carry_df = _apply_window_measures(
        _aggregate_blocks(ranged_df, block_keys, measures),
        keys,
        [RANGE_COLUMN],
        {**_build_carry_measures(measures), "_blocks_before": rows_before()},
    )
    # Only the first group in a range can have a carry, so at most one row per partition is broadcast.
    broadcast_carry = F.broadcast(carry_df.filter("_blocks_before > 0"))
    windowed_df = _apply_window_measures(
        repartition_by_range_id(ranged_df, row_count), block_keys, order, measures
    )
    return _merge_carry(windowed_df, broadcast_carry, block_keys, measures).drop(
        RANGE_COLUMN
    )


def materialize_sorted_blocks(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    row_count: int,
    rows_per_block: int,
    apart: Column,
) -> DataFrame:
    """Materialize about ``row_count`` rows with their position (``place``) and ``block`` ID.

    Positions follow ``order`` and are assigned during the write, so the rows are shuffled and
    written only once. Positions and block IDs increase with gaps, but positions are contiguous
    within a block, which holds at most ``rows_per_block`` rows. The output is partitioned by the
    added ``apart`` flag, so filters on it benefit from partition pruning.
    """
    sorted_df = repartition_by_range_evenly(df, order, row_count).sortWithinPartitions(
        *asc_nulls_last(order)
    )
    indexed_df = sorted_df.withColumns(
        {"place": F.monotonically_increasing_id(), "apart": apart}
    )
    with use_unsorted_partition_writes(df.sparkSession):
        materialized_df = materialize(indexed_df, divided_by=["apart"])
    return materialized_df.withColumn("block", F.expr(f"place DIV {rows_per_block}"))


def with_block_offsets(
    df: DataFrame, keys: Sequence[str], block_stats: DataFrame, size_col: str
) -> DataFrame:
    """Add each row's offset within its group, in rows (``ahead``) and blocks (``blocks_ahead``).

    ``df`` must come from :func:`materialize_sorted_blocks`, with ``keys`` as the leading sort
    columns. ``block_stats`` holds the ``size_col`` and ``first_place`` of each group's blocks. It
    may have several rows per block, so an existing aggregate can be reused to avoid another scan.
    """
    block_keys = [*keys, "block"]
    block_sizes = block_stats.groupBy(*block_keys).agg(
        F.sum(size_col).alias("_n"), F.min("first_place").alias("_first")
    )
    measures = {"_before": SumBefore("_n"), "_blocks_before": rows_before()}
    offsets = _apply_window_measures(block_sizes, keys, ["block"], measures).selectExpr(
        *block_keys,
        "_first - _before AS _place_gap",
        "block - _blocks_before AS _block_gap",
    )
    return join_summary(df, offsets, block_keys).selectExpr(
        *df.columns, "place - _place_gap AS ahead", "block - _block_gap AS blocks_ahead"
    )


def _apply_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    measures: Measures,
) -> DataFrame:
    window = whole_group_window(keys, order).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumns(
        {name: measure.over(window) for name, measure in measures.items()}
    )


def _aggregate_blocks(
    df: DataFrame, block_keys: Sequence[str], measures: Measures
) -> DataFrame:
    agg_exprs = (
        measure.aggregate().alias(f"_block_{name}")
        for name, measure in measures.items()
    )
    return df.groupBy(*block_keys).agg(F.count("*").alias("_rows"), *agg_exprs)


def _build_carry_measures(measures: Measures) -> Measures:
    return {
        f"_carried_{name}": replace(measure, value=f"_block_{name}")
        for name, measure in measures.items()
    }


def _merge_carry(
    windowed_df: DataFrame,
    carry_df: DataFrame,
    block_keys: Sequence[str],
    measures: Measures,
    nullable: Sequence[str] | None = None,
) -> DataFrame:
    carry_cols = list(_build_carry_measures(measures))
    merged_cols = {
        name: measure.merge(name, f"_carried_{name}")
        for name, measure in measures.items()
    }
    joined_df = null_safe_join(
        windowed_df,
        carry_df.select(*block_keys, *carry_cols),
        block_keys,
        "left",
        nullable,
    )
    return joined_df.withColumns(merged_cols).drop(*carry_cols)
