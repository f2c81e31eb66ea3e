"""Data skew handling: detect groups too large for one task, then salt or repartition them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierfill.functions.columns import ColumnOrName, asc_nulls_last
from tierfill.session import get_shuffle_partitions
from tierfill.sources.scratch import materialize

# Groups of up to this many rows are never split, because splitting would cost more than it saves.
HOT_GROUP_ROWS_KEY = "spark.tierfill.hotGroupRows"
_DEFAULT_HOT_GROUP_ROWS = "50000"

# Target number of rows per task in a large sort, to avoid spilling to disk.
TASK_ROWS_KEY = "spark.tierfill.taskRows"
_DEFAULT_TASK_ROWS = "300000"

RANGE_COLUMN = "_range"

# Salts are hash-partitioned, so a small number of them would often collide in the same partition.
_MIN_SALTS = 128


@dataclass(frozen=True)
class HotGroups:
    """Groups that each exceed the average shuffle partition size; ``rows`` is their total size.

    There are fewer hot groups than shuffle partitions, which bounds the size of this object. Groups
    are identified by key hash; a collision marks a small group as hot but does not affect results.
    """

    keys: tuple[str, ...] = ()
    hashes: tuple[int, ...] = ()
    rows: int = 0

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def member(self) -> Column:
        """Predicate for rows that belong to a hot group. It is never null and needs no join."""
        return _group_hash(self.keys).isin(list(self.hashes)) if self else F.lit(False)


NO_HOT_GROUPS = HotGroups()


def find_hot_groups(
    rows: DataFrame, keys: Sequence[str], weight: str | None = None
) -> HotGroups:
    """Detect hot groups by counting ``rows`` per key, or by summing ``weight`` if it is given."""
    size = F.sum(weight) if weight else F.count("*")
    group_sizes = _get_largest_groups(
        rows.rollup(_group_hash(keys).alias("group")).agg(size.alias("size"))
    )
    total_rows = group_sizes.pop(None, 0)
    return _select_hot_groups(rows.sparkSession, keys, group_sizes, total_rows)


def hot_groups_among(groups: DataFrame, keys: Sequence[str], size: str) -> HotGroups:
    """Detect hot groups from a materialized table of each group's ``size``, without a shuffle."""
    group_sizes = _get_largest_groups(
        groups.select(_group_hash(keys).alias("group"), F.col(size).alias("size"))
    )
    total_rows = groups.agg(F.sum(size)).first()[0] if group_sizes else 0
    return _select_hot_groups(groups.sparkSession, keys, group_sizes, total_rows)


def can_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the auto-broadcast threshold."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_bytes)) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def skew_aware_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_groups: HotGroups | None = None,
) -> DataFrame:
    """Join so that no task receives all rows of a hot key, even without adaptive query execution.

    If ``lookup_df`` is small enough, it is broadcast and ``rows`` is not shuffled. Otherwise the
    hot keys are salted. Unless ``hot_groups`` is given, detecting them takes one scan of the keys.
    """
    if can_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), list(keys), how)
    if hot_groups is None:
        hot_groups = NO_HOT_GROUPS if rows.isStreaming else find_hot_groups(rows, keys)
    return salted_join(rows, lookup_df, keys, hot_groups, how)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    hot_groups: HotGroups,
    how: str = "inner",
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting hot keys to spread them over all partitions.

    Only the ``lookup_df`` rows for hot keys are replicated. The salt hashes the source partition
    ID, so it spreads even duplicate rows, and it is deterministic across task retries.
    """
    if not hot_groups:
        return rows.join(lookup_df, list(keys), how)
    num_salts = F.when(
        hot_groups.member, max(get_shuffle_partitions(rows.sparkSession), _MIN_SALTS)
    ).otherwise(1)
    hashable_cols = (rows[name] for name, dtype in rows.dtypes if "map<" not in dtype)
    salted_df = rows.withColumn(
        "_salt", F.pmod(F.hash(F.spark_partition_id(), *hashable_cols), num_salts)
    )
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the number of tasks needed to sort ``row_count`` rows with fixed memory per task."""
    return 1 + row_count // max(
        int(spark.conf.get(TASK_ROWS_KEY, _DEFAULT_TASK_ROWS)), 1
    )


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition about ``row_count`` rows for a join, window or aggregate on unskewed ``keys``.

    Spark sizes tasks by compressed bytes and never exceeds the session's shuffle partition count,
    which can leave millions of narrow rows per task. Inputs that are small relative to the
    available cores are returned unchanged.
    """
    spark = rows.sparkSession
    num_tasks = estimate_task_count(spark, row_count)
    num_partitions = get_shuffle_partitions(spark)
    if num_tasks <= min(num_partitions, spark.sparkContext.defaultParallelism):
        return rows
    return rows.repartition(max(num_tasks, num_partitions), *keys)


def repartition_by_range_evenly(
    rows: DataFrame, order: Sequence[ColumnOrName], row_count: int | None = None
) -> DataFrame:
    """Range-partition ``rows`` evenly by ``order``, allowing tied rows to span partitions.

    Ties are broken by source partition ID. Unlike a random salt or a row number, it does not
    depend on row order, so the partitioning is deterministic across task retries.

    An approximate ``row_count`` fixes the number of partitions. Without it, Spark coalesces
    partitions by compressed size, which underestimates data with many duplicate rows.
    """
    partition_args = (
        []
        if row_count is None
        else [_estimate_partition_count(rows.sparkSession, row_count)]
    )
    tagged_df = rows.withColumn("_origin", F.spark_partition_id())
    return tagged_df.repartitionByRange(
        *partition_args, *asc_nulls_last(order), "_origin"
    ).drop("_origin")


def assign_range_ids(
    rows: DataFrame, order: Sequence[ColumnOrName], row_count: int
) -> DataFrame:
    """Split ``rows`` by ``order`` into ranges small enough for one task and add the range ID.

    Range bounds are sampled, so the result is materialized to keep the IDs stable across uses.
    """
    partitioned_df = repartition_by_range_evenly(rows, order, row_count)
    return materialize(partitioned_df.withColumn(RANGE_COLUMN, F.spark_partition_id()))


def repartition_by_range_id(ranged_df: DataFrame, row_count: int) -> DataFrame:
    """Repartition the output of :func:`assign_range_ids` for a window within each range."""
    return ranged_df.repartitionById(
        _estimate_partition_count(ranged_df.sparkSession, row_count), RANGE_COLUMN
    )


def _get_largest_groups(group_sizes: DataFrame) -> dict[int | None, int]:
    hot_threshold, num_partitions = _get_skew_limits(group_sizes.sparkSession)
    largest = (
        group_sizes.filter(f"size > {hot_threshold}")
        .orderBy(F.desc("size"))
        .take(num_partitions + 1)
    )
    # Insert in ascending order so that a duplicate hash keeps the larger size.
    return dict(reversed(largest))


def _select_hot_groups(
    spark: SparkSession,
    keys: Sequence[str],
    group_sizes: dict[int, int],
    total_rows: int,
) -> HotGroups:
    _, num_partitions = _get_skew_limits(spark)
    hot_sizes = {
        key_hash: size
        for key_hash, size in group_sizes.items()
        if size * num_partitions > total_rows
    }
    return HotGroups(tuple(keys), tuple(hot_sizes), sum(hot_sizes.values()))


def _estimate_partition_count(spark: SparkSession, row_count: int) -> int:
    hot_threshold, num_partitions = _get_skew_limits(spark)
    return max(
        min(num_partitions, 1 + row_count // max(hot_threshold, 1)),
        estimate_task_count(spark, row_count),
    )


def _get_skew_limits(spark: SparkSession) -> tuple[int, int]:
    hot_threshold = spark.conf.get(HOT_GROUP_ROWS_KEY, _DEFAULT_HOT_GROUP_ROWS)
    return int(hot_threshold), get_shuffle_partitions(spark)


def _group_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(0), *keys)
