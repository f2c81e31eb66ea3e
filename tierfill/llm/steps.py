"""Materialized pipeline stages and skew-resistant joins."""

from collections.abc import Callable, Iterable, Sequence
from contextlib import AbstractContextManager
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tierfill.operators.joins import split_by_bloom_filter
from tierfill.operators.skew import (
    NO_HOT_GROUPS,
    find_hot_groups,
    hot_groups_among,
    salted_join,
)
from tierfill.session import temporary_settings
from tierfill.sources.formats import PARQUET, load, save
from tierfill.sources.scratch import materialize, create_scratch_folder, scratch_scope

# A table is broadcast only if its measured size in bytes is within this limit.
BROADCAST_BYTES_KEY = "spark.tierfill.llm.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = str(8 * 2**20)

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize_to_scratch(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared scratch folder, clean up shuffle files, and read the rows back.

    This truncates the lineage, so losing an executor recomputes at most the current step.
    """
    with temporary_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows)


def limit_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that caps Arrow batches sent to Python at a few megabytes.

    Executors and their Python workers retain their peak buffer allocations, which would otherwise
    accumulate over a job with many steps.
    """
    return temporary_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
    )


def shuffle_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    matches: str | None = None,
) -> DataFrame:
    """Join ``rows`` to a narrower, materialized ``table`` whose size scales with ``rows``.

    The table is never broadcast, so the plan is the same at any scale. A shuffle hash join avoids
    sorting text. If ``matches`` names a column with the number of matching rows per key, keys that
    would overload a partition are salted. Adaptive query execution handles any remaining skew.
    """
    hot_groups = hot_groups_among(table, keys, matches) if matches else NO_HOT_GROUPS
    return salted_join(rows, table.hint("shuffle_hash"), keys, hot_groups, how)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    matches: str | None = None,
) -> DataFrame:
    """Join ``rows`` to a materialized lookup ``table``, such as one built from a benchmark.

    Broadcast the table if it fits the size limit; otherwise fall back to :func:`shuffle_join`.
    """
    if fits_broadcast_limit(table):
        return rows.join(F.broadcast(table), list(keys), how)
    return shuffle_join(rows, table, keys, how, matches)


def sparse_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    **skew_options
) -> DataFrame:
    """Like :func:`lookup_join`, but fall back to :func:`bloom_filter_join` for a large table."""
    if fits_broadcast_limit(table):
        return rows.join(F.broadcast(table), list(keys), how)
    return bloom_filter_join(rows, table, keys, how, **skew_options)


def bloom_filter_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    matches: str | None = None,
    count_matches: bool = False,
) -> DataFrame:
    """Run a prefiltered :func:`shuffle_join`, for many or wide ``rows`` that rarely match.

    Only the candidate rows from :func:`split_by_bloom_filter` are shuffled. With
    ``count_matches``, the candidates are materialized first to detect hot keys.
    """
    candidates, unmatched = split_by_bloom_filter(rows, table, keys)
    if count_matches:
        candidates = materialize_to_scratch(candidates)
        joined = salted_join(
            candidates, table, keys, find_hot_groups(candidates, keys), how
        )
    else:
        joined = shuffle_join(candidates, table, keys, how, matches)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)


def run_stages(
    rows: DataFrame, stages: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Run ``stages`` in order, each reading the Parquet output of the previous one.

    A stage's intermediate tables are deleted when it ends, and the previous stage's output is
    deleted once the new output is written.
    """
    spark, previous_folder = rows.sparkSession, None
    for stage in stages:
        folder = create_scratch_folder(spark, "stage")
        with scratch_scope(spark), temporary_settings(spark, _SHUFFLE_CLEANUP_CONF):
            result = stage(rows)
            save(result, folder / "rows", PARQUET)
        if previous_folder:
            previous_folder.remove()
        rows = load([folder / "rows"], result.schema, PARQUET)
        previous_folder = folder
    return rows


def fits_broadcast_limit(table: DataFrame) -> bool:
    """Return whether a materialized ``table`` is small enough to broadcast."""
    limit = int(
        table.sparkSession.conf.get(BROADCAST_BYTES_KEY, _DEFAULT_BROADCAST_BYTES)
    )
    field_sizes = (
        _estimate_size_bytes(table[field.name], field.dataType)
        for field in table.schema
    )
    (total_bytes,) = table.agg(F.sum(reduce(add, field_sizes))).first()
    return (total_bytes or 0) <= limit


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size in bytes of ``value`` within an in-memory row."""
    slot = F.lit(8).cast("long")
    if isinstance(kind, StructType):
        return reduce(
            add,
            (_estimate_size_bytes(value[field.name], field.dataType) for field in kind),
            slot,
        )
    if isinstance(kind, ArrayType | MapType):
        return slot + F.coalesce(
            slot * F.size(value) + F.octet_length(F.to_json(value)), F.lit(0)
        )
    if isinstance(kind, StringType | BinaryType):
        return slot + F.coalesce(F.octet_length(value), F.lit(0))
    return slot
