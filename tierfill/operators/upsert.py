"""Deduplication and upsert operators for applying a change feed to a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierfill.operators.joins import split_by_bloom_filter, union_all
from tierfill.operators.skew import can_broadcast
from tierfill.sources.scratch import materialize


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Deduplicate ``rows`` by ``keys``, keeping the row with the highest ``version``.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    value_cols = [column for column in rows.columns if column not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*version)).alias("_latest")
    return rows.groupBy(*keys).agg(latest).select(*keys, "_latest.*")


def upsert(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], removes: Column
) -> DataFrame:
    """Upsert ``changes`` into ``target``, deleting the keys whose change matches ``removes``.

    ``changes`` must have one row per key, which replaces all target rows with that key. Target rows
    with a null in the key never match and are retained. If the changed keys are too large to
    broadcast, a Bloom filter limits the shuffle to the target rows that may match.
    """
    changes = materialize(changes)
    changed_keys = changes.select(*keys)
    candidates = target
    unmatched_dfs = []
    # Equal keys of different types hash differently, so the Bloom filter requires matching types.
    if (
        not can_broadcast(changed_keys)
        and changed_keys.dtypes == target.select(*keys).dtypes
    ):
        candidates, *unmatched_dfs = split_by_bloom_filter(target, changed_keys, keys)
    unchanged_df = union_all(
        [candidates.join(changed_keys, list(keys), "left_anti"), *unmatched_dfs]
    )
    return unchanged_df.select(*target.columns).union(
        changes.filter(~removes).select(*target.columns)
    )
