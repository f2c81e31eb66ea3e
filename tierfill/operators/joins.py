"""Join and grid helpers with null-safe key matching."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfill.sources.scratch import materialize

_AXIS_BLOCK_ROWS = 1024

# Blocked Bloom filter: each key sets a few bits within a single 64-bit word.
_BITS_PER_KEY = 4
_KEYS_PER_WORD = 3
_MOST_FILTER_WORDS = 2**20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nullable: Sequence[str] | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join on ``keys`` using null-safe equality.

    If only some keys can be null, list them in ``nullable``. The others then use plain equality,
    so a downstream window or aggregation can reuse the partitioning.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = (
        f"`{key}` {'<=>' if nullable is None or key in nullable else '='} `{alias}`"
        for key, alias in right_aliases.items()
    )
    joined = left.join(
        right.withColumnsRenamed(right_aliases), F.expr(" AND ".join(conditions)), how
    )
    return joined.drop(*right_aliases.values())


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Left join ``df`` to ``summary``, which must have at most one row per join key.

    A keyed summary is materialized first, so the planner knows its size and avoids shuffling
    ``df`` when the summary is small. Without ``keys``, a scalar subquery is used.
    """
    if keys:
        return null_safe_join(df, materialize(summary), keys, "left")
    subquery = summary.select(F.struct("*")).scalar()
    return (
        df.withColumn("_summary", subquery)
        .selectExpr("*", "_summary.*")
        .drop("_summary")
    )


def split_by_bloom_filter(
    df: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``keys`` may be in a materialized ``table``, and the rest.

    A broadcast Bloom filter of bounded size avoids shuffling ``df``. Beyond a few million keys,
    the filter saturates and its false positive rate rises.
    """
    num_words = min(1 + table.count() // _KEYS_PER_WORD, _MOST_FILTER_WORDS)
    digest = F.xxhash64(*keys)
    word_index = F.shiftrightunsigned("_digest", 6 * _BITS_PER_KEY) % num_words
    bits = (
        f"shiftleft(1L, int(_digest >> {6 * bit} & 63))" for bit in range(_BITS_PER_KEY)
    )
    mask = F.expr(" | ".join(bits))
    by_word = table.select(digest.alias("_digest")).groupBy(word_index.alias("_word"))
    bloom_filter = by_word.agg(F.bit_or(mask).alias("_bits"))
    hashed = df.withColumn("_digest", digest).withColumn("_word", word_index)
    probed = hashed.join(F.broadcast(bloom_filter), "_word", "left")
    might_match = F.zeroifnull("_bits").bitwiseAND(mask) == mask
    temp_columns = ("_digest", "_word", "_bits")
    return probed.filter(might_match).drop(*temp_columns), probed.filter(
        ~might_match
    ).drop(*temp_columns)


def cross_join_axis(df: DataFrame, axis: DataFrame) -> DataFrame:
    """Cross join ``df`` with a dimension ``axis``, such as weeks or tiers.

    Use this when the result needs the full Cartesian product. The axis is counted, hashed into
    blocks of a fixed target size and joined on block number, so no task has to hold all of it.
    """
    axis = materialize(axis)
    num_blocks = 1 + axis.count() // _AXIS_BLOCK_ROWS
    replicated = df.withColumn(
        "_block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    axis_blocks = axis.withColumn(
        "_block", F.pmod(F.hash(*axis.columns), F.lit(num_blocks))
    )
    return replicated.join(axis_blocks, "_block").drop("_block")


def fill_grid(
    grid: DataFrame, sparse: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Left join the ``measures`` of ``sparse`` to ``grid`` on ``keys``, filling nulls with 0."""
    return null_safe_join(grid, sparse.select(*keys, *measures), keys, "left").fillna(
        0, list(measures)
    )
