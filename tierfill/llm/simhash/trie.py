"""Hamming distance self-join of 64-bit fingerprints using pairwise traversal of a binary trie.

Both nodes of a pair are expanded together. Each differing bit adds one to the pair's distance, and
pairs that exceed the radius are pruned along with their descendants. Spark joins traverse the top
of the trie, down to subtrees of bounded size. Tasks traverse the remaining subtree pairs locally.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierfill.llm.components import spanning_edges
from tierfill.llm.steps import materialize_to_scratch
from tierfill.operators.joins import union_all
from tierfill.session import get_shuffle_partitions

# Nodes with more fingerprints than this are split, regardless of depth.
SUBTREE_SIZE = 2**16

_FINGERPRINT_BITS = 64
_BITS_PER_JOIN = 4
_PAIR_BATCH_SIZE = 2**15


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, subtree_size: int = SUBTREE_SIZE
) -> DataFrame:
    """Return (``high``, ``low``) edges connecting all ``fingerprint`` values within ``radius``.

    The input must be materialized and deduplicated. Each task reduces its matching pairs to a
    spanning forest, so a dense cluster does not produce one row per pair.
    """
    pairs, subtrees = _find_candidate_subtrees(fingerprints, radius, subtree_size)
    pairs_with_keys = pairs.join(subtrees.toDF("left", "left_keys"), "left").join(
        subtrees.toDF("right", "right_keys"), "right"
    )
    num_partitions = get_shuffle_partitions(fingerprints.sparkSession)

    def traverse_subtrees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sides in zip(batch["left_keys"], batch["right_keys"]):
                left, right = (
                    np.sort(side.values.to_numpy().view(np.uint64)) for side in sides
                )
                edges = spanning_edges(
                    *find_pairs_within_radius(left, right, radius).view(np.int64)
                )
                yield pa.record_batch(list(edges), names=["high", "low"])

    # Traversal is CPU-bound, so fix the partition count to prevent coalescing by data size.
    return pairs_with_keys.repartition(num_partitions, "left", "right").mapInArrow(
        traverse_subtrees, "high long, low long"
    )


def find_pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int
) -> np.ndarray:
    """Return pairs of unequal keys within ``radius`` from two sorted key sets, as a (2, n) array.

    A trie node is a range of the sorted keys. If both sets are equal, each pair is returned once.
    Pairs are traversed depth-first in batches to bound memory usage.
    """
    is_self_join = np.array_equal(left, right)
    keys = left if is_self_join else np.concatenate([left, right])

    @cache
    def get_bit_prefix_sums(bit: int) -> np.ndarray:
        return np.concatenate([[0], np.cumsum((keys >> bit) & 1)]).astype(np.int32)

    def get_child_ranges(start: np.ndarray, stop: np.ndarray, bit: int) -> list[tuple]:
        split = stop - (
            get_bit_prefix_sums(bit)[stop] - get_bit_prefix_sums(bit)[start]
        )
        return [(start, split), (split, stop)]

    root = [0, len(left), len(keys) - len(right), len(keys), 0]
    stack = [(_FINGERPRINT_BITS - 1, np.array(root, np.int32)[:, None])]
    matches = [np.empty((2, 0), np.uint64)]
    while stack:
        bit, pairs = stack.pop()
        # When both nodes hold a single key, compare all their bits at once instead of descending.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        leaf_keys = np.stack(
            [keys[pairs[0][is_leaf_pair]], keys[pairs[2][is_leaf_pair]]]
        )
        distance = np.bitwise_count(leaf_keys[0] ^ leaf_keys[1])
        matches.append(leaf_keys[:, (distance > 0) & (distance <= radius)])
        if is_leaf_pair.all():
            continue
        pairs = pairs.compress(~is_leaf_pair, axis=1)
        right_ranges = get_child_ranges(*pairs[2:4], bit)
        child_pairs = []
        for left_bit, left_range in enumerate(get_child_ranges(*pairs[:2], bit)):
            for right_bit, right_range in enumerate(right_ranges):
                prefix_distance = pairs[4] + (left_bit != right_bit)
                is_candidate = (
                    (prefix_distance <= radius)
                    & (left_range[0] < left_range[1])
                    & (right_range[0] < right_range[1])
                )
                is_candidate &= left_range[0] <= right_range[0]
                child_pairs.append(
                    np.stack([*left_range, *right_range, prefix_distance]).compress(
                        is_candidate, axis=1
                    )
                )
        next_pairs = np.concatenate(child_pairs, axis=1)
        batch_offsets = range(0, next_pairs.shape[1], _PAIR_BATCH_SIZE)
        stack += [
            (bit - 1, next_pairs[:, offset : offset + _PAIR_BATCH_SIZE])
            for offset in batch_offsets
        ]
    return np.concatenate(matches, axis=1)


def _find_candidate_subtrees(
    keys: DataFrame, radius: int, subtree_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the (``left``, ``right``) subtree pairs within ``radius``, and each subtree's keys."""
    root = _node_at_depth(F.col("id"), 0)
    pairs = (
        keys.sparkSession.range(1, numPartitions=1)
        .select(root, root)
        .toDF("left", "right")
    )
    assigned_keys = []
    for depth in range(_BITS_PER_JOIN, _FINGERPRINT_BITS + 1, _BITS_PER_JOIN):
        keys = keys.select(
            "fingerprint", _node_at_depth(F.col("fingerprint"), depth).alias("node")
        )
        node_counts = materialize_to_scratch(keys.groupBy("node").count())
        parent = _node_at_depth(F.col("node.prefix"), depth - _BITS_PER_JOIN)
        pairs = materialize_to_scratch(
            _expand_node_pairs(pairs, node_counts.select(parent, "node"), radius)
        )
        oversized_nodes = node_counts.filter(F.col("count") > subtree_size).select(
            "node"
        )
        if oversized_nodes.isEmpty():
            assigned_keys.append(keys)
            break
        assigned_keys.append(keys.join(oversized_nodes, "node", "left_anti"))
        keys = materialize_to_scratch(keys.join(oversized_nodes, "node", "left_semi"))
    return pairs, materialize_to_scratch(
        union_all(assigned_keys).groupBy("node").agg(F.collect_list("fingerprint"))
    )


def _expand_node_pairs(pairs: DataFrame, children: DataFrame, radius: int) -> DataFrame:
    """Replace each split node with its children and prune pairs that exceed ``radius``."""
    prefix_distance = F.expr(
        "bit_count((left.prefix ^ right.prefix) & left.mask & right.mask)"
    )
    for side in ("left", "right"):
        pairs = (
            pairs.join(children.toDF(side, "child"), side, "left")
            .withColumn(side, F.coalesce("child", side))
            .drop("child")
            .filter(prefix_distance <= radius)
        )
    return pairs.filter("left.prefix <= right.prefix")


def _node_at_depth(key: Column, depth: int) -> Column:
    """Return the trie node for the ``depth``-bit prefix of ``key``."""
    mask = F.lit(-(2 ** (_FINGERPRINT_BITS - depth)) if depth else 0).cast("long")
    return F.struct(key.bitwiseAND(mask).alias("prefix"), mask.alias("mask"))
