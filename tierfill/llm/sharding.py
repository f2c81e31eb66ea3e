"""Document sharding by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child is scored by hashing the document id with the child's identifier and
scaling by its weight, and the highest score is selected. Scores are independent of other nodes, so
changing a weight only moves documents into or out of that subtree, never between two others.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierfill.llm.corpus import doc_id, unpack_row, row_struct
from tierfill.llm.steps import materialize_to_scratch
from tierfill.operators.running import with_running_aggregates_by_range, rows_before

TOPOLOGY_LEVELS = ("region", "rack", "shard")


@dataclass(frozen=True)
class TopologyNode:
    """A region, rack or shard. ``weight`` sets its share of documents relative to its siblings."""

    number: int
    weight: float = 1.0
    children: Sequence[TopologyNode] = ()


def build_balanced_topology(
    num_shards: int, num_regions: int = 2, racks_per_region: int = 2
) -> list[TopologyNode]:
    """Distribute shards ``0`` to ``num_shards - 1`` round-robin over racks of equal, fixed weight.

    Load is balanced when the shard count is a multiple of the rack count. Adding a shard leaves
    rack and region weights unchanged, so documents move only to the new shard, from its own rack.
    """
    num_racks = min(num_regions * racks_per_region, num_shards)

    def build_rack(rack_id: int) -> TopologyNode:
        return TopologyNode(
            rack_id,
            children=[
                TopologyNode(shard_id)
                for shard_id in range(rack_id, num_shards, num_racks)
            ],
        )

    return [
        TopologyNode(
            region_id,
            children=[
                build_rack(rack_id)
                for rack_id in range(region_id, num_racks, num_regions)
            ],
        )
        for region_id in range(min(num_regions, num_racks))
    ]


def shard_placement(key: Column, regions: Sequence[TopologyNode]) -> Column:
    """Map ``key`` to a struct of ``region``, ``rack`` and ``shard``. Null is a valid key."""
    sibling_groups = F.from_json(
        F.lit(json.dumps(_flatten_topology(regions))),
        "array<array<struct<level: int, number: int, weight: double, family: int>>>",
    )

    def score_child(child: Column) -> Column:
        hash_bits = F.shiftrightunsigned(
            F.xxhash64(key, child["level"], child["number"]), 11
        )
        return F.struct(
            (F.log((hash_bits + 1) / 2**53) / child["weight"]), child.alias("node")
        )

    def append_best_child(path: Column, _: Column) -> Column:
        group_index = F.coalesce(F.try_element_at(path, F.lit(-1))["family"], F.lit(0))
        return F.array_append(
            path,
            F.array_max(F.transform(sibling_groups[group_index], score_child))["node"],
        )

    def path_to_struct(path: Column) -> Column:
        return F.struct(
            *(
                path[depth]["number"].alias(level)
                for depth, level in enumerate(TOPOLOGY_LEVELS)
            )
        )

    return F.aggregate(
        F.lit(list(TOPOLOGY_LEVELS)),
        F.slice(sibling_groups[0], 1, 0),
        append_best_child,
        path_to_struct,
    )


def assign_shards(docs: DataFrame, regions: Sequence[TopologyNode]) -> DataFrame:
    """Add each row's ``region``, ``rack`` and ``shard``, and its ``slot`` within the shard.

    Slots are contiguous from 0 and ordered by id, nulls last. Rows with the same id, including
    null, share a shard and get consecutive slots. Placement ignores the text, and empty input
    returns no rows. All input columns are passed through, so select the ones you need first.

    A shard is far too large for one task, so slots are computed by a range-partitioned prefix sum.
    """
    assigned = materialize_to_scratch(_with_placement(docs, regions))
    aggregates = {"slot": rows_before()}
    with_slots = with_running_aggregates_by_range(
        assigned, ["shard"], ["doc_id"], aggregates, assigned.count()
    )
    return unpack_row(
        with_slots, **{name: F.col(name) for name in (*TOPOLOGY_LEVELS, "slot")}
    )


def write_shards(
    docs: DataFrame, regions: Sequence[TopologyNode], output_dir: str
) -> None:
    """Write ``docs`` as Parquet to a new ``output_dir``, partitioned by ``region=/rack=/shard=``.

    Every row is written regardless of its text. Rows with the same id, including null, share a
    shard. The partition columns replace any input columns with the same names. Empty input creates
    a directory with no partitions.
    """
    assigned = unpack_row(
        _with_placement(docs, regions),
        **{level: F.col(level) for level in TOPOLOGY_LEVELS},
    )
    assigned.hint("rebalance", *TOPOLOGY_LEVELS).write.partitionBy(
        *TOPOLOGY_LEVELS
    ).parquet(output_dir)


def _with_placement(docs: DataFrame, regions: Sequence[TopologyNode]) -> DataFrame:
    placement = shard_placement(doc_id(), regions).alias("place")
    return docs.select(row_struct(), doc_id(), placement).select(
        "row", "doc_id", "place.*"
    )


def _flatten_topology(regions: Sequence[TopologyNode]) -> list[list[dict]]:
    """Return sibling groups breadth-first. A node's ``family`` indexes its children's group."""
    sibling_groups, group_indices = [], count(1)
    level_groups = [regions]
    for level, level_name in enumerate(TOPOLOGY_LEVELS):
        level_groups = [
            [node for node in siblings if node.weight > 0] for siblings in level_groups
        ]
        nodes = [node for siblings in level_groups for node in siblings]
        if not all(level_groups):
            raise ValueError(f"Every branch needs a {level_name} of positive weight")
        if len({node.number for node in nodes}) < len(nodes):
            raise ValueError(f"Every {level_name} needs a number of its own")
        sibling_groups += [
            [
                dict(
                    level=level,
                    number=node.number,
                    weight=node.weight,
                    family=next(group_indices),
                )
                for node in siblings
            ]
            for siblings in level_groups
        ]
        level_groups = [node.children for node in nodes]
    return sibling_groups
