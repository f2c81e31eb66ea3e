"""Test hierarchical sharding: sizes follow weights, and rows move only to or from a changed subtree."""

import math
import struct
from zlib import crc32

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.texts import documents, make_edge_case_rows
from tierfill.llm.queries import shard_assignment
from tierfill.llm.sharding import (
    TopologyNode,
    assign_shards,
    build_balanced_topology,
    shard_placement,
    write_shards,
)

NUM_KEYS = 20_000


def make_topology(region=1.0, rack=1.0, shard=1.0):
    """Build a two-region topology with the given weights for region 0, its rack 0 and that rack's shard 0."""
    racks = [
        TopologyNode(
            0, rack, [TopologyNode(0, shard), TopologyNode(1), TopologyNode(2)]
        ),
        TopologyNode(1, 1, [TopologyNode(3)]),
    ]
    return [
        TopologyNode(0, region, racks),
        TopologyNode(1, 1, [TopologyNode(2, 1, [TopologyNode(4), TopologyNode(5)])]),
    ]


def get_shard_moves(spark, old_topology, new_topology):
    shard_cols = (
        shard_placement(F.col("id"), nodes)["shard"]
        for nodes in (old_topology, new_topology)
    )
    moves_df = (
        spark.range(NUM_KEYS)
        .select(*shard_cols)
        .toDF("old", "new")
        .filter("old <> new")
    )
    return set(collect_sorted_rows(moves_df.distinct()))


def test_shard_fraction_is_product_of_normalized_path_weights(spark):
    shard = shard_placement(F.col("id"), make_topology(region=3, rack=2, shard=2))[
        "shard"
    ]
    fractions = [
        row_count / NUM_KEYS
        for _, row_count in collect_sorted_rows(
            spark.range(NUM_KEYS).groupBy(shard).count()
        )
    ]
    assert fractions == pytest.approx(
        [1 / 4, 1 / 8, 1 / 8, 1 / 4, 1 / 8, 1 / 8], abs=0.01
    )


def test_rows_move_only_into_or_out_of_reweighted_subtree(spark):
    assert get_shard_moves(spark, make_topology(), make_topology(shard=2)) == {
        (1, 0),
        (2, 0),
    }
    assert get_shard_moves(spark, make_topology(), make_topology(shard=0)) == {
        (0, 1),
        (0, 2),
    }
    assert get_shard_moves(spark, make_topology(), make_topology(rack=2)) == {
        (3, 0),
        (3, 1),
        (3, 2),
    }


@pytest.mark.parametrize("shards", [1, 2, 3, 16])
def test_adding_shard_moves_rows_only_to_new_shard(spark, shards):
    assert {
        new
        for _, new in get_shard_moves(
            spark, build_balanced_topology(shards), build_balanced_topology(shards + 1)
        )
    } == {shards}


@pytest.mark.usefixtures("as_if_large")
def test_slots_are_contiguous_and_ordered_by_id(spark):
    rows = (
        make_edge_case_rows()
        + [(7, "again")] * 50
        + [(doc_id, "x") for doc_id in range(100)]
    )
    docs_df = documents(spark, rows)
    assigned_df = assign_shards(docs_df, build_balanced_topology(4))
    assert assigned_df.columns == [*docs_df.columns, "region", "rack", "shard", "slot"]
    assert_same_rows(collect_sorted_rows(assigned_df, "doc_id", "text"), rows)
    assignments = collect_sorted_rows(assigned_df, "shard", "slot", "doc_id")
    for shard in range(4):
        _, slots, ids = zip(
            *(assignment for assignment in assignments if assignment[0] == shard)
        )
        assert list(slots) == list(range(len(slots)))
        assert list(ids) == sorted(ids, key=lambda value: (value is None, value))


def test_writes_each_row_to_its_assigned_shard(spark, tmp_path):
    docs_df = documents(spark, make_edge_case_rows())
    output_dir = str(tmp_path / "shards")
    write_shards(docs_df, make_topology(), output_dir)
    columns = ("doc_id", "text", "region", "rack", "shard")
    written_rows = collect_sorted_rows(spark.read.parquet(output_dir), *columns)
    assert written_rows == collect_sorted_rows(
        assign_shards(docs_df, make_topology()), *columns
    )


def test_no_documents_and_no_shards(spark):
    assert assign_shards(documents(spark, []), make_topology()).collect() == []
    with pytest.raises(ValueError, match="rack"):
        shard_placement(F.col("id"), [TopologyNode(0)])


def test_query_assigns_and_rebalances_sample_data(spark, samples):
    rows = shard_assignment(spark, str(samples / "sf0.01")).collect()
    assert {row.shard for row in rows} == set(range(16))
    target_shards = [row.grown_shard for row in rows if row.grown_shard != row.shard]
    assert set(target_shards) == {16} and len(target_shards) / len(
        rows
    ) == pytest.approx(1 / 20, abs=0.02)


def reference_shard_path(key, nodes, level=0):
    """Return the rendezvous hashing path, taking the child with the highest ``u ** (1 / weight)``."""

    def score_node(node):
        hash_value = 42 if key is None else xxh64_intdigest(struct.pack("<q", key), 42)
        for part in (level, node.number):
            hash_value = xxh64_intdigest(struct.pack("<i", part), hash_value)
        return math.log(((hash_value >> 11) + 1) / 2**53) / node.weight

    if not nodes:
        return ()
    selected_node = max(nodes, key=score_node)
    return selected_node.number, *reference_shard_path(
        key, selected_node.children, level + 1
    )


def test_weighted_placement_matches_python_reference(spark):
    topology = make_topology(region=2.5, rack=0.3, shard=4.0)
    assigned_df = spark.range(-50, 500).select(
        "id", shard_placement(F.col("id"), topology).alias("place")
    )
    expected = [(key, *reference_shard_path(key, topology)) for key in range(-50, 500)]
    assert collect_sorted_rows(assigned_df, "id", "place.*") == expected


def test_query_matches_python_reference(spark, tmp_path):
    rows = make_edge_case_rows() + [(i, "é" * i) for i in range(300)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for doc_id, text in rows:
        content = (text or "").encode()
        shards = (
            reference_shard_path(doc_id, build_balanced_topology(n_shards))[-1]
            for n_shards in (16, 17)
        )
        expected.append((doc_id, len(content) + 1, crc32(content), *shards))
    result_df = shard_assignment(spark, str(tmp_path))
    assert_same_rows(
        collect_sorted_rows(result_df.drop("law", "slot", "region", "rack")), expected
    )
