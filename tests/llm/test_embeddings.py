"""Test vector near-dedup and hard negative mining against brute force on random vectors."""

import math
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.texts import table
from tierfill.llm.embeddings import dedup, negatives
from tierfill.llm.embeddings.cross_polytope import LshIndex, hadamard_transform, rotate
from tierfill.llm.embeddings.dedup import near_duplicate_vectors
from tierfill.llm.embeddings.negatives import SelectionConfig, mine_hard_negatives
from tierfill.llm.embeddings.segments import (
    SummarisedVectors,
    summarise,
    filter_pairs_by_bounds,
)
from tierfill.llm.embeddings.vectors import (
    COMPONENTS_PER_BATCH,
    as_vectors,
    split_by_dimension,
)

CONFLICTING_COLUMNS = (
    "node",
    "scope",
    "key",
    "keys",
    "vector",
    "serial",
    "codes",
    "band",
    "count",
    "a.b",
)
INVALID_VECTORS = [
    None,
    [None, 1.0],
    [math.nan, 1.0],
    [math.inf, 1.0],
    [1.0, -math.inf],
]


def embeddings(spark, rows):
    vector_type = pa.list_(pa.float64())
    vectors_df = table(
        spark, rows, vec_id=pa.int64(), embedding=vector_type, label=pa.int32()
    )
    return vectors_df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    )


def is_valid_row(vector, label):
    return None not in (vector, label) and all(
        x is not None and math.isfinite(x) for x in vector
    )


def brute_force_near_duplicates(rows, threshold=0.93):
    unit_vectors = [
        (
            np.array(vector) / math.hypot(*vector)
            if is_valid_row(vector, label) and any(vector)
            else None
        )
        for _, vector, label in rows
    ]
    scopes = [
        unit is not None and (row[2], len(unit))
        for row, unit in zip(rows, unit_vectors)
    ]
    neighbors = [set() for _ in rows]
    for i, j in permutations(range(len(rows)), 2):
        if (
            scopes[i]
            and scopes[i] == scopes[j]
            and unit_vectors[i] @ unit_vectors[j] >= threshold
        ):
            neighbors[i].add(j)
    for i, (vec_id, _, _) in enumerate(rows):
        visited = frontier = {i}
        while frontier := set().union(*(neighbors[j] for j in frontier)) - visited:
            visited = visited | frontier
        component_id = min(
            (rows[j][0] for j in visited if rows[j][0] is not None), default=None
        )
        yield vec_id, len(neighbors[i]), component_id, vec_id == component_id


def brute_force_hard_negatives(rows, config, anchor_interval=5):
    rows = [
        (vec_id, [math.floor(config.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
        if vec_id is not None and is_valid_row(vector, label)
    ]
    rows = [row for row in rows if sum(x * x for x in row[1]) < 2**62]
    for anchor in (row for row in rows if row[0] % anchor_interval == 0):
        ranked = sorted(
            (-math.sumprod(anchor[1], row[1]), row[0], row[2] == anchor[2])
            for row in rows
            if row is not anchor and len(row[1]) == len(anchor[1])
        )
        for positive_sort_key, positive_id, _ in [row for row in ranked if row[2]][
            : config.positives
        ]:
            low, high = (
                -positive_sort_key * config.least_percent,
                -positive_sort_key * config.most_percent,
            )
            candidates = [
                row for row in ranked if not row[2] and low <= -100 * row[0] <= high
            ]
            for rank, (negative_sort_key, negative_id, _) in enumerate(
                candidates[: config.negatives], 1
            ):
                yield anchor[
                    0
                ], positive_id, rank, negative_id, -positive_sort_key, -negative_sort_key


def make_clustered_rows():
    """Build duplicates, tight and loose clusters, a chain, outliers, mixed dimensions and invalid rows."""
    rng = np.random.default_rng(5)
    vectors = list(rng.normal(size=(120, 48)))
    for size, spread in [(90, 0), (150, 0.03), (120, 0.2), (80, 0.28)]:
        vectors += list(rng.normal(size=48) + spread * rng.normal(size=(size, 48)))
    ids = rng.permutation(len(vectors)).tolist()
    rows = [(i, vector.tolist(), int(i % 7 == 0)) for i, vector in zip(ids, vectors)]
    rows += [(1000 - i, [math.cos(i / 4), math.sin(i / 4)], 3) for i in range(15)]
    rows += [
        (-i, [magnitude, magnitude] * 35, 3)
        for i, magnitude in enumerate([1e300, 1e-300, 2.0] * 4, 1)
    ]
    rows += [
        (2000 + i, vector, 3)
        for i, vector in enumerate([*INVALID_VECTORS, [], [0.0, 0.0]] * 2)
    ]
    rows += [(3000, rows[0][1], None), (3001, rows[0][1], None), rows[1], rows[1]]
    return [*rows, (None, *rows[2][1:]), (None, [5.0], 9), (None, None, None)]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("block_rows", [24, 5000])
def test_link_counts_and_components_match_brute_force(spark, block_rows):
    rows = make_clustered_rows()
    result_df = near_duplicate_vectors(
        embeddings(spark, rows), 0.93, 1 - 1e-7, block_rows
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        brute_force_near_duplicates(rows)
    )


def test_skewed_near_duplicate_cluster_is_collapsed_before_tiling(spark):
    embedding_expr = (
        "transform(sequence(1, 64), i -> sin(i * i) + hash(id, i) / 4e10) AS embedding"
    )
    vectors_df = spark.range(30_000).selectExpr(
        "id AS vec_id", embedding_expr, "1 AS label"
    )
    nodes_df = dedup._with_cliques(
        dedup._hash_vectors(vectors_df, 0.93, 0.999), 0.93, 512
    )
    assert dedup._build_tiles(nodes_df, 512).count() < 3000
    groups_df = (
        near_duplicate_vectors(vectors_df).groupBy("n_links", "component_id").count()
    )
    assert collect_sorted_rows(groups_df) == [(29_999, 0, 30_000)]


@pytest.mark.parametrize(("rows", "hashes"), [(5000, 1), (10**7, 2), (10**9, 3)])
def test_lsh_recall_at_threshold_holds_across_table_sizes(rows, hashes):
    index = LshIndex.planned(64, rows, 0.93, 0.99)
    bases = np.linalg.qr(np.random.default_rng(1).normal(size=(3000, 64, 2)))[0]
    left_keys = index.keys(bases[..., 0])
    right_keys = index.keys(bases @ [0.93, math.sqrt(1 - 0.93**2)])
    assert index.hashes == hashes
    assert (
        np.mean([not set(x).isdisjoint(y) for x, y in zip(left_keys, right_keys)])
        > 0.98
    )


def test_hadamard_transform_matches_matrix_and_rotation_is_orthogonal():
    matrix = [
        [(-1) ** (row & column).bit_count() for column in range(32)]
        for row in range(32)
    ]
    assert hadamard_transform(np.eye(32)).tolist() == matrix
    rotation = rotate(np.eye(32), (1, 2))
    assert np.allclose(rotation.T @ rotation, np.eye(32))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("rules", "block_rows"),
    [(SelectionConfig(), 150), (SelectionConfig(2, 4, 0, 100, scale=1), 5000)],
)
def test_hard_negatives_match_brute_force(spark, rules, block_rows):
    rng = np.random.default_rng(6)
    rows = make_clustered_rows()
    rows += [(5000 + i, rng.normal(size=7).tolist(), i % 4) for i in range(2700)]
    rows += [(9000 + i, (1e6 * rng.random(9)).tolist(), i % 2) for i in range(30)]
    rows += [(9100 + i, [], i % 2) for i in range(6)]
    is_anchor = F.col("vec_id") % 5 == 0
    result_df = mine_hard_negatives(
        embeddings(spark, rows), is_anchor, rules, block_rows
    )
    assert (
        collect_sorted_rows(result_df)
        == sort_rows(brute_force_hard_negatives(rows, rules))
        != []
    )


def test_high_dimensional_vectors_use_smaller_tiles_without_changing_results(
    spark, monkeypatch
):
    rng = np.random.default_rng(8)
    search_tile = negatives._search_tile
    rows = [(i, (1 + rng.normal(size=1000)).tolist(), i % 2) for i in range(200)]
    rows += [
        (1000 + i, (1 + rng.normal(size=30_000)).tolist(), i % 2) for i in range(4)
    ]

    def search_with_size_check(anchors, candidates, *args):
        assert max(len(anchors), len(candidates)) <= 40
        return search_tile(anchors, candidates, *args)

    monkeypatch.setattr(negatives, "BLOCK_COMPONENTS", 20_000)
    monkeypatch.setattr(negatives, "_search_tile", search_with_size_check)
    result_df = mine_hard_negatives(embeddings(spark, rows), F.col("vec_id") % 5 == 0)
    assert (
        collect_sorted_rows(result_df)
        == sort_rows(brute_force_hard_negatives(rows, SelectionConfig()))
        != []
    )


def test_split_by_dimension_limits_batch_size():
    dimensions = [3000] * 800 + [2, 0, 2, COMPONENTS_PER_BATCH + 1]
    vectors = pa.array([*(np.ones(dim, np.float32) for dim in dimensions), None])
    batches = list(
        split_by_dimension(
            pa.record_batch({"row": range(805), "vector": vectors}), "vector"
        )
    )
    assert [len(batch) for batch in batches] == [2, 2, 349, 349, 102, 1]
    assert sorted(row for batch in batches for row in batch["row"].to_pylist()) == list(
        range(805)
    )


def test_high_dimensional_near_duplicates_are_linked_across_batches(spark):
    rng = np.random.default_rng(9)
    originals = rng.normal(size=(200, 3000))
    vectors = np.vstack([originals, originals + 0.3 * rng.normal(size=originals.shape)])
    rows = [(i, vector.tolist(), 1) for i, vector in enumerate(vectors)]
    result_df = near_duplicate_vectors(embeddings(spark, rows).coalesce(1))
    assert collect_sorted_rows(result_df) == [
        (i, 1, i % 200, i < 200) for i in range(400)
    ]


def test_each_level_prunes_more_pairs_without_false_negatives():
    codes = np.random.default_rng(7).integers(-9, 10, (300, 70)).cumsum(axis=1)
    columns = map(as_vectors, (codes, *summarise(codes)))
    names = ["serial", "label", "codes", "means", "deviations"]
    vectors = SummarisedVectors.of(
        pa.table([codes[:, 0], codes[:, 0], *columns], names=names)
    )
    scores = codes @ codes.T
    lower_bounds, upper_bounds = np.quantile(
        scores, [0.9, 0.95], axis=1, method="nearest"
    )
    expected = set(
        zip(*np.nonzero((scores.T >= lower_bounds).T & (scores.T <= upper_bounds).T))
    )
    candidates = []
    for depth in (1, 2, 3):
        coarse = vectors._replace(levels=vectors.levels[:depth])
        candidates.append(
            set(
                zip(
                    *filter_pairs_by_bounds(
                        coarse, coarse, np.ones_like(scores), lower_bounds, upper_bounds
                    )
                )
            )
        )
    assert candidates[0] > candidates[1] > candidates[2] >= expected and len(
        candidates[2]
    ) < 1.2 * len(expected)


def test_empty_tables(spark):
    assert near_duplicate_vectors(embeddings(spark, [])).collect() == []
    assert mine_hard_negatives(embeddings(spark, []), F.lit(True)).collect() == []
