"""Test SimHash near-dedup against brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.texts import documents, make_edge_case_rows, table
from tierfill.llm.components import connected_components
from tierfill.llm.queries import near_copies
from tierfill.llm.simhash.dedup import drop_near_duplicates, find_near_duplicates
from tierfill.llm.simhash.trie import (
    find_pairs_within_radius,
    find_near_duplicate_edges,
)


def fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        2**bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_hamming_pairs(keys, radius):
    pairs = combinations(sorted(set(keys)), 2)
    return [
        (left, right)
        for left, right in pairs
        if ((left ^ right) % 2**64).bit_count() <= radius
    ]


def reference_components(keys, radius):
    components = {key: {key} for key in keys}
    for left, right in brute_force_hamming_pairs(keys, radius):
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return components


def make_clustered_keys(rng, count):
    keys = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(count // 4))]
    while len(keys) < count:
        flipped_bits = rng.sample(range(64), rng.randint(1, 3))
        keys.append(
            rng.choice(keys[:3] + keys[-40:]) ^ sum(2**bit for bit in flipped_bits)
        )
    return np.unique(np.array(keys, np.uint64))


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_trie_search_finds_each_pair_within_radius_once(radius):
    keys = make_clustered_keys(Random(radius), 900)
    left, right = keys[::2], keys[1::2]
    input_pairs = [(left, left), (left, right), (right, right)]
    actual = np.hstack(
        [
            find_pairs_within_radius(keys_a, keys_b, radius)
            for keys_a, keys_b in input_pairs
        ]
    )
    assert sorted(map(tuple, np.sort(actual.T).tolist())) == brute_force_hamming_pairs(
        keys.tolist(), radius
    )


def test_finds_edges_between_subtrees_of_different_depths(spark):
    keys = make_clustered_keys(Random(5), 1200).view(np.int64).tolist()
    fingerprints_df = table(spark, zip(keys), fingerprint=pa.int64())
    components_df = connected_components(
        find_near_duplicate_edges(fingerprints_df, 2, subtree_size=90)
    )
    expected = [
        (key, min(component))
        for key, component in reference_components(keys, 2).items()
        if key > min(component)
    ]
    assert_same_rows(collect_sorted_rows(components_df), expected)


@pytest.mark.usefixtures("as_if_large")
def test_connected_components_on_path_and_star_graphs(spark):
    edges = [(node + 1, node) for node in range(20)] + [
        (999, node) for node in range(100, 200)
    ]
    components_df = connected_components(
        table(spark, edges, high=pa.int64(), low=pa.int64())
    )
    expected = [(node, 0) for node in range(1, 21)] + [
        (n, 100) for n in [*range(101, 200), 999]
    ]
    assert collect_sorted_rows(components_df) == expected


@pytest.mark.usefixtures("as_if_large")
def test_keeps_one_row_per_component_on_edge_cases(spark):
    rows = make_edge_case_rows()
    rows += [
        (9100, rows[3][1] + " more"),
        (9101, "Two WORDS"),
        (9102, "two\r\nwords"),
        (9103, "É"),
    ]
    docs_df = documents(spark, rows)
    result_rows = find_near_duplicates(docs_df).collect()
    component_ids = [9001] * 3 + [
        9004,
        9005,
        9005,
        9005,
        None,
        None,
        9001,
        -7,
        9004,
        9101,
        9101,
        9103,
    ]
    assert_same_rows(
        [
            (row.doc_id, row.fingerprint % 2**64, row.component_id)
            for row in result_rows
        ],
        [
            (doc_id, fingerprint(text), component_id)
            for (doc_id, text), component_id in zip(rows, component_ids)
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [rows[i] for i in (0, 3, 4, 6, 7, 8, 10, 12, 14)]
    assert_same_rows(collect_sorted_rows(deduplicated_df, "doc_id", "text"), expected)
    assert sum(row.kept for row in result_rows) == len(expected)


def test_no_documents(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_on_sample_data(spark, samples):
    rows = pq.read_table(samples / "sf0.001/documents.parquet").to_pylist()
    fingerprints = {row["doc_id"]: fingerprint(row["text"]) for row in rows}
    components = reference_components(fingerprints.values(), 2)
    expected = [
        (
            doc_id,
            f"{key:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in components[key]
            ),
        )
        for doc_id, key in fingerprints.items()
    ]
    result_df = near_copies(spark, str(samples / "sf0.001"))
    assert_same_rows(
        collect_sorted_rows(result_df, "doc_id", "fingerprint", "component_id"),
        expected,
    )
