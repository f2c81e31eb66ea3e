"""Test best-fit packing with worked examples, a reference simulation and packing invariants."""

from collections import defaultdict
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.texts import documents, make_edge_case_rows
from tierfill.llm.corpus import sanitized_text
from tierfill.llm.packing import SEQUENCE_LENGTHS, pack_best_fit, pack, pack_documents
from tierfill.llm.queries import packed_sequences
from tierfill.llm.tokens import build_tokenizer, read_merge_ranks, token_count

# Cost per token is lowest at capacity 10 and highest at capacity 4.
COSTS = {4: 6.0, 10: 10.0, 16: 20.0}


def assert_valid_packing(pieces, capacities):
    bins = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.bin_offset, piece.n_tokens)):
        assert piece.bin_offset == sum(
            previous.n_tokens for previous in bins[piece.bin_id]
        )
        bins[piece.bin_id].append(piece)
    for bin_pieces in bins.values():
        load = sum(piece.n_tokens for piece in bin_pieces)
        min_capacity = min(capacity for capacity in capacities if capacity >= load)
        assert {(piece.bin_tokens, piece.capacity) for piece in bin_pieces} == {
            (load, min_capacity)
        }
    return sum(piece.n_tokens for piece in pieces) / sum(
        b[0].capacity for b in bins.values()
    )


def test_bins_open_at_lowest_cost_per_token_and_shrink_to_fit():
    bins, offsets, loads, capacities = map(list, pack_best_fit([12, 7, 4, 3, 3], COSTS))
    assert (bins, offsets) == ([0, 1, 0, 1, 2], [0, 0, 12, 7, 0])
    assert (loads, capacities) == ([16, 10, 16, 10, 3], [16, 10, 16, 10, 4])


@given(st.lists(st.integers(0, 16), min_size=1))
def test_assigns_each_item_to_best_fit_bin(sizes):
    free_space, expected = [], []
    for size in sizes:
        if max(free_space, default=-1) < size:
            free_space.append(10 if size <= 10 else 16)
        expected.append(
            free_space.index(min(space for space in free_space if space >= size))
        )
        free_space[expected[-1]] -= size
    assert pack_best_fit(sizes, COSTS)[0].tolist() == expected


def test_token_counts_match_full_text_encoding(spark):
    rng = Random(0)
    tokenizer = build_tokenizer(read_merge_ranks())
    fragments = [
        " ",
        " ",
        "\n",
        " ",
        " ",
        "\x1c",
        "it",
        "'s",
        "é",
        "42",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(2000)]
    counts_df = documents(spark, enumerate(texts)).select(
        "doc_id", token_count(spark, sanitized_text())
    )
    assert collect_sorted_rows(counts_df) == [
        (n, len(tokenizer.encode_ordinary(t))) for n, t in enumerate(texts)
    ]


def test_packs_every_token_of_edge_case_rows_once(spark):
    tokenizer = build_tokenizer(read_merge_ranks())
    expected = []
    for doc_id, text in make_edge_case_rows():
        n_tokens = len(tokenizer.encode_ordinary(text or "")) + 1
        starts = enumerate(range(0, n_tokens, 8192))
        expected += [
            (doc_id, piece, start, min(8192, n_tokens - start))
            for piece, start in starts
        ]
    pieces = pack_documents(documents(spark, make_edge_case_rows())).collect()
    assert_same_rows([piece[:4] for piece in pieces], expected)
    assert_valid_packing(pieces, SEQUENCE_LENGTHS)


@pytest.mark.usefixtures("as_if_large")
def test_skewed_id_is_spread_across_groups_regardless_of_partitioning(spark):
    other_rows = [(doc_id, "x" * (doc_id % 40) or None) for doc_id in range(99)]
    docs_df = documents(spark, [(None, "abc")] * 100 + other_rows)
    packed_df = pack(docs_df, F.length("text"), COSTS, group_pieces=50)
    assert assert_valid_packing(packed_df.collect(), COSTS) > 0.9
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        pack(docs_df.repartition(5), F.length("text"), COSTS, 50)
    )
    n_groups = -(-packed_df.count() // 50)
    assert (
        packed_df.filter("doc_id IS NULL")
        .select(F.col("bin_id") % n_groups)
        .distinct()
        .count()
        > 3
    )


def test_no_documents(spark):
    assert pack_documents(documents(spark, [])).collect() == []


def test_sample_data_needs_minimal_padding(spark, samples):
    pieces = packed_sequences(spark, str(samples / "sf0.01")).collect()
    assert assert_valid_packing(pieces, SEQUENCE_LENGTHS) > 0.99
