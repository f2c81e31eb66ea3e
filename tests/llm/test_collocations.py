"""Test collocation mining against brute-force n-gram counting in Python, using synthetic texts."""

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.texts import documents, make_edge_case_rows
from tierfill.llm.collocations import mining
from tierfill.llm.collocations.graph import (
    build_compacted_graph,
    phrase_counts,
    unary_paths,
)
from tierfill.llm.collocations.mining import MiningConfig, mine_collocations
from tierfill.llm.collocations.words import TokenizedText


def count_ngrams(rows, max_words):
    counts = Counter()
    for _, text, _, lang in rows:
        for segment in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall(r"[^ \t]+", segment))
            for start in range(len(words)):
                for size in range(min(max_words, len(words) - start) + 1):
                    counts[
                        "und" if lang is None else lang, words[start : start + size]
                    ] += 1
    return counts


def reference_collocations(rows, config):
    counts = count_ngrams(rows, config.max_words)
    for lang in {lang for lang, _ in counts}:
        freq = {
            words: count
            for (ngram_lang, words), count in counts.items()
            if ngram_lang == lang
        }
        candidates = [
            words
            for words in freq
            if len(words) > 1 and freq[words] >= config.min_count
        ]
        covered = {
            subphrase
            for candidate in candidates
            for start in range(len(candidate))
            for stop in range(start + 2, len(candidate) + 1)
            if (subphrase := candidate[start:stop]) != candidate
            and 100 * freq[candidate] >= config.covered_percent * freq[subphrase]
        }
        scored = []
        for words in set(candidates) - covered:
            a, n = freq[words], freq[()]
            splits = [
                (k, freq[words[:k]], freq[words[k:]]) for k in range(1, len(words))
            ]
            score, _, *split_counts = min(
                (1000 * a * n // (x * y), k, x, y) for k, x, y in splits
            )
            scored.append((-score, -a, " ".join(words).encode(), *split_counts, n))
        for rank, (score, a, phrase, *rest) in enumerate(
            sorted(scored)[: config.top], 1
        ):
            yield lang, rank, phrase.decode(), -a, *rest, -score


def make_corpus(seed):
    rng = Random(seed)
    tokens = [
        *"a a a B b É é ab".split(),
        "a\x01",
        "\x1f",
        "x\xa0y",
        "𝔘",
        "\uffff",
        "\x85",
    ]
    tokens += ["new york", "once upon a time there was", "la la la la la la la"]
    separators = [" "] * 20 + ["  ", "\t", *".,;:!?\n\v\f\r", " . "]

    def make_text():
        size = rng.choice([1, 3, 40, 300])
        return "".join(
            rng.choice(tokens) + rng.choice(separators) for _ in range(size)
        )[:-1]

    langs = ["en", "en", "en", "", "und", None]
    rows = [(doc_id, make_text(), None, rng.choice(langs)) for doc_id in range(90)]
    return (
        rows
        + rows[:9]
        + [(*row, None, "odd") for row in make_edge_case_rows(long_words=3000)]
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("rules", "slice_bytes"),
    [
        (MiningConfig(5, 3), 2**20),
        (MiningConfig(5, 2, 80, 40), 300),
        (MiningConfig(2, 1), 999),
    ],
)
def test_collocations_match_brute_force_reference(spark, configure, rules, slice_bytes):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 97)
    rows = make_corpus(slice_bytes)
    result = mine_collocations(documents(spark, rows), rules, slice_bytes)
    assert [dtype for _, dtype in result.dtypes] == [
        "string",
        "bigint",
        "string",
        *["bigint"] * 5,
    ]
    assert (
        collect_sorted_rows(result)
        == sort_rows(reference_collocations(rows, rules))
        != []
    )


def test_graph_recovers_all_ngram_counts_across_slice_boundaries(spark):
    rows = make_corpus(1)[:25]
    graph = build_compacted_graph(
        documents(spark, rows), F.ifnull("lang", F.lit("und")), 5, 7
    )
    counts = count_ngrams(rows, 5).items()
    expected = [
        (lang, " ".join(words), len(words), count) for (lang, words), count in counts
    ]
    assert collect_sorted_rows(phrase_counts(graph, 5, 1)) == sort_rows(expected)


def test_unary_paths_split_at_branches_and_segment_ends():
    paths = unary_paths(TokenizedText(b"a b c d e\na b c d e\nx c d e f g\nq\n"), 3)
    assert list(zip(paths["path"].to_pylist(), paths["weight"], paths["ends"])) == [
        ("a b c d ", 2, 0),
        ("c d e ", 3, 2),
        ("x c d ", 1, 0),
        ("d e f g ", 1, 1),
        ("q ", 1, 1),
    ]


def test_large_segment_is_counted_in_slices(spark):
    docs = spark.range(1).selectExpr(
        "repeat('ha ', 4000000 + int(id)) AS text", "'x' AS lang"
    )
    rows = collect_sorted_rows(mine_collocations(docs), "phrase", "a", "n")
    assert rows == [
        (" ".join(["ha"] * size), 4_000_001 - size, 4_000_000) for size in range(2, 6)
    ]


def test_scores_are_exact_beyond_64_bits(make):
    a = 10**14 + 1
    left = 10**14 + 3
    right = 3 * 10**14 + 7
    n = 9 * 10**15 + 1
    rows = [
        ("x", "", 0, n),
        ("x", "p", 1, left),
        ("x", "q", 1, right),
        ("x", "p q", 2, a),
    ]
    counts = make.table("lang string, phrase string, size int, count long", rows)
    scored = mining._score_weakest_split(counts.filter("size = 2"), counts)
    assert collect_sorted_rows(scored, "score") == [(1000 * a * n // (left * right),)]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " .\t"), (3, "rare words")]])
def test_returns_no_rows_without_frequent_phrases(spark, rows):
    assert mine_collocations(documents(spark, rows)).collect() == []
