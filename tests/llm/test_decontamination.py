"""Test decontamination against a brute-force comparison of all windows and benchmark items."""

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.texts import documents, make_edge_case_rows, generate_text, table
from tierfill.llm import decontamination
from tierfill.llm.decontamination import (
    MatchConfig,
    decontaminate,
    find_leaks,
    flag_contaminated,
    hamming_join,
)
from tierfill.llm.queries import read_table


def make_benchmark(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def tokenize(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def make_shingles(words):
    return [
        " ".join(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    ]


def brute_force_leaks(rows, items, config):
    items = {
        (item_id, tuple(tokenize(text))) for item_id, text in items if tokenize(text)
    }
    item_freq = Counter(
        shingle for _, words in items for shingle in set(make_shingles(words))
    )

    def compute_shingle_weights(words):
        weights = Counter()
        for shingle in make_shingles(words):
            weights[shingle] += math.ceil(
                1000 / (1 + math.log(item_freq[shingle] or 1))
            )
        return weights

    def simhash(words):
        hashes = np.array(
            [xxh64_intdigest(word.encode(), 42) for word in set(words)], np.uint64
        )
        return 2 * (hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1).sum(
            axis=0
        ) > len(hashes)

    for doc_id, text in set(rows):
        words = tokenize(text)
        for item_id, item in items:
            item_weights = compute_shingle_weights(item)
            edit_similarity = (item_weights.total() - 5000) / (
                item_weights.total() + 5000
            )
            threshold = min(
                config.threshold, edit_similarity if edit_similarity > 1 / 3 else 1
            )
            for start in range(max(len(words) - len(item), 0) + 1):
                window = words[start : start + len(item)]
                similarity = (
                    item_weights & compute_shingle_weights(window)
                ).total() / (item_weights | compute_shingle_weights(window)).total()
                if similarity >= threshold:
                    distance = int((simhash(item) != simhash(window)).sum())
                    if distance <= config.radius:
                        yield doc_id, item_id, start, len(item), distance, similarity


@pytest.mark.usefixtures("as_if_large")
def test_find_leaks_matches_brute_force_reference(spark):
    rng = Random(3)
    template = "which of the following is the best answer to this"
    items = [
        (i, generate_text(rng, size)) for i, size in enumerate([14, 30, 30, 60, 90])
    ]
    items += [(10 + i, f"{template} {generate_text(rng, 20)}") for i in range(3)]
    items += [
        (20, "very short item"),
        (21, "la la la la la la la la"),
        (None, generate_text(rng, 9)),
    ]
    rows = [(1, template), (2, " ".join(items[3][1].split()[:55])), (3, "la " * 12)]
    for i, (_, item) in enumerate(items * 3):
        words = item.upper().split()
        for _ in range(i % 3):
            words[rng.randrange(len(words))] = rng.choice(["", "changed", "two more"])
        passage = ", ".join(words)
        rows.append(
            (100 + i, f"{generate_text(rng, i)} {passage}. {generate_text(rng, 9)}")
        )
    rows += [rows[-3], *make_edge_case_rows(long_words=300)]
    items += [items[0], (30, None), (31, "?!")]
    leaks = find_leaks(documents(spark, rows), make_benchmark(spark, items))
    expected = list(brute_force_leaks(rows, items, MatchConfig()))
    assert len({row[0] for row in expected if row[-1] < 1}) > 10
    assert_same_rows(
        collect_sorted_rows(leaks.withColumn("doc", F.col("doc.doc_id"))), expected
    )


def test_detects_items_with_one_word_substituted_inserted_or_deleted(spark, samples):
    items, rng, rows = (
        read_table(spark, f"{samples}/sf0.001", "benchmark"),
        Random(5),
        [],
    )
    for (item,) in collect_sorted_rows(items, "text"):
        words = item.split()
        for edit, (inserted, n_deleted) in enumerate(
            [(["other"], 1), (["other"], 0), ([], 1)]
        ):
            position = rng.randrange(len(words))
            rows.append(
                (edit, [*words[:position], *inserted, *words[position + n_deleted :]])
            )
        rows += [(3, words[: len(words) // 2]), (4, rng.sample(words, len(words)))]
    texts = [
        (edit, " ".join([generate_text(rng, 40), *variant, generate_text(rng, 40)]))
        for edit, variant in rows
    ]
    flags = flag_contaminated(documents(spark, texts), items)
    rates = dict(
        collect_sorted_rows(
            flags.groupBy("doc_id").agg(F.expr("avg(int(contaminated))"))
        )
    )
    assert min(rates[edit] for edit in range(3)) >= 0.95 and rates[3] == rates[4] == 0


def test_repeated_shingle_weight_is_capped_at_its_weight_in_the_item(
    spark, monkeypatch
):
    item = f"{generate_text(Random(1), 100)} 0 0 0 0 0 {generate_text(Random(2), 95)}"
    docs = documents(spark, [(1, "0 " * 100_000), (2, "0 " * 100_000 + item)])
    windows = []
    original_window_words = decontamination._window_words

    def spy_window_words(*args):
        windows.append(original_window_words(*args))
        return windows[-1]

    monkeypatch.setattr(decontamination, "_window_words", spy_window_words)
    flags = flag_contaminated(docs, make_benchmark(spark, [(1, item)]))
    assert collect_sorted_rows(flags, "doc_id", "contaminated") == [
        (1, False),
        (2, True),
    ]
    assert windows[0].count() < 50


def test_hamming_join_returns_each_fingerprint_within_radius_once(spark):
    rng, config = Random(4), MatchConfig()
    masks = [sum(2**bit for bit in rng.sample(range(64), n % 24)) for n in range(3000)]

    def to_df(fingerprints):
        signed = enumerate(np.array(fingerprints, np.uint64).view(np.int64).tolist())
        df = table(spark, signed, number=pa.int64(), fingerprint=pa.int64())
        return df.selectExpr("struct(number, 9 AS size) AS owner", "fingerprint")

    centre = rng.getrandbits(64)
    matches = hamming_join(
        to_df([centre ^ mask for mask in masks]), to_df([centre]), config
    )
    distances = enumerate(mask.bit_count() for mask in masks)
    expected = [(i, distance) for i, distance in distances if distance <= config.radius]
    assert collect_sorted_rows(matches, "owner.number", "distance") == expected


def test_edge_case_rows_are_flagged_or_kept_unchanged(spark):
    rows = make_edge_case_rows()
    suffix = rows[3][1][-150:].split(" ", 1)[1]
    duplicate = rows[4][1]
    docs = documents(spark, rows)
    items = make_benchmark(spark, [(8, suffix), (6, duplicate), (5, duplicate)])
    flags = flag_contaminated(docs, items).collect()
    assert len(flags) == len(rows)
    assert sorted(tuple(row) for row in flags if row.contaminated) == [
        (9004, True, 1, 8, 1.0),
        *[(9005, True, 2, 5, 1.0)] * 2,
    ]
    clean_df = decontaminate(docs, items)
    assert clean_df.columns == docs.columns
    assert_same_rows(
        collect_sorted_rows(clean_df, "doc_id", "text"), rows[:3] + rows[6:]
    )


def test_empty_tables(spark):
    flags = flag_contaminated(
        documents(spark, [(1, "some text")]), make_benchmark(spark, [])
    )
    assert collect_sorted_rows(flags) == [(1, False, 0, None, None)]
    assert (
        flag_contaminated(
            documents(spark, []), make_benchmark(spark, [(1, "item")])
        ).collect()
        == []
    )
