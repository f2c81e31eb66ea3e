"""Test suffix-array dedup against brute-force sliding window counts."""

from collections import Counter
from hashlib import sha256
from itertools import groupby
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.texts import documents, make_edge_case_rows, generate_text
from tierfill.llm.buffers import TextBuffer
from tierfill.llm.queries import repeated_passages
from tierfill.llm.repeats.dedup import remove_duplicate_substrings
from tierfill.llm.repeats.parsing import PhraseParser
from tierfill.llm.repeats.suffixes import sort_suffixes, shares_prefix_with_previous

REPETITIVE_TEXTS = st.lists(
    st.lists(st.sampled_from([b"a", b"ab", b"\x00", b"\xff", b"abcabd" * 4])).map(
        b"".join
    ),
    min_size=1,
    max_size=5,
).filter(any)


def reference_remove_repeats(rows, length):
    """Yield each row's id, size in bytes, removed spans and remaining bytes."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        hash(text[offset : offset + length])
        for _, text in texts
        for offset in range(len(text) - length + 1)
    )
    for doc_id, text in texts:
        removed_mask = np.zeros(len(text), bool)
        for offset in range(len(text) - length + 1):
            if window_counts[hash(text[offset : offset + length])] > 1:
                removed_mask[offset : offset + length] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed_mask.item)
            if is_removed
        ]
        spans = tuple((run[0], run[-1] + 1) for run in runs)
        yield doc_id, len(text), spans, np.frombuffer(text, np.uint8)[
            ~removed_mask
        ].tobytes()


def assert_matches_reference(spark, rows, length, **options):
    result_rows = remove_duplicate_substrings(
        documents(spark, rows), length, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), row.kept)
        for row in result_rows
    ]
    assert_same_rows(actual, reference_remove_repeats(rows, length))


@given(REPETITIVE_TEXTS, st.integers(3, 30))
@settings(deadline=None, max_examples=300)
def test_phrase_based_suffix_sort_matches_naive_sort(values, length):
    texts = TextBuffer.of(values)
    parser = PhraseParser(length)
    suffixes = [value[offset:] for value in values for offset in range(len(value))]
    order = sort_suffixes(texts, np.arange(len(suffixes)), parser)
    assert [suffixes[offset] for offset in order.positions] == sorted(suffixes)
    starts, ends = parser.phrases(texts)
    assert (ends - starts).max() <= length

    order = sort_suffixes(
        texts, np.flatnonzero([len(s) >= length for s in suffixes]), parser
    )
    windows = [suffixes[offset][:length] for offset in order.positions]
    expected = [
        window == previous for window, previous in zip(windows, [None, *windows])
    ]
    assert shares_prefix_with_previous(texts, order, parser).tolist() == expected


def test_edge_cases_periodic_texts_and_passages_near_min_length(spark):
    rng = Random(1)
    rows = [(1, "a" * 400), (2, "b" * 401), (3, "spam and eggs " * 300), (4, "x" * 399)]
    for size in (399, 400, 401, 1500):
        passage = "".join(rng.choices("abcdefgh ", k=size))
        rows += [
            (size, f"{generate_text(rng, 99)}é{passage}é"),
            (-size, f"ũ{passage}è and more"),
        ]
    long_text = "".join(rng.choices("abcdefgh ", k=2**18 + 900))
    rows += [(5, long_text), (6, long_text[2**18 - 350 : 2**18 + 450])]
    assert_matches_reference(spark, rows + make_edge_case_rows(), 400)


@pytest.mark.usefixtures("as_if_large")
def test_handles_buckets_spanning_many_blocks(spark):
    rng = Random(2)
    fragments = [
        "a common passage that is everywhere",
        "a",
        "b",
        "ab",
        "ccc",
        generate_text(rng, 4),
    ]
    rows = [(doc_id, "".join(rng.choices(fragments, k=12))) for doc_id in range(150)]
    assert_matches_reference(spark, rows, 44, block_contexts=3)


def test_no_documents(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


def test_query_matches_reference_on_sample_data(spark, samples):
    rows = pq.read_table(
        samples / "sf0.001/documents.parquet", columns=["doc_id", "text"]
    )
    expected = [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, size, spans, remaining_bytes in reference_remove_repeats(
            zip(*rows.to_pydict().values()), 400
        )
    ]
    result_df = repeated_passages(spark, str(samples / "sf0.001"))
    assert_same_rows(collect_sorted_rows(result_df.drop("n_repeated_words")), expected)
    expected_word_counts = reference_repeated_word_counts(
        zip(*rows.to_pydict().values()), 51
    )
    assert_same_rows(
        collect_sorted_rows(result_df, "doc_id", "n_repeated_words"),
        expected_word_counts,
    )


def reference_repeated_word_counts(rows, length):
    """Yield each row's id and the number of words covered by repeated n-grams of ``length`` words."""
    texts = [(doc_id, tuple((text or "").encode().split())) for doc_id, text in rows]
    ngram_counts = Counter(
        words[offset : offset + length]
        for _, words in texts
        for offset in range(len(words))
    )
    for doc_id, words in texts:
        starts = (
            offset
            for offset in range(len(words) - length + 1)
            if ngram_counts[words[offset : offset + length]] > 1
        )
        yield doc_id, len(
            {
                word_index
                for offset in starts
                for word_index in range(offset, offset + length)
            }
        )


def test_repeated_passages_of_short_words_are_reported_but_not_removed(spark):
    rng = Random(11)
    passage = rng.choices("abcdefgh", k=51)
    rows = [
        (1, " ".join(passage)),
        (2, "x " + "\n".join(passage)),
        (3, " ".join(passage[1:])),
    ]
    rows += [
        (4, f"{generate_text(rng, 200_000)} {' '.join(passage)}"),
        *make_edge_case_rows(300),
    ]
    result_df = remove_duplicate_substrings(documents(spark, rows), report_words=51)
    assert_same_rows(
        collect_sorted_rows(result_df, "doc_id", "n_repeated_words"),
        reference_repeated_word_counts(rows, 51),
    )
    reported_df = result_df.filter("n_repeated_words = 51 AND size(spans) = 0")
    assert collect_sorted_rows(reported_df, "doc_id") == [(1,), (2,), (4,)]
