"""Test exact dedup on worked examples, with forced hash collisions, and against a Python reference."""

from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.texts import documents, make_edge_case_rows
from tierfill.llm.corpus import text
from tierfill.llm.exact_dedup import find_exact_duplicates, remove_whitespace
from tierfill.llm.queries import exact_copies, read_table


def test_keeps_one_row_with_smallest_id_per_group(spark):
    rows = [
        (None, "a"),
        (3, "a"),
        (2, "a"),
        (2, "a"),
        (4, "A"),
        (6, None),
        (5, ""),
        (None, "b"),
    ]
    assert collect_sorted_rows(find_exact_duplicates(documents(spark, rows))) == [
        (None, None, 1, True),
        (None, 2, 4, False),
        (2, 2, 4, False),
        (2, 2, 4, True),
        (3, 2, 4, False),
        (4, 4, 1, True),
        (5, 5, 2, True),
        (6, 5, 2, False),
    ]


def test_rank_takes_precedence_over_id_and_columns_pass_through(spark):
    docs_df = documents(spark, [(1, "ab"), (3, "a\vb"), (2, "a b"), (4, "a b")])
    options = {"content": remove_whitespace(text()), "rank": -F.length("text")}
    result_df = find_exact_duplicates(docs_df, "hash", **options)
    assert collect_sorted_rows(result_df, "doc_id", "keep_id") == [
        (1, 2),
        (2, 2),
        (3, 2),
        (4, 4),
    ]
    assert set(collect_sorted_rows(result_df, "hash")) == {("mine",)}


@pytest.mark.usefixtures("as_if_large")
def test_hash_collisions_do_not_merge_different_texts(spark):
    rows = make_edge_case_rows() + [(doc_id, "copy") for doc_id in range(40)]
    docs_df = documents(spark, rows)
    result_df = find_exact_duplicates(
        docs_df, content_hash=lambda content: F.length(content) % 2
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        find_exact_duplicates(docs_df)
    )
    group_sizes = Counter(text or "" for _, text in rows)
    expected = [(doc_id, group_sizes[text or ""]) for doc_id, text in rows]
    assert_same_rows(collect_sorted_rows(result_df, "doc_id", "group_size"), expected)


def test_query_matches_python_reference(spark, samples, tmp_path):
    rows = (
        collect_sorted_rows(read_table(spark, f"{samples}/sf0.001"), "doc_id", "text")
        + make_edge_case_rows()
    )
    rows += [(-doc_id - 9, page.replace(" ", "\v\r")) for doc_id, page in rows[:20]]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    groups, expected = defaultdict(list), []
    for doc_id, page in rows:
        content = b"".join((page or "").encode().split())
        groups[sha256(content).hexdigest()].append(
            (-len(page or ""), doc_id is None, doc_id)
        )
    for digest, group in groups.items():
        ids = [doc_id for *_, doc_id in sorted(group)]
        expected += [
            (member_id, ids[0], len(ids), rank == 0, digest)
            for rank, member_id in enumerate(ids)
        ]
    assert_same_rows(collect_sorted_rows(exact_copies(spark, str(tmp_path))), expected)


def test_no_documents(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
