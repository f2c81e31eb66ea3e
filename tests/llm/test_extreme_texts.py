"""Test that every query returns the expected result for each document on adversarial texts."""

from zlib import crc32

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparing import collect_sorted_rows
from tests.llm.texts import labels, table
from tierfill.llm import queries

TEXTS = [
    b"a" * 1_200_000,
    b" " * 1_200_000 + b"x",
    b"\n" * 300_000,
    b"1 " * 300_000,
    "日本語".encode() * 100_000,
    b"broken \xff\xc3 bytes \xe2\x80 ann@example.org \xf0",
    b"\x00",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("extreme")
    docs_df = table(
        spark, enumerate(TEXTS), doc_id=pa.int64(), text=pa.binary(), lang=pa.string()
    )
    docs_df = docs_df.withColumns(
        {"text": F.col("text").cast("string"), "source": F.lit("://")}
    )
    docs_df.withColumn("n_chars", F.length("text")).write.parquet(
        f"{path}/documents.parquet"
    )
    labels_df = labels(spark, [(doc_id, doc_id % 2) for doc_id in range(3)], "toxic")
    labels_df.withColumn("quality", F.col("toxic")).write.parquet(
        f"{path}/labels.parquet"
    )
    benchmark_df = table(
        spark, [(1, "bytes ann example")], item_id=pa.int64(), text=pa.string()
    )
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


@pytest.mark.parametrize(
    ("query", "value", "expected"),
    [
        (
            queries.repeated_passages,
            "n_bytes - n_removed",
            [0, 1, 0, 0, 0, len(TEXTS[5]), 1],
        ),
        (queries.benchmark_contamination, "n_items", [0, 0, 0, 0, 0, 1, 0]),
        (queries.exact_copies, "keep_id", list(range(7))),
        (queries.shard_assignment, "text_crc32", list(map(crc32, TEXTS))),
        (queries.pages_without_boilerplate, "binary(text)", TEXTS),
        (queries.personal_data, "n_email", [0, 0, 0, 0, 0, 1, 0]),
        (queries.toxicity_scores, "score BETWEEN 0 AND 1", [True] * 7),
        (
            queries.near_copies,
            "fingerprint = repeat('0', 16)",
            [doc_id == 2 for doc_id in range(7)],
        ),
        (queries.quality_scores, "score BETWEEN 0 AND 1", [True] * 7),
    ],
)
def test_query_returns_expected_value_per_document(
    spark, folder, query, value, expected
):
    assert collect_sorted_rows(
        query(spark, folder).selectExpr("doc_id", value)
    ) == list(enumerate(expected))


def test_all_tokens_are_packed_unless_pipeline_rejects_document(spark, folder):
    def count_tokens_by_doc(query):
        return dict(
            collect_sorted_rows(query(spark, folder).groupBy("doc_id").sum("n_tokens"))
        )

    token_counts = count_tokens_by_doc(queries.packed_sequences)
    assert set(token_counts) == set(range(7)) and (
        token_counts[3],
        token_counts[6],
    ) == (300_002, 2)
    accepted_df = queries.toxicity_scores(spark, folder).filter(
        "NOT rejected AND doc_id <> 5"
    )
    assert count_tokens_by_doc(corpus_pipeline.run) == {
        doc_id: token_counts[doc_id]
        for (doc_id,) in collect_sorted_rows(accepted_df, "doc_id")
    }


def test_only_repeated_word_forms_collocations(spark, folder):
    actual = collect_sorted_rows(
        queries.phrase_collocations(spark, folder), "phrase", "a"
    )
    assert actual == [(" ".join("1" * size), 300_001 - size) for size in range(2, 6)]
