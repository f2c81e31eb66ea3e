"""Helpers that build synthetic texts and test DataFrames."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for internal columns.
CONFLICTING_COLUMNS = (
    "doc",
    "row",
    "hash",
    "size",
    "lines",
    "score",
    "label",
    "serial",
    "_salt",
    "a.b",
)


def generate_text(rng: Random, num_words: int) -> str:
    """Generate a text of random pseudo-words, a few of which occur frequently."""
    syllables = "ka lo mi nu ré sa ti vo wa zu".split()
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def table(
    spark: SparkSession, rows: Iterable[tuple], **columns: pa.DataType
) -> DataFrame:
    """Create a DataFrame of ``rows`` with the given column types and at most three partitions."""
    records = [dict(zip(columns, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(columns))
    ).coalesce(3)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text, source, lang) rows.

    Omitted trailing fields are null. Adds ``n_chars`` and the ``CONFLICTING_COLUMNS``.
    """
    string_type = pa.string()
    docs = table(
        spark,
        rows,
        doc_id=pa.int64(),
        text=string_type,
        source=string_type,
        lang=string_type,
    )
    extra_columns = (F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    return docs.select(
        "*", F.length("text").cast("long").alias("n_chars"), *extra_columns
    )


def labels(spark: SparkSession, rows: Iterable[tuple], label_column: str) -> DataFrame:
    """Create a DataFrame from (doc_id, label) rows."""
    return table(spark, rows, doc_id=pa.int64(), **{label_column: pa.int64()})


def make_edge_case_rows(long_words: int = 20_000) -> list[tuple]:
    """Return null, empty, blank and very long texts, null and duplicate ids, and duplicate rows."""
    rng = Random(99)
    duplicate_text = generate_text(rng, 90)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t "),
        (9004, generate_text(rng, long_words)),
        (9005, duplicate_text),
        (9005, duplicate_text),
        (9005, generate_text(rng, 30)),
        (None, generate_text(rng, 30)),
        (None, generate_text(rng, 30)),
        (None, None),
        (-7, "\x00 𝔘𝔫𝔦 日本語 x"),
    ]
