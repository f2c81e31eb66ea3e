"""Corpus preprocessing pipeline: filter, clean, deduplicate, decontaminate and pack documents.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve the input columns. Handling of nulls, duplicate rows, extra
columns and empty tables is defined by the underlying operators.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierfill.llm.corpus import unpack_row, row_struct
from tierfill.llm.decontamination import decontaminate
from tierfill.llm.line_dedup import remove_boilerplate
from tierfill.llm.packing import pack_documents
from tierfill.llm.queries import read_table, read_training_labels
from tierfill.llm.simhash.dedup import drop_near_duplicates
from tierfill.llm.steps import run_stages, limit_batch_size
from tierfill.llm.tokens import resolve_vocabulary_path
from tierfill.llm.toxicity.classifier import drop_toxic


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold. No-op without labels."""
    with limit_batch_size(spark):
        return drop_toxic(docs, read_training_labels(spark, sf_dir))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines and update ``n_chars``. Keep all rows, even if empty.

    Duplicate pages are counted once, so their text is preserved for the deduplication stage.
    """
    cleaned = remove_boilerplate(
        docs.select(row_struct(), "text", "source"), count_copies=False
    )
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    return unpack_row(cleaned, text=F.col("text"), n_chars=n_chars)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID row per near-duplicate cluster. Null and empty texts form one cluster."""
    with limit_batch_size(spark):
        return drop_near_duplicates(docs)


def filter_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. An empty text occupies one token."""
    with limit_batch_size(spark):
        return pack_documents(docs)


STAGES = [
    ("toxicity", filter_toxic),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("decontamination", filter_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    # Fail fast if the vocabulary is missing, even though only the last stage needs it.
    resolve_vocabulary_path()
    stages = (partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES)
    return run_stages(read_table(spark, sf_dir), stages)
