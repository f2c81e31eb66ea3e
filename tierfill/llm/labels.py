"""Classifier labels and the held-out test split."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierfill.llm.corpus import doc_id


def held_out() -> Column:
    """Flag the third of documents in the test split: the CRC-32 of the id string is 1 modulo 3."""
    return (F.crc32(doc_id().cast("string")) % 3).eqNullSafe(1).alias("held_out")


def binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping null, non-binary and conflicting labels."""
    label = F.col(column).cast("int")
    return (
        labels.filter(F.col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy(doc_id())
        .agg(F.when(F.min(label) == F.max(label), F.min(label)).alias("label"))
        .filter("label IS NOT NULL")
    )
