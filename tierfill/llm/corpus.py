"""Helpers for building document keys and joining per-document results back to the input rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierfill.llm.steps import sparse_lookup_join


def doc_id() -> Column:
    """Return ``doc_id`` cast to a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return ``text`` with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def sanitized_text() -> Column:
    """Return ``text`` with malformed byte sequences replaced by U+FFFD, so it is safe to decode."""
    return F.make_valid_utf8(text())


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes."""
    return text().cast("binary")


def document_key() -> Column:
    """Return a compact join key that distinguishes rows even if their ids are null or duplicated.

    Rows share a key only if both their id and text match.
    """
    return F.struct(doc_id(), F.xxhash64(text()).alias("digest")).alias("doc")


def id_sort_key(id_col: Column) -> Column:
    """Return a sort key that orders ids ascending with nulls last."""
    return F.struct(id_col.isNull().alias("missing"), id_col.alias("doc_id"))


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def join_on_document_key(docs: DataFrame, results_df: DataFrame, how: str) -> DataFrame:
    """Pack ``docs`` into ``row`` and join them to ``results_df`` on the document key ``doc``."""
    return sparse_lookup_join(
        docs.select(row_struct(), document_key()), results_df, ["doc"], how
    )


def unpack_row(packed_df: DataFrame, **result_cols: Column) -> DataFrame:
    """Unpack the ``row`` struct and add ``result_cols``, replacing columns of the same name."""
    remaining_cols = dict(result_cols)
    row_cols = [
        (
            remaining_cols.pop(name.lower()).alias(name.lower())
            if name.lower() in remaining_cols
            else F.col("row").getField(name).alias(name)
        )
        for name in packed_df.schema["row"].dataType.names
    ]
    return packed_df.select(
        *row_cols, *(column.alias(name) for name, column in remaining_cols.items())
    )


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the ``doc`` keys of the materialized table ``excluded_df``."""
    return unpack_row(
        join_on_document_key(docs, excluded_df.select("doc"), "left_anti")
    )
