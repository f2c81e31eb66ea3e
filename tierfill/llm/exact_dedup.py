"""Exact deduplication using a 128-bit content hash, verified by byte comparison."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierfill.llm.corpus import doc_id, id_sort_key, text, unpack_row
from tierfill.llm.steps import (
    lookup_join,
    split_by_bloom_filter,
    shuffle_join,
    sparse_lookup_join,
    materialize_to_scratch,
)


def remove_whitespace(value: Column) -> Column:
    """Remove spaces, tabs, line breaks and form feeds from ``value``."""
    return F.regexp_replace(value, r"[\x20\x09-\x0D]+", "")


def md5_bytes(content: Column) -> Column:
    """Return the 128-bit binary MD5 digest used to group documents."""
    return F.unhex(F.md5(content))


def find_exact_duplicates(
    docs: DataFrame,
    *passthrough_cols: Column | str,
    content: Column | None = None,
    rank: Column | None = None,
    content_hash: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """Group documents with identical ``content``, which defaults to the text.

    Returns one row per input row, with ``doc_id``, the ``passthrough_cols``, ``keep_id``,
    ``group_size`` and ``kept``. Exactly one row per group is kept, even among identical rows: the
    first by ascending ``rank``, then id, with null ids last. Null and empty texts form one group.
    Texts are compared without truncation. Empty input returns no rows.

    Hashes are first counted on a narrow projection. Only content with a repeated hash is shuffled
    for comparison, and it is deduplicated map-side, so a large group costs one row per task.
    """
    content = F.coalesce(text() if content is None else content, F.lit("")).cast(
        "binary"
    )
    rows = docs.select(
        doc_id(),
        F.struct(doc_id(), *passthrough_cols).alias("row"),
        (F.lit(0) if rank is None else rank).alias("rank"),
        content.alias("content"),
    )
    members = _assign_group_keys(rows, content_hash(F.col("content")))
    sort_key = F.struct("rank", id_sort_key(F.col("row.doc_id")).alias("id"), "serial")
    duplicate_groups = materialize_to_scratch(
        members.groupBy("hash", "variant")
        .agg(F.count("*").alias("size"), F.min(sort_key).alias("best"))
        .filter("size > 1")
    )
    is_unique = F.col("size").isNull()
    return unpack_row(
        shuffle_join(
            members, duplicate_groups, ["hash", "variant"], "left", matches="size"
        ),
        keep_id=F.when(is_unique, F.col("row.doc_id")).otherwise(
            F.col("best.id.doc_id")
        ),
        group_size=F.coalesce("size", F.lit(1)),
        kept=is_unique | (F.col("serial") == F.col("best.serial")),
    )


def _assign_group_keys(rows: DataFrame, content_hash: Column) -> DataFrame:
    """Add each row's content ``hash`` and a ``variant`` number that resolves hash collisions."""

    def assign_row_ids(df: DataFrame) -> DataFrame:
        # These ids only break ties between identical rows. Materialize to keep them stable.
        return materialize_to_scratch(
            df.drop("content").withColumn("serial", F.monotonically_increasing_id())
        )

    hashed = rows.withColumn("hash", content_hash)
    members = assign_row_ids(hashed.withColumn("variant", F.lit(0)))
    duplicate_hashes = materialize_to_scratch(
        members.groupBy("hash").count().filter("count > 1")
    )
    candidate_ids = sparse_lookup_join(
        members.select("doc_id", "hash"), duplicate_hashes, ["hash"], matches="count"
    )
    candidates, _ = split_by_bloom_filter(
        rows, materialize_to_scratch(candidate_ids.select("doc_id")), ["doc_id"]
    )
    contents = candidates.select(content_hash.alias("hash"), "content").distinct()
    collisions = materialize_to_scratch(
        contents.groupBy("hash").count().filter("count > 1").select("hash")
    )
    if collisions.isEmpty():
        return members
    variant_id = F.row_number().over(Window.partitionBy("hash").orderBy("content"))
    variants = materialize_to_scratch(
        lookup_join(contents, collisions, ["hash"]).withColumn("variant", variant_id)
    )
    return assign_row_ids(
        lookup_join(hashed, variants, ["hash", "content"], "left").fillna(
            {"variant": 0}
        )
    )
