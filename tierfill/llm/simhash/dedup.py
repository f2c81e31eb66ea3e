"""Cluster near-duplicate documents into connected components by SimHash Hamming distance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfill.llm.components import connected_components
from tierfill.llm.corpus import (
    join_on_document_key,
    document_key,
    id_sort_key,
    text_bytes,
    unpack_row,
    exclude_documents,
)
from tierfill.llm.simhash.fingerprints import simhash
from tierfill.llm.simhash.trie import find_near_duplicate_edges
from tierfill.llm.steps import shuffle_join, materialize_to_scratch

SHINGLE_WORDS = 3
MAX_DISTANCE = 2


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the component, and is null only if all its ids are null.
    Exactly one row with that id is kept, even if the row is duplicated. Null, empty and blank texts
    have fingerprint 0 and are matched like any other. All shingles are used regardless of text
    length. Empty input returns no rows.

    Fingerprints are deduplicated before the search, so exact duplicates add no search cost.
    """
    assignments = _assign_components(docs, shingle_words, max_distance)
    return assignments.select("doc.doc_id", "fingerprint", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_near_duplicates` marks as kept, unchanged."""
    duplicates = _assign_components(docs, shingle_words, max_distance).filter(
        "NOT kept"
    )
    duplicates = materialize_to_scratch(
        duplicates.select("doc", "repeats_keeper").distinct()
    )
    deduplicated = exclude_documents(docs, duplicates)
    # Excluding by key also drops a kept row whose duplicates share its key, so restore one copy.
    keys_to_restore = duplicates.filter("repeats_keeper").select("doc")
    if keys_to_restore.isEmpty():
        return deduplicated
    restored = join_on_document_key(docs, keys_to_restore, "left_semi").dropDuplicates(
        ["doc"]
    )
    return deduplicated.union(unpack_row(restored))


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    # ``serial`` is only a tiebreaker for duplicate rows. Materializing keeps its values stable.
    fingerprints = materialize_to_scratch(
        docs.select(
            document_key(),
            simhash(text_bytes(), shingle_words).alias("fingerprint"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    sort_key = F.struct(id_sort_key(F.col("doc.doc_id")).alias("id"), "doc", "serial")
    distinct_fingerprints = materialize_to_scratch(
        fingerprints.groupBy("fingerprint").agg(
            F.count("*").alias("copies"), F.min(sort_key).alias("best")
        )
    )
    roots = connected_components(
        find_near_duplicate_edges(
            distinct_fingerprints.select("fingerprint"), max_distance
        )
    )
    fingerprint_roots = roots.selectExpr(
        "explode(array(node, root)) AS fingerprint", "root"
    ).distinct()
    duplicate_fingerprints = materialize_to_scratch(
        distinct_fingerprints.join(fingerprint_roots, "fingerprint", "left")
        .filter("copies > 1 OR root IS NOT NULL")
        .withColumn("root", F.coalesce("root", "fingerprint"))
    )
    components = materialize_to_scratch(
        duplicate_fingerprints.groupBy("root").agg(
            F.count("*").alias("size"), F.min("best").alias("keeper")
        )
    )
    canonical_lookup = shuffle_join(
        duplicate_fingerprints, components, ["root"], matches="size"
    )
    canonical_lookup = materialize_to_scratch(
        canonical_lookup.select("fingerprint", "copies", "keeper")
    )
    canonical = F.coalesce("keeper", sort_key)
    return shuffle_join(
        fingerprints, canonical_lookup, ["fingerprint"], "left", matches="copies"
    ).select(
        "doc",
        "fingerprint",
        canonical["id"]["doc_id"].alias("component_id"),
        (canonical["serial"] == F.col("serial")).alias("kept"),
        (canonical["doc"] == F.col("doc")).alias("repeats_keeper"),
    )
