"""Near-duplicate detection for embeddings, using connected components over cosine similarity.

1. Each vector is assigned to every cross-polytope LSH bucket it probes. Two vectors with the same
   label are a candidate pair if they share a bucket.
2. A few pivots are sampled from each hot bucket. Vectors within half the threshold angle of a pivot
   form a clique, whose edges follow from the triangle inequality and need no pairwise check. This
   keeps the cost linear for large groups of duplicates or near-duplicates.
3. Buckets are split into tiles of bounded size, where the remaining candidates are verified by
   exact cosine similarity. A pair is counted only in its first shared bucket. Tiles return node
   degrees and a spanning forest instead of all pairs.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierfill.llm.components import connected_components, spanning_edges
from tierfill.llm.embeddings.cross_polytope import (
    LshIndex,
    padded_width,
    normalize_rows,
)
from tierfill.llm.embeddings.vectors import (
    as_matrix,
    as_vectors,
    split_by_dimension,
    inner_product,
    is_finite,
    vec_id,
)
from tierfill.llm.steps import lookup_join, shuffle_join, materialize_to_scratch

THRESHOLD = 0.93
RECALL = 0.999
# A tile compares two blocks of about this many vectors.
BLOCK_ROWS = 512

_BUCKET_KEYS = ["scope", "key"]
_NUM_PIVOTS = 8
# Safety margin so that rounding errors cannot add a vector to a clique.
_CLIQUE_MARGIN = 1e-9


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster near-duplicate vectors and flag the rows to keep.

    Returns one row per input row, with ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors with the same label and dimension are linked if their cosine similarity is at least
    ``threshold``. There are no false positives, and a pair exactly at the threshold is found with
    probability ``recall``, regardless of table size. The smallest id in a component is its
    ``component_id``, and rows with that id are kept.

    A row is never linked if its label is null, or if its vector is null, empty, zero or has a null
    or non-finite element. Duplicate rows are linked like any other identical vectors. A component
    id is null only if all its ids are null. Other columns are ignored. Empty input returns no rows.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("The threshold and the recall must lie between 0 and 1")
    nodes = _with_cliques(
        _hash_vectors(vectors, threshold, recall), threshold, block_rows
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _verify_candidate_pairs(tile, threshold)

    tiles = _build_tiles(nodes, block_rows).groupBy(*_BUCKET_KEYS, "left", "right")
    verified_links = materialize_to_scratch(
        tiles.applyInArrow(verify_tile, "node long, links long, partner long")
    )
    clique_members = nodes.filter("clique IS NOT NULL").select("node", "clique")
    clique_sizes = materialize_to_scratch(clique_members.groupBy("clique").count())
    clique_links = shuffle_join(
        clique_members, clique_sizes, ["clique"], matches="count"
    )
    return _assign_components(
        nodes,
        verified_links.union(clique_links.selectExpr("node", "count - 1", "clique")),
    )


def _hash_vectors(vectors: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Assign each row a ``node`` id. Only valid rows get a non-null ``vector`` and LSH ``keys``."""
    embedding = F.col("embedding")
    is_valid = F.col("label").isNotNull() & is_finite(embedding)
    is_valid &= F.exists(embedding, lambda value: value != 0)
    rows = vectors.select(
        vec_id(),
        F.struct("label", F.size(embedding).alias("dimension")).alias("scope"),
        F.when(is_valid, embedding).alias("vector"),
    )
    scope_counts = rows.filter("vector IS NOT NULL").groupBy("scope").count()
    by_padded_width = scope_counts.groupBy(
        F.ceil(F.log2(F.col("scope.dimension") - 0.5))
    )
    max_sizes = by_padded_width.agg(F.max("count"), F.max("scope.dimension")).collect()
    indexes = {
        padded_width(dimension): LshIndex.planned(
            padded_width(dimension), count, threshold, recall
        )
        for count, dimension in sorted(row[1:] for row in max_sizes)
    }
    schema_template = rows.withColumn("keys", F.lit(None).cast("array<long>"))
    hashed = rows.mapInArrow(partial(_with_lsh_keys, indexes), schema_template.schema)
    # Materialize so that the generated ids stay stable across actions.
    return materialize_to_scratch(
        hashed.withColumn("node", F.monotonically_increasing_id())
    )


def _with_lsh_keys(
    indexes: dict[int, LshIndex], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for sub_batch in split_by_dimension(batch, "vector"):
            keys = pa.nulls(len(sub_batch), pa.list_(pa.int64()))
            if not sub_batch["vector"].null_count:
                matrix = as_matrix(sub_batch["vector"])
                keys = as_vectors(indexes[padded_width(matrix.shape[1])].keys(matrix))
            yield sub_batch.append_column("keys", keys)


def _with_cliques(nodes: DataFrame, threshold: float, block_rows: int) -> DataFrame:
    """Add ``clique``, the first sufficiently similar pivot, for nodes whose primary bucket is hot.

    Pivots are sampled by hash from all vectors that probe a bucket, so a cluster that spans a
    bucket boundary gets the same pivot on both sides.
    """
    primary_entries = nodes.withColumn("key", F.col("keys")[0])
    bucket_sizes = (
        primary_entries.filter("key IS NOT NULL").groupBy(*_BUCKET_KEYS).count()
    )
    hot_buckets = materialize_to_scratch(
        bucket_sizes.filter(F.col("count") > block_rows // 4)
    )
    if hot_buckets.isEmpty():
        return nodes.withColumn("clique", F.lit(None).cast("long"))
    sample_hash = F.xxhash64("node")
    unit_vector = F.transform("vector", lambda value: value / F.col("norm")).alias(
        "unit"
    )
    pivots = materialize_to_scratch(
        lookup_join(
            _explode_bucket_keys(nodes), hot_buckets, _BUCKET_KEYS, matches="count"
        )
        .groupBy(*_BUCKET_KEYS, "count", F.pmod(sample_hash, F.lit(_NUM_PIVOTS)))
        .agg(
            F.min(F.struct(sample_hash.alias("draw"), "node", "vector")).alias("drawn")
        )
        .select(*_BUCKET_KEYS, "count", "drawn.*")
        .withColumn("norm", _norm())
        .groupBy(*_BUCKET_KEYS, "count")
        .agg(
            F.sort_array(F.collect_list(F.struct("draw", "node", unit_vector))).alias(
                "pivots"
            )
        )
    )
    min_product = F.col("norm") * (math.sqrt((1 + threshold) / 2) + _CLIQUE_MARGIN)
    nearby_pivots = F.filter(
        "pivots",
        lambda pivot: inner_product(F.col("vector"), pivot["unit"]) >= min_product,
    )
    return materialize_to_scratch(
        lookup_join(primary_entries, pivots, _BUCKET_KEYS, "left", matches="count")
        .withColumn("norm", F.when(F.col("pivots").isNotNull(), _norm()))
        .select(*nodes.columns, F.get(nearby_pivots, 0)["node"].alias("clique"))
    )


def _norm() -> Column:
    """Return the L2 norm of ``vector``, or null where squaring risks overflow or underflow."""
    norm = F.sqrt(inner_product(F.col("vector"), F.col("vector")))
    return F.when(F.abs(F.log10(norm)) < 100, norm)


def _explode_bucket_keys(nodes: DataFrame) -> DataFrame:
    return nodes.drop("vec_id").withColumn("key", F.explode("keys"))


def _build_tiles(nodes: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each bucket entry to every block pair (``left``, ``right``) it belongs to.

    The largest clique in a hot bucket fills the last blocks, which are not paired with each other.
    """
    entries = _explode_bucket_keys(nodes)
    clique_size = F.when(F.col("clique").isNotNull(), F.col("count")).otherwise(0)
    outer_blocks = F.ceil((F.col("size") - F.col("core.size")) / block_rows)
    hot_buckets = materialize_to_scratch(
        entries.groupBy(*_BUCKET_KEYS, "clique")
        .count()
        .groupBy(*_BUCKET_KEYS)
        .agg(
            F.sum("count").alias("size"),
            F.max(F.struct(clique_size.alias("size"), "clique")).alias("core"),
        )
        .filter(F.col("size") > block_rows)
        .withColumns(
            {
                "outer": outer_blocks,
                "blocks": outer_blocks + F.ceil(F.col("core.size") / block_rows),
            }
        )
    )
    block_expr = """CASE WHEN size IS NULL THEN 0
        WHEN clique = core.clique THEN outer + pmod(xxhash64(node), blocks - outer)
        ELSE pmod(xxhash64(node), outer) END"""
    partners_expr = "coalesce(IF(clique = core.clique, outer, blocks), 1)"
    return (
        lookup_join(entries, hot_buckets, _BUCKET_KEYS, "left", matches="size")
        .selectExpr(
            *entries.columns, f"{block_expr} AS block", f"{partners_expr} AS partners"
        )
        .filter("partners > 0")
        .withColumn("other", F.expr("explode(sequence(0, partners - 1))"))
        .withColumns(
            {"left": F.least("block", "other"), "right": F.greatest("block", "other")}
        )
        .drop("partners", "other")
    )


def _verify_candidate_pairs(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked ``node``, its ``links`` count and smallest reachable ``partner`` in a tile."""
    nodes = tile["node"].to_numpy()
    blocks = tile["block"].to_numpy()
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("left", "right")
    )
    unit_vectors = normalize_rows(as_matrix(tile["vector"]))
    src, dst = np.nonzero(unit_vectors[left] @ unit_vectors[right].T >= threshold)
    src, dst = left[src], right[dst]
    cliques = tile["clique"].fill_null(-1).to_numpy()
    is_new = (src < dst) | (blocks[src] != blocks[dst])
    is_new &= (cliques[src] != cliques[dst]) | (cliques[src] < 0)
    src, dst = _deduplicate_pairs(src[is_new], dst[is_new], tile)
    linked_nodes, degrees = np.unique(
        nodes[np.concatenate([src, dst])], return_counts=True
    )
    partners = linked_nodes.copy()
    high_nodes, low_nodes = spanning_edges(nodes[src], nodes[dst])
    partners[np.searchsorted(linked_nodes, high_nodes)] = low_nodes
    return pa.table({"node": linked_nodes, "links": degrees, "partner": partners})


def _deduplicate_pairs(
    src: np.ndarray, dst: np.ndarray, tile: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Drop row pairs that also share a bucket with a smaller key than this tile's."""
    keys = as_matrix(tile["keys"])
    tile_key = tile["key"][0].as_py()
    for probe_keys in keys.T:
        earlier = np.flatnonzero(probe_keys[src] < tile_key)
        duplicates = earlier[
            (keys[dst[earlier]] == probe_keys[src[earlier], None]).any(axis=1)
        ]
        src = np.delete(src, duplicates)
        dst = np.delete(dst, duplicates)
    return src, dst


def _assign_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    edge_exprs = ("greatest(node, partner) AS high", "least(node, partner) AS low")
    roots = connected_components(
        links.filter("node <> partner").selectExpr(*edge_exprs).distinct()
    )
    degrees = links.groupBy("node").agg(F.sum("links").alias("n_links"))
    members = materialize_to_scratch(
        nodes.select("node", "vec_id")
        .join(degrees, "node", "left")
        .join(roots, "node", "left")
        .selectExpr(
            "vec_id", "coalesce(n_links, 0) AS n_links", "coalesce(root, node) AS root"
        )
    )
    components = materialize_to_scratch(
        members.filter("n_links > 0")
        .groupBy("root")
        .agg(F.min("vec_id").alias("name"), F.count("*").alias("size"))
    )
    component_id = F.coalesce("name", "vec_id")
    return shuffle_join(members, components, ["root"], "left", matches="size").select(
        "vec_id",
        "n_links",
        component_id.alias("component_id"),
        component_id.eqNullSafe(vec_id()).alias("kept"),
    )
