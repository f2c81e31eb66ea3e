"""Hard negative mining for contrastive training.

A hard negative has a different label from the anchor but scores almost as high as a positive.

Vectors are quantised so that scores are exact integers, and stored with their segment summaries.
Positives and negatives are then each found by an exact top-k search within score bands. The search
pairs blocks of anchors with blocks of candidate rows, so no task or broadcast has to hold either
side in full. Each tile returns only its local top k per band.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tierfill.llm.embeddings.segments import (
    ScoreBands,
    top_k_per_band,
    split_into_chunks,
    summarise,
)
from tierfill.llm.embeddings.vectors import (
    as_matrix,
    as_vectors,
    split_by_dimension,
    is_finite,
    vec_id,
)
from tierfill.llm.steps import lookup_join, shuffle_join, materialize_to_scratch

# A tile holds about BLOCK_ROWS anchors and as many candidates, or fewer if a block would exceed
# BLOCK_COMPONENTS vector components. Neither setting affects the results.
BLOCK_ROWS = 8192
BLOCK_COMPONENTS = 2**22

# Below this squared norm, every inner product fits safely in 64 bits.
_SCORE_LIMIT = 2**62


@dataclass(frozen=True)
class SelectionConfig:
    """Settings for selecting ``positives`` per anchor and ``negatives`` per positive.

    A negative scores between ``least_percent`` and ``most_percent`` of its positive's score. The
    upper limit excludes rows so similar that they are probably mislabelled. A component ``x`` is
    quantised to ``floor(scale * x)``.
    """

    positives: int = 5
    negatives: int = 3
    least_percent: int = 50
    most_percent: int = 95
    scale: int = 256

    def __post_init__(self):
        if min(self.positives, self.negatives, self.scale) < 1:
            raise ValueError(
                "Need at least one positive and one negative, and a positive scale"
            )
        if not 0 <= self.least_percent <= self.most_percent <= 100:
            raise ValueError("Need percentages from 0 to 100, the lesser first")


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    selection: SelectionConfig = SelectionConfig(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Build training triplets for the rows of ``vectors`` that satisfy ``is_anchor``.

    Returns ``anchor_id``, ``positive_id``, the negative's 1-based ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``. A score is the inner product with the anchor. Rows
    are ranked by descending score, then ascending id. Positives are the top-scoring other rows with
    the anchor's label. A positive with no negative in its score band produces no triplet.

    Rows are excluded if they have a null id, label or vector, a null or non-finite component, or a
    quantised norm of at least 2 ** 31. Only vectors of the same dimension are compared. Duplicate
    rows are treated separately, and other columns are ignored. Empty input returns no rows.
    """
    rows = summarise_vectors(vectors, is_anchor, selection.scale)
    anchors = materialize_to_scratch(rows.filter("is_anchor"))
    unbounded_band = _band(F.col("serial"), F.lit(-_SCORE_LIMIT), F.lit(_SCORE_LIMIT))
    unbounded_anchors = anchors.withColumn("bands", F.array(unbounded_band))
    positives = materialize_to_scratch(
        _search_top_k(
            unbounded_anchors, rows, selection.positives, True, block_rows
        ).select(
            F.col("band").alias("serial"),
            "anchor_id",
            F.col("vec_id").alias("positive_id"),
            F.col("score").alias("positive_score"),
            F.monotonically_increasing_id().alias("band"),
        )
    )
    one_percent = F.col("positive_score").cast("decimal(19)") / 100
    low = F.ceil(one_percent * selection.least_percent).cast("long")
    high = F.floor(one_percent * selection.most_percent).cast("long")
    bands = F.collect_list(_band(F.col("band"), low, high)).alias("bands")
    banded_anchors = anchors.join(
        positives.filter(low <= high).groupBy("serial").agg(bands), "serial"
    )
    negatives = _search_top_k(
        materialize_to_scratch(banded_anchors),
        rows,
        selection.negatives,
        False,
        block_rows,
    )
    return shuffle_join(negatives.drop("anchor_id"), positives, ["band"]).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def summarise_vectors(vectors: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    """Materialize valid vectors as integer ``codes`` with segment ``means`` and ``deviations``."""
    rows = vectors.select(vec_id(), "label", is_anchor.alias("is_anchor"), "embedding")
    rows = rows.dropna(subset=["vec_id", "label"]).filter(is_finite(F.col("embedding")))
    column_types = {
        "codes": "array<long>",
        "means": "array<float>",
        "deviations": "array<float>",
    }
    schema_template = rows.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in column_types.items()}
    )

    def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in split_by_dimension(batch, "embedding"):
                values = as_matrix(sub_batch["embedding"]).astype(np.float64)
                codes = np.floor(scale * values.clip(-_SCORE_LIMIT, _SCORE_LIMIT))
                in_range = (codes**2).sum(axis=1) < _SCORE_LIMIT
                codes = codes[in_range].astype(np.int64)
                sub_batch = sub_batch.filter(in_range)
                for name, matrix in zip(column_types, (codes, *summarise(codes))):
                    sub_batch = sub_batch.append_column(name, as_vectors(matrix))
                yield sub_batch.drop_columns("embedding")

    summarised = rows.mapInArrow(quantise, schema_template.drop("embedding").schema)
    # A surrogate key distinguishes duplicate rows. Materialize to keep it stable across actions.
    return materialize_to_scratch(
        summarised.withColumn("serial", F.monotonically_increasing_id())
    )


def _band(name: Column, low: Column, high: Column) -> Column:
    return F.struct(name.alias("band"), low.alias("low"), high.alias("high"))


def _search_top_k(
    anchors: DataFrame, rows: DataFrame, count: int, same_label: bool, block_rows: int
) -> DataFrame:
    """Return the top ``count`` rows in each of the anchors' ``bands``, with their ``rank``."""
    # Same-label searches are partitioned by dimension and label, the others by dimension only.
    scope = F.struct(
        F.size("codes").alias("dimension"), *(["label"] if same_label else [])
    )
    anchors = anchors.withColumn("scope", scope)
    rows = rows.withColumn("scope", scope)
    side_flags = anchors.selectExpr("scope", "1 AS anchors", "0 AS rows")
    side_flags = side_flags.union(rows.selectExpr("scope", "0", "1")).groupBy("scope")
    scope_sizes = materialize_to_scratch(
        side_flags.sum().toDF("scope", "anchors", "rows").filter("anchors > 0")
    )
    max_rows = F.floor(BLOCK_COMPONENTS / F.greatest("scope.dimension", F.lit(1)))
    block_size = F.greatest(F.least(max_rows, F.lit(block_rows)), F.lit(1))

    def group_by_tile(df: DataFrame, side: str, other_side: str) -> GroupedData:
        n_blocks, n_other_blocks = (
            F.ceil(F.col(name) / block_size) for name in (side, other_side)
        )
        block_cols = {
            f"{side}_block": F.pmod(F.xxhash64("serial"), n_blocks),
            f"{other_side}_block": F.explode(F.sequence(F.lit(0), n_other_blocks - 1)),
        }
        replicated = (
            lookup_join(df, scope_sizes, ["scope"], matches=side)
            .withColumns(block_cols)
            .drop(side, other_side)
        )
        return replicated.groupBy("scope", "anchors_block", "rows_block")

    def search(anchor_block: pa.Table, row_block: pa.Table) -> pa.Table:
        return _search_tile(anchor_block, row_block, count, same_label)

    tiles = group_by_tile(anchors, "anchors", "rows").cogroup(
        group_by_tile(rows, "rows", "anchors")
    )
    matches = tiles.applyInArrow(
        search, "band long, anchor_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("band").orderBy(F.desc("score"), "vec_id")
    )
    return matches.withColumn("rank", rank).filter(F.col("rank") <= count)


def _search_tile(
    anchors: pa.Table, rows: pa.Table, count: int, same_label: bool
) -> pa.Table:
    labels = anchors["label"].unique()

    def encode_labels(table: pa.Table) -> pa.Table:
        label_ids = pc.index_in(table["label"], labels).fill_null(-1)
        return table.drop_columns("label").append_column("label", label_ids)

    rows = rows.sort_by("vec_id")
    row_chunks = split_into_chunks(encode_labels(rows))
    vec_ids = rows["vec_id"].to_numpy()
    matches = [np.empty((4, 0), np.int64)]
    for anchor_chunk in split_into_chunks(encode_labels(anchors)):
        batch, anchors = (
            anchors[: len(anchor_chunk.serials)],
            anchors[len(anchor_chunk.serials) :],
        )
        band_counts = pc.list_value_length(batch["bands"]).to_numpy()
        band_ids, lows, highs = (
            field.to_numpy() for field in pc.list_flatten(batch["bands"]).flatten()
        )
        bands = ScoreBands(band_counts, lows, highs)
        band_idx, row_idx, scores = top_k_per_band(
            anchor_chunk, bands, row_chunks, count, same_label
        )
        anchor_ids = np.repeat(batch["vec_id"].to_numpy(), band_counts)
        matches.append(
            np.stack(
                [band_ids[band_idx], anchor_ids[band_idx], vec_ids[row_idx], scores]
            )
        )
    return pa.table(
        list(np.hstack(matches)), names=["band", "anchor_id", "vec_id", "score"]
    )
