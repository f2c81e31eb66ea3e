"""Inner product bounds from per-segment means and standard deviations.

Within a segment of ``m`` components, ``x . y = m * (mean(x) * mean(y) + cov(x, y))``, and the
absolute covariance is at most the product of the two standard deviations. Shorter segments give
tighter bounds, so candidate pairs are pruned level by level, from the longest segments to the
shortest. Exact scores are computed only for pairs that pass the last level.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tierfill.llm.buffers import concat_ranges
from tierfill.llm.embeddings.vectors import as_matrix

_SHORTEST, _REFINEMENT = 2, 4
# Summaries are stored as float32, so bounds are widened by this fraction of the norms' product.
_ROUNDING_TOLERANCE = 1e-6
_CHUNK_ROWS = 512
# Gathering the operands of one pair costs about as much as this many cells of a matrix product.
_CELLS_PER_GATHER = 24


class SummarisedVectors(NamedTuple):
    """Quantised vectors with per-level factors for computing a bound's centre and radius."""

    serials: np.ndarray
    labels: np.ndarray
    codes: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, rows: pa.Table) -> SummarisedVectors:
        """Build from the columns ``serial``, ``label``, ``codes``, ``means`` and ``deviations``."""
        codes, means, deviations = (
            as_matrix(rows[x]) for x in ("codes", "means", "deviations")
        )
        margin = np.sqrt(_ROUNDING_TOLERANCE) * np.linalg.norm(
            codes, axis=1, keepdims=True
        )
        levels, offset = [], 0
        for _, lengths in segmentations(codes.shape[1]):
            cols = slice(offset, offset + len(lengths))
            scale = np.sqrt(lengths)
            levels.append(
                (
                    means[:, cols] * scale,
                    np.hstack([deviations[:, cols] * scale, margin]),
                )
            )
            offset += len(lengths)
        return cls(rows["serial"].to_numpy(), rows["label"].to_numpy(), codes, levels)


class ScoreBands(NamedTuple):
    """Inclusive score ranges in anchor order. Anchor ``i`` has ``counts[i] >= 1`` ranges."""

    counts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


def segmentations(dimension: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the segment offsets and lengths for each level, longest segments first."""
    levels, length = [], _SHORTEST
    while length < dimension:
        starts = np.arange(0, dimension, length)
        levels.insert(0, (starts, np.diff(starts, append=dimension)))
        length *= _REFINEMENT
    return levels


def summarise(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute each row's segment means and standard deviations, concatenated across levels."""
    values = codes.astype(np.float64)
    means = [values[:, :0]]
    variances = [values[:, :0]]
    for starts, lengths in segmentations(codes.shape[1]):
        means.append(np.add.reduceat(values, starts, axis=1) / lengths)
        residuals = values - np.repeat(means[-1], lengths, axis=1)
        variances.append(np.add.reduceat(residuals**2, starts, axis=1) / lengths)
    return np.hstack(means).astype(np.float32), np.sqrt(np.hstack(variances)).astype(
        np.float32
    )


def top_k_per_band(
    anchors: SummarisedVectors,
    bands: ScoreBands,
    chunks: list[SummarisedVectors],
    k: int,
    same_label: bool,
) -> np.ndarray:
    """Find the top ``k`` rows in each band, excluding the anchor itself.

    Returns a ``(3, n)`` array of band indices, row indices and scores. Ties go to the earlier row.
    Once a band has ``k`` matches, its lower bound is raised above the k-th score.
    """
    band_starts = np.cumsum(bands.counts) - bands.counts
    band_lows = bands.lows.copy()
    anchor_highs = np.maximum.reduceat(bands.highs, band_starts)
    top_k, row_offset = np.empty((3, 0), np.int64), 0
    for chunk in chunks:
        eligible = (anchors.labels[:, None] == chunk.labels) == same_label
        eligible &= anchors.serials[:, None] != chunk.serials
        anchor_lows = np.minimum.reduceat(band_lows, band_starts)
        anchor_idx, row_idx = filter_pairs_by_bounds(
            anchors, chunk, eligible, anchor_lows, anchor_highs
        )
        scores = _exact_scores(anchors.codes, chunk.codes, anchor_idx, row_idx)
        pairs = np.flatnonzero(scores >= anchor_lows[anchor_idx])
        band_idx = concat_ranges(
            band_starts[anchor_idx[pairs]], bands.counts[anchor_idx[pairs]]
        )
        pairs = np.repeat(pairs, bands.counts[anchor_idx[pairs]])
        candidates = np.stack([band_idx, row_offset + row_idx[pairs], scores[pairs]])
        in_band = (candidates[2] >= band_lows[band_idx]) & (
            candidates[2] <= bands.highs[band_idx]
        )
        top_k = np.hstack([top_k, candidates[:, in_band]])
        top_k = top_k[:, np.lexsort([top_k[1], -top_k[2], top_k[0]])]
        ranks = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
        full_bands, _, kth_scores = top_k[:, ranks == k - 1]
        band_lows[full_bands] = kth_scores + 1
        top_k = top_k[:, ranks < k]
        row_offset = row_offset + len(chunk.serials)
    return top_k


def split_into_chunks(rows: pa.Table) -> list[SummarisedVectors]:
    """Split ``rows`` into chunks small enough for pairwise comparison in memory."""
    starts = range(0, len(rows), _CHUNK_ROWS)
    return [SummarisedVectors.of(rows[start : start + _CHUNK_ROWS]) for start in starts]


def filter_pairs_by_bounds(
    anchors: SummarisedVectors,
    rows: SummarisedVectors,
    eligible: np.ndarray,
    lows: np.ndarray,
    highs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``eligible`` pairs whose bounds overlap their anchor's range at every level."""
    anchor_idx, row_idx = np.nonzero(eligible)
    for anchor_level, row_level in zip(anchors.levels, rows.levels):
        centre, radius = (
            _inner_products(x, y, anchor_idx, row_idx)
            for x, y in zip(anchor_level, row_level)
        )
        overlaps = (centre + radius >= lows[anchor_idx]) & (
            centre - radius <= highs[anchor_idx]
        )
        anchor_idx, row_idx = anchor_idx[overlaps], row_idx[overlaps]
    return anchor_idx, row_idx


def _exact_scores(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute exact inner products, using float64 for speed when all sums stay below 2 ** 53."""
    max_abs = max(int(np.abs(side).max(initial=0)) for side in (left, right))
    dtype = np.float64 if max_abs**2 * left.shape[1] < 2**53 else np.int64
    return _inner_products(
        left.astype(dtype), right.astype(dtype), left_idx, right_idx
    ).astype(np.int64)


def _inner_products(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    if len(left_idx) * _CELLS_PER_GATHER > len(left) * len(right):
        return (left @ right.T).take(left_idx * len(right) + right_idx)
    return np.einsum("ij,ij->i", left[left_idx], right[right_idx])
