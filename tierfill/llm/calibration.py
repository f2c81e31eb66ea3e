"""Calibrate raw scores into probabilities using a histogram of all labelled rows."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


class Calibration(NamedTuple):
    """A non-decreasing, piecewise linear function that is constant outside its knot range."""

    knots: np.ndarray
    values: np.ndarray

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.knots, self.values)


def score_histogram(scored_df: DataFrame, num_bins: int, *keys: str) -> DataFrame:
    """Count ``rows`` and ``positives`` (the sum of ``label``) by ``keys`` and ``score`` bin.

    Bin ``b`` starts at ``b / num_bins``. Scores outside [0, 1] are clamped to the outermost bins.
    """
    bin_index = F.greatest(
        F.lit(0), F.least(F.floor(F.col("score") * num_bins), F.lit(num_bins - 1))
    )
    return scored_df.groupBy(*keys, bin_index.alias("bin")).agg(
        F.count("*").alias("rows"), F.sum("label").alias("positives")
    )


def fit_isotonic(histogram: Sequence[Row], num_bins: int) -> Calibration:
    """Fit a least-squares isotonic regression with the pool adjacent violators algorithm.

    An empty histogram yields the identity calibration.
    """
    pools: list[tuple[int, int, int, int]] = []
    for bin_row in sorted(histogram, key=lambda row: row.bin):
        first_bin, row_count, positives = bin_row.bin, bin_row.rows, bin_row.positives
        while pools and pools[-1][3] * row_count >= positives * pools[-1][2]:
            first_bin, _, prev_row_count, prev_positives = pools.pop()
            row_count, positives = (
                row_count + prev_row_count,
                positives + prev_positives,
            )
        pools.append((first_bin, bin_row.bin, row_count, positives))
    points = {
        (bin_index + 0.5) / num_bins: positives / row_count
        for first_bin, last_bin, row_count, positives in pools
        for bin_index in (first_bin, last_bin)
    } or {0.0: 0.0, 1.0: 1.0}
    return Calibration(np.array(list(points)), np.array(list(points.values())))
