"""Cross-polytope hashing (Andoni et al. 2015, "Practical and optimal LSH for angular distance").

Each vector is pseudo-randomly rotated by three rounds of sign flips and a fast Hadamard transform.
Its hash is the nearest vertex of the cross-polytope: the signed axis of its largest coordinate.
Each table concatenates several hashes into a bucket key, and multi-probe LSH also assigns a vector
to its next-closest buckets.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from itertools import product

import numpy as np

from tierfill.llm.embeddings.vectors import rows_per_batch

# Shorter vectors are padded, because low dimensions allow too few distinct rotations.
_MIN_WIDTH = 32
_PROBE_CHOICES = (2, 4, 8)
_TRIAL_PAIRS = 4000
# Shuffling a vector to a bucket costs about as much as this many comparisons within the bucket.
_COMPARISONS_PER_COPY = 1000


@dataclass(frozen=True)
class LshIndex:
    """A multi-probe LSH index: ``tables`` tables, each with ``hashes`` hash functions.

    A vector is assigned to its ``probes`` closest buckets in each table.
    """

    width: int
    hashes: int
    probes: int
    tables: int = 1

    @classmethod
    def planned(
        cls, width: int, num_rows: int, threshold: float, recall: float
    ) -> LshIndex:
        """Return the cheapest index of ``num_rows`` vectors with this ``recall`` at ``threshold``.

        More rows require more hashes to keep buckets small, and therefore more tables.
        """
        max_hashes = max(
            1, math.ceil(math.log(num_rows / _COMPARISONS_PER_COPY, 2 * width))
        )
        param_grid = product(range(1, max_hashes + 1), _PROBE_CHOICES)
        candidates = (
            cls(width, *params)._with_recall(threshold, recall) for params in param_grid
        )
        return min(candidates, key=lambda index: index._cost(num_rows))

    @property
    def buckets_per_table(self) -> int:
        """The number of bucket keys per table. The first table has the smallest keys."""
        return (2 * self.width) ** self.hashes

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's distinct bucket keys, ordered by table and then best probe first."""
        padded = np.zeros((self.width, len(vectors)), np.float32)
        padded[: vectors.shape[1]] = normalize_rows(vectors).T
        return np.hstack(
            [self._probed(padded, table_index) for table_index in range(self.tables)]
        )

    def _probed(self, columns: np.ndarray, table_index: int) -> np.ndarray:
        """Select the probe keys for one table by beam search over its hashes.

        The cost of a vertex is its squared gap to the nearest vertex.
        """
        num_vectors = columns.shape[1]
        keys, costs = np.full((num_vectors, 1), table_index), np.zeros((num_vectors, 1))
        for hash_index in range(self.hashes):
            rotated = rotate(columns, seed=(table_index, hash_index)).T
            axes = np.argpartition(-np.abs(rotated), self.probes, axis=1)[
                :, : self.probes
            ]
            top_coords = np.take_along_axis(rotated, axes, axis=1)
            gaps = np.abs(top_coords).max(axis=1, keepdims=True) - np.abs(top_coords)
            vertices = 2 * axes + (top_coords < 0)
            keys = (2 * self.width * keys[:, :, None] + vertices[:, None]).reshape(
                num_vectors, -1
            )
            costs = (costs[:, :, None] + gaps[:, None] ** 2).reshape(num_vectors, -1)
            best_indices = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            keys, costs = (
                np.take_along_axis(values, best_indices, axis=1)
                for values in (keys, costs)
            )
        return keys

    def _with_recall(self, threshold: float, recall: float) -> LshIndex:
        """Return a copy with enough tables to reach ``recall``.

        The per-table miss rate is estimated from random pairs at exactly ``threshold`` similarity.
        """
        rng = np.random.default_rng(0)
        batch_size = rows_per_batch(self.width)
        trial_sizes = (
            min(batch_size, _TRIAL_PAIRS - start)
            for start in range(0, _TRIAL_PAIRS, batch_size)
        )
        collisions = sum(self._trial(size, threshold, rng) for size in trial_sizes)
        miss_rate = (_TRIAL_PAIRS - collisions + 1) / (_TRIAL_PAIRS + 2)
        return replace(self, tables=math.ceil(math.log(1 - recall, miss_rate)))

    def _trial(self, num_pairs: int, cosine: float, rng: np.random.Generator) -> int:
        """Sample ``num_pairs`` pairs with similarity ``cosine`` and count those sharing a bucket."""
        left, orthogonal = rng.normal(size=(2, num_pairs, self.width))
        left = normalize_rows(left)
        orthogonal = normalize_rows(
            orthogonal - left * (left * orthogonal).sum(axis=1, keepdims=True)
        )
        right = cosine * left + math.sqrt(1 - cosine**2) * orthogonal
        return (
            (self.keys(left)[:, :, None] == self.keys(right)[:, None])
            .any(axis=(1, 2))
            .sum()
        )

    def _cost(self, num_rows: int) -> float:
        bucket_size = num_rows * self.probes / self.buckets_per_table
        return self.tables * self.probes * (_COMPARISONS_PER_COPY + bucket_size)


def padded_width(dimension: int) -> int:
    """Return the power-of-two width to which vectors of ``dimension`` are padded."""
    return max(_MIN_WIDTH, 1 << (dimension - 1).bit_length())


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero rows in double precision, avoiding overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def rotate(columns: np.ndarray, seed: tuple[int, ...]) -> np.ndarray:
    """Apply the pseudo-random rotation determined by ``seed`` to every column."""
    width = len(columns)
    for signs in np.random.default_rng(seed).choice([-1, 1], (3, width, 1)):
        columns = hadamard_transform(
            columns * (signs / math.sqrt(width)).astype(columns.dtype)
        )
    return columns


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Compute the unnormalized Walsh-Hadamard transform of each column with butterfly operations."""
    shape = columns.shape
    for level in range(len(columns).bit_length() - 1):
        upper, lower = columns.reshape(2**level, 2, -1).swapaxes(0, 1)
        columns = np.stack([upper + lower, upper - lower], axis=1)
    return columns.reshape(shape)
