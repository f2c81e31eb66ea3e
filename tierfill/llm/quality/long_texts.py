"""Find and count the words or lines of a long text, one chunk at a time."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
from xxhash import xxh64_intdigest

from tierfill.llm.buffers import LengthAwareSpanHasher, TextBuffer

PART_BYTES = 2**18

# Number of hash bits used to identify a word, bigram or line.
KEY_BITS = 40
_KEY_RANGES = 64

Runs = tuple[np.ndarray, np.ndarray, np.ndarray]


def parts(data: np.ndarray) -> Iterator[np.ndarray]:
    """Split ``data`` into chunks of at most :data:`PART_BYTES` bytes."""
    return (
        data[offset : offset + PART_BYTES] for offset in range(0, len(data), PART_BYTES)
    )


def iter_hashed_runs(data: np.ndarray, byte_table: np.ndarray) -> Iterator[Runs]:
    """Yield batches of starts, ends and hashes for the maximal runs of bytes in ``byte_table``.

    Runs are never split. A run that reaches the end of a chunk starts the next chunk, and a run
    that fills an entire chunk is hashed in place.
    """
    offset = 0
    while offset < len(data):
        chunk = data[offset : offset + PART_BYTES]
        mask = byte_table.take(chunk)
        stop = offset + len(chunk)
        if len(chunk) == PART_BYTES and mask.all():
            stop = offset + _leading_run_length(data[offset:], byte_table)
            digest = np.array([xxh64_intdigest(data[offset:stop])], np.uint64)
            yield np.array([offset]), np.array([stop]), digest
        else:
            starts, ends = TextBuffer(chunk, np.array([0, len(chunk)])).runs(mask)
            if stop < len(data) and mask[-1]:
                stop = offset + starts[-1]
                starts = starts[:-1]
                ends = ends[:-1]
            if len(starts):
                yield offset + starts, offset + ends, LengthAwareSpanHasher(chunk)(
                    starts, ends
                )
        offset = stop


class HashCounter:
    """Counts occurrences of each hash. Duplicates within a chunk are stored only once."""

    def __init__(self) -> None:
        self.total = 0
        self._parts: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, hashes: np.ndarray) -> None:
        """Count ``hashes``, which must not be empty."""
        keys, counts = np.unique(hashes >> 64 - KEY_BITS, return_counts=True)
        self._parts.append(
            (keys.view(np.int64), counts.astype(np.min_scalar_type(counts.max())))
        )
        self.total += len(hashes)

    def variety(self) -> tuple[float, float]:
        """Return the distinct count and the most frequent hash's count as fractions of the total.

        Chunks are merged one key range at a time to avoid copying them in full.
        """
        if not self.total:
            return 0, 0
        distinct_count = max_count = 0
        for key_range in pairwise(
            range(0, 2**KEY_BITS + 1, 2**KEY_BITS // _KEY_RANGES)
        ):
            slices = [
                slice(*np.searchsorted(keys, key_range)) for keys, _ in self._parts
            ]
            keys, counts = (
                np.concatenate(
                    [values[key_slice] for values, key_slice in zip(column, slices)]
                )
                for column in zip(*self._parts)
            )
            totals = np.bincount(np.unique(keys, return_inverse=True)[1], counts)
            distinct_count = distinct_count + len(totals)
            max_count = totals.max(initial=max_count)
        return distinct_count / self.total, max_count / self.total


def _leading_run_length(data: np.ndarray, byte_table: np.ndarray) -> int:
    for chunk_index, chunk in enumerate(parts(data)):
        if not (mask := byte_table.take(chunk)).all():
            return chunk_index * PART_BYTES + int(mask.argmin())
    return len(data)
