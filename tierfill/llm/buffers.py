"""Contiguous byte buffers for vectorized processing of many texts within a task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Intermediate arrays are many times larger than the text, so tasks process slices of this size.
_SLICE_BYTES = 2**19

_HASH_BASE = 0x9E3779B97F4A7C15


class TextBuffer(NamedTuple):
    """Texts concatenated in one byte array. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, values: pa.Array | Sequence[bytes | str]) -> TextBuffer:
        """Build a buffer from non-null string or binary values."""
        array = (
            values
            if isinstance(values, pa.Array)
            else pa.array(values, pa.large_binary())
        )
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(
            np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
        )

    @property
    def size(self) -> int:
        """The number of texts."""
        return len(self.bounds) - 1

    def as_strings(self) -> pa.Array:
        """Return the texts as a zero-copy Arrow string array."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_string(), self.size, buffers)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte offset in ``positions``."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return start and end offsets of maximal true runs in ``mask``, split at text bounds."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.bounds] = False
        return (
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )


def iter_text_slices(values: pa.Array) -> Iterator[tuple[int, TextBuffer]]:
    """Yield ``(first_row, buffer)`` slices of roughly ``_SLICE_BYTES`` without splitting texts."""
    texts = TextBuffer.of(values)
    _, first_rows = np.unique(texts.bounds[:-1] // _SLICE_BYTES, return_index=True)
    for first_row, stop_row in pairwise([*first_rows.tolist(), texts.size]):
        bounds = texts.bounds[first_row : stop_row + 1]
        yield first_row, TextBuffer(
            texts.data[bounds[0] : bounds[-1]], bounds - bounds[0]
        )


def iter_word_aligned_slices(values: pa.Array) -> Iterator[tuple[int, TextBuffer]]:
    """Yield slices like :func:`iter_text_slices`, but also split long texts across slices.

    A split text continues as the first text of the next slice. Splits occur at whitespace, falling
    back to a UTF-8 character boundary if there is none within half a megabyte.
    """
    for first_row, (data, bounds) in iter_text_slices(values):
        while len(data) > 2 * _SLICE_BYTES:
            lookahead = data[_SLICE_BYTES : 2 * _SLICE_BYTES]
            split_scores = 2 * np.isin(lookahead, list(b" \t\n\r")) + (
                lookahead >> 6 != 0b10
            )
            split_offset = _SLICE_BYTES + split_scores.argmax()
            yield first_row, TextBuffer(
                data[:split_offset], np.minimum(bounds, split_offset)
            )
            first_row = first_row + len(bounds) - 2
            data = data[split_offset:]
            bounds = np.array([0, len(data)])
        yield first_row, TextBuffer(data, bounds)


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table marking the byte values in ``members``."""
    return np.isin(np.arange(256), list(members))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


class SpanHasher:
    """Compute well-mixed 64-bit polynomial hashes of spans of ``data`` in constant time per span.

    Intended for feature hashing, where rare collisions are harmless, not for unique identifiers.
    """

    def __init__(self, data: np.ndarray):
        self._powers = np.cumprod(np.full(len(data) + 1, _HASH_BASE, np.uint64))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._powers[:-1] * data, out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        # Make hashes position-independent: shift each span to the end of the data, then back to
        # offset zero with a single modular inverse.
        inverse_power = np.uint64(pow(_HASH_BASE, -len(self._powers), 2**64))
        hashes = (
            (self._sums[ends] - self._sums[starts])
            * self._powers[::-1][starts]
            * inverse_power
        )
        return _mix_hashes(hashes)


class LengthAwareSpanHasher(SpanHasher):
    """Span hasher that mixes in the span length so trailing NUL bytes affect the hash."""

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mix_hashes(
            super().__call__(starts, ends) + (ends - starts).astype(np.uint64)
        )


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    for _ in range(2):
        hashes = (hashes ^ (hashes >> 32)) * np.uint64(_HASH_BASE)
    return hashes ^ (hashes >> 32)
