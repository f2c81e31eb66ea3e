"""Prefix-free parsing (Boucher et al. 2019, "Prefix-free parsing for building big BWTs").

A rolling hash selects certain fixed-width strings as triggers. A phrase runs from the start of one
trigger to the end of the next. Phrase suffixes longer than a trigger form a prefix-free set, so
unless they are equal, they determine the order of the text suffixes that start with them.
"""

from dataclasses import dataclass

import numpy as np

from tierfill.llm.buffers import TextBuffer

_HASH_BASE = 0x9E3779B1


@dataclass(frozen=True)
class PhraseParser:
    """Splits texts into phrases of at most ``min_length`` bytes.

    The standard trigger condition, a hash of 0 modulo some number, may never hold in periodic text.
    Instead, a string is a trigger if its minimum rolling hash is its first or last (a closed
    syncmer). This also depends only on the string itself, and bounds the gap between triggers.
    """

    min_length: int

    def __post_init__(self):
        if self.min_length < 3:
            raise ValueError("Repeats must be at least 3 bytes long")

    @property
    def gram(self) -> int:
        """The n-gram size of the rolling hash in bytes, always a power of two."""
        return next(size for size in (8, 4, 2, 1) if 3 * size <= self.min_length)

    @property
    def width(self) -> int:
        """The trigger length, which is also the overlap between consecutive phrases."""
        return (self.min_length + self.gram) // 2

    @property
    def reach(self) -> int:
        """The maximum number of bytes on one side of a trigger in a ``min_length`` window."""
        return self.min_length - self.width

    def phrases(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return phrase start and end offsets, in order. Phrases never cross text boundaries."""
        triggers = self._triggers(texts.data)
        in_bounds = triggers + self.width <= texts.bounds[texts.owners(triggers) + 1]
        is_start = np.zeros(len(texts.data) + 1, bool)
        is_start[triggers[in_bounds]] = is_start[texts.bounds] = True
        starts = np.flatnonzero(is_start[:-1])
        text_ends = texts.bounds[texts.owners(starts) + 1]
        next_starts = np.append(starts, len(texts.data))[1:]
        return starts, np.minimum(next_starts + self.width, text_ends)

    def _triggers(self, data: np.ndarray) -> np.ndarray:
        if len(data) < self.width:
            return np.empty(0, np.int64)
        hashes = _rolling_hashes(data, self.gram)
        min_hashes = _sliding_minimum(hashes, self.width - self.gram + 1)
        return np.flatnonzero(
            (min_hashes == hashes[: len(min_hashes)])
            | (min_hashes == hashes[-len(min_hashes) :])
        )


def _rolling_hashes(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of each byte n-gram by combining the hashes of its halves."""
    hashes, span = data.astype(np.uint32), 1
    while span < ngram_size:
        hashes = (
            hashes[:-span] * np.uint32(pow(_HASH_BASE, span, 2**32)) + hashes[span:]
        )
        span *= 2
    return hashes * np.uint32(_HASH_BASE)


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values
