"""Language-agnostic document statistics that distinguish prose from low-quality text."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tierfill.llm.buffers import (
    LengthAwareSpanHasher,
    TextBuffer,
    byte_lookup_table,
    iter_text_slices,
)
from tierfill.llm.quality.long_texts import (
    KEY_BITS,
    PART_BYTES,
    HashCounter,
    iter_hashed_runs,
    parts,
)

STATISTICS = (
    "log_bytes",
    "log_word_length",
    "log_line_length",
    "upper_case_share",
    "digit_share",
    "stop_share",
    "symbol_share",
    "short_word_share",
    "distinct_word_share",
    "commonest_word_share",
    "stutter_share",
    "distinct_pair_share",
    "distinct_line_share",
    "ended_line_share",
)

_WHITESPACE = byte_lookup_table(string.whitespace.encode())
_LINE_END = byte_lookup_table(b"\n\r")
_SENTENCE_END = byte_lookup_table(b".?!\"'")
_COUNTED_BYTES = {
    "upper_case_share": byte_lookup_table(string.ascii_uppercase.encode()),
    "digit_share": byte_lookup_table(string.digits.encode()),
    "stop_share": byte_lookup_table(b".,"),
    "symbol_share": byte_lookup_table(
        string.punctuation.encode().translate(None, b".,")
    ),
}
_SHORT_WORD_BYTES = 3


def text_statistics(content: Column) -> Column:
    """Compute :data:`STATISTICS` for the UTF-8 bytes in ``content``.

    Ratios with a zero denominator are 0.
    """

    @F.arrow_udf("array<float>")
    def statistics(texts: pa.Array) -> pa.Array:
        values = np.vstack(list(iter_statistics(texts))).ravel()
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(STATISTICS)
        return pa.ListArray.from_arrays(offsets, values.astype(np.float32))

    return statistics(content)


def as_matrix(statistics: pa.Array) -> np.ndarray:
    """Convert a batch of :func:`text_statistics` results to a matrix with one row per text."""
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))


def iter_statistics(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield statistics for ``texts`` in batches. Only a slice's last text can need chunking."""
    for _, (data, bounds) in iter_text_slices(texts):
        last_start = bounds[-2]
        if len(data) - last_start <= PART_BYTES:
            yield _compute_statistics(TextBuffer(data, bounds))
        else:
            yield _compute_statistics(TextBuffer(data[:last_start], bounds[:-1]))
            yield _compute_statistics_chunked(data[last_start:])


def _compute_statistics(texts: TextBuffer) -> np.ndarray:
    sizes = np.diff(texts.bounds)
    hasher = LengthAwareSpanHasher(texts.data)
    stats = {
        "log_bytes": np.log1p(sizes),
        **_compute_word_statistics(texts, hasher),
        **_compute_line_statistics(texts, hasher),
    }
    for name, byte_table in _COUNTED_BYTES.items():
        cumulative_counts = np.searchsorted(
            np.flatnonzero(byte_table.take(texts.data)), texts.bounds
        )
        stats[name] = np.diff(cumulative_counts) / np.maximum(sizes, 1)
    return np.column_stack([stats[name] for name in STATISTICS])


def _compute_word_statistics(
    texts: TextBuffer, hasher: LengthAwareSpanHasher
) -> dict[str, np.ndarray]:
    starts, ends = texts.runs(~_WHITESPACE.take(texts.data))
    words = _TextUnits(texts, starts)
    hashes = hasher(starts, ends)
    prev_hashes = np.where(
        np.diff(words.owners, prepend=-1) == 0, np.roll(hashes, 1), 0
    )
    distinct_ratio, top_word_ratio = words.variety(hashes)
    return {
        "log_word_length": np.log1p(words.mean(ends - starts)),
        "short_word_share": words.mean(ends - starts <= _SHORT_WORD_BYTES),
        "distinct_word_share": distinct_ratio,
        "commonest_word_share": top_word_ratio,
        "stutter_share": words.mean(hashes == prev_hashes),
        "distinct_pair_share": words.variety(3 * prev_hashes + hashes)[0],
    }


def _compute_line_statistics(
    texts: TextBuffer, hasher: LengthAwareSpanHasher
) -> dict[str, np.ndarray]:
    starts, ends = texts.runs(~_LINE_END.take(texts.data))
    lines = _TextUnits(texts, starts)
    return {
        "log_line_length": np.log1p(lines.mean(ends - starts)),
        "distinct_line_share": lines.variety(hasher(starts, ends))[0],
        "ended_line_share": lines.mean(_SENTENCE_END[texts.data[ends - 1]]),
    }


def _compute_statistics_chunked(data: np.ndarray) -> np.ndarray:
    """Compute the same result as :func:`_compute_statistics` for one text, chunk by chunk."""
    byte_counts = sum(np.bincount(chunk, minlength=256) for chunk in parts(data))
    stats = {
        "log_bytes": np.log1p(len(data)),
        **_compute_word_statistics_chunked(data),
        **_compute_line_statistics_chunked(data),
    }
    for name, byte_table in _COUNTED_BYTES.items():
        stats[name] = byte_counts[byte_table].sum() / len(data)
    return np.array([[stats[name] for name in STATISTICS]])


def _compute_word_statistics_chunked(data: np.ndarray) -> dict[str, float]:
    words = HashCounter()
    bigrams = HashCounter()
    sums = np.zeros(3)
    last_hash = np.uint64(0)
    for starts, ends, hashes in iter_hashed_runs(data, ~_WHITESPACE):
        lengths = ends - starts
        prev_hashes = np.append(last_hash, hashes[:-1])
        last_hash = hashes[-1]
        sums += (
            lengths.sum(),
            (lengths <= _SHORT_WORD_BYTES).sum(),
            (hashes == prev_hashes).sum(),
        )
        words.add(hashes)
        bigrams.add(3 * prev_hashes + hashes)
    mean_length, short_word_ratio, adjacent_repeat_ratio = sums / max(words.total, 1)
    distinct_ratio, top_word_ratio = words.variety()
    return {
        "log_word_length": np.log1p(mean_length),
        "short_word_share": short_word_ratio,
        "distinct_word_share": distinct_ratio,
        "commonest_word_share": top_word_ratio,
        "stutter_share": adjacent_repeat_ratio,
        "distinct_pair_share": bigrams.variety()[0],
    }


def _compute_line_statistics_chunked(data: np.ndarray) -> dict[str, float]:
    lines, sums = HashCounter(), np.zeros(2)
    for starts, ends, hashes in iter_hashed_runs(data, ~_LINE_END):
        sums += (ends - starts).sum(), _SENTENCE_END[data[ends - 1]].sum()
        lines.add(hashes)
    mean_length, terminal_punctuation_ratio = sums / max(lines.total, 1)
    return {
        "log_line_length": np.log1p(mean_length),
        "distinct_line_share": lines.variety()[0],
        "ended_line_share": terminal_punctuation_ratio,
    }


class _TextUnits:
    """The words or lines in a batch of texts, grouped by text for aggregation."""

    def __init__(self, texts: TextBuffer, starts: np.ndarray):
        counts = np.diff(np.searchsorted(starts, texts.bounds))
        self.owners = np.repeat(np.arange(texts.size), counts)
        self._divisors = np.maximum(counts, 1)

    def mean(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners, values, len(self._divisors)) / self._divisors

    def variety(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct count and highest frequency, divided by its unit count."""
        keys = self.owners << KEY_BITS | (hashes >> 64 - KEY_BITS).astype(np.int64)
        unique_keys, counts = np.unique(keys, return_counts=True)
        max_counts = np.zeros(len(self._divisors), np.int64)
        np.maximum.at(max_counts, unique_keys >> 40, counts)
        distinct_counts = np.bincount(unique_keys >> 40, minlength=len(self._divisors))
        return distinct_counts / self._divisors, max_counts / self._divisors
