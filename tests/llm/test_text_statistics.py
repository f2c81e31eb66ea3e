"""Text statistics match a pure-Python reference, whether computed whole or in chunks."""

import math
import re
import string
import tracemalloc
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.texts import generate_text
from tierfill.llm.quality import long_texts, statistics

# Synthetic fragments, some of them longer than the smallest chunk sizes.
FRAGMENTS = [
    *"aB7 \t\n\r.,!|",
    "\0",
    "é",
    "go ",
    "word ",
    "x" * 7,
    "y" * 16,
    "a line.\n",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=60).map(
    lambda x: "".join(x).encode()
)


def by_counting(text):
    def ratio(total, items):
        return total / max(len(items), 1)

    def byte_fraction(chars):
        return ratio(sum(map(text.count, chars.encode())), text)

    words = text.split()
    lines = re.findall(rb"[^\n\r]+", text)
    bigrams = list(zip([None, *words], words))
    return [
        math.log1p(len(text)),
        math.log1p(ratio(sum(map(len, words)), words)),
        math.log1p(ratio(sum(map(len, lines)), lines)),
        *map(byte_fraction, [string.ascii_uppercase, string.digits, ".,"]),
        byte_fraction(re.sub("[.,]", "", string.punctuation)),
        ratio(sum(len(word) <= 3 for word in words), words),
        ratio(len(set(words)), words),
        ratio(max(Counter(words).values(), default=0), words),
        ratio(sum(previous == current for previous, current in bigrams), words),
        ratio(len(set(bigrams)), words),
        ratio(len(set(lines)), lines),
        ratio(sum(line[-1] in b".?!\"'" for line in lines), lines),
    ]


def compute_statistics(texts, part_bytes):
    with pytest.MonkeyPatch.context() as patch:
        for module in (long_texts, statistics):
            patch.setattr(module, "PART_BYTES", part_bytes)
        return np.vstack(list(statistics.iter_statistics(pa.array(texts, pa.binary()))))


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=3), st.sampled_from([1, 7, 16, 50, 10**6]))
@example([b"\0 a a\0 a\0\0"], 10**6)
def test_statistics_match_reference_for_any_chunk_size(texts, part_bytes):
    assert compute_statistics(texts, part_bytes) == pytest.approx(
        np.array(list(map(by_counting, texts)))
    )


def test_mixed_long_and_short_texts_match_reference():
    long_text = "\n".join(
        generate_text(Random(seed), 40) for seed in range(5000)
    ).encode()
    texts = [
        b"a b",
        long_text,
        b"",
        b"z" * 700_000 + b" a " + b"z" * 700_000,
        b" " * 600_000,
        b"x",
    ]
    expected = np.array(list(map(by_counting, texts)))
    assert compute_statistics(texts, long_texts.PART_BYTES) == pytest.approx(expected)


@pytest.mark.parametrize(
    "piece", [generate_text(Random(1), 200_000) + " ", "1 ", "x"], ids=len
)
def test_peak_memory_is_bounded_for_50mb_text(piece):
    texts = pa.array([piece * (1 + 50_000_000 // len(piece))])
    tracemalloc.start()
    (row,) = np.vstack(list(statistics.iter_statistics(texts)))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert math.expm1(row[0]) > 50e6 and peak_bytes < 100e6
