"""Fixed-width word encoding, used to measure duplicate substrings in words instead of bytes."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tierfill.llm.buffers import SpanHasher, iter_word_aligned_slices, byte_lookup_table

CODE_BYTES = 2

_WHITESPACE = byte_lookup_table(string.whitespace.encode())


def encode_words(content: Column) -> Column:
    """Split ``content`` on ASCII whitespace and concatenate a short hash of each word.

    Two passages that differ in a single word collide with probability 1 in 65,536.
    """

    @F.arrow_udf("binary")
    def encode_batch(values: pa.Array) -> pa.Array:
        codes = []
        word_counts = np.zeros(len(values) + 1, np.int32)
        for row_offset, texts in iter_word_aligned_slices(values):
            starts, ends = texts.runs(~_WHITESPACE.take(texts.data))
            codes.append(SpanHasher(texts.data)(starts, ends).astype(f"<u{CODE_BYTES}"))
            word_counts[row_offset + 1 :][: texts.size] += np.diff(
                np.searchsorted(starts, texts.bounds)
            )
        offsets = CODE_BYTES * np.cumsum(word_counts, dtype=np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.concatenate(codes))]
        return pa.Array.from_buffers(pa.binary(), len(values), buffers)

    return encode_batch(content)
