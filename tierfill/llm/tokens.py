"""Token counting with a byte-level BPE vocabulary."""

import base64
import os
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tierfill.llm.buffers import TextBuffer, byte_lookup_table

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# The pre-tokenization pattern these vocabularies use to split text before applying BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Possible leading bytes of a UTF-8 whitespace character.
_MAY_START_SPACE = byte_lookup_table(bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3")
# The tokenizer's regex engine overflows its stack at about a million whitespace characters.
_MAX_WHITESPACE_RUN = 500_000


def resolve_vocabulary_path(path: str | None = None) -> str:
    """Return ``path`` if given, otherwise the default ``.tiktoken`` file in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ.get("TOKENIZER_DIR", ""), DEFAULT_VOCABULARY)
    if not os.path.isfile(path):
        raise FileNotFoundError(
            f"There is no vocabulary at {path}. Name one, or set TOKENIZER_DIR"
        )
    return path


def read_merge_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read the BPE merge ranks from the file located by :func:`resolve_vocabulary_path`."""
    with open(resolve_vocabulary_path(path), "rb") as file:
        return {
            base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)
        }


def build_tokenizer(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """Build a tokenizer that treats special token strings as ordinary text."""
    return tiktoken.Encoding(
        "bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def token_count(
    spark: SparkSession, text: Column, vocabulary: str | None = None
) -> Column:
    """Count the tokens in a non-null ``text`` column, without truncation.

    The vocabulary is broadcast, so its file only needs to exist on the driver. Whitespace runs
    longer than half a million characters are encoded in chunks of that length.
    """
    ranks = spark.sparkContext.broadcast(read_merge_ranks(vocabulary))

    @F.arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = build_tokenizer(ranks.value)
        for batch in batches:
            yield pa.array(_count_tokens_by_word(TextBuffer.of(batch), tokenizer))

    return count_tokens(text)


def _count_tokens_by_word(
    texts: TextBuffer, tokenizer: tiktoken.Encoding
) -> np.ndarray:
    """Count tokens per text, encoding each distinct word only once.

    This is safe because no token crosses the boundary at a word's leading space.
    """
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[:-2] = (texts.data[:-1] == ord(" ")) & ~_MAY_START_SPACE[texts.data[1:]]
    is_boundary[texts.bounds] = True
    offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(texts.data)]
    words = pa.Array.from_buffers(
        pa.large_string(), len(offsets) - 1, buffers
    ).dictionary_encode()
    token_counts = [
        _count_word_tokens(word, tokenizer) for word in words.dictionary.to_pylist()
    ]
    prefix_sums = np.zeros(len(offsets), np.int64)
    np.cumsum(
        np.array(token_counts, np.int32)[words.indices.to_numpy()], out=prefix_sums[1:]
    )
    return np.diff(prefix_sums[np.searchsorted(offsets, texts.bounds)])


def _count_word_tokens(word: str, tokenizer: tiktoken.Encoding) -> int:
    if len(word) <= _MAX_WHITESPACE_RUN:
        return len(tokenizer.encode_ordinary(word))
    whitespace_runs = (
        range(*match.span(), _MAX_WHITESPACE_RUN) for match in re.finditer(r"\s+", word)
    )
    offsets = [0, *(offset for run in whitespace_runs for offset in run[1:]), len(word)]
    return sum(
        len(tokenizer.encode_ordinary(word[start:end]))
        for start, end in pairwise(offsets)
    )
