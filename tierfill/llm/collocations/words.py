"""Tokenize bounded slices of text into word ids, grouped into segments that no phrase crosses."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tierfill.llm.buffers import TextBuffer, concat_ranges

SPACE, PIECE_END = b" ", b"\n"

_NORMALIZATION_TABLE = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + b"\t" + b".,;:!?\v\f\r",
    b"abcdefghijklmnopqrstuvwxyz" + SPACE + PIECE_END * 9,
)
_WORD_SEPARATOR = re.compile(b"[ \n]")


class TokenizedText:
    """The words of normalized ``text``, which must end with a space or a segment delimiter.

    ``piece`` holds the segment index of each word. Words are stored with one trailing space, so a
    phrase is a byte prefix only of the phrases that extend it, and those sort contiguously.
    """

    def __init__(self, text: bytes):
        data = np.frombuffer(text, np.uint8)
        in_word = (data != ord(SPACE)) & (data != ord(PIECE_END))
        starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
        space_delimited = np.frombuffer(text.replace(PIECE_END, SPACE), np.uint8)
        self._spellings = to_string_array(
            space_delimited[in_word | np.roll(in_word, 1)], np.cumsum(ends - starts + 1)
        )
        encoded = self._spellings.dictionary_encode()
        self._numbers = (
            pc.rank(encoded.dictionary).to_numpy().astype(np.int64)[encoded.indices]
        )
        segment_ends = np.searchsorted(starts, np.flatnonzero(data == ord(PIECE_END)))
        # Words from index ``finished`` onward belong to a segment that continues in the next slice.
        self.finished = segment_ends.max(initial=0)
        segment_ends = np.append(segment_ends, len(starts))
        self.piece = np.repeat(
            np.arange(len(segment_ends)), np.diff(segment_ends, prepend=0)
        )
        self.remaining = segment_ends[self.piece] - np.arange(len(starts))

    def ranks(self, positions: np.ndarray, length: int) -> np.ndarray:
        """Return dense byte-order ranks of the ``length``-word n-grams at ``positions``.

        N-grams are truncated at the end of their segment.
        """
        id_bits = int(self._numbers.max(initial=0)).bit_length()
        remaining = self.remaining[positions]
        keys = np.zeros(len(positions), np.int64)
        for offset in range(length):
            if int(keys.max(initial=0)).bit_length() + id_bits > 63:
                keys = np.unique(keys, return_inverse=True)[1]
            keys = keys << id_bits | self._numbers.take(
                positions + offset, mode="clip"
            ) * (remaining > offset)
        return np.unique(keys, return_inverse=True)[1]

    def spell(self, positions: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return the text of the phrases of ``lengths`` words starting at ``positions``."""
        return join_ngrams(self._spellings, positions, lengths)


def iter_normalized_slices(
    texts: pa.Array, slice_bytes: int, overlap: int
) -> Iterator[bytes]:
    """Yield lowercased ``texts``, one segment per line, in slices of about ``slice_bytes``.

    Slices end at word boundaries. A segment split across slices is left unterminated, and the next
    slice repeats its last ``overlap`` words.
    """
    normalized = join_lines(texts).translate(_NORMALIZATION_TABLE)
    start, overlap_words = 0, []
    while start < len(normalized):
        stop = _WORD_SEPARATOR.search(
            normalized, min(start + slice_bytes, len(normalized)) - 1
        ).end()
        text = SPACE.join([*overlap_words, normalized[start:stop]])
        yield text
        start = stop
        overlap_words = text.rpartition(PIECE_END)[2].rsplit(None, overlap)[-overlap:]


def join_lines(texts: pa.Array) -> bytes:
    """Concatenate ``texts``, appending a newline to each."""
    data, offsets = TextBuffer.of(texts)
    return np.insert(data, offsets[1:], ord(PIECE_END)).tobytes()


def join_ngrams(
    words: pa.Array, positions: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Concatenate ``lengths[i]`` words starting at ``positions[i]`` into one string per position."""
    data, offsets = TextBuffer.of(words.take(concat_ranges(positions, lengths)))
    return to_string_array(data, offsets[np.cumsum(lengths)])


def to_string_array(data: np.ndarray, end_offsets: np.ndarray) -> pa.Array:
    """Wrap ``data`` in a zero-copy Arrow string array, split at ``end_offsets``."""
    buffers = [None, pa.py_buffer(np.append(0, end_offsets)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(end_offsets), buffers)
