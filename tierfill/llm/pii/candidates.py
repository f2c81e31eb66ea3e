"""Candidate span generation and feature extraction for PII detection."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tierfill.llm.pii.cues import cue_distances
from tierfill.llm.pii.patterns import Span, extract_digits, passes_luhn


class CandidateGenerator(NamedTuple):
    """A rule that turns the first capture group of each ``pattern`` match into a candidate.

    ``cue`` is a prefilter regex that must occur in every match.
    """

    kind: str
    cue: str
    pattern: re.Pattern


def _compile_with_word_boundaries(pattern: str) -> re.Pattern:
    return re.compile(rf"(?<!\w)({pattern})(?!\w)", re.ASCII)


def _obfuscated_separator_pattern(word: str) -> str:
    return rf"(?i: ?[\[(]{word}[\])] ?| {word} )"


_DAY = r"[0-3]?\d(?:st|nd|rd|th|er|\.)?"
_MONTH = "[A-Za-zäéû]{3,10}"
_YEAR = r"(?:19|20)\d\d"
_OPTIONAL_OF = "(?: de| of)?"
# A value ends at whitespace, a quote or a separator, and excludes any trailing period.
_VALUE = r"""[^\s"',;]{6,}(?<!\.)"""
_MIXED_WORD = (
    r"""(?=\S{0,40}\d)(?=\S{0,40}[A-Za-z])[^\s"',;=:]{6,40}(?<!\.)(?![\w=:])"""
)

# These patterns favour recall: several often match the same span, and most matches are not PII.
GENERATORS = (
    CandidateGenerator(
        "telephone", r"\d\d", _compile_with_word_boundaries(r"\(?\d[\d ().-]{5,18}\d")
    ),
    CandidateGenerator(
        "telephone",
        r"\d\d",
        _compile_with_word_boundaries(r"(?:\(\d{2,5}\) ?)?\d[\d.-]{5,14}\d"),
    ),
    CandidateGenerator(
        "identity", r"\d{4}", _compile_with_word_boundaries(r"\d{3}[ -]?\d\d[ -]?\d{4}")
    ),
    CandidateGenerator(
        "identity",
        r"\d{5}",
        _compile_with_word_boundaries(r"(?:\d\d)?[A-Z]{0,3}\d{5,15}(?:-?[A-Z])?"),
    ),
    CandidateGenerator(
        "identity",
        r"\d{3} \d{3}",
        _compile_with_word_boundaries(r"\d{1,2}(?: \d{2,3}){3,6}"),
    ),
    CandidateGenerator(
        "birthday",
        r"\d{4}",
        _compile_with_word_boundaries(
            f"{_DAY}{_OPTIONAL_OF} {_MONTH}{_OPTIONAL_OF} {_YEAR}"
        ),
    ),
    CandidateGenerator(
        "birthday",
        r"\d{4}",
        _compile_with_word_boundaries(f"{_MONTH} {_DAY},? {_YEAR}"),
    ),
    CandidateGenerator(
        "birthday",
        r"\d[./-]\d",
        _compile_with_word_boundaries(r"\d{1,4}[./-]\d\d?[./-]\d{2,4}"),
    ),
    CandidateGenerator(
        "account",
        r"[A-Z]{2}\d\d",
        _compile_with_word_boundaries(
            r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d[A-Z\d]{0,2})?"
        ),
    ),
    CandidateGenerator(
        "device",
        r":\w*:",
        _compile_with_word_boundaries(r"(?i:(?:[\da-f]{0,4}:){2,7}[\da-f]{1,4})"),
    ),
    CandidateGenerator(
        "mailbox",
        r"(?i)[ \[(]dot[ \])]",
        _compile_with_word_boundaries(
            rf"[\w.+-]{{1,64}}+{_obfuscated_separator_pattern('at')}[\w-]++(?:{_obfuscated_separator_pattern('dot')}[\w-]++){{1,4}}"
        ),
    ),
    CandidateGenerator("secret", r"[=:]", re.compile(f"""[=:] ?["']?({_VALUE})""")),
    CandidateGenerator(
        "secret", r"\d", re.compile(rf"""(?<![^\s"'])({_MIXED_WORD})""")
    ),
    CandidateGenerator(
        "secret", r"\d", re.compile(r"(?<![\w-])(?=[A-Za-z_-]*+\d)([A-Za-z\d_-]{16,}+)")
    ),
)
CANDIDATE_KINDS = tuple(dict.fromkeys(generator.kind for generator in GENERATORS))

_CONTEXT_CHARACTERS = 60
_CONTEXT_WORDS = 3
_WORD = re.compile(r"[^\W\d_]+")
_GROUP = re.compile(r"[^\W_]+")
_CHAR_CLASS_RUN = re.compile(r"[a-z]+|[A-Z]+|[0-9]+")
_CHAR_CLASS_PATTERNS = tuple(
    map(re.compile, ("[0-9]", "[a-z]", "[A-Z]", "[0-9a-fA-F]"))
)
_PUNCTUATION = " .-/:([_"


def matching_rows(texts: pa.Array, cue: str) -> np.ndarray:
    """Return a mask of texts matching ``cue``, a far cheaper scan than the full patterns."""
    return pc.match_substring_regex(texts, cue).to_numpy(zero_copy_only=False)


def generate_candidates(texts: pa.Array) -> Iterator[tuple[int, str, list[Span]]]:
    """Yield the row index, text and distinct candidate spans for each text with candidates."""
    cue_masks = {
        cue: matching_rows(texts, cue)
        for cue in {generator.cue for generator in GENERATORS}
    }
    for row in np.flatnonzero(np.any(list(cue_masks.values()), axis=0)).tolist():
        text = texts[row].as_py()
        spans = {
            Span(generator.kind, *match.span(1))
            for generator in GENERATORS
            if cue_masks[generator.cue][row]
            for match in generator.pattern.finditer(text)
        }
        if spans:
            yield row, text, sorted(spans)


def context_words(text: str, span: Span) -> set[str]:
    """Return the last few words before a span, plus the next word prefixed with ``>``."""
    before = _WORD.findall(
        text[max(0, span.start - _CONTEXT_CHARACTERS) : span.start].lower()
    )
    after = _WORD.findall(text[span.end : span.end + _CONTEXT_CHARACTERS].lower())
    return {*before[-_CONTEXT_WORDS:], *(f">{word}" for word in after[:1])}


def extract_features(text: str, span: Span, vocabulary: Sequence[str]) -> list[float]:
    """Build features from a span's kind, format, adjacent characters, cues and context words."""
    nearby_words = context_words(text, span)
    prefix = text[max(0, span.start - 3) : span.start]
    left_context = text[max(0, span.start - _CONTEXT_CHARACTERS) : span.start]
    kind_distance, harmless_distance = cue_distances(left_context, span.kind)
    return [
        *(kind_distance, harmless_distance, kind_distance - harmless_distance),
        *(span.kind == kind for kind in CANDIDATE_KINDS),
        *_format_features(text[span.start : span.end]),
        *(char in prefix for char in '=:"#$'),
        bool(re.search(r"\d\W?\W?$", prefix)),
        bool(re.match(r"\W\d", text[span.end : span.end + 2])),
        *(word in nearby_words for word in vocabulary),
    ]


def _format_features(value: str) -> list[float]:
    length, digits = len(value), extract_digits(value)
    group_lengths = [len(group) for group in _GROUP.findall(value)] or [0]
    entropy = -sum(
        count / length * math.log2(count / length) for count in Counter(value).values()
    )
    return [
        length,
        entropy,
        len(digits),
        len(_CHAR_CLASS_RUN.findall(value)) / length,
        *(len(pattern.findall(value)) / length for pattern in _CHAR_CLASS_PATTERNS),
        *(value.count(char) for char in _PUNCTUATION),
        *(
            len(group_lengths),
            group_lengths[0],
            group_lengths[-1],
            min(group_lengths),
            max(group_lengths),
        ),
        digits.startswith("0"),
        passes_luhn(digits),
        _passes_mod_97(value.replace(" ", "")),
    ]


def _passes_mod_97(iban: str) -> bool:
    """Validate the mod-97 checksum of an IBAN, which has at most 34 characters."""
    if not re.fullmatch("[A-Z0-9]{5,34}", iban):
        return False
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
