"""Suffix sorting that combines the suffix arrays of a phrase dictionary and a parse."""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tierfill.llm.buffers import TextBuffer
from tierfill.llm.repeats.parsing import PhraseParser


class SuffixOrder(NamedTuple):
    """Suffixes in lexicographic order. A suffix's *head* is the phrase suffix it starts with."""

    positions: np.ndarray
    head_ranks: np.ndarray
    head_ends: np.ndarray


def sort_suffixes(
    texts: TextBuffer, positions: np.ndarray, parser: PhraseParser
) -> SuffixOrder:
    """Sort the suffixes starting at ``positions``. Each extends to the end of its own text.

    Suffixes are ordered by the rank of their head among the dictionary suffixes, with ties broken
    by the rank of the remaining parse. Each distinct phrase is sorted only once.
    """
    starts, ends = parser.phrases(texts)
    raw = texts.data.tobytes()
    phrases = [raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    dictionary = sorted(set(phrases))
    phrase_to_id = {phrase: phrase_id for phrase_id, phrase in enumerate(dictionary)}
    parse = np.array([phrase_to_id[phrase] for phrase in phrases], np.int64)
    parse_bounds = np.searchsorted(starts, texts.bounds)
    parse_ranks = np.append(suffix_ranks(parse, parse_bounds), 0)
    parse_ranks[parse_bounds] = 0

    phrase_indices = np.searchsorted(starts, positions, side="right") - 1
    head_phrase_ids, head_indices = np.unique(
        parse[phrase_indices], return_inverse=True
    )
    heads = TextBuffer.of([dictionary[phrase_id] for phrase_id in head_phrase_ids])
    head_ranks = suffix_ranks(*heads)[
        heads.bounds[head_indices] + positions - starts[phrase_indices]
    ]
    order = np.argsort(head_ranks * len(parse_ranks) + parse_ranks[phrase_indices + 1])
    return SuffixOrder(positions[order], head_ranks[order], ends[phrase_indices[order]])


def shares_prefix_with_previous(
    texts: TextBuffer, order: SuffixOrder, parser: PhraseParser
) -> np.ndarray:
    """Flag suffixes whose first ``min_length`` bytes match those of the previous suffix.

    All suffixes must be at least that long. A match requires equal heads. The bytes after the
    heads are compared once per pair of phrase occurrences.
    """
    matches_previous = np.zeros(len(order.positions), bool)
    candidates = np.flatnonzero(np.diff(order.head_ranks) == 0) + 1
    stride = len(texts.data) + 1
    pair_keys = order.head_ends[candidates - 1] * stride + order.head_ends[candidates]
    pair_keys, pair_indices = np.unique(pair_keys, return_inverse=True)
    lcp_lengths = common_prefix_lengths(
        texts.data, *np.divmod(pair_keys, stride), parser.reach
    )
    head_lengths = order.head_ends[candidates] - order.positions[candidates]
    matches_previous[candidates] = (
        head_lengths + lcp_lengths[pair_indices] >= parser.min_length
    )
    return matches_previous


def common_prefix_lengths(
    data: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray, limit: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length for each pair of offsets, up to ``limit``."""
    windows = sliding_window_view(np.pad(data, (0, limit)), limit)
    is_equal = windows[left_starts] == windows[right_starts]
    return np.where(is_equal.all(axis=1), limit, is_equal.argmin(axis=1))


def suffix_ranks(symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the 1-based inverse suffix array of the strings delimited by ``bounds``.

    Equal suffixes share a rank. Uses a variant of prefix doubling in which each pass packs as many
    ranks as fit in a machine word.
    """
    suffix_lengths = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(symbols))
    ranks = symbols.astype(np.int64) + 1
    order = np.arange(len(symbols))
    prefix_length = 1
    while prefix_length < suffix_lengths.max(initial=0):
        rank_bits = int(ranks.max()).bit_length()
        keys = ranks.copy()
        for offset in range(
            prefix_length, prefix_length * (63 // rank_bits), prefix_length
        ):
            keys <<= rank_bits
            keys[:-offset] |= ranks[offset:] * (suffix_lengths[:-offset] > offset)
        # Each pass only refines the previous order, so merge sort benefits from presorted runs.
        order = order[np.argsort(keys[order], stable=prefix_length > 1)]
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) != 0)
        prefix_length *= 63 // rank_bits
    return ranks
