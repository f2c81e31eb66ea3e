"""Build the weighted de Bruijn graph of a corpus and derive phrase counts from it.

An edge is a maximum-length n-gram, weighted by its count. It connects its (n-1)-word prefix node
to its (n-1)-word suffix node. Only edges are counted directly from the text.

1. Each task counts the edges in a slice of text and compacts unary paths, so a word is stored
   once instead of once per edge. Weights are additive, so the union of the paths from all slices
   is the graph of the corpus.
2. Every occurrence of a shorter phrase is either a prefix of an edge or lies in the terminal node
   of its segment. After sorting the edges and the suffixes of terminal nodes, a phrase's count is
   the sum over the run with that prefix: its outgoing edge weights plus segment-end corrections.

This takes one shuffle. It uses balanced range partitions, so a very frequent phrase is spread
across many tasks.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierfill.llm.buffers import TextBuffer
from tierfill.llm.collocations.words import (
    SPACE,
    TokenizedText,
    join_lines,
    iter_normalized_slices,
    join_ngrams,
    to_string_array,
)
from tierfill.llm.corpus import sanitized_text
from tierfill.llm.steps import materialize_to_scratch
from tierfill.session import get_shuffle_partitions

# Bytes of text that a task processes at a time. Does not affect the counts.
SLICE_BYTES = 2**22

# Range boundaries are quantiles of a sample of this size. They only affect load balancing.
_SAMPLES_PER_RANGE = 100
_BOUND_CHARACTERS = 128

Batches = Iterator[pa.RecordBatch]


def build_compacted_graph(
    docs: DataFrame, lang: Column, edge_words: int, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Materialize the graph of each ``lang`` as unary paths: ``path``, ``weight`` and ``ends``.

    All edges on a path share its ``weight``, and ``ends`` counts the segments that end in its last
    node. A segment too short for an edge becomes a path with no edges. The same edge may appear in
    multiple rows.
    """
    texts = docs.select(lang.alias("lang"), sanitized_text().alias("text"))
    build_paths = partial(_build_path_batches, edge_words, slice_bytes)
    return materialize_to_scratch(
        texts.mapInArrow(
            build_paths, "lang string, path string, weight long, ends long"
        )
    )


def phrase_counts(
    graph: DataFrame, edge_words: int, min_count: int, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Return phrases of up to ``edge_words`` words with ``count >= min_count``, per ``lang``.

    ``size`` is the number of words in the ``phrase``. The empty phrase holds the total word count.
    """
    num_partitions = get_shuffle_partitions(graph.sparkSession)

    def build_runs(paths: DataFrame, bounds: Sequence[tuple[str, str]]) -> DataFrame:
        split_into_runs = partial(_build_sorted_runs, edge_words, slice_bytes, bounds)
        return paths.mapInArrow(
            split_into_runs, "lang string, range int, grams string, weights array<long>"
        )

    sample_size = _SAMPLES_PER_RANGE * num_partitions
    sampled_paths = graph.sample(min(1.0, sample_size / max(graph.count(), 1)), seed=0)
    sample = (
        _explode_ngrams(build_runs(sampled_paths, []))
        .orderBy(F.xxhash64("gram"))
        .limit(sample_size)
    )
    sorted_keys = sorted(
        sample.select("lang", F.left("gram", F.lit(_BOUND_CHARACTERS))).collect()
    )
    step = max(1, -(-len(sorted_keys) // num_partitions))
    bounds = list(map(tuple, sorted_keys[step::step]))
    partitioned_ngrams = _explode_ngrams(
        build_runs(graph, bounds).repartitionById(num_partitions, "range")
    )
    partial_counts = partitioned_ngrams.sortWithinPartitions("lang", "gram").mapInArrow(
        partial(_sum_prefix_weights, min_count),
        "lang string, phrase string, size int, count long",
    )
    return (
        partial_counts.groupBy("lang", F.rtrim("phrase").alias("phrase"), "size")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") >= min_count)
    )


def unary_paths(
    tokens: TokenizedText, edge_words: int
) -> dict[str, pa.Array | np.ndarray]:
    """Return the columns of the compacted graph for one slice.

    A node is unary if all its occurrences share one incoming and one outgoing edge. The first
    occurrences of those two edges are then adjacent in the text, so no graph traversal is needed.
    """
    node_positions = np.flatnonzero(tokens.remaining >= edge_words - 1)
    node_ids = tokens.ranks(node_positions, edge_words - 1)
    node_counts = np.zeros(len(tokens.remaining), np.int64)
    node_counts[node_positions] = np.bincount(node_ids)[node_ids]

    is_segment_start = np.diff(tokens.piece, prepend=-1) != 0
    positions = np.flatnonzero((tokens.remaining >= edge_words) | is_segment_start)
    edge_ids = tokens.ranks(positions, edge_words)
    is_segment_end = (tokens.remaining[positions] <= edge_words) & (
        positions < tokens.finished
    )
    first_indices = np.sort(_first_occurrence_indices(edge_ids))
    weights = np.bincount(edge_ids)[edge_ids[first_indices]]
    end_counts = np.bincount(edge_ids[is_segment_end], minlength=len(first_indices))[
        edge_ids[first_indices]
    ]
    positions = positions[first_indices]

    is_adjacent = (positions == np.roll(positions, 1) + 1) & ~is_segment_start[
        positions
    ]
    is_unary = (
        is_adjacent
        & (node_counts[positions] == weights)
        & (node_counts[positions] == np.roll(weights, 1))
    )
    path_starts = np.flatnonzero(~is_unary)
    path_ends = np.flatnonzero(~np.roll(is_unary, -1))
    lengths = (
        positions[path_ends]
        - positions[path_starts]
        + np.minimum(tokens.remaining[positions[path_ends]], edge_words)
    )
    paths = tokens.spell(positions[path_starts], lengths).cast(pa.string())
    return {
        "path": paths,
        "weight": weights[path_starts],
        "ends": end_counts[path_ends],
    }


def _build_path_batches(edge_words: int, slice_bytes: int, batches: Batches) -> Batches:
    for lang, texts in _split_by_language(batches):
        for text in iter_normalized_slices(texts["text"], slice_bytes, edge_words - 1):
            yield _make_language_batch(
                lang, unary_paths(TokenizedText(text), edge_words)
            )


def _build_sorted_runs(
    edge_words: int,
    slice_bytes: int,
    bounds: Sequence[tuple[str, str]],
    batches: Batches,
) -> Batches:
    """Yield the sorted n-grams of each slice of paths, with one row per non-empty range."""
    for lang, paths in _split_by_language(batches):
        slice_ids = TextBuffer.of(paths["path"]).bounds[:-1] // slice_bytes
        for start, stop in pairwise(
            [*np.unique(slice_ids, return_index=True)[1], len(paths)]
        ):
            ngrams, weights = _aggregate_ngram_weights(paths[start:stop], edge_words)
            splits = [
                bisect_left(ngrams, bound, key=lambda ngram: (lang, ngram.as_py()))
                for bound in bounds
            ]
            offsets = np.array([0, *splits, len(ngrams)], np.int32)
            runs = {
                "range": np.arange(len(offsets) - 1, dtype=np.int32),
                "grams": pc.binary_join(
                    pa.ListArray.from_arrays(offsets, ngrams), "\n"
                ),
                "weights": pa.ListArray.from_arrays(offsets, weights),
            }
            yield _make_language_batch(lang, runs).filter(np.diff(offsets) > 0)


def _aggregate_ngram_weights(
    paths: pa.RecordBatch, edge_words: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct edges and segment-end corrections in byte order, with summed weights."""
    tokens = TokenizedText(join_lines(paths["path"]))
    edge_weights, end_counts = (
        paths[name].to_numpy()[tokens.piece] for name in ("weight", "ends")
    )
    weights = np.where(tokens.remaining >= edge_words, edge_weights, end_counts)
    positions = np.flatnonzero(weights)
    ranks = tokens.ranks(positions, edge_words)
    first_positions = positions[_first_occurrence_indices(ranks)]
    totals = np.zeros(len(first_positions), np.int64)
    np.add.at(totals, ranks, weights[positions])
    lengths = np.minimum(tokens.remaining[first_positions], edge_words)
    return tokens.spell(first_positions, lengths).cast(pa.string()), totals


def _explode_ngrams(runs: DataFrame) -> DataFrame:
    weighted_ngrams = F.arrays_zip(F.split("grams", "\n"), "weights")
    return runs.select("lang", F.inline(weighted_ngrams)).toDF("lang", "gram", "weight")


def _sum_prefix_weights(min_count: int, batches: Batches) -> Batches:
    """Sum the weights of sorted n-grams by prefix and yield the frequent prefixes.

    The first and last runs of a batch may span batch boundaries, so they are always emitted.
    """
    for batch in batches:
        data, offsets = TextBuffer.of(batch["gram"])
        word_ends = np.flatnonzero(data == ord(SPACE)) + 1
        words, word_offsets = to_string_array(data, word_ends), np.searchsorted(
            word_ends, offsets, "right"
        )
        sizes = np.diff(word_offsets)
        weights = batch["weight"].to_numpy()
        langs = batch["lang"]
        # Rows whose language and current prefix match those of the previous row.
        matching_rows = 1 + np.flatnonzero(pc.equal(langs[1:], langs[:-1]))
        for prefix_size in range(sizes.max() + 1):
            run_starts = np.delete(np.arange(len(batch)), matching_rows)
            totals = np.add.reduceat(weights, run_starts)
            emit_mask = totals >= min_count
            emit_mask[[0, -1]] = True
            emit_mask &= sizes[run_starts] >= prefix_size
            run_starts = run_starts[emit_mask]
            lengths = np.full(emit_mask.sum(), prefix_size, np.int32)
            phrases = join_ngrams(words, word_offsets[run_starts], lengths).cast(
                pa.string()
            )
            yield pa.record_batch(
                [langs.take(run_starts), phrases, lengths, totals[emit_mask]],
                names=["lang", "phrase", "size", "count"],
            )
            matching_rows = matching_rows[
                (sizes[matching_rows] > prefix_size)
                & (sizes[matching_rows - 1] > prefix_size)
            ]
            current, previous = (
                words.take(word_offsets[rows] + prefix_size)
                for rows in (matching_rows, matching_rows - 1)
            )
            matching_rows = matching_rows[np.asarray(pc.equal(current, previous))]


def _first_occurrence_indices(ranks: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each dense rank."""
    first_indices = np.full(ranks.max(initial=-1) + 1, len(ranks))
    np.minimum.at(first_indices, ranks, np.arange(len(ranks)))
    return first_indices


def _split_by_language(batches: Batches) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for lang in batch["lang"].unique():
            yield lang.as_py(), batch.filter(pc.equal(batch["lang"], lang))


def _make_language_batch(lang: str, columns: dict) -> pa.RecordBatch:
    batch = pa.record_batch(columns)
    return batch.add_column(0, "lang", pa.repeat(lang, len(batch)))
