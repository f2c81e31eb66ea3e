"""Exact substring deduplication: find all fixed-length windows that occur more than once.

Corpus suffixes are bucketed by the trigger that ends their first phrase, since identical windows
share that trigger, and sorted within each bucket. The unit of work is a *context*: one occurrence
of a phrase, plus enough of the following parse to cover every window that starts in the phrase.

1. Parse all texts. Store each context under a 128-bit hash (``name``), without its bytes.
2. Deduplicate identical contexts, which tie in suffix order, so a passage costs the same with two
   copies as with a billion. Skip sorting buckets left with a single context or only tied contexts.
3. Fetch the bytes for the remaining buckets. Sort their reversed phrases to find the longest suffix
   each shares with any other. Windows that start before that suffix are unique.
4. Split the rest into fixed-size blocks. In each block, combine the suffix arrays of the dictionary
   and the parse to get the corpus suffix order, in which duplicates are adjacent.
5. A skewed bucket, such as that of a very common passage, may span many blocks. Each block sends
   every distinct window that could also occur in another block to a final shuffle.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tierfill.llm.buffers import TextBuffer, concat_ranges, iter_text_slices
from tierfill.llm.corpus import document_key, text_bytes
from tierfill.llm.repeats.parsing import PhraseParser
from tierfill.llm.repeats.suffixes import (
    common_prefix_lengths,
    sort_suffixes,
    shares_prefix_with_previous,
)
from tierfill.llm.repeats.wording import CODE_BYTES, encode_words
from tierfill.llm.steps import run_stages, bloom_filter_join, materialize_to_scratch
from tierfill.operators.joins import union_all
from tierfill.session import get_shuffle_partitions

MIN_LENGTH = 400
# Number of contexts whose suffixes a task sorts at a time.
BLOCK_CONTEXTS = 1000

# Long texts are parsed in segments of this many window start positions.
_SEGMENT_WINDOWS = 2**18
# A run of consecutive windows is defined by its document, start offset and window count.
_RUN_COLUMNS = ("doc", "start", "windows")
_HASHED_RUN_SCHEMA = (
    "doc struct<doc_id: long, digest: long>, start int, windows int, name binary"
)
# ``lead`` is the byte offset, within a context, of the trigger that ends its phrase.
_CONTEXT_SCHEMA = f"{_HASHED_RUN_SCHEMA}, lead int, trigger long, tied boolean"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    block_contexts: int = BLOCK_CONTEXTS,
    report_words: int | None = None,
) -> DataFrame:
    """Remove all substrings of at least ``min_length`` bytes that occur more than once.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal removed ``spans``
    (``start``, ``end``) and the ``kept`` bytes, which may contain partial characters. Every
    occurrence is removed, including overlapping ones and those in the same document. Matches never
    cross document boundaries. Duplicate rows count as separate occurrences, and ids may be null.
    Nothing is removed from null, empty or short texts, and long texts are searched in full. Other
    columns are ignored. Empty input returns no rows.

    A duplicate passage of many short words may be shorter than ``min_length``. If ``report_words``
    is set, a second search adds ``n_repeated_words``: the number of words in duplicate passages of
    at least that many words.
    """
    texts = docs.select(document_key(), text_bytes().alias("bytes"))
    duplicates = _find_duplicate_spans(texts, min_length, block_contexts)
    report_columns = []
    if report_words is not None:
        word_counts = _count_duplicate_words(texts, report_words, block_contexts)
        duplicates = materialize_to_scratch(duplicates.join(word_counts, "doc", "full"))
        report_columns = [F.zeroifnull("n_repeated_words").alias("n_repeated_words")]
    spans = F.coalesce("spans", F.array())
    return bloom_filter_join(texts, duplicates, ["doc"], "left").select(
        "doc.doc_id",
        F.length("bytes").cast("long").alias("n_bytes"),
        spans.alias("spans"),
        _remove_spans(F.col("bytes"), spans).alias("kept"),
        *report_columns,
    )


def _find_duplicate_spans(
    texts: DataFrame, min_length: int, block_contexts: int
) -> DataFrame:
    """Materialize duplicate spans (see :func:`_merge_runs_into_spans`) and free intermediates."""

    def find_spans(df: DataFrame) -> DataFrame:
        return _merge_runs_into_spans(
            _find_duplicate_windows(df, PhraseParser(min_length), block_contexts),
            min_length,
        )

    return run_stages(texts, [find_spans])


def _count_duplicate_words(
    texts: DataFrame, min_words: int, block_contexts: int
) -> DataFrame:
    encoded = materialize_to_scratch(
        texts.withColumn("bytes", encode_words(F.col("bytes")))
    )
    word_count_expr = f"span.end DIV {CODE_BYTES} - ceil(span.start / {CODE_BYTES})"
    return _find_duplicate_spans(
        encoded, CODE_BYTES * min_words, block_contexts
    ).selectExpr(
        "doc",
        f"aggregate(spans, 0L, (words, span) -> words + {word_count_expr}) AS n_repeated_words",
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    """Remove the byte ranges in ``spans``, which must be sorted, from ``content``."""

    def concat_kept_bytes(value: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(value))
        chunks = F.zip_with(
            starts, ends, lambda start, end: F.substring(value, start + 1, end - start)
        )
        # concat_ws only accepts strings; these casts preserve the underlying bytes.
        return F.concat_ws("", chunks.cast("array<string>")).cast("binary")

    # Bind the text to a lambda argument so it is copied from the row once instead of once per span.
    return F.transform(F.array(content), concat_kept_bytes)[0]


def _find_duplicate_windows(
    texts: DataFrame, parser: PhraseParser, block_contexts: int
) -> DataFrame:
    """Return runs of windows that occur more than once. Runs may overlap."""
    parsed = materialize_to_scratch(
        _split_into_segments(texts, parser).mapInArrow(
            partial(_parse_batches, parser), _CONTEXT_SCHEMA
        )
    )
    candidates = materialize_to_scratch(_filter_duplicate_keys(parsed, "trigger"))
    contexts = materialize_to_scratch(
        candidates.groupBy("trigger", "name").agg(
            F.count("*").alias("copies"),
            (F.max("tied") | (F.count("*") > 1)).alias("tied"),
            F.min(F.struct(*_RUN_COLUMNS, "lead")).alias("first"),
        )
    )
    duplicate_hashes = contexts.filter("copies > 1").select("name", "copies")
    trimmed = _trim_to_shared_suffix(
        _with_context_bytes(_select_contexts_to_sort(contexts), texts, parser), parser
    )
    after_trigger = F.substring("bytes", F.col("lead") + parser.width + 1, parser.reach)
    blocks = _range_partition_by_trigger(
        trimmed, onward=after_trigger, backward=_reversed_prefix()
    )
    block_results = materialize_to_scratch(
        blocks.mapInArrow(
            partial(_sort_blocks, parser, block_contexts), _HASHED_RUN_SCHEMA
        )
    )
    sources = [
        parsed.filter("tied"),
        bloom_filter_join(
            candidates, duplicate_hashes, ["name"], "left_semi", matches="copies"
        ),
        block_results.filter("name IS NULL"),
        _filter_duplicate_keys(block_results, "name"),
    ]
    return union_all(source.select(*_RUN_COLUMNS) for source in sources)


def _split_into_segments(texts: DataFrame, parser: PhraseParser) -> DataFrame:
    offsets = F.sequence(F.lit(0), F.length("bytes"), F.lit(_SEGMENT_WINDOWS))
    segment = F.substring(
        "bytes", F.col("start") + 1, _SEGMENT_WINDOWS + parser.min_length - 1
    )
    return texts.withColumn("start", F.explode(offsets)).withColumn("bytes", segment)


def _filter_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is non-null and occurs more than once."""
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).count()
    duplicate_keys = materialize_to_scratch(counts.filter("count > 1"))
    return bloom_filter_join(df, duplicate_keys, [key], "left_semi", matches="count")


def _select_contexts_to_sort(contexts: DataFrame) -> DataFrame:
    buckets = contexts.groupBy("trigger").agg(
        F.count("*").alias("size"), F.min("tied").alias("settled")
    )
    buckets_to_sort = materialize_to_scratch(
        buckets.filter("size > 1 AND NOT settled").drop("settled")
    )
    return bloom_filter_join(
        contexts, buckets_to_sort, ["trigger"], "left_semi", matches="size"
    )


def _with_context_bytes(
    contexts: DataFrame, texts: DataFrame, parser: PhraseParser
) -> DataFrame:
    context = F.struct(
        "first.start", "first.windows", "first.lead", "trigger", "name", "tied"
    )
    contexts_by_doc = materialize_to_scratch(
        contexts.groupBy("first.doc").agg(F.collect_list(context).alias("contexts"))
    )
    context_length = F.col("windows") + parser.min_length - 1
    return materialize_to_scratch(
        bloom_filter_join(texts, contexts_by_doc, ["doc"])
        .select("doc", "bytes", F.inline("contexts"))
        .withColumn("bytes", F.substring("bytes", F.col("start") + 1, context_length))
    )


def _trim_to_shared_suffix(contexts: DataFrame, parser: PhraseParser) -> DataFrame:
    """Trim each context to start at the longest suffix its phrase shares with another phrase."""

    def with_shared_length(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = TextBuffer.of(batch["backward"])
            lcp_lengths = common_prefix_lengths(
                data, bounds[:-2], bounds[1:-1], parser.reach
            )
            lcp_lengths[np.diff(batch["trigger"].to_numpy()) != 0] = 0
            # Adjacent rows outside the batch are unknown, so assume the longest possible match.
            lcp_lengths = np.pad(lcp_lengths, 1, constant_values=parser.reach).astype(
                np.int32
            )
            yield batch.append_column(
                "shared", pa.array(np.maximum(lcp_lengths[:-1], lcp_lengths[1:]))
            )

    sorted_contexts = _range_partition_by_trigger(contexts, backward=_reversed_prefix())
    with_lengths = sorted_contexts.mapInArrow(
        with_shared_length, sorted_contexts.withColumn("shared", F.lit(0)).schema
    )
    trim_length = F.greatest(F.col("lead") - F.col("shared"), F.lit(0))
    return with_lengths.filter(trim_length < F.col("windows")).withColumns(
        {
            "start": F.col("start") + trim_length,
            "windows": F.col("windows") - trim_length,
            "lead": F.col("lead") - trim_length,
            "bytes": F.substring("bytes", trim_length + 1, F.length("bytes")),
        }
    )


def _range_partition_by_trigger(contexts: DataFrame, **order: Column) -> DataFrame:
    """Range-partition and sort by trigger and ``order``, balancing partitions despite skew."""
    # Duplicate input rows yield duplicate contexts that differ only in their source partition id.
    sort_keys = ["trigger", *order, "name", "origin"]
    num_partitions = get_shuffle_partitions(contexts.sparkSession)
    keyed = contexts.withColumns({**order, "origin": F.spark_partition_id()})
    return keyed.repartitionByRange(num_partitions, *sort_keys).sortWithinPartitions(
        sort_keys
    )


def _reversed_prefix() -> Column:
    """Reverse the bytes before the trigger. Their nibbles are also swapped, which is harmless."""
    return F.unhex(F.reverse(F.hex(F.substring("bytes", 1, F.col("lead")))))


def _merge_runs_into_spans(runs: DataFrame, min_length: int) -> DataFrame:
    """Merge the overlapping or adjacent byte ranges of ``runs`` into ``spans`` per ``doc``."""
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    preceding_rows = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        runs.distinct()
        .withColumn("end", F.col("start") + F.col("windows") + min_length - 1)
        .withColumn("after_gap", F.col("start") > F.max("end").over(preceding_rows))
        .withColumn("span", F.count_if("after_gap").over(doc_window))
        .groupBy("doc", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _parse_batches(
    parser: PhraseParser, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_offset, texts in iter_text_slices(batch["bytes"]):
            yield _extract_contexts(batch[row_offset:], texts, parser)


def _extract_contexts(
    locations: pa.RecordBatch, texts: TextBuffer, parser: PhraseParser
) -> pa.RecordBatch:
    """Extract the contexts that contain at least one full window.

    Duplicates of an earlier context in ``texts`` are already known to be ``tied``. They need no
    hash and are merged into runs, so periodic text does not produce one row per period.
    """
    starts, ends = parser.phrases(texts)
    last_window_starts = texts.bounds[texts.owners(starts) + 1] - parser.min_length
    window_counts = np.minimum(ends - parser.width, last_window_starts + 1) - starts
    starts, ends, window_counts = (
        values[window_counts > 0] for values in (starts, ends, window_counts)
    )
    hashes = _hash_spans(texts, starts, starts + window_counts + parser.min_length - 1)
    hash_ids = hashes.dictionary_encode().indices.to_numpy()
    is_duplicate = np.ones(len(hash_ids), bool)
    is_duplicate[np.unique(hash_ids, return_index=True)[1]] = False
    continues_run = (
        is_duplicate
        & np.roll(is_duplicate, 1)
        & (starts == np.roll(starts + window_counts, 1))
    )
    run_indices = np.flatnonzero(~continues_run)
    raw, width = texts.data.tobytes(), parser.width
    triggers = [
        xxh3_64_intdigest(raw[end - width : end]) for end in ends[run_indices].tolist()
    ]
    runs = _build_run_columns(
        locations,
        texts,
        starts[run_indices],
        np.add.reduceat(window_counts, run_indices),
    )
    return pa.record_batch(
        {
            **runs,
            "name": hashes.take(pa.array(run_indices, mask=is_duplicate[run_indices])),
            "lead": (ends - parser.width - starts)[run_indices].astype(np.int32),
            "trigger": pa.array(
                np.array(triggers, np.uint64).view(np.int64),
                mask=is_duplicate[run_indices],
            ),
            "tied": np.bincount(hash_ids)[hash_ids[run_indices]] > 1,
        }
    )


def _sort_blocks(
    parser: PhraseParser, block_contexts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_offset in range(0, len(batch), block_contexts):
            yield _sort_block(batch[row_offset : row_offset + block_contexts], parser)


def _sort_block(block: pa.RecordBatch, parser: PhraseParser) -> pa.RecordBatch:
    """Return runs duplicated within the block, plus hashed windows that may occur outside it."""
    texts = TextBuffer.of(block["bytes"])
    order = sort_suffixes(
        texts, concat_ranges(texts.bounds[:-1], block["windows"].to_numpy()), parser
    )
    matches_previous = shares_prefix_with_previous(texts, order, parser)
    is_duplicate = np.zeros(len(texts.data), bool)
    is_duplicate[order.positions[matches_previous | np.roll(matches_previous, -1)]] = (
        True
    )
    starts, ends = texts.runs(is_duplicate)
    distinct_starts = order.positions[~matches_previous]
    candidate_starts = np.sort(
        distinct_starts[
            _may_repeat_outside_block(block, texts, distinct_starts, parser)
        ]
    )
    window_counts = np.concatenate([ends - starts, np.ones_like(candidate_starts)])
    runs = _build_run_columns(
        block, texts, np.concatenate([starts, candidate_starts]), window_counts
    )
    hashes = _hash_spans(texts, candidate_starts, candidate_starts + parser.min_length)
    null_hashes = pa.nulls(len(starts), hashes.type)
    return pa.record_batch({**runs, "name": pa.concat_arrays([null_hashes, hashes])})


def _may_repeat_outside_block(
    block: pa.RecordBatch,
    texts: TextBuffer,
    positions: np.ndarray,
    parser: PhraseParser,
) -> np.ndarray:
    """Flag windows that match the block's first or last context from their trigger onward.

    Contexts are sorted by those bytes, so a duplicate in another block implies such a match.
    """
    triggers = block["trigger"].to_numpy()
    trigger_ends = texts.bounds[:-1] + block["lead"].to_numpy() + parser.width
    max_match_ends = np.zeros(len(block), np.int64)
    for boundary in (0, -1):
        match_ends = trigger_ends + common_prefix_lengths(
            texts.data, trigger_ends, trigger_ends[boundary], parser.reach
        )
        max_match_ends = np.maximum(
            max_match_ends, match_ends * (triggers == triggers[boundary])
        )
    return positions + parser.min_length <= max_match_ends[texts.owners(positions)]


def _build_run_columns(
    locations: pa.RecordBatch,
    texts: TextBuffer,
    positions: np.ndarray,
    window_counts: np.ndarray,
) -> dict:
    """Build run columns, using ``locations`` to map buffer ``positions`` to document offsets."""
    text_indices = texts.owners(positions)
    starts = (
        locations["start"].to_numpy()[text_indices]
        + positions
        - texts.bounds[text_indices]
    )
    doc_keys = locations["doc"].take(text_indices)
    return dict(
        zip(
            _RUN_COLUMNS,
            (doc_keys, starts.astype(np.int32), window_counts.astype(np.int32)),
        )
    )


def _hash_spans(texts: TextBuffer, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    raw = texts.data.tobytes()
    spans = zip(starts.tolist(), ends.tolist())
    return pa.array(
        [xxh3_128_digest(raw[start:end]) for start, end in spans], pa.binary()
    )
