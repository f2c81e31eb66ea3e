"""Best-fit packing of documents into training sequences of several allowed lengths."""

from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierfill.llm.corpus import doc_id, sanitized_text
from tierfill.llm.steps import materialize_to_scratch
from tierfill.llm.tokens import token_count
from tierfill.operators.running import with_running_aggregates, rows_before

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
# Pieces are hashed into groups of about this size for packing, regardless of corpus size.
PIECES_PER_GROUP = 4096

_PACKED_SCHEMA = (
    "doc_id long, piece int, token_start long, n_tokens int, "
    "bin_id long, bin_offset int, bin_tokens int, capacity int"
)


def step_costs(
    lengths: Iterable[int] = SEQUENCE_LENGTHS,
    overhead: int = 512,
    attention_scale: int = 32768,
) -> dict[int, float]:
    """Estimate the cost, in tokens, of training on one sequence of each length.

    Each sequence has a fixed ``overhead``, a linear cost, and a quadratic attention cost that
    equals the linear cost at ``attention_scale``. With the defaults, 4096 is cheapest per token.
    """
    return {
        length: overhead + length + length**2 / attention_scale for length in lengths
    }


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[np.ndarray, ...]:
    """Pack items in the given order and return each item's bin, offset, bin load and bin capacity.

    Each item goes into the open bin, of any capacity, where it leaves the least free space. If none
    fits, a bin is opened at the sufficient capacity with the lowest cost per token. Finally, each
    bin is resized to the cheapest capacity that holds its load. Ties go to the earlier or smaller
    bin.
    """
    by_unit_cost = sorted(
        costs, key=lambda capacity: (costs[capacity] / capacity, capacity)
    )
    by_cost = sorted(costs, key=lambda capacity: (costs[capacity], capacity))
    open_bins: list[tuple[int, int]] = []
    loads, bins, offsets = [], [], []
    for size in sizes:
        best_fit_idx = bisect_left(open_bins, (size, 0))
        if best_fit_idx < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_idx)
        else:
            free_space = _smallest_fitting_capacity(size, by_unit_cost)
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        insort(open_bins, (free_space - size, bin_id))
    capacities = [_smallest_fitting_capacity(load, by_cost) for load in loads]
    return (
        np.array(bins),
        np.array(offsets),
        np.take(loads, bins),
        np.take(capacities, bins),
    )


def pack(
    docs: DataFrame,
    length: Column,
    costs: Mapping[int, float] | None = None,
    group_pieces: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Pack documents of ``length`` tokens into bins whose capacities are the keys of ``costs``.

    Only documents that exceed the largest capacity are split, into full pieces and a remainder.
    Returns one row per piece: ``doc_id``, ``piece``, its ``token_start`` in the document,
    ``n_tokens``, ``bin_id``, ``bin_offset``, and the bin's ``bin_tokens`` and ``capacity``. A null
    length counts as 0 and produces one empty piece. Null or duplicate ids are packed normally.

    Pieces are hashed into groups, each with a representative sample of lengths. Each group is
    packed by :func:`pack_best_fit`, longest first, then by id. The result does not depend on the
    input partitioning.
    """
    costs = dict(step_costs() if costs is None else costs)
    if not costs or min(costs) < 1:
        raise ValueError("There must be a capacity, and all must be positive")
    pieces = _split_documents(docs, length, max(costs))
    n_groups = max(1, ceil(pieces.count() / group_pieces))
    sort_keys = [
        ("n_tokens", "descending"),
        ("doc_id", "ascending"),
        ("piece", "ascending"),
    ]

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(sort_keys)
        bins, *bin_columns = pack_best_fit(group["n_tokens"].to_pylist(), costs)
        packed = group.select(["doc_id", "piece", "token_start", "n_tokens"])
        packed = packed.append_column(
            "bin_id", [bins * n_groups + group["group"][0].as_py()]
        )
        for name, values in zip(("bin_offset", "bin_tokens", "capacity"), bin_columns):
            packed = packed.append_column(name, [values.astype(np.int32)])
        return packed

    group_id = F.pmod(F.xxhash64("doc_id", "repeat", "piece"), F.lit(n_groups))
    return (
        pieces.withColumn("group", group_id)
        .groupBy("group")
        .applyInArrow(pack_group, _PACKED_SCHEMA)
    )


def pack_documents(
    docs: DataFrame,
    costs: Mapping[int, float] | None = None,
    vocabulary: str | None = None,
    group_pieces: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Pack each document's full text plus one end-of-text token using :func:`pack`.

    Null or empty text counts as that token alone, so every row is packed. Empty input returns no
    rows.
    """
    length = token_count(docs.sparkSession, sanitized_text(), vocabulary) + 1
    return pack(docs, length, costs, group_pieces)


def _split_documents(docs: DataFrame, length: Column, max_length: int) -> DataFrame:
    lengths = materialize_to_scratch(
        docs.select(doc_id(), F.greatest(length.cast("long"), F.lit(0)).alias("size"))
    )
    # Salt duplicate ids with a row number so that they do not all hash into one group.
    salted = with_running_aggregates(
        lengths, ["doc_id"], ["size"], {"repeat": rows_before()}
    )
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(max_length)
    )
    pieces = salted.select("*", F.posexplode(starts).alias("piece", "token_start"))
    n_tokens = F.least(F.col("size") - F.col("token_start"), F.lit(max_length)).cast(
        "int"
    )
    return pieces.withColumn("n_tokens", n_tokens).drop("size")


def _smallest_fitting_capacity(n_tokens: int, capacities: Sequence[int]) -> int:
    return next(capacity for capacity in capacities if capacity >= n_tokens)
