"""FIFO matching of units between two queues of lots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfill.operators.joins import union_all
from tierfill.operators.running import MaxBefore, with_running_aggregates_by_step
from tierfill.sources.scratch import materialize

# Start offsets are unique within each queue, so a step holds at most twice this many lots.
_UNITS_PER_STEP = 20_000
_STEP = f"start DIV {_UNITS_PER_STEP}"
_END_STEP = f"(start + units) DIV {_UNITS_PER_STEP}"

_CROSSES_STEP_COLUMN = "_crosses"


def stored_queue(lots: DataFrame) -> DataFrame:
    """Materialize a large queue so that :func:`match_units_fifo` scans most lots only once.

    Lots that cross a step boundary (at most one per step) are partitioned into separate files.
    """
    return materialize(_with_crosses_step_flag(lots), divided_by=[_CROSSES_STEP_COLUMN])


def match_units_fifo(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    nullable: Sequence[str] | None = None,
) -> DataFrame:
    """Match the nth unit of ``left`` to the nth unit of ``right``, grouped by ``keys``.

    Both sides are queues of lots with positive ``units`` and a ``start`` offset, the total units
    ahead of the lot. The result has one row per pair of overlapping lots: ``keys``, the other
    columns of both lots, and the number of overlapping ``units``.

    Every overlap begins at the start of one of its two lots, so the queues are merged by ``start``
    and each lot is compared only with the other side's latest lot. Unlike a range join, this is
    linear. The merge is partitioned into fixed-size unit ranges (steps), and only lots that cross
    a step boundary affect later steps.

    Key matching is null-safe. Passing an empty ``nullable`` avoids a shuffle of large queues.
    """

    def pack_lots(queue: DataFrame, name: str) -> DataFrame:
        base_columns = (*keys, "start", "units", _CROSSES_STEP_COLUMN)
        payload_columns = [
            column for column in queue.columns if column not in base_columns
        ]
        lot = F.struct(F.expr(f"start + units AS {name}_end"), *payload_columns)
        return _with_crosses_step_flag(queue).select(
            *base_columns, F.lit(name).alias("side"), lot.alias(name)
        )

    all_lots = union_all([pack_lots(left, "left_lot"), pack_lots(right, "right_lot")])
    # Queues have no gaps, so any later step in which a lot starts is also where a
    # boundary-crossing lot ends.
    endpoint_steps = F.expr(f"explode(array({_STEP}, {_END_STEP}))")
    merged = with_running_aggregates_by_step(
        all_lots.withColumn("step", F.expr(_STEP)).drop("units"),
        keys,
        "step",
        ["start", "side"],
        {"last_left": MaxBefore("left_lot"), "last_right": MaxBefore("right_lot")},
        decisive=all_lots.filter(_CROSSES_STEP_COLUMN).withColumn(
            "step", endpoint_steps
        ),
        nullable=nullable,
    )
    pairs = merged.withColumns(
        {
            "left_lot": F.coalesce("left_lot", "last_left"),
            "right_lot": F.coalesce("right_lot", "last_right"),
        }
    )
    return (
        pairs.select(*keys, "start", "left_lot.*", "right_lot.*")
        .filter("left_lot_end > start AND right_lot_end > start")
        .withColumn("units", F.expr("least(left_lot_end, right_lot_end) - start"))
        .drop("start", "left_lot_end", "right_lot_end")
    )


def _with_crosses_step_flag(lots: DataFrame) -> DataFrame:
    if _CROSSES_STEP_COLUMN in lots.columns:
        return lots
    return lots.withColumn(_CROSSES_STEP_COLUMN, F.expr(f"{_STEP} < {_END_STEP}"))
