"""An SCD Type 2 style history of supply and demand snapshots that stores unchanged rows once.

Each history row holds a record and its validity interval: a maximal range of consecutive snapshots
that contain the same number of copies of the record. The history is built from deltas: an interval,
or a single snapshot, adds its copies at its start and subtracts them at its end. Deltas that sum to
zero are dropped, which merges adjacent intervals. Snapshots can therefore be ingested in any order
and batch size, including late arrivals and replacements, without rereading archived files.

Closed intervals (``ended_runs``) are stored separately from open ones (``open_runs``). In the usual
case, where a snapshot is newer than all others, only the open intervals are reprocessed.
"""

import time
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from tierfill.functions.dates import parse_date
from tierfill.operators.fetching import iter_rows_descending
from tierfill.operators.joins import union_all
from tierfill.operators.skew import skew_aware_join
from tierfill.session import run_concurrently
from tierfill.sources.commits import Commit, CommitLog, Draft
from tierfill.sources.drop_folder import DropFolder
from tierfill.sources.extracts import (
    FILE_SORT_KEYS,
    DEMAND,
    LINES_SCHEMA,
    SUPPLY,
    ExtractFile,
    is_usable_as,
)
from tierfill.sources.listing import ENTRIES_SCHEMA
from tierfill.sources.location import Location
from tierfill.sources.schemas import LONG, TIMESTAMP_NTZ, TEXT, build_schema
from tierfill.sources.scratch import materialize, scratch_scope
from tierfill.sources.sinks import resolve_current_version
from tierfill.sources.tables import from_records

RECORD_SCHEMA = build_schema(
    kind=TEXT,
    week=TEXT,
    delivery_date=DateType(),
    order_id=TEXT,
    customer_name=TEXT,
    product_type=TEXT,
    quantity=LONG,
)
HISTORY_SCHEMA = StructType(
    [*RECORD_SCHEMA, *build_schema(from_file=TEXT, until_file=TEXT, copies=LONG)]
)
SNAPSHOTS_SCHEMA = build_schema(
    kind=TEXT, file_name=TEXT, modified_at=TIMESTAMP_NTZ, signature=LONG
)

# Subdirectory of the drop folder for retired snapshots. Drop folder readers ignore it.
RETIRED_DIR = "_retired"

_TABLE_SCHEMAS = {
    "files": ENTRIES_SCHEMA,
    "snapshots": SNAPSHOTS_SCHEMA,
    "open_runs": HISTORY_SCHEMA,
    "ended_runs": HISTORY_SCHEMA,
    "malformed_lines": LINES_SCHEMA,
}
_MAX_COPIES_PER_CHUNK = 100_000


class SnapshotArchive:
    """A snapshot archive stored at ``path``. All its tables are updated in a single commit.

    In addition to the history, ``files`` holds the validation result of each drop folder entry,
    ``snapshots`` lists the archived files, and ``malformed_lines`` holds their unparseable lines.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int | None = None):
        self.spark = spark
        self.commits = CommitLog(spark, path, keep)

    def update(self, drop_folder: str, batch_size: int = 32) -> Commit:
        """Incrementally archive new or modified usable snapshots and return the latest commit.

        No other files are opened. A snapshot stays archived if its file is removed or becomes
        unusable. An interruption loses at most the current batch of ``batch_size`` files.
        """
        source = self._listed(drop_folder)
        usable_files = source.entries.filter(
            is_usable_as(SUPPLY) | is_usable_as(DEMAND)
        )
        is_listing_committed = not source.has_changed
        while True:
            state = self.commits.newest()
            pending_files = usable_files.join(
                _read_state_table(state, "snapshots"),
                SNAPSHOTS_SCHEMA.names,
                "left_anti",
            )
            batch = pending_files.orderBy(*FILE_SORT_KEYS).take(batch_size)
            if not batch and is_listing_committed:
                return state
            with scratch_scope(self.spark), self.commits.committing(
                base=state
            ) as draft:
                if not is_listing_committed:
                    draft.replace("files", source.entries)
                if batch:
                    _archive_batch(source, batch, state, draft)
            is_listing_committed = True

    def history(self, state: Commit | None = None) -> DataFrame:
        """Return each record's validity intervals, ``from_file`` to ``until_file`` (exclusive)."""
        state = state or self.commits.newest()
        return _read_state_table(state, "ended_runs").union(
            _read_state_table(state, "open_runs")
        )

    def inventory(self) -> DataFrame:
        """Return each snapshot's ``row_count``, ``stored_rows`` (intervals it starts) and location.

        The row count is derived from the history, so it matches what :meth:`restore` returns.
        ``in_drop_folder`` is true if the file was present and unchanged at the last update.
        """
        state = self.commits.newest()
        snapshot_window = Window.partitionBy("kind").orderBy(*FILE_SORT_KEYS)
        deltas_expr = (
            "stack(2, from_file, copies, until_file, -copies) AS (file_name, change)"
        )
        deltas = self.history(state).selectExpr(deltas_expr).groupBy("file_name")
        deltas = deltas.agg(
            F.expr("sum(change) change"), F.expr("count_if(change > 0) starts")
        )
        present_files = _read_state_table(state, "files").selectExpr(
            "file_name", "signature", "true AS present"
        )
        return (
            _read_state_table(state, "snapshots")
            .join(deltas, "file_name", "left")
            .join(present_files, ["file_name", "signature"], "left")
            .select(
                "kind",
                "file_name",
                "modified_at",
                F.sum(F.zeroifnull("change")).over(snapshot_window).alias("row_count"),
                F.zeroifnull("starts").alias("stored_rows"),
                F.col("present").isNotNull().alias("in_drop_folder"),
            )
        )

    def restore(self, file_name: str) -> DataFrame:
        """Reconstruct the typed rows of an archived snapshot, including duplicates."""
        state = self.commits.newest()
        positions = materialize(
            _with_snapshot_position(_read_state_table(state, "snapshots"))
        )
        snapshot = positions.filter(F.col("file_name") == file_name).first()
        if snapshot is None:
            raise FileNotFoundError(f"No snapshot called {file_name} has been archived")
        intervals = _to_position_intervals(
            self.history(state).filter(F.col("kind") == snapshot.kind), positions
        )
        active_intervals = intervals.filter(
            f"start <= {snapshot.place} AND ({snapshot.place} < stop OR stop IS NULL)"
        )
        # Explode in two steps to keep array sizes bounded when there are many copies.
        chunk_start = F.expr(f"explode(sequence(1, copies, {_MAX_COPIES_PER_CHUNK}))")
        copy_index = F.expr(
            f"explode(sequence(first, least(copies, first + {_MAX_COPIES_PER_CHUNK - 1})))"
        )
        columns = (SUPPLY if snapshot.kind == SUPPLY.name else DEMAND).schema.names
        return (
            active_intervals.withColumn("first", chunk_start)
            .withColumn("copy", copy_index)
            .select(*columns)
        )

    def retire(self, drop_folder: str, keep: int) -> int:
        """Move archived files to ``_retired``, retaining the latest ``keep`` of each kind.

        Returns the number of files moved. Nothing is deleted and the history is unaffected.
        Files modified since they were archived are left in place.
        """
        if keep < 0:
            raise ValueError("The number of snapshots to keep cannot be negative")
        recency_window = Window.partitionBy("kind").orderBy(
            *map(F.desc, FILE_SORT_KEYS)
        )
        archived = _read_state_table(self.commits.newest(), "snapshots")
        expired = archived.withColumn(
            "age", F.row_number().over(recency_window)
        ).filter(f"age > {keep}")
        files_to_retire = materialize(
            expired.join(self._listed(drop_folder).entries, SNAPSHOTS_SCHEMA.names)
        )
        source_dir = Location(self.spark, drop_folder)
        target_dir = source_dir / f"{RETIRED_DIR}/{time.time_ns():020d}"
        for entry in iter_rows_descending(files_to_retire, ["file_name"]):
            resolve_current_version(source_dir / entry.file_name).move_to(
                target_dir / entry.file_name
            )
        return files_to_retire.count()

    def _listed(self, drop_folder: str) -> DropFolder:
        state = self.commits.newest()
        return DropFolder(
            self.spark, drop_folder, state.read("files") if state else None
        )


def _archive_batch(
    source: DropFolder, batch: Sequence[Row], state: Commit, draft: Draft
) -> None:
    """Upsert the snapshots in ``batch`` into the tables of ``state``, writing to ``draft``."""
    files = list(map(ExtractFile.of, batch))
    in_batch = F.col("file_name").isin([file.name for file in files])
    old_positions = _with_snapshot_position(_read_state_table(state, "snapshots"))
    new_snapshots = from_records(source.spark, map(Row.asDict, batch), SNAPSHOTS_SCHEMA)
    retained_snapshots = old_positions.filter(~in_batch).withColumnRenamed(
        "place", "old_place"
    )
    positions = materialize(
        _with_snapshot_position(union_all([retained_snapshots, new_snapshots]))
    )
    ranges = _find_contiguous_ranges(positions)
    has_replacements = not old_positions.filter(in_batch).isEmpty()
    is_append_only = not has_replacements and not any(
        snapshot_range["shift"] for snapshot_range in ranges
    )

    old_intervals = _read_state_table(state, "open_runs")
    if not is_append_only:
        old_intervals = old_intervals.union(_read_state_table(state, "ended_runs"))
    intervals = _load_snapshot_intervals(source, files, positions)
    if ranges:
        intervals = intervals.unionByName(
            _remap_intervals(
                _to_position_intervals(old_intervals, materialize(old_positions)),
                ranges,
            )
        )
    history = materialize(_merge_intervals(intervals, positions))

    closed_intervals = history.filter("until_file IS NOT NULL")
    malformed_lines = source.malformed_lines(files)
    if has_replacements:
        malformed_lines = (
            _read_state_table(state, "malformed_lines")
            .filter(~in_batch)
            .union(malformed_lines)
        )
    run_concurrently(
        source.spark,
        partial(draft.replace, "snapshots", positions.select(*SNAPSHOTS_SCHEMA.names)),
        partial(draft.replace, "open_runs", history.filter("until_file IS NULL")),
        partial(
            draft.append if is_append_only else draft.replace,
            "ended_runs",
            closed_intervals,
        ),
        partial(
            draft.replace if has_replacements else draft.append,
            "malformed_lines",
            malformed_lines,
        ),
    )


def _read_state_table(state: Commit, table_name: str) -> DataFrame:
    return state.read(table_name, _TABLE_SCHEMAS[table_name])


def _with_snapshot_position(snapshots: DataFrame) -> DataFrame:
    snapshot_window = Window.partitionBy("kind").orderBy(*FILE_SORT_KEYS)
    return snapshots.withColumn(
        "place", F.row_number().over(snapshot_window).cast(LONG)
    )


def _find_contiguous_ranges(positions: DataFrame) -> list[dict]:
    """Collect ranges of archived snapshots that stay contiguous. Each new file adds at most two."""
    retained_snapshots = positions.filter("old_place IS NOT NULL")
    rank = F.row_number().over(Window.partitionBy("kind").orderBy("place"))
    ranges = (
        retained_snapshots.withColumns(
            {"shift": F.expr("place - old_place"), "gaps": F.col("place") - rank}
        )
        .groupBy("kind", "shift", "gaps")
        .agg(F.expr("min(old_place) AS first"), F.expr("max(old_place) + 1 AS end"))
    )
    return list(map(Row.asDict, ranges.collect()))


def _to_position_intervals(history: DataFrame, positions: DataFrame) -> DataFrame:
    """Add ``start`` and ``stop`` snapshot positions. ``stop`` is null for open intervals."""
    for file_col, position_col in (("from_file", "start"), ("until_file", "stop")):
        position_lookup = positions.select("file_name", "place").toDF(
            file_col, position_col
        )
        history = skew_aware_join(history, position_lookup, [file_col], "left")
    return history


def _remap_intervals(intervals: DataFrame, ranges: list[dict]) -> DataFrame:
    """Clip each interval to the ranges it overlaps and shift it to the new positions."""
    range_schema = build_schema(kind=TEXT, shift=LONG, first=LONG, end=LONG)
    joined = intervals.join(
        F.broadcast(from_records(intervals.sparkSession, ranges, range_schema)), "kind"
    )
    bound_exprs = (
        "greatest(start, first) + shift AS start",
        "least(stop, `end`) + shift AS stop",
    )
    return joined.selectExpr(*RECORD_SCHEMA.names, *bound_exprs, "copies").filter(
        "start < stop"
    )


def _load_snapshot_intervals(
    source: DropFolder, files: Sequence[ExtractFile], positions: DataFrame
) -> DataFrame:
    """Load the records in ``files`` as intervals spanning a single snapshot."""
    records = union_all(
        source.records(kind, [file for file in files if file.kind is kind])
        for kind in (DEMAND, SUPPLY)
    ).withColumn("delivery_date", parse_date("delivery_date"))
    new_snapshots = positions.filter("old_place IS NULL").select(
        "kind", "file_name", "place"
    )
    joined = records.join(F.broadcast(new_snapshots), "file_name")
    return joined.selectExpr(
        *RECORD_SCHEMA.names, "place AS start", "place + 1 AS stop", "1L AS copies"
    )


def _merge_intervals(intervals: DataFrame, positions: DataFrame) -> DataFrame:
    """Merge ``intervals`` into history rows. A record has at most one net delta per snapshot."""
    deltas = (
        intervals.selectExpr(
            *RECORD_SCHEMA.names,
            "stack(2, start, copies, stop, -copies) AS (place, change)",
        )
        .groupBy(*RECORD_SCHEMA.names, "place")
        .agg(F.sum("change").alias("change"))
        .filter("change <> 0")
    )
    record_window = Window.partitionBy(*RECORD_SCHEMA.names).orderBy("place")
    history = deltas.withColumns(
        {
            "copies": F.sum("change").over(record_window),
            "stop": F.lead("place").over(record_window),
        }
    ).filter("copies > 0")
    for position_col, file_col in (("place", "from_file"), ("stop", "until_file")):
        file_lookup = positions.select("kind", "place", "file_name").toDF(
            "kind", position_col, file_col
        )
        history = skew_aware_join(history, file_lookup, ["kind", position_col], "left")
    return history.select(*HISTORY_SCHEMA.names)
