"""All-or-nothing overwrites of reports and tables.

Spark's overwrite mode deletes the old data before writing the new, so an interrupted job leaves
no output. Here the new data is staged under ``_drafts`` next to the target and renamed into place,
and the previous version is archived in ``_replaced``. Old versions are retained unless ``keep``
limits their number. Even then, a run deletes only versions that it wrote itself, and
:func:`list_expired_versions` lists the others.

These sinks write exports to fixed paths for downstream tools. For tables that have concurrent
readers or are stored in an object store, use :mod:`tierfill.sources.commits`.
"""

import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierfill.functions.columns import asc_nulls_last
from tierfill.operators.skew import repartition_by_range_evenly
from tierfill.sources.formats import CSV, PARQUET, load, save
from tierfill.sources.location import Location
from tierfill.sources.retention import (
    delete_if_owned,
    mark_as_owned,
    resolve_versions_to_keep,
)

DRAFTS = "_drafts"
OUTGOING = "_outgoing"
REPLACED = "_replaced"

# An empty marker file that identifies exports written by this run, even after they are moved.
_OWNER_MARKER = f"_run-{uuid4().hex}"


def sort_globally(
    rows: DataFrame, order: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Globally sort about ``row_count`` rows into evenly sized partitions, despite key skew."""
    return repartition_by_range_evenly(rows, order, row_count).sortWithinPartitions(
        *asc_nulls_last(order)
    )


def write_table(
    rows: DataFrame, path: str, notes: dict[str, Any] | None = None
) -> DataFrame:
    """Overwrite the Parquet table at ``path``, which ``rows`` may read from, and return it."""
    with replacing(Location(rows.sparkSession, path), notes) as staging_dir:
        save(rows, staging_dir, PARQUET)
    return read_table(rows.sparkSession, path, rows.schema)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the table that :func:`write_table` last committed at ``path``."""
    return load([resolve_current_version(Location(spark, path))], schema, PARQUET)


def write_csv(rows: DataFrame, path: str, keep: int | None = None) -> DataFrame:
    """Overwrite ``path`` with CSV part files, each with a header, and read the rows back."""
    with replacing(Location(rows.sparkSession, path), keep=keep) as staging_dir:
        save(rows, staging_dir, CSV)
    return read_csv(rows.sparkSession, path, rows.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the rows that :func:`write_csv` last committed at ``path``."""
    return load([resolve_current_version(Location(spark, path))], schema, CSV)


@contextmanager
def replacing(
    target: Location, notes: dict[str, Any] | None = None, keep: int | None = None
) -> Iterator[Location]:
    """Yield a staging folder that replaces ``target`` if the block succeeds."""
    keep = resolve_versions_to_keep(target.spark, keep)
    staging_dir = new_staging_path(target.parent)
    yield staging_dir
    if keep is not None:
        (staging_dir / _OWNER_MARKER).write_json(None)
    commit_staged(staging_dir, target, notes)
    if keep is not None:
        for version in list_expired_versions(target, keep):
            delete_if_owned(version)


def list_expired_versions(target: Location, keep: int) -> list[Location]:
    """List the archived versions of ``target``, oldest first, excluding the newest ``keep``."""
    names = _get_replaced_path(target).names()
    return [
        _get_replaced_path(target) / name for name in names[: max(len(names) - keep, 0)]
    ]


def new_staging_path(folder: Location) -> Location:
    """Return a unique staging path in ``folder`` that is hidden from the folder's readers."""
    return folder / f"{DRAFTS}/{uuid4().hex}"


def commit_staged(
    staging_dir: Location, target: Location, notes: dict[str, Any] | None = None
) -> None:
    """Mark ``staging_dir`` finished and rename it to ``target``, archiving the previous version.

    The previous version stays in ``_outgoing`` until the new one is in place. If the job is
    interrupted in between, :func:`resolve_current_version` finds it there, and the next commit
    resumes from that state.
    """
    if notes or not staging_dir.is_finished():
        staging_dir.mark_finished(notes)
    if target.exists():
        _archive_outgoing_version(target)
        target.move_to(_get_outgoing_path(target))
    staging_dir.move_to(target)
    _archive_outgoing_version(target)


def resolve_current_version(target: Location) -> Location:
    """Return ``target``, or its previous version if a commit was interrupted."""
    return (
        _get_outgoing_path(target)
        if not target.exists() and _get_outgoing_path(target).exists()
        else target
    )


def list_current_names(folder: Location) -> set[str]:
    """List the names in ``folder``, including any an interrupted commit left in ``_outgoing``."""
    return {*folder.names(), *(folder / OUTGOING).names()}


def _get_outgoing_path(target: Location) -> Location:
    return target.parent / f"{OUTGOING}/{target.name}"


def _get_replaced_path(target: Location) -> Location:
    return target.parent / f"{REPLACED}/{target.name}"


def _archive_outgoing_version(target: Location) -> None:
    if _get_outgoing_path(target).exists():
        version = _get_replaced_path(target) / f"{time.time_ns():020d}"
        _get_outgoing_path(target).move_to(version)
        if (version / _OWNER_MARKER).exists():
            mark_as_owned(version)
