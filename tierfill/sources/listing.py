"""Incremental listing of a drop folder as a DataFrame, inspecting only new or changed entries.

Spark lists the folder recursively and, without opening any files, hashes each entry's file names,
sizes and modification times into a ``signature``. An entry whose signature matches the previous
listing reuses that listing's metadata, so the inspection cost scales with the new data.
"""

from collections.abc import Iterator, Sequence
from datetime import datetime
from itertools import islice
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tierfill.operators import fetching
from tierfill.operators.joins import union_all
from tierfill.sources.location import SUCCESS_MARKER, Location, literal_path
from tierfill.sources.schemas import FLAG, LONG, TIMESTAMP_NTZ, TEXT, build_schema
from tierfill.sources.scratch import materialize
from tierfill.sources.sinks import OUTGOING, resolve_current_version
from tierfill.sources.tables import from_records

# A producer writing a single file in place keeps a `<name>.writing` marker next to it until done.
WRITING_SUFFIX = ".writing"

ENTRIES_SCHEMA = build_schema(
    file_name=TEXT,
    signature=LONG,
    modified_at=TIMESTAMP_NTZ,
    finished=FLAG,
    header_line=TEXT,
)

# Tasks can only read whole files, so a Spark job reads headers only when there are many small ones.
_SMALL_FILE_BYTES = 2**22
_MIN_FILES_FOR_SPARK_JOB = 64


def list_entries(
    folder: Location, previous_entries: DataFrame | None = None
) -> DataFrame:
    """List all entries of ``folder``, reading no data from those unchanged since the last listing."""
    pending, dfs = _compute_signatures(folder), []
    if previous_entries is not None:
        previous_metadata = previous_entries.select(*ENTRIES_SCHEMA.names)
        joined = materialize(
            pending.join(previous_metadata, ["file_name", "signature"], "left")
        )
        # A folder's success marker is not part of its signature, so recheck unfinished entries.
        pending = joined.filter("finished IS NOT TRUE")
        dfs.append(joined.filter("finished").select(*ENTRIES_SCHEMA.names))
    pending_rows = fetching.iter_rows_descending(pending, ["file_name"])
    while page := list(islice(pending_rows, fetching.PAGE_ROWS)):
        inspected = from_records(
            folder.spark, _inspect_entries(folder, page), ENTRIES_SCHEMA
        )
        dfs.append(
            materialize(inspected) if len(page) == fetching.PAGE_ROWS else inspected
        )
    return union_all(dfs or [from_records(folder.spark, [], ENTRIES_SCHEMA)])


def extract_entry_name(folder: Location, path: Column) -> Column:
    """Return the name of the entry in ``folder`` that the file at ``path`` belongs to."""
    relative_path = F.substring(path, len(str(folder).rstrip("/")) + 2, 2**30)
    return F.regexp_extract(relative_path, f"^(?:{OUTGOING}/)?([^/]+)", 1)


def _compute_signatures(folder: Location) -> DataFrame:
    """Compute each entry's ``signature`` and select its smallest file as the header ``probe``."""
    names = set(folder.names())
    outgoing = set((folder / OUTGOING).names()) - names
    roots = [folder, *(resolve_current_version(folder / name) for name in outgoing)]
    # Scans skip empty files, so use the directory listing to find entries and in-progress markers.
    flags = (
        {"file_name": x, "writing": x + WRITING_SUFFIX in names}
        for x in names | outgoing
    )
    entries = from_records(
        folder.spark, flags, build_schema(file_name=TEXT, writing=FLAG)
    )
    file_stats = (
        _files(folder.spark, [root.literal for root in roots if root.exists()])
        .groupBy(extract_entry_name(folder, F.col("path")).alias("file_name"))
        .agg(
            F.expr(
                "bit_xor(xxhash64(substring_index(path, '/', -1), length, modificationTime))"
            ),
            F.min(F.struct("length", "path")),
            F.max(F.unix_micros("modificationTime")),
        )
        .toDF("file_name", "files", "probe", "micros")
    )
    return entries.join(file_stats, "file_name", "left").selectExpr(
        "file_name",
        "xxhash64(files, writing) AS signature",
        "writing",
        "probe",
        "timestampadd(MICROSECOND, micros, TIMESTAMP_NTZ '1970-01-01') AS written_at",
    )


def _inspect_entries(folder: Location, page: Sequence[Row]) -> Iterator[dict[str, Any]]:
    """Yield each entry's modification time, status and header, skipping entries just deleted."""
    cached_headers = {
        x.file_name: x.header_line
        for x in page
        if "finished" in x and x.finished is not None
    }
    probes = [
        entry.probe
        for entry in page
        if entry.probe and entry.file_name not in cached_headers
    ]
    first_lines = _read_first_lines(folder.spark, probes)
    root = str(folder).rstrip("/")
    for entry in page:
        name = entry.file_name
        path = entry.probe and entry.probe.path
        if path == f"{root}/{name}":
            state = entry.written_at, not entry.writing
        elif (location := resolve_current_version(folder / name)).exists():
            state = _get_mtime_and_status(location, entry.writing)
        else:
            continue
        line = first_lines.get(path)
        header = (
            cached_headers.get(name) if line is None else line.decode(errors="replace")
        )
        yield dict(zip(ENTRIES_SCHEMA.names, (name, entry.signature, *state, header)))


def _get_mtime_and_status(entry: Location, is_writing: bool) -> tuple[datetime, bool]:
    """Return the modification time of a folder or empty file, and whether it is finished."""
    if not entry.is_folder():
        return entry.modified_at(), not is_writing
    if not entry.is_finished():
        return entry.modified_at(), False
    if recorded_mtime := entry.notes().get("modified_at"):
        return datetime.fromisoformat(recorded_mtime), True
    return (entry / SUCCESS_MARKER).modified_at(), True


def _read_first_lines(
    spark: SparkSession, files: Sequence[Row]
) -> dict[str, bytes | None]:
    small_files = [file.path for file in files if file.length <= _SMALL_FILE_BYTES]
    lines = {}
    if len(small_files) >= _MIN_FILES_FOR_SPARK_JOB:
        first_line = F.substring_index(F.col("content").cast("string"), "\n", 1).cast(
            "binary"
        )
        contents = _files(spark, list(map(literal_path, small_files)))
        lines.update(contents.select("path", first_line).collect())
    unread = {
        file.path: Location(spark, file.path)
        for file in files
        if file.path not in lines
    }
    return lines | {
        path: file.first_line() for path, file in unread.items() if file.exists()
    }


def _files(spark: SparkSession, paths: list[str]) -> DataFrame:
    reader = spark.read.format("binaryFile")
    return reader.options(recursiveFileLookup=True, ignoreMissingFiles=True).load(paths)
