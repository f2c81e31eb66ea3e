"""List and audit extracts, and load them into typed tables."""

from collections.abc import Sequence
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tierfill.functions.dates import parse_date
from tierfill.session import run_concurrently
from tierfill.sources.divided_table import PartitionedTable
from tierfill.sources.extracts import (
    BLANK,
    GOOD,
    KINDS,
    MALFORMED,
    ExtractFile,
    ExtractKind,
    ExtractSource,
)
from tierfill.sources.schemas import LONG, TIMESTAMP_NTZ, TEXT, build_schema
from tierfill.sources.scratch import materialize
from tierfill.sources.sinks import write_table
from tierfill.sources.tables import from_records

_LATEST_FILES_SCHEMA = build_schema(
    kind=TEXT, file_name=TEXT, modified_at=TIMESTAMP_NTZ, candidates=LONG
)


def get_latest_files(source: ExtractSource) -> DataFrame:
    """Return the latest usable file of each kind, if any, with the number of ``candidates``."""
    records = (
        {
            "kind": file.kind.name,
            "file_name": file.name,
            "modified_at": file.modified_at,
            "candidates": source.count(file.kind),
        }
        for file in _get_latest_extracts(source)
    )
    return from_records(source.spark, records, _LATEST_FILES_SCHEMA)


def get_latest_files_with_line_counts(source: ExtractSource) -> DataFrame:
    """Return :func:`get_latest_files` with a ``line_count`` of all lines, valid or not."""
    line_counts = (
        source.lines(_get_latest_extracts(source)).groupBy("file_name").count()
    )
    latest_files = get_latest_files(source).join(line_counts, "file_name", "left")
    return latest_files.selectExpr(
        *_LATEST_FILES_SCHEMA.names, "coalesce(count, 0) AS line_count"
    )


def audit_extracts(source: ExtractSource, quarantine_path: str) -> DataFrame:
    """List all files with line counts by status; write malformed lines to ``quarantine_path``."""
    count_exprs = (
        F.count_if(F.col("verdict") == status).alias(f"{status}_lines")
        for status in (BLANK, GOOD, MALFORMED)
    )
    lines_by_file = source.judged_lines().groupBy("file_name")
    line_counts, _ = run_concurrently(
        source.spark,
        lambda: materialize(
            lines_by_file.agg(F.count("*").alias("line_count"), *count_exprs)
        ),
        lambda: write_table(source.malformed_lines(), quarantine_path),
    )
    return (
        source.listing.drop("modified_at")
        .join(line_counts, "file_name", "left")
        .fillna(0)
    )


def load_snapshots(
    source: ExtractSource,
    kind: ExtractKind,
    output_dir: str,
    files: Sequence[ExtractFile] | None = None,
    batch_size: int = 32,
) -> DataFrame:
    """Load supply or demand snapshots (all usable ones by default) and return the full table.

    Writes a typed table named after the kind and a ``malformed_lines`` table to ``output_dir``.
    Both are partitioned by file name, so reloading a snapshot overwrites only its own partition.
    """
    table = PartitionedTable(source.spark, f"{output_dir}/{kind.name}", "file_name")
    quarantine = PartitionedTable(
        source.spark, f"{output_dir}/malformed_lines", "file_name"
    )

    def read_typed_records(batch: Sequence[ExtractFile]) -> DataFrame:
        return source.records(kind, batch).withColumn(
            "delivery_date", parse_date("delivery_date")
        )

    pending_files = source.newest_first(kind) if files is None else iter(files)
    while batch := list(islice(pending_files, batch_size)):
        file_names = [file.name for file in batch]
        run_concurrently(
            source.spark,
            partial(table.replace, read_typed_records(batch), file_names),
            partial(quarantine.replace, source.malformed_lines(batch), file_names),
        )
    column_types = {field.name: field.dataType for field in kind.schema} | {
        "delivery_date": DateType()
    }
    return table.read(build_schema(file_name=TEXT, **column_types))


def _get_latest_extracts(source: ExtractSource) -> list[ExtractFile]:
    return [source.latest(kind) for kind in KINDS if source.count(kind)]
