"""Extracts stored as files in a drop folder."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierfill.functions.csv_lines import strip_carriage_return
from tierfill.operators.joins import union_all
from tierfill.sources.extracts import (
    LINES_SCHEMA,
    ExtractFile,
    ExtractKind,
    ExtractSource,
)
from tierfill.sources.listing import ENTRIES_SCHEMA, extract_entry_name, list_entries
from tierfill.sources.location import Location
from tierfill.sources.sinks import resolve_current_version
from tierfill.sources.tables import from_records
from tierfill.sources.versioned import VersionedTable

INDEX = "drop_folder_index"


class DropFolder(ExtractSource):
    """A folder of extracts, each a single CSV file or a folder of part files with headers.

    A folder of part files is finished once it has Spark's ``_SUCCESS`` marker. Its modification
    time is the marker's, unless the marker stores an original timestamp. If an overwrite was
    interrupted, the previous version of the extract is used.

    Given ``previous_entries`` (an earlier :attr:`entries`), only new and changed entries are
    opened. An entry has changed if the name, size or modification time of any data file has.
    """

    def __init__(
        self, spark: SparkSession, path: str, previous_entries: DataFrame | None = None
    ):
        super().__init__(spark)
        self.path = path
        self._folder = Location(spark, path)
        self._known = previous_entries

    def _list(self) -> DataFrame:
        return list_entries(self._folder, self._known)

    @cached_property
    def has_changed(self) -> bool:
        """Whether any entry was added, removed or modified since the previous listing."""
        if self._known is None:
            return True
        counts = (
            union_all([self.entries, self._known])
            .groupBy(*ENTRIES_SCHEMA.names)
            .count()
        )
        return not counts.filter("count = 1").isEmpty()

    @classmethod
    def indexed(cls, spark: SparkSession, path: str, output_dir: str) -> DropFolder:
        """Open the folder at ``path``, maintaining an index of its entries in ``output_dir``."""
        index_table = VersionedTable(
            spark, f"{output_dir}/{INDEX}", ENTRIES_SCHEMA, keep=1
        )
        folder = cls(spark, path, index_table.read() if index_table.exists() else None)
        if folder.has_changed:
            index_table.write(folder.entries)
        return folder

    @property
    def files(self) -> list[ExtractFile]:
        """All entries, usable or not, oldest first with ties broken by name."""
        return [ExtractFile.of(row) for row in self._fetch(F.lit(True))][::-1]

    def usable(self, kind: ExtractKind) -> list[ExtractFile]:
        """Return the usable files of ``kind``, oldest first."""
        return list(self.newest_first(kind))[::-1]

    def all_lines(self, kind: ExtractKind | None = None) -> DataFrame:
        return self.lines(self.files if kind is None else self.usable(kind))

    def lines(self, files: Sequence[ExtractFile]) -> DataFrame:
        # A text scan has no line numbers, so headers are matched by content. The first split of
        # each part file has one real header; any duplicates in that split are added back as data.
        raw_lines = self._text(files)
        duplicate_headers = (
            raw_lines.filter("like_header")
            .groupBy("part", "file_name", "line_text")
            .agg(F.count("*").cast("int").alias("copies"))
            .selectExpr(
                "file_name", "explode(array_repeat(line_text, copies - 1)) AS line_text"
            )
        )
        return (
            raw_lines.filter("NOT like_header")
            .select(*LINES_SCHEMA.names)
            .union(duplicate_headers)
        )

    def _record_candidates(self, files: Sequence[ExtractFile]) -> DataFrame:
        return self._text(files)

    def _text(self, files: Sequence[ExtractFile]) -> DataFrame:
        if not files:
            empty_df = from_records(self.spark, [], LINES_SCHEMA)
            return empty_df.selectExpr("*", "'' AS part", "false AS like_header")
        names_by_header = defaultdict(list)
        for file in files:
            names_by_header[file.heading].append(file.name)
        return union_all(
            self._scan(names, header) for header, names in names_by_header.items()
        )

    def _scan(self, names: Sequence[str], header: str) -> DataFrame:
        """Read files that share the same ``header`` in a single scan."""
        line = strip_carriage_return(F.col("value"))
        in_first_split = F.col("_metadata.file_block_start") == 0
        path = F.expr("url_decode(replace(_metadata.file_path, '+', '%2B'))")
        name = (
            F.lit(names[0])
            if len(names) == 1
            else extract_entry_name(self._folder, path)
        )
        paths = [resolve_current_version(self._folder / name).literal for name in names]
        return self.spark.read.text(paths, lineSep="\n").select(
            name.alias("file_name"),
            line.alias("line_text"),
            F.col("_metadata.file_name").alias("part"),
            (in_first_split & (line == header)).alias("like_header"),
        )
