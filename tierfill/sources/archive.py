"""Extracts archived as two tables: one of file metadata and one of raw lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierfill.functions.csv_lines import strip_carriage_return
from tierfill.operators.joins import union_all
from tierfill.sources.drop_folder import DropFolder
from tierfill.sources.extracts import (
    ExtractFile,
    ExtractKind,
    ExtractSource,
    is_usable_as,
)
from tierfill.sources.location import Location
from tierfill.sources.scratch import materialize
from tierfill.sources.sinks import new_staging_path
from tierfill.sources.tables import Tables


class ExtractArchive(ExtractSource):
    """A drop folder archived in the ``extract_files`` and ``extract_lines`` tables."""

    def __init__(self, tables: Tables):
        super().__init__(tables.spark)
        self._files = tables.read("extract_files")
        self._lines = tables.read("extract_lines")

    def _list(self) -> DataFrame:
        return self._files

    def lines(self, files: Sequence[ExtractFile]) -> DataFrame:
        # Filter on literal IDs so that predicate pushdown skips the other files' lines.
        entries = self._fetch(F.col("file_name").isin([file.name for file in files]))
        names_by_id = {row.file_id: row.file_name for row in entries}
        lines = self._lines.filter(F.col("file_id").isin(list(names_by_id)))
        return _strip_line_endings(
            lines.withColumn("file_name", _lookup_file_name(names_by_id))
        )

    def all_lines(self, kind: ExtractKind | None = None) -> DataFrame:
        files = (
            self.entries if kind is None else self.entries.filter(is_usable_as(kind))
        )
        return _strip_line_endings(self._lines.join(files, "file_id"))

    def restore(self, path: str, lines_per_part: int = 2_000_000) -> DropFolder:
        """Restore the archive to ``path``, each extract as a folder of part files with headers.

        Modification times are stored in the success markers, because file system timestamps may
        be imprecise or read-only. Part files hold consecutive lines and sort by name in line order.
        """
        folder = Location(self.spark, path)
        staging_dir = new_staging_path(folder)
        lines = self._in_parts(lines_per_part).select("file_id", "line_text")
        lines.write.partitionBy("file_id").option("maxRecordsPerFile", 0).text(
            str(staging_dir)
        )
        for file in self._fetch(F.lit(True)):
            extract_dir = staging_dir / f"file_id={file.file_id}"
            if file.finished:
                extract_dir.mark_finished({"modified_at": file.modified_at.isoformat()})
            extract_dir.move_to(folder / file.file_name)
        return DropFolder(self.spark, path)

    def _in_parts(self, lines_per_part: int) -> DataFrame:
        """Range-partition the lines, prepending each file's header within each partition."""
        lines = self._lines.join(self.entries, "file_id", "left_semi")
        num_partitions = 1 + self._lines.count() // lines_per_part
        if num_partitions == 1:
            lines = lines.withColumn("part", F.lit(0))
        else:
            partitioned = lines.repartitionByRange(num_partitions, "file_id", "line_id")
            lines = materialize(partitioned.withColumn("part", F.spark_partition_id()))
        file_partitions = lines.select("file_id", "part").distinct()
        headers = self.entries.join(file_partitions, "file_id", "left").selectExpr(
            "file_id",
            "coalesce(part, 0) AS part",
            "coalesce(header_line, '') AS line_text",
        )
        with_headers = union_all([headers, lines]).repartitionById(
            num_partitions, "part"
        )
        return with_headers.sortWithinPartitions("file_id", "line_id")


def _strip_line_endings(lines: DataFrame) -> DataFrame:
    return lines.select(
        "file_name", strip_carriage_return(F.col("line_text")).alias("line_text")
    )


def _lookup_file_name(names_by_id: dict[int, str]) -> Column:
    file_ids = F.lit(list(names_by_id)).cast("array<bigint>")
    file_names = F.lit(list(names_by_id.values())).cast("array<string>")
    return F.map_from_arrays(file_ids, file_names)[F.col("file_id")]
