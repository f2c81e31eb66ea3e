"""File validation, latest-file selection and line parsing for CSV extracts."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from fnmatch import fnmatchcase
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierfill.functions.csv_lines import (
    is_valid_record,
    split_fields,
    cast_fields,
    strip_carriage_return,
)
from tierfill.operators.fetching import iter_rows_descending
from tierfill.sources import schemas
from tierfill.sources.schemas import FLAG, LONG, TIMESTAMP_NTZ, TEXT, build_schema

LINES_SCHEMA = build_schema(file_name=TEXT, line_text=TEXT)
LISTING_SCHEMA = build_schema(
    file_name=TEXT, kind=TEXT, usable=FLAG, modified_at=TIMESTAMP_NTZ
)
# Files are sorted by modification time, with ties broken by name.
FILE_SORT_KEYS = ("modified_at", "file_name")

BLANK = "blank"
GOOD = "good"
MALFORMED = "malformed"


@dataclass(frozen=True)
class ExtractKind:
    """A kind of extract, defined by its file name pattern, header and record schema."""

    name: str
    pattern: str
    header: str
    schema: StructType

    def file_name(self, timestamp: str) -> str:
        """Return the file name for an extract of this kind taken at ``timestamp``."""
        return self.pattern.replace("*", timestamp)

    def names(self, file_name: Column) -> Column:
        """Return whether ``file_name`` matches this kind's pattern."""
        return file_name.like(self.pattern.replace("_", r"\_").replace("*", "%"))


# The file names and headers that the ERP system uses to exchange extracts.
SUPPLY = ExtractKind(
    "supply",
    "supply_data_*.csv",
    "week,delivery_date,product_type,quantity",
    build_schema(week=TEXT, delivery_date=TEXT, product_type=TEXT, quantity=LONG),
)
DEMAND = ExtractKind(
    "demand",
    "demand_data_*.csv",
    "week,delivery_date,order_id,Customer,product_type,quantity",
    build_schema(
        week=TEXT,
        delivery_date=TEXT,
        order_id=TEXT,
        customer_name=TEXT,
        product_type=TEXT,
        quantity=LONG,
    ),
)
MASTER = ExtractKind(
    "master", "master_customer_tiers.csv", "Customer,Priority,Segment", schemas.MASTER
)
KINDS = (SUPPLY, DEMAND, MASTER)


def infer_extract_kind(file_name: str) -> ExtractKind | None:
    """Return the kind whose pattern matches ``file_name`` (case-sensitive), if any."""
    return next((kind for kind in KINDS if fnmatchcase(file_name, kind.pattern)), None)


@dataclass(frozen=True)
class ExtractFile:
    """One entry of a drop folder. ``header`` is its first line without the line feed."""

    name: str
    modified_at: datetime
    finished: bool
    header: str | None

    @classmethod
    def of(cls, entry: Row) -> Self:
        """Create an instance from a row of an entries table."""
        return cls(
            entry.file_name, entry.modified_at, entry.finished, entry.header_line
        )

    @property
    def kind(self) -> ExtractKind | None:
        """The kind inferred from the file name, or ``None`` if it is unrecognized."""
        return infer_extract_kind(self.name)

    @property
    def heading(self) -> str:
        """The header without its line ending."""
        return (self.header or "").removesuffix("\r")

    @property
    def usable(self) -> bool:
        """Whether the file is of a known kind, is fully written and has the expected header."""
        return (
            self.kind is not None and self.finished and self.heading == self.kind.header
        )


def get_file_metadata(files: Iterable[ExtractFile]) -> dict[str, str]:
    """Return the name and modification time of one file per kind, to store as output lineage."""
    return {
        f"{file.kind.name}_{field}": value
        for file in files
        for field, value in (
            ("file", file.name),
            ("modified_at", file.modified_at.isoformat()),
        )
    }


class ExtractSource(ABC):
    """A source of extracts. It is listed once, so a whole job sees a consistent set of files.

    Entries are validated and selected in Spark and fetched in pages, to scale to any file count.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def _list(self) -> DataFrame:
        """List entries: unique ``file_name``, ``modified_at``, ``finished`` and ``header_line``."""

    @cached_property
    def entries(self) -> DataFrame:
        """All metadata for each entry, including its ``kind`` and whether it is ``usable``."""
        return _classify_files(self._list())

    @property
    def listing(self) -> DataFrame:
        """``file_name``, ``kind``, ``usable`` and ``modified_at`` of every entry."""
        return self.entries.select(*LISTING_SCHEMA.names)

    def named(self, name: str) -> ExtractFile:
        """Look up an entry by ``name``."""
        for row in self._fetch(F.col("file_name") == name):
            return ExtractFile.of(row)
        raise FileNotFoundError(f"There is no extract called {name}")

    def newest_first(self, kind: ExtractKind) -> Iterator[ExtractFile]:
        """Iterate over usable files of ``kind``, descending by modification time and then name."""
        return map(ExtractFile.of, self._fetch(is_usable_as(kind)))

    def count(self, kind: ExtractKind) -> int:
        """Return the number of usable files of ``kind``."""
        return self._picks[kind.name].files if kind.name in self._picks else 0

    @abstractmethod
    def lines(self, files: Sequence[ExtractFile]) -> DataFrame:
        """Return ``file_name`` and ``line_text`` (without line ending) for each non-header line."""

    @abstractmethod
    def all_lines(self, kind: ExtractKind | None = None) -> DataFrame:
        """Return the :meth:`lines` of all usable files of ``kind`` (default: every entry)."""

    def latest(self, kind: ExtractKind) -> ExtractFile:
        """Return the last modified usable file of ``kind``, ignoring the timestamp in its name."""
        if kind.name not in self._picks:
            raise FileNotFoundError(f"No usable extract matches {kind.pattern}")
        return ExtractFile.of(self._picks[kind.name].newest)

    def records(
        self, kind: ExtractKind, files: Sequence[ExtractFile] | None = None
    ) -> DataFrame:
        """Parse valid lines into ``file_name`` and typed fields.

        ``files`` defaults to all usable files of ``kind``.
        """
        rejected = [
            file.name
            for file in files or ()
            if file.kind is not kind or not file.usable
        ]
        if rejected:
            raise ValueError(
                f"Not finished {kind.pattern} files headed {kind.header}: {rejected}"
            )
        line = F.col("line_text")
        lines = (
            self.all_lines(kind) if files is None else self._record_candidates(files)
        )
        valid = lines.filter(is_valid_record(line, kind.schema))
        # The explode makes Spark split each line once, rather than once per filter on a field.
        parsed = valid.select(
            "file_name", F.explode(F.array(split_fields(line))).alias("fields")
        )
        return parsed.select("file_name", *cast_fields(F.col("fields"), kind.schema))

    def judged_lines(self, files: Sequence[ExtractFile] | None = None) -> DataFrame:
        """Validate the lines of ``files`` (default: every entry) and add a ``verdict`` column.

        Its value is blank, good or malformed, or null for lines of unusable files.
        """
        if files is None:
            kinds = self.listing.filter("usable").select("file_name", "kind")
            lines = self.all_lines().join(kinds, "file_name", "left")
        else:
            names_by_kind = {kind.name: [] for kind in KINDS}
            for file in files:
                if file.usable:
                    names_by_kind[file.kind.name].append(file.name)
            kinds = (
                F.when(F.col("file_name").isin(names), kind)
                for kind, names in names_by_kind.items()
            )
            lines = self.lines(files).withColumn("kind", F.coalesce(*kinds))
        statuses = (
            F.when(F.col("kind") == kind.name, _classify_line(kind)) for kind in KINDS
        )
        return lines.select(*LINES_SCHEMA.names, F.coalesce(*statuses).alias("verdict"))

    def malformed_lines(self, files: Sequence[ExtractFile] | None = None) -> DataFrame:
        """Return the invalid, non-blank lines of usable ``files`` (default: all usable files)."""
        return (
            self.judged_lines(files)
            .filter(F.col("verdict") == MALFORMED)
            .drop("verdict")
        )

    def _record_candidates(self, files: Sequence[ExtractFile]) -> DataFrame:
        """Return the :meth:`lines` to parse. Headers may be included, as they are never valid."""
        return self.lines(files)

    def _fetch(self, condition: Column) -> Iterator[Row]:
        return iter_rows_descending(self.entries.filter(condition), FILE_SORT_KEYS)

    @cached_property
    def _picks(self) -> dict[str, Row]:
        latest = F.max(F.struct(*FILE_SORT_KEYS, "finished", "header_line")).alias(
            "newest"
        )
        stats = (
            self.entries.filter("usable")
            .groupBy("kind")
            .agg(F.expr("count(*) files"), latest)
        )
        return {row.kind: row for row in stats.collect()}


def is_usable_as(kind: ExtractKind) -> Column:
    """Return whether an entry is a usable file of ``kind``."""
    return F.col("usable") & (F.col("kind") == kind.name)


def _classify_files(files: DataFrame) -> DataFrame:
    """Add ``kind`` and ``usable`` columns, using the same rules as :class:`ExtractFile`."""
    name = F.col("file_name")
    header = strip_carriage_return(F.col("header_line"))
    kinds = (F.when(kind.names(name), kind.name) for kind in KINDS)
    header_matches = (F.when(kind.names(name), header == kind.header) for kind in KINDS)
    usable = F.col("finished") & F.coalesce(*header_matches)
    return files.withColumns(
        {"kind": F.coalesce(*kinds), "usable": usable.eqNullSafe(True)}
    )


def _classify_line(kind: ExtractKind) -> Column:
    line = F.col("line_text")
    return (
        F.when(line == "", BLANK)
        .when(is_valid_record(line, kind.schema), GOOD)
        .otherwise(MALFORMED)
    )
