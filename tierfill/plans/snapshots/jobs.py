"""Allocation jobs that run on the latest extracts in a drop folder."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfill.plans.allocation.engine import Allocation
from tierfill.plans.allocation.jobs import REPORT_FILE, build_sorted_report
from tierfill.plans.allocation.waterfall import Waterfall
from tierfill.plans.quality.screening import get_rejected_rows
from tierfill.plans.snapshots.loading import get_latest_files
from tierfill.rules import DEFAULT_FALLBACK, ORDER_RECIPE, FallbackTier, Recipe
from tierfill.session import run_concurrently
from tierfill.sources.commits import CommitLog, Draft
from tierfill.sources.extracts import (
    DEMAND,
    KINDS,
    MASTER,
    SUPPLY,
    ExtractKind,
    ExtractSource,
    get_file_metadata,
)
from tierfill.sources.formats import CSV
from tierfill.sources.scratch import materialize

EXECUTIVE_PACK = "executive_pack"
WEEKLY_VIEW_FILE = "executive_summary.csv"
FILES_USED_FILE = "files_used.csv"


def get_latest_file_metadata(source: ExtractSource) -> dict[str, str]:
    """Return the name and modification time of the latest file of each kind.

    Raises an error that includes the expected file name pattern if a kind has no file.
    """
    return get_file_metadata(map(source.latest, KINDS))


def allocate_latest(
    source: ExtractSource,
    output_dir: str,
    recipe: Recipe = ORDER_RECIPE,
    fallback: FallbackTier = DEFAULT_FALLBACK,
) -> DataFrame:
    """Allocate from the latest extracts, commit the order report to ``output_dir`` and return it.

    The commit records the result of :func:`get_latest_file_metadata` and includes the
    ``malformed_lines`` and ``skipped_rows`` tables.
    """
    with CommitLog(source.spark, output_dir).committing(
        get_latest_file_metadata(source)
    ) as draft:
        return _write_report(source, draft, recipe, fallback)[1]


def write_executive_pack(
    source: ExtractSource,
    output_dir: str,
    recipe: Recipe = ORDER_RECIPE,
    fallback: FallbackTier = DEFAULT_FALLBACK,
) -> DataFrame:
    """Write the weekly summary, order report and input file list, and return the summary.

    All three are written to ``executive_pack`` under ``output_dir`` in a single commit, so they
    always reflect the same input files.
    """
    commit_log = CommitLog(source.spark, f"{output_dir}/{EXECUTIVE_PACK}")
    with commit_log.committing(get_latest_file_metadata(source)) as draft:
        allocation, report = _write_report(source, draft, recipe, fallback)
        draft.replace(FILES_USED_FILE, get_latest_files(source), CSV)
        weekly_totals = report.groupBy("week").agg(
            F.sum("quantity").alias("ordered"),
            F.sum("allocated_qty").alias("allocated"),
        )
        commitments = Waterfall(allocation).commit()
        balance = commitments.select(
            "week", *recipe.supply_columns, "demand", "commit_cum"
        )
        weekly_summary = (
            balance.join(weekly_totals, "week", "left").fillna(0).orderBy("week")
        )
        return draft.replace(WEEKLY_VIEW_FILE, weekly_summary, CSV)


def _write_report(
    source: ExtractSource, draft: Draft, recipe: Recipe, fallback: FallbackTier
) -> tuple[Allocation, DataFrame]:
    """Parse the latest extracts once and write the report, malformed lines and rejected rows."""
    spark = source.spark
    latest_files = {kind: source.latest(kind) for kind in KINDS}

    def load_extract(kind: ExtractKind) -> DataFrame:
        return materialize(source.records(kind, [latest_files[kind]]))

    inputs = run_concurrently(
        spark, *(partial(load_extract, kind) for kind in (DEMAND, SUPPLY, MASTER))
    )
    allocation = Allocation(*inputs, recipe, fallback)
    report, *_ = run_concurrently(
        spark,
        lambda: draft.replace(REPORT_FILE, build_sorted_report(allocation), CSV),
        lambda: draft.replace(
            "malformed_lines", source.malformed_lines(list(latest_files.values()))
        ),
        lambda: draft.replace("skipped_rows", get_rejected_rows(*inputs[:2])),
    )
    return allocation, report
