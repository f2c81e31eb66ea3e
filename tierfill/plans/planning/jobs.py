"""Planning jobs that write reports and quarantine invalid records."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierfill.operators.joins import union_all
from tierfill.plans.curves import DEMAND_FEED, SUPPLY_FEED
from tierfill.plans.planning import reports, transactions
from tierfill.rules import PLANNING_RECIPE, Recipe
from tierfill.session import run_concurrently
from tierfill.sources.commits import CommitLog, Draft
from tierfill.sources.formats import TEXT_LINES
from tierfill.sources.scratch import materialize
from tierfill.sources.sinks import sort_globally, write_table


class PlanningReports(NamedTuple):
    """The persisted weekly and component summaries of one plan."""

    summary: DataFrame
    components: DataFrame


def write_transactions(records: DataFrame, folder: str) -> DataFrame:
    """Write each feed as a typed table sorted by week and product, and return their union."""
    ranked = materialize(
        transactions.with_sort_rank(transactions.normalize(records)), ["feed"]
    )
    row_count = ranked.count()

    def write_feed(feed: str) -> DataFrame:
        sorted_feed = sort_globally(
            ranked.filter(F.col("feed") == feed), ["week", "product_type"], row_count
        )
        return write_table(sorted_feed, f"{folder}/{feed}")

    supply, demand, _ = run_concurrently(
        records.sparkSession,
        partial(write_feed, SUPPLY_FEED),
        partial(write_feed, DEMAND_FEED),
        partial(_write_quarantine, records, folder),
    )
    return supply.union(demand)


def write_planning_reports(
    records: DataFrame, folder: str, recipe: Recipe = PLANNING_RECIPE
) -> PlanningReports:
    """Atomically commit ``weekly_summary``, ``component_summary`` and ``quarantine`` to ``folder``.

    Both reports come from a single scan of the records, and readers always see them from the
    same run.
    """
    spark = records.sparkSession
    with CommitLog(spark, folder).committing() as draft:
        plan, _ = run_concurrently(
            spark,
            lambda: materialize(reports.build_weekly_plan(records, recipe)),
            partial(
                draft.replace, "quarantine", transactions.get_invalid_records(records)
            ),
        )
        # The plan has one row per week, so each report fits in a single partition.
        coalesced_plan = plan.coalesce(1)
        summary = reports.weekly_summary(coalesced_plan, recipe).sortWithinPartitions(
            "week"
        )
        components = reports.build_component_summary(coalesced_plan, recipe)
        components = components.sortWithinPartitions("week", "component")
        written_reports = run_concurrently(
            spark,
            partial(draft.replace, "weekly_summary", summary),
            partial(draft.replace, "component_summary", components),
        )
    return PlanningReports(*written_reports)


def read_planning_reports(spark: SparkSession, folder: str) -> PlanningReports:
    """Read both reports from the latest completed run of :func:`write_planning_reports`."""
    snapshot = CommitLog(spark, folder).newest()
    return PlanningReports(
        snapshot.read("weekly_summary"), snapshot.read("component_summary")
    )


def write_site_summaries(
    records: DataFrame, folder: str, recipe: Recipe = PLANNING_RECIPE
) -> DataFrame:
    """Commit and return ``site_weekly_summary``, partitioned by site.

    The ``quarantine`` table is written in the same commit.
    """
    spark = records.sparkSession
    plan = reports.build_weekly_plan(records, recipe, ["site"])
    summary = reports.weekly_summary(plan, recipe, ["site"])
    with CommitLog(spark, folder).committing() as draft:
        written_summary, _ = run_concurrently(
            spark,
            partial(draft.replace_divisions, "site_weekly_summary", summary, "site"),
            partial(
                draft.replace, "quarantine", transactions.get_invalid_records(records)
            ),
        )
    return written_summary


def write_matrices(
    records: DataFrame, folder: str, recipe: Recipe = PLANNING_RECIPE
) -> DataFrame:
    """Commit each sheet as a wide ``<sheet name>.csv`` and return all cells in long format."""
    spark = records.sparkSession
    plan = materialize(reports.build_weekly_plan(records, recipe))

    def write_sheet(draft: Draft, sheet: reports.SheetSpec) -> DataFrame:
        csv_lines = reports.pivot_metrics_by_week(plan, sheet)
        return reports.unpivot_sheet(
            draft.replace(f"{sheet.name}.csv", csv_lines, TEXT_LINES), sheet
        )

    with CommitLog(spark, folder).committing() as draft:
        write_tasks = (
            partial(write_sheet, draft, sheet)
            for sheet in reports.get_sheet_specs(recipe)
        )
        return union_all(run_concurrently(spark, *write_tasks))


def _write_quarantine(records: DataFrame, folder: str) -> None:
    write_table(transactions.get_invalid_records(records), f"{folder}/quarantine")
