"""Weekly planning queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tierfill.plans.planning import jobs, sites
from tierfill.plans.planning.reports import build_weekly_plan
from tierfill.plans.planning.scenarios import plan_by_scenario
from tierfill.sources.scratch import new_scratch_path
from tierfill.sources.tables import Tables


def normalize_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the raw planning records and write each feed sorted by week and product."""
    return jobs.write_transactions(
        _read_planning_records(spark, data_dir), new_scratch_path(spark, "transactions")
    )


def weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly plan with its commit quantity, backlog and limiting component."""
    reports = jobs.write_planning_reports(
        _read_planning_records(spark, data_dir), new_scratch_path(spark, "plan")
    )
    return reports.summary


def component_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each component's cumulative supply with the build target."""
    reports = jobs.write_planning_reports(
        _read_planning_records(spark, data_dir), new_scratch_path(spark, "plan")
    )
    return reports.components


def planning_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both planning reports with weeks as columns and return their cells in long format."""
    return jobs.write_matrices(
        _read_planning_records(spark, data_dir), new_scratch_path(spark, "matrices")
    )


def site_weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a separate weekly plan for each site in a single job."""
    return jobs.write_site_summaries(
        _read_planning_records(spark, data_dir), new_scratch_path(spark, "site-plans")
    )


def shortage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when one component constrained a site, with the worst backlog in each."""
    return sites.shortage_episodes(
        build_weekly_plan(_read_planning_records(spark, data_dir), keys=["site"])
    )


def weeks_of_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many weeks each site's stock would last without further deliveries."""
    return sites.weeks_of_cover(
        build_weekly_plan(_read_planning_records(spark, data_dir), keys=["site"])
    )


def daily_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's commit for every calendar day, with a seven-day lookahead."""
    return sites.daily_commit(_read_planning_records(spark, data_dir))


def site_pooling_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many more units the sites could commit by pooling components."""
    return sites.compute_pooling_gain(_read_planning_records(spark, data_dir))


def site_transfer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose component transfers from sites with a surplus to sites with a deficit."""
    return sites.plan_transfers(_read_planning_records(spark, data_dir))


def what_if_weekly_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the commit, backlog and limiting component for each supply scenario."""
    tables = Tables(spark, data_dir)
    return plan_by_scenario(
        build_weekly_plan(tables.planning_records), tables.scenarios
    )


def _read_planning_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).planning_records
