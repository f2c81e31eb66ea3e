"""Diff two committed order reports for downstream systems that load changes incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierfill.functions.units import sum_where
from tierfill.plans.allocation.engine import REPORT_SCHEMA
from tierfill.plans.allocation.jobs import REPORT_FILE
from tierfill.sources.commits import CommitLog
from tierfill.sources.schemas import ORDER_KEY

_CHANGE_TYPE_EXPR = """CASE
    WHEN old_lines = 0 THEN 'added'
    WHEN new_lines = 0 THEN 'removed'
    WHEN new_quantity <> old_quantity THEN 'resized'
    WHEN new_allocated > old_allocated THEN 'gained'
    WHEN new_allocated < old_allocated THEN 'lost'
END"""


def diff_report_commits(
    spark: SparkSession, folder: str, since: int | None = None
) -> DataFrame:
    """Return orders whose quantities changed between commit ``since`` and the latest in ``folder``.

    ``since`` defaults to the previous commit, and 0 compares against an empty report. Rows are
    grouped into orders by customer and order ID. ``change`` is ``added``, ``removed`` or
    ``resized`` if the order itself changed, and ``gained`` or ``lost`` if only its allocation did.
    """
    commit_log = CommitLog(spark, folder)
    new_commit = commit_log.newest()
    old_commit = commit_log.at(
        max(new_commit.number - 1, 0) if since is None else since
    )
    old_report = old_commit.read(REPORT_FILE, REPORT_SCHEMA).withColumn(
        "is_new", F.lit(False)
    )
    combined_reports = old_report.unionByName(
        new_commit.read(REPORT_FILE).withColumn("is_new", F.lit(True))
    )
    agg_exprs = (
        agg_expr.alias(f"{version}_{metric}")
        for version, version_filter in (
            ("old", ~F.col("is_new")),
            ("new", F.col("is_new")),
        )
        for metric, agg_expr in (
            ("lines", F.count_if(version_filter)),
            ("quantity", sum_where(version_filter, "quantity")),
            ("allocated", sum_where(version_filter, "allocated_qty")),
        )
    )
    order_totals = combined_reports.groupBy(*ORDER_KEY).agg(*agg_exprs)
    return order_totals.withColumn("change", F.expr(_CHANGE_TYPE_EXPR)).filter(
        "change IS NOT NULL"
    )
