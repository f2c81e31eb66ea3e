"""Allocation jobs that write the report and quarantine rejected rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfill.functions.units import order_status
from tierfill.operators.skew import can_broadcast, estimate_task_count
from tierfill.plans.allocation.engine import Allocation
from tierfill.plans.quality.screening import get_rejected_rows
from tierfill.rules import DEFAULT_FALLBACK, ORDER_RECIPE, FallbackTier, Recipe
from tierfill.session import run_concurrently, get_shuffle_partitions
from tierfill.sources.commits import CommitLog
from tierfill.sources.divided_table import PartitionedTable
from tierfill.sources.formats import CSV, GZIP_CSV
from tierfill.sources.sinks import sort_globally, write_csv, write_table

REPORT_FILE = "customer_allocation_report.csv"
REPORT_SORT_KEYS = ("week", "priority", "customer_name", "order_id")

# Below this average row count per file, a shuffle by site is worthwhile to avoid small files.
ROWS_PER_FILE = 5_000


def build_sorted_report(allocation: Allocation) -> DataFrame:
    """Return the order report, globally sorted for writing."""
    report, row_count = allocation.side_by_side(
        allocation.report, lambda: allocation.order_count
    )
    # Status is derived from the quantities, so recompute it after the sort instead of shuffling it.
    sorted_report = sort_globally(report.drop("status"), REPORT_SORT_KEYS, row_count)
    return sorted_report.withColumn("status", order_status("allocated_qty", "quantity"))


def write_allocation_report(
    orders: DataFrame,
    deliveries: DataFrame,
    master: DataFrame,
    folder: str,
    recipe: Recipe = ORDER_RECIPE,
    fallback: FallbackTier = DEFAULT_FALLBACK,
    compressed: bool = False,
) -> DataFrame:
    """Allocate, commit the sorted CSV report and ``quarantine`` table, and return the report.

    Files from earlier reports in ``folder`` are not modified, so their readers are unaffected.
    Set ``compressed`` to gzip the CSV part files, e.g. when retaining reports for comparison.
    """
    spark = orders.sparkSession
    file_format = GZIP_CSV if compressed else CSV
    allocation = Allocation(orders, deliveries, master, recipe, fallback)
    with CommitLog(spark, folder).committing() as transaction:
        report, _ = run_concurrently(
            spark,
            lambda: transaction.replace(
                REPORT_FILE, build_sorted_report(allocation), file_format
            ),
            lambda: transaction.replace(
                "quarantine", get_rejected_rows(orders, deliveries)
            ),
        )
    return report


def allocate(
    orders: DataFrame,
    deliveries: DataFrame,
    master: DataFrame,
    report_path: str,
    quarantine_path: str,
    recipe: Recipe = ORDER_RECIPE,
    fallback: FallbackTier = DEFAULT_FALLBACK,
) -> DataFrame:
    """Like :func:`write_allocation_report`, for tools that need plain folders at fixed paths."""
    allocation = Allocation(orders, deliveries, master, recipe, fallback)
    report, _ = run_concurrently(
        orders.sparkSession,
        lambda: build_sorted_report(allocation),
        lambda: write_table(get_rejected_rows(orders, deliveries), quarantine_path),
    )
    return write_csv(report, report_path)


def allocate_sites(
    orders: DataFrame,
    deliveries: DataFrame,
    master: DataFrame,
    folder: str,
    sites: Sequence[str | None] | None = None,
    recipe: Recipe = ORDER_RECIPE,
    fallback: FallbackTier = DEFAULT_FALLBACK,
) -> DataFrame:
    """Allocate each site from its own supply, and return the full stored report.

    Writes the ``report`` and ``quarantine`` tables to ``folder`` in one commit, partitioned by
    site. If ``sites`` is given, only those partitions are recomputed and overwritten; a ``None``
    entry selects rows with a null site.
    """
    with CommitLog(orders.sparkSession, folder).committing() as transaction:
        write_partitions = transaction.replace_divisions
        return solve_sites(
            write_partitions, orders, deliveries, master, sites, recipe, fallback
        )


def export_sites(
    orders: DataFrame,
    deliveries: DataFrame,
    master: DataFrame,
    folder: str,
    sites: Sequence[str | None] | None = None,
    recipe: Recipe = ORDER_RECIPE,
    fallback: FallbackTier = DEFAULT_FALLBACK,
) -> DataFrame:
    """Like :func:`allocate_sites`, for tools that need plain folders at fixed paths."""

    def write_partitions(
        table_name: str, df: DataFrame, partition_col: str, values: Sequence | None
    ) -> DataFrame:
        table = PartitionedTable(
            orders.sparkSession, f"{folder}/{table_name}", partition_col
        )
        if values is None:
            table.overwrite(df)
        else:
            table.replace(df, values)
        return table.read(df.schema)

    return solve_sites(
        write_partitions, orders, deliveries, master, sites, recipe, fallback
    )


def solve_sites(
    write_partitions: Callable[[str, DataFrame, str, Sequence | None], DataFrame],
    orders: DataFrame,
    deliveries: DataFrame,
    master: DataFrame,
    sites: Sequence[str | None] | None,
    recipe: Recipe,
    fallback: FallbackTier,
) -> DataFrame:
    """Allocate ``sites`` (all if ``None``), write their partitions and return the stored report."""
    if sites is not None:
        site_col = F.col("site")
        site_filter = site_col.isin([name for name in sites if name is not None])
        site_filter = site_filter | site_col.isNull() if None in sites else site_filter
        orders, deliveries = orders.filter(site_filter), deliveries.filter(site_filter)
    allocation = Allocation(orders, deliveries, master, recipe, fallback, keys=["site"])
    report, _ = run_concurrently(
        orders.sparkSession,
        allocation.report,
        lambda: write_partitions(
            "quarantine", get_rejected_rows(orders, deliveries), "site", sites
        ),
    )
    if not _is_partitioned_for_write(allocation):
        report = report.hint("rebalance", "site")
    return write_partitions("report", report, "site", sites)


def _is_partitioned_for_write(allocation: Allocation) -> bool:
    """Check whether a shuffled master join leaves balanced partitions with enough rows per site."""
    if can_broadcast(allocation.master):
        return False
    spark = allocation.orders.sparkSession
    row_count = allocation.order_count
    task_count = max(
        estimate_task_count(spark, row_count), get_shuffle_partitions(spark)
    )
    return (
        row_count
        > ROWS_PER_FILE
        * task_count
        * allocation.tiers.select("site").distinct().count()
    )
