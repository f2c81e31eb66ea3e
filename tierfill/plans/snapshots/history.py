"""Backfill one allocation run per demand snapshot and compare results across runs."""

from collections.abc import Collection, Iterator, Sequence
from functools import partial
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierfill.functions.units import FULL
from tierfill.plans.allocation.engine import REPORT_SCHEMA, Allocation
from tierfill.plans.allocation.service import compare_customer_allocations
from tierfill.plans.quality.screening import accepted_deliveries
from tierfill.rules import DEFAULT_FALLBACK, ORDER_RECIPE, FallbackTier, Recipe
from tierfill.session import run_concurrently
from tierfill.sources.divided_table import PartitionedTable
from tierfill.sources.extracts import (
    DEMAND,
    MASTER,
    SUPPLY,
    ExtractFile,
    ExtractSource,
    get_file_metadata,
)
from tierfill.sources.schemas import TEXT, build_schema
from tierfill.sources.scratch import materialize, scratch_scope
from tierfill.sources.tables import from_records

HISTORY_SCHEMA = StructType(
    [*build_schema(demand_file=TEXT, supply_file=TEXT), *REPORT_SCHEMA]
)


class Run(NamedTuple):
    """A demand snapshot paired with the latest supply snapshot as of its modification time."""

    demand: ExtractFile
    supply: ExtractFile


def iter_runs(source: ExtractSource) -> Iterator[Run]:
    """Yield runs, newest first, skipping demand snapshots that predate all supply snapshots."""
    supply_files = source.newest_first(SUPPLY)
    supply = next(supply_files, None)
    for demand in source.newest_first(DEMAND):
        while supply and supply.modified_at > demand.modified_at:
            supply = next(supply_files, None)
        if supply is None:
            return
        yield Run(demand, supply)


def allocate_runs(
    source: ExtractSource,
    runs: Sequence[Run],
    recipe: Recipe = ORDER_RECIPE,
    fallback: FallbackTier = DEFAULT_FALLBACK,
) -> Allocation:
    """Allocate ``runs`` in one job, as independent plans keyed by ``demand_file``."""
    orders = source.records(DEMAND, [run.demand for run in runs])
    supply_files = list(dict.fromkeys(run.supply for run in runs))
    # Pre-aggregate deliveries: allocation only needs weekly totals, and runs may share them.
    deliveries = (
        accepted_deliveries(source.records(SUPPLY, supply_files))
        .groupBy(F.col("file_name").alias("supply_file"), "week", "product_type")
        .agg(F.sum("quantity").alias("quantity"))
        .join(_build_run_files_df(source.spark, runs), "supply_file")
    )
    master = source.records(MASTER, list(source.newest_first(MASTER)))
    inputs = (orders.withColumnRenamed("file_name", "demand_file"), deliveries, master)
    materialized_inputs = run_concurrently(
        source.spark, *(partial(materialize, df) for df in inputs)
    )
    return Allocation(*materialized_inputs, recipe, fallback, keys=["demand_file"])


def backfill(
    source: ExtractSource,
    path: str,
    recipe: Recipe = ORDER_RECIPE,
    fallback: FallbackTier = DEFAULT_FALLBACK,
    redo: Collection[str] = (),
    runs_per_job: int = 8,
) -> DataFrame:
    """Incrementally update the history table at ``path`` and return the reports of all runs.

    Each run is stored with the names and modification times of its three input files. A run whose
    inputs are unchanged is skipped, unless its demand file is listed in ``redo``. An interruption
    loses at most the current batch of ``runs_per_job`` runs.
    """
    history = PartitionedTable(source.spark, path, "demand_file")
    master_files = list(source.newest_first(MASTER))
    pending_runs = (
        run
        for run in iter_runs(source)
        if run.demand.name in redo
        or history.notes(run.demand.name) != get_file_metadata([*run, *master_files])
    )
    while batch := list(islice(pending_runs, runs_per_job)):
        input_metadata = {
            run.demand.name: get_file_metadata([*run, *master_files]) for run in batch
        }
        demand_file_names = list(input_metadata)
        supply_file_map = F.map_from_arrays(
            F.lit(demand_file_names), F.lit([run.supply.name for run in batch])
        )
        with scratch_scope(source.spark):
            report = allocate_runs(source, batch, recipe, fallback).report()
            report = report.withColumn(
                "supply_file", supply_file_map[F.col("demand_file")]
            )
            history.replace(report, demand_file_names, input_metadata)
    return history.read(HISTORY_SCHEMA, (run.demand.name for run in iter_runs(source)))


def aggregate_run_totals(history: DataFrame) -> DataFrame:
    """Aggregate order count, fully allocated orders, demand and allocated units by run and tier."""
    return history.groupBy("demand_file", "priority", "supply_file").agg(
        F.count("*").alias("order_count"),
        F.count_if(F.col("status") == FULL).alias("full_count"),
        F.sum("quantity").alias("demand"),
        F.sum("allocated_qty").alias("allocated"),
    )


def compute_allocation_churn(source: ExtractSource) -> DataFrame:
    """Compare customer demand and allocation in the last two runs. Missing runs count as empty."""
    runs = list(islice(iter_runs(source), 2))
    is_new = F.col("demand_file").isin([run.demand.name for run in runs[:1]])
    return compare_customer_allocations(allocate_runs(source, runs).pools, is_new)


def _build_run_files_df(spark: SparkSession, runs: Sequence[Run]) -> DataFrame:
    records = (
        {"demand_file": run.demand.name, "supply_file": run.supply.name} for run in runs
    )
    return from_records(
        spark, records, build_schema(demand_file=TEXT, supply_file=TEXT)
    )
