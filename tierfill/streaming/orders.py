"""Streaming jobs for orders and order changes."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfill.functions.units import sum_columns
from tierfill.plans.allocation.tiers import counted_orders, with_listing_counts
from tierfill.plans.changes.merging import CHANGE_SORT_KEYS
from tierfill.plans.quality.screening import accepted_orders, get_rejected_orders
from tierfill.rules import DEFAULT_FALLBACK, FallbackTier
from tierfill.session import run_concurrently
from tierfill.sources.schemas import ORDER_KEY, ORDER_COLUMNS
from tierfill.streaming.job import StreamJob, build_aggregate_job
from tierfill.streaming.tables import AppendTables


def order_intake(
    orders: DataFrame,
    master: DataFrame,
    folder: str,
    fallback: FallbackTier = DEFAULT_FALLBACK,
) -> StreamJob:
    """Build a job that appends valid orders to ``accepted`` and invalid ones to ``quarantine``.

    Valid orders are enriched with their tier and segment. Each batch is committed to both tables
    atomically, so readers find each order in exactly one of them.
    """
    enrich = partial(counted_orders, master=master, fallback=fallback)
    tables = AppendTables(orders.sparkSession, folder)

    def store_batch(batch_df: DataFrame, batch_id: int) -> None:
        tables.append(
            batch_id,
            {"accepted": enrich(batch_df), "quarantine": get_rejected_orders(batch_df)},
        )

    read_accepted = partial(tables.read, "accepted", enrich(orders).schema)
    return StreamJob(orders, folder, store_batch, read_accepted)


def distinct_orders(orders: DataFrame, folder: str) -> StreamJob:
    """Build a job that deduplicates orders, tracking first booking time and number of copies."""
    occurrences = orders.selectExpr(
        *ORDER_COLUMNS, "booked_at AS first_booked_at", "1L AS copies"
    )
    agg_exprs = [
        F.min("first_booked_at").alias("first_booked_at"),
        *sum_columns("copies"),
    ]
    return build_aggregate_job(occurrences, folder, "orders", ORDER_COLUMNS, agg_exprs)


def order_states(changes: DataFrame, folder: str) -> StreamJob:
    """Build a job that tracks each order's latest state, even if changes arrive out of order.

    A second table stores the change IDs seen so far, so duplicate changes are counted once.
    """
    change_struct = F.struct(
        *CHANGE_SORT_KEYS, "change_type", "week", "quantity"
    ).alias("last")
    feed = changes.select(
        *ORDER_KEY, "change_id", change_struct, F.lit(1).alias("copies")
    )
    state_job = build_aggregate_job(
        feed, folder, "states", ORDER_KEY, [F.max("last").alias("last")]
    )
    dedupe_job = build_aggregate_job(
        feed, folder, "seen", [*ORDER_KEY, "change_id"], sum_columns("copies")
    )

    def store_batch(batch_df: DataFrame, batch_id: int) -> None:
        writers = (
            partial(job.store_batch, batch_df, batch_id)
            for job in (state_job, dedupe_job)
        )
        run_concurrently(changes.sparkSession, *writers)

    def read_states() -> DataFrame:
        counts = (
            dedupe_job.result()
            .groupBy(*ORDER_KEY)
            .agg(F.count("*").alias("change_count"))
        )
        states_with_counts = state_job.result().join(counts, list(ORDER_KEY))
        return states_with_counts.selectExpr(
            *ORDER_KEY,
            "last.change_type <> 'cancel' AS is_open",
            "IF(is_open, last.week, NULL) AS week",
            "IF(is_open, last.quantity, NULL) AS quantity",
            "last.changed_at AS last_changed_at",
            "change_count",
        )

    return StreamJob(feed, folder, store_batch, read_states)


def booking_rate(
    orders: DataFrame,
    master: DataFrame,
    folder: str,
    weeks: int = 4,
    fallback: FallbackTier = DEFAULT_FALLBACK,
) -> StreamJob:
    """Build a job that totals order intake per tier over sliding windows of ``weeks`` weeks.

    A window starts every Monday. Each batch is pre-aggregated by customer and week to avoid skew
    in the join with the customer master. Totals are stored per week, so each order is aggregated
    once rather than once per window.
    """
    agg_exprs = [
        *sum_columns("order_count", "units"),
        F.max("largest_order").alias("largest_order"),
    ]

    def aggregate_and_join_tiers(batch_df: DataFrame) -> DataFrame:
        week_start = F.trunc(F.col("booked_at").cast("date"), "week").alias("monday")
        customer_totals = batch_df.groupBy("customer_name", week_start).agg(
            F.count("*").alias("order_count"),
            F.sum("quantity").alias("units"),
            F.max("quantity").alias("largest_order"),
        )
        weighted_totals = {
            name: F.col(name) * F.col("listings") for name in ("order_count", "units")
        }
        return with_listing_counts(customer_totals, master, fallback).withColumns(
            weighted_totals
        )

    def aggregate_sliding_windows(totals: DataFrame) -> DataFrame:
        window_starts = F.array(
            *(F.date_sub("monday", 7 * offset) for offset in range(weeks))
        )
        windows = totals.withColumn("window_start", F.explode(window_starts))
        return windows.groupBy("window_start", "priority").agg(*agg_exprs)

    keys = ["monday", "priority"]
    job = build_aggregate_job(
        accepted_orders(orders),
        folder,
        "weeks",
        keys,
        agg_exprs,
        aggregate_and_join_tiers,
    )
    return job.summarised("windows", aggregate_sliding_windows)
