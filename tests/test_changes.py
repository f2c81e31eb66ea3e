"""Test merging change feeds into stored tables and tracking priority history."""

import random
import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.building import (
    FIRST_MONDAY,
    make_change_event,
    delivery,
    make_kit_deliveries,
    listing,
    order,
)
from tests.comparing import collect_sorted_rows
from tests.test_plan_shapes import recorded_plans
from tierfill.plans.changes import merging, queries, retiering
from tierfill.plans.changes.store import STORED_MASTER_SCHEMA, AllocationStore
from tierfill.plans.quality.screening import get_rejected_rows
from tierfill.sources.versioned import ChangeLogTable, VersionedTable


def day(offset):
    return FIRST_MONDAY + timedelta(days=offset)


def test_refresh_reallocates_unchanged_orders_and_recovers_from_failure(
    spark, make, tmp_path
):
    store = AllocationStore(spark, str(tmp_path))
    deliveries = make.deliveries(make_kit_deliveries(8))
    orders = [
        order("a", 8, "X"),
        order("b", 8, "Y"),
        order("c", 8, "Z"),
        order("d", 1, "Z"),
    ]
    assert not store.is_loaded()
    store.load(make.orders(orders), make.master([listing("X", 1), listing("Y", 2)]))
    initial_rows = [("a", 8), ("b", 0), ("c", 0), ("d", 0)]
    assert (
        collect_sorted_rows(store.allocate(deliveries), "order_id", "allocated_qty")
        == initial_rows
    )

    feeds = (
        make.order_changes(
            [
                make_change_event(1, 2, "cancel", order("a", None, "X")),
                make_change_event(2, 1, "amend", order("a", 5, "X")),
                make_change_event(3, 1, "amend", order("d", -1, "Z")),
            ]
        ),
        make.tier_changes([make_change_event(1, 1, "set", listing("Z", 2))]),
    )
    failing_deliveries = deliveries.withColumn(
        "quantity", F.raise_error("stopped").cast("long")
    )
    with pytest.raises(Exception, match="stopped"):
        store.refresh(*feeds, failing_deliveries)
    assert (
        collect_sorted_rows(store.report, "order_id", "allocated_qty") == initial_rows
    )

    state_before_retry = collect_sorted_rows(store.order_book), collect_sorted_rows(
        store.master
    )
    previous_report = store.report
    report = store.refresh(*feeds, deliveries)
    assert (
        collect_sorted_rows(previous_report, "order_id", "allocated_qty")
        == initial_rows
    )
    assert (
        collect_sorted_rows(store.order_book),
        collect_sorted_rows(store.master),
    ) == state_before_retry
    assert collect_sorted_rows(report, "order_id", "allocated_qty") == [
        ("b", 4),
        ("c", 4),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"), "order_id"
    ) == [("d",)]


def test_refresh_reads_deliveries_in_one_step_and_partitions_orders_by_validity(
    spark, samples
):
    spark.range(1).count()
    with recorded_plans(spark) as plans:
        queries.allocation_refresh(spark, str(samples / "sf0.001"))
    assert sum("supply_deliveries" in plan for plan in plans) == 1
    (order_book_path,) = re.findall(
        r"InsertIntoHadoopFsRelationCommand (\S*),.*\[_apart", "\n".join(plans)
    )
    is_valid = F.expr(
        "week IS NOT NULL AND customer_name IS NOT NULL AND quantity >= 0"
    )
    partition_validity = (
        spark.read.parquet(order_book_path)
        .select("_apart", is_valid.eqNullSafe(True))
        .distinct()
    )
    assert collect_sorted_rows(partition_validity) == [("false", True), ("true", False)]


def test_preaggregating_deliveries_preserves_report_and_quarantine(
    spark, make, tmp_path
):
    store = AllocationStore(spark, str(tmp_path))
    orders = [
        order("a", 4, due=2),
        order("a", 6, due=2, product_type="Other"),
        order("b", None),
    ]
    store.load(make.orders(orders), make.master([]))
    # Non-component deliveries set the plan's first week, so the product's 4 units, due a week
    # later, count twice in the target.
    non_components = [delivery(None, 2**62), delivery("Other", 2**62)]
    invalid_rows = [
        delivery("Subcomponent_1", -5),
        *make_kit_deliveries(None),
        *make_kit_deliveries(9, due=None) * 2,
    ]
    deliveries = make.deliveries(
        [
            *make_kit_deliveries(5, due=2),
            *make_kit_deliveries(5, due=2),
            *non_components,
            *invalid_rows,
        ]
    )
    supply = store.condense(deliveries)
    assert supply.count() == 3 + len(invalid_rows)
    assert collect_sorted_rows(store.allocate(supply), "quantity", "allocated_qty") == [
        (4, 4),
        (6, 4),
    ]
    quarantine = spark.read.parquet(f"{tmp_path}/quarantine")
    assert collect_sorted_rows(quarantine) == collect_sorted_rows(
        get_rejected_rows(store.order_book, deliveries)
    )
    assert store.condense(make.deliveries([])).isEmpty()


def test_late_amendment_does_not_undo_cancellation_or_rewrite_order_book(
    spark, make, tmp_path
):
    store = AllocationStore(spark, str(tmp_path))
    base_files = store.load_orders(
        make.orders([order("a", 8), order("b", 8)])
    ).inputFiles()
    store.merge_orders(
        make.order_changes([make_change_event(1, 2, "cancel", order("a", None))])
    )
    store.merge_orders(
        make.order_changes([make_change_event(2, 1, "amend", order("a", 5))])
    )
    assert collect_sorted_rows(store.order_book, "order_id") == [("b",)]
    assert set(base_files) < set(store.order_book.inputFiles())


def test_incremental_merges_match_single_merge_across_compactions(
    spark, make, tmp_path
):
    rng = random.Random(11)
    feed = [
        make_change_event(
            i, rng.randrange(3), rng.choice(["set", "delete"]), listing(name, i)
        )
        for i, name in enumerate(rng.choices("ABCDEFGH", k=30))
    ]
    snapshot = merging.as_stored_master(
        make.master([listing(name, 0) for name in [*"AAZZ", None]])
    )
    expected = collect_sorted_rows(
        merging.merge_tier_changes(snapshot, make.tier_changes(feed))
    )
    table_args = STORED_MASTER_SCHEMA, ["customer_name"], merging.CHANGE_VERSION_SCHEMA
    table = ChangeLogTable(spark, str(tmp_path), *table_args, fold_every=2)
    table.write(snapshot)
    shuffled_events = rng.sample(feed * 2, 60)
    for batch in range(5):
        table.merge(
            make.tier_changes(shuffled_events[batch::5]),
            F.expr(merging.DELETES_CUSTOMER),
        )
    assert collect_sorted_rows(table.read()) == expected


def test_version_is_visible_only_after_commit(spark, make, tmp_path):
    old_df = make.table("n int", [(1,)])
    new_df = make.table("n int", [(2,)])
    table = VersionedTable(spark, str(tmp_path), old_df.schema)
    assert not table.exists() and table.read().isEmpty()
    table.write(old_df)
    new_df.write.parquet(f"{tmp_path}/rows/v0000000002-stopped")
    assert collect_sorted_rows(table.read()) == [(1,)]
    assert collect_sorted_rows(table.write(new_df)) == [(2,)]


@pytest.mark.usefixtures("tiny_tasks")
def test_priority_history_and_booked_priority_for_skewed_customer(make):
    # The priority changes every other day: 1, 1, 2, 2, 3, 3, 1, 1 and so on.
    events = [
        make_change_event(i, i, "set", listing("X", i // 2 % 3 + 1)) for i in range(200)
    ]
    master = make.master([listing("X", 5), listing("X", 4)])
    changes = make.tier_changes(events)

    change_dates = [day(i) for i in range(0, 200, 2)]
    priorities = [4, *(i % 3 + 1 for i in range(100))]
    periods = zip(
        range(1, 102), priorities, [None, *change_dates], [*change_dates, None]
    )
    assert collect_sorted_rows(retiering.build_priority_history(master, changes)) == [
        ("X", *p) for p in periods
    ]

    orders = make.orders([order("a", i + 1, booked_at=day(i)) for i in range(-1, 200)])
    booked_orders = retiering.with_booked_priority(orders, master, changes)
    assert collect_sorted_rows(
        booked_orders, "quantity", "booked_priority", "current_priority"
    ) == [(i + 1, priorities[i // 2 + 1], 1) for i in range(-1, 200)]
