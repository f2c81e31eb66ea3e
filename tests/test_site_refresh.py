"""Tests for site reports, which are committed atomically and recomputed only for changed sites."""

import pytest

from tests.building import (
    FIRST_MONDAY,
    make_change_event,
    make_kit_deliveries,
    listing,
    order,
)
from tests.comparing import collect_sorted_rows
from tests.test_plan_shapes import recorded_plans, get_shuffle_row_counts
from tierfill import Allocation, Recipe
from tierfill.plans.allocation.jobs import allocate_sites
from tierfill.plans.changes.merging import as_order_book, merge_order_changes
from tierfill.plans.changes.sites import refresh_sites, compute_site_signatures

ORDERS = [
    order("a", 4, "X", site="N"),
    order("b", 4, "Y", site="N"),
    order("c", 8, "X", site="S"),
    order("d", 8, "Z", site=None),
]
DELIVERIES = [
    row for site in ("N", "S", None, "") for row in make_kit_deliveries(5, site=site)
]
MASTER = [listing("X", 1), listing("Y", 2)]
INPUTS = {"orders": ORDERS, "deliveries": DELIVERIES, "master": MASTER}


def amend_first_order(**overrides):
    return [ORDERS[0] | overrides, *ORDERS[1:]]


@pytest.mark.parametrize(
    ("changes", "touched"),
    [
        ({"orders": ORDERS[::-1], "deliveries": DELIVERIES[::-1]}, set()),
        ({"orders": amend_first_order(booked_at=FIRST_MONDAY.replace(hour=9))}, set()),
        ({"master": [*MASTER, listing("never orders", 1)]}, set()),
        ({"orders": amend_first_order(quantity=5)}, {"N"}),
        ({"orders": amend_first_order(order_id=None, delivery_date="a")}, {"N"}),
        ({"orders": amend_first_order(site="W")}, {"N", "W"}),
        ({"orders": [*ORDERS, ORDERS[3], ORDERS[3]]}, {None}),
        ({"orders": [*ORDERS, order("bad", -1, site="")]}, {""}),
        ({"deliveries": DELIVERIES[1:]}, {"N"}),
        ({"master": [listing("X", 1), listing("Y", 0)]}, {"N"}),
        ({"master": [listing("X", 1, "Auto"), listing("Y", 2)]}, {"N", "S"}),
        ({"master": [*MASTER, listing("Y", 2)]}, {"N"}),
    ],
)
def test_signatures_change_only_for_affected_sites(make, changes, touched):
    old, new = (
        collect_sorted_rows(compute_site_signatures(*make.inputs(**x)))
        for x in (INPUTS, INPUTS | changes)
    )
    assert {site for site, _ in set(old) ^ set(new)} == touched


def test_rule_change_or_other_job_run_invalidates_all_sites(make, tmp_path):
    def refresh_and_get_versions(*rules):
        _, sites_df = refresh_sites(*make.inputs(**INPUTS), str(tmp_path), *rules)
        return set(collect_sorted_rows(sites_df, "solved_in"))

    assert refresh_and_get_versions() == {(1,)}
    allocate_sites(*make.inputs(ORDERS, [], MASTER), str(tmp_path), ["N"])
    assert refresh_and_get_versions() == {(3,)}
    assert refresh_and_get_versions(Recipe(("Subcomponent_1",), "Advanced_Chip")) == {
        (4,)
    }


def test_signatures_do_not_shuffle_orders_with_large_master(make, configure):
    inputs = make.inputs(ORDERS * 250, DELIVERIES, MASTER)
    expected = collect_sorted_rows(compute_site_signatures(*inputs))
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    signatures_df = compute_site_signatures(*inputs)
    assert (
        max(get_shuffle_row_counts(signatures_df)) < 500
        and collect_sorted_rows(signatures_df) == expected
    )


def test_large_change_feed_shuffles_only_candidate_orders(make, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    order_ids = [*map(str, range(2000)), "0", "1999", None]
    changes = [
        make_change_event(i, 1, ["cancel", "amend"][i % 2], order(str(i), 2))
        for i in range(100)
    ]
    order_book_df = as_order_book(
        make.orders([order(order_id, 1) for order_id in order_ids])
    )
    merged_df = merge_order_changes(order_book_df, make.order_changes(changes))
    unchanged_rows = [(str(i), 1) for i in [*range(100, 2000), 1999]]
    expected = sorted(unchanged_rows + [(str(i), 2) for i in range(1, 100, 2)])
    assert collect_sorted_rows(merged_df, "order_id", "quantity") == [
        (None, 1),
        *expected,
    ]
    assert max(get_shuffle_row_counts(merged_df)) < 200


def test_write_skips_rebalance_for_large_partitions(spark, make, tmp_path, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 2)
    base_orders_df, deliveries_df, master_df = make.inputs(
        ORDERS[:2], DELIVERIES, MASTER
    )
    for copies, expect_rebalance in ((1, True), (6000, False)):
        orders_df = base_orders_df.selectExpr(
            "*", f"explode(sequence(1, {copies})) AS copy"
        ).drop("copy")
        expected = collect_sorted_rows(
            Allocation(orders_df, deliveries_df, master_df, keys=["site"]).report()
        )
        with recorded_plans(spark) as plans:
            report_df = allocate_sites(
                orders_df, deliveries_df, master_df, str(tmp_path)
            )
        assert collect_sorted_rows(report_df) == expected
        assert any("REBALANCE" in plan for plan in plans) == expect_rebalance
