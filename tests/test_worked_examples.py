"""Query tests on small input tables, with every expected row calculated by hand."""

from datetime import date, datetime, timedelta

import pytest

from tests.awkward import write_tables
from tests.building import (
    FIRST_MONDAY,
    make_change_event,
    delivery,
    make_kit_deliveries,
    listing,
    order,
    make_planning_record,
    week_label,
)
from tests.comparing import assert_same_rows, collect_sorted_rows
from tierfill.catalog import QUERIES
from tierfill.sources.extracts import infer_extract_kind

# No table has a row in weeks 3 and 4.
W1 = week_label(1)
W2 = week_label(2)
W5 = week_label(5)
S1, S2 = "Subcomponent_1", "Subcomponent_2"
SCENARIOS = [
    {"scenario_id": 1},
    {"scenario_id": 2, "delay_weeks": 1},
    {"scenario_id": 3, "delay_weeks": -1, "supply_2_pct": 50},
]

# 14 units can be built. Top takes 4, and tier 2 gets 10 of its 15: pools of 4, 4 and 0.
ALLOCATION_INPUTS = {
    "demand_orders": [
        order("t", 4, "Top"),
        order("a", 3, "X"),
        order("a", 3, "X", booked_at=datetime(2026, 1, 1)),
        order("b", 1, "X", due=5),
        order("c", 7, "Y", due=2, delivery_date="2026-01-05"),
        order("a", 1, "Z", due=2, delivery_date="1/1/26"),
        order("d", 1, "Twice", due=5, product_type="Lamp"),
        order(None, 5, "X", due=None, delivery_date="1/1/26"),
    ],
    "supply_deliveries": [
        delivery(*lot) for lot in [(S1, 6), (S1, 10, 5), (S2, 5), (S2, 9, 2)]
    ],
    "customer_tiers": [
        listing("Top", 1),
        *(listing(name, 2) for name in "XYZ"),
        listing("Twice", 99),
        listing("Twice", None, None),
    ],
    "tier_changes": [
        make_change_event(2, 1, "set", listing("Z", 0)),
        make_change_event(1, 1, "set", listing("Z", 7)),
        make_change_event(3, 1, "delete", listing("Top", None)),
    ],
    "supply_scenarios": SCENARIOS,
}
ALLOCATION_RESULTS = {
    "resent_order_impact": [
        ("Top", 4, 4, 4, 4, 0),
        ("X", 7, 4, 4, 3, -1),
        ("Y", 7, 7, 4, 5, 1),
        ("Z", 1, 1, 0, 0, 0),
        ("Twice", 2, 2, 0, 0, 0),
    ],
    "largest_remainder_pools": [
        (1, "Top", 4, 4, 4),
        (2, "X", 7, 4, 5),
        (2, "Y", 7, 4, 5),
        (2, "Z", 1, 0, 0),
        (99, "Twice", 2, 0, 0),
    ],
    "max_min_fair_pools": [
        (1, "Top", 4, 4, 4, 4),
        (2, "X", 7, 4, 4, 4),
        (2, "Y", 7, 4, 4, 4),
        (2, "Z", 1, 4, 1, 0),
        (99, "Twice", 2, 0, 0, 0),
    ],
    "order_promise_weeks": [
        (1, W1, 1, "t", "Top", 4, 4, W1, 0),
        (2, W1, 2, "a", "X", 3, 7, W5, 2),
        (3, W1, 2, "a", "X", 3, 10, W5, 2),
        (4, W2, 2, "a", "Z", 1, 11, W5, 1),
        (5, W2, 2, "c", "Y", 7, 18, None, None),
        (6, W5, 2, "b", "X", 1, 19, None, None),
        (7, W5, 99, "d", "Twice", 1, 20, None, None),
        (8, W5, 99, "d", "Twice", 1, 21, None, None),
    ],
    "service_level_rollup": [
        ("total", None, None, None, 8, 2, 2, 4, 5, 21, 12, 12 / 21),
        ("tier", 1, None, None, 1, 1, 0, 0, 1, 4, 4, 1.0),
        ("tier", 2, None, None, 5, 1, 2, 2, 3, 15, 8, 8 / 15),
        ("tier", 99, None, None, 2, 0, 0, 2, 1, 2, 0, 0.0),
        ("segment", 1, "Retail", None, 1, 1, 0, 0, 1, 4, 4, 1.0),
        ("segment", 2, "Retail", None, 5, 1, 2, 2, 3, 15, 8, 8 / 15),
        ("segment", 99, "Retail", None, 1, 0, 0, 1, 1, 1, 0, 0.0),
        ("segment", 99, "Unknown", None, 1, 0, 0, 1, 1, 1, 0, 0.0),
        ("week", 1, "Retail", W1, 1, 1, 0, 0, 1, 4, 4, 1.0),
        ("week", 2, "Retail", W1, 2, 1, 1, 0, 1, 6, 4, 4 / 6),
        ("week", 2, "Retail", W2, 2, 0, 1, 1, 2, 8, 4, 0.5),
        ("week", 2, "Retail", W5, 1, 0, 0, 1, 1, 1, 0, 0.0),
        ("week", 99, "Retail", W5, 1, 0, 0, 1, 1, 1, 0, 0.0),
        ("week", 99, "Unknown", W5, 1, 0, 0, 1, 1, 1, 0, 0.0),
    ],
    "top_shorted_customers": [
        (2, 1, "X", 7, 3, 2, W1),
        (2, 2, "Y", 7, 3, 1, W2),
        (2, 3, "Z", 1, 1, 1, W2),
        (99, 1, "Twice", 2, 2, 2, W5),
    ],
    "stranded_units": [
        (1, 4, 4, 0, 1, 0, 0),
        (2, 10, 8, 2, 3, 1, 0),
        (99, 0, 0, 0, 1, 1, 0),
    ],
    "supply_needed_per_tier": [
        (1, 4, 0, 0, True),
        (2, 19, 3, 5, True),
        (99, 21, 5, 7, True),
    ],
    "what_if_tier_fill": [
        *((scenario, 1, 4, 4, 1, 0, 0) for scenario in (1, 2, 3)),
        (1, 2, 15, 8, 1, 2, 2),
        (2, 2, 15, 0, 0, 0, 5),
        (3, 2, 15, 2, 0, 2, 3),
        *((scenario, 99, 2, 0, 0, 0, 2) for scenario in (1, 2, 3)),
    ],
    "week_label_audit": [
        ("demand", None, W1, "no_label", 1, 5),
        ("demand", W1, None, "no_date", 3, 10),
        ("demand", W2, W1, "mismatch", 1, 1),
        ("demand", W2, W2, "match", 1, 7),
        ("demand", W5, None, "no_date", 2, 2),
        ("supply", W1, None, "no_date", 2, 11),
        ("supply", W2, None, "no_date", 1, 9),
        ("supply", W5, None, "no_date", 1, 10),
    ],
    "order_id_collisions": [("a", 3, 2, 2, False)],
    "master_key_audit": [("Twice", 2, 1, 99, 1, 1)],
    "retiering_impact": [
        ("Top", 1, 99, 4, 0, -4),
        ("X", 2, 2, 4, 6, 2),
        ("Y", 2, 2, 4, 6, 2),
        ("Z", 2, 0, 0, 1, 1),
        ("Twice", 99, 99, 0, 0, 0),
    ],
    "delivery_pegging": [
        (S1, 1, 1, W1, FIRST_MONDAY, W1, "t", "Top", 4),
        (S1, 1, 2, W1, FIRST_MONDAY, W1, "a", "X", 1),
        (S1, 1, 3, W1, FIRST_MONDAY, W1, "a", "X", 1),
        (S1, 2, 3, W5, FIRST_MONDAY, W1, "a", "X", 2),
        (S1, 2, 4, W5, FIRST_MONDAY, W2, "c", "Y", 4),
        (S2, 1, 1, W1, FIRST_MONDAY, W1, "t", "Top", 4),
        (S2, 1, 2, W1, FIRST_MONDAY, W1, "a", "X", 1),
        (S2, 2, 3, W2, FIRST_MONDAY, W1, "a", "X", 3),
        (S2, 2, 4, W2, FIRST_MONDAY, W2, "c", "Y", 4),
    ],
    "whole_order_fill": [
        (1, "Top", 1, W1, "t", 4, 4, 0, "Full"),
        (2, "X", 1, W1, "a", 3, 3, 1, "Full"),
        (2, "X", 2, W1, "a", 3, 0, 1, "Unfulfilled"),
        (2, "X", 3, W5, "b", 1, 1, 0, "Full"),
        (2, "Y", 1, W2, "c", 7, 0, 4, "Unfulfilled"),
        (2, "Z", 1, W2, "a", 1, 0, 0, "Unfulfilled"),
        (99, "Twice", 1, W5, "d", 1, 0, 0, "Unfulfilled"),
        (99, "Twice", 2, W5, "d", 1, 0, 0, "Unfulfilled"),
    ],
}

# Cumulative totals at site N: supply A is 10, 10, 30, supply B 20, 25, 25, and demand 5, 15, 30.
PLANNING_INPUTS = {
    "planning_records": [
        *(
            make_planning_record("A", *quantity_and_week, site="N")
            for quantity_and_week in [(10, 1), (20, 5)]
        ),
        *(
            make_planning_record("B", *quantity_and_week, site="N")
            for quantity_and_week in [(20.9, 1), (5, 2), (float("nan"), 3)]
        ),
        *(
            make_planning_record("C", *quantity_and_week, site="N")
            for quantity_and_week in [(5, 1), (10, 2), (15, 5)]
        ),
        make_planning_record("A", 9, 2),
        make_planning_record("B", 2, 2),
    ],
    "supply_scenarios": SCENARIOS,
}
PLANNING_RESULTS = {
    "shortage_episodes": [
        ("N", W1, W2, "Supply A", 2, -5, W2, 1, False),
        ("N", W5, W5, "Supply B", 1, -5, W5, 1, True),
    ],
    "weeks_of_cover": [
        (None, "A", W2, 9, None, 0),
        (None, "B", W2, 2, None, 0),
        ("N", "A", W1, 5, W2, 0),
        ("N", "A", W2, -5, W2, 0),
        ("N", "A", W5, 0, None, 0),
        ("N", "B", W1, 15, W5, 1),
        ("N", "B", W2, 10, W5, 0),
        ("N", "B", W5, -5, W5, 0),
    ],
    "site_pooling_gain": [(W1, 10, 10, 0, 1), (W2, 10, 19, 9, 1), (W5, 25, 27, 2, 1)],
    "what_if_weekly_backlog": [
        (1, W1, 10, 20, 10, 5, "Supply A", 0),
        (1, W2, 19, 27, 19, 4, "Supply A", 0),
        (1, W5, 39, 27, 27, -3, "Supply B", 0),
        (2, W1, 0, 0, 0, -5, "Supply A", -10),
        (2, W2, 10, 20, 10, -5, "Supply A", -9),
        (2, W5, 19, 27, 19, -11, "Supply A", -8),
        (3, W1, 19, 13, 13, 8, "Supply B", 3),
        (3, W2, 39, 13, 13, -2, "Supply B", -6),
        (3, W5, 39, 13, 13, -17, "Supply B", -14),
    ],
    "supply_trend_fit": [
        (None, "A", 1, None, None, None),
        (None, "B", 1, None, None, None),
        ("N", "A", 5, 2.0, 2.0, 12.0),
        ("N", "B", 2, -15.0, 20.0, -10.0),
    ],
}

ORDERED_QUANTITIES = {"Lamp": 8, "Cable": 4, "Ghost": 1, "Knot": 2, "Box": 3, None: 9}
# Deliveries cover half of the required quantity for both bulbs and wire.
MATERIALS_INPUTS = {
    "bill_of_materials": [
        {"parent_type": parent, "child_type": child, "units_per": units}
        for parent, children in {
            "Lamp": {"Bulb": 1, "Cord": 1},
            "Cord": {"Wire": 2},
            "Cable": {"Wire": 1, "Plug": None},
            "Ghost": {"Dust": 1},
            "Knot": {"Knot": 1},
        }.items()
        for child, units in children.items()
    ],
    "demand_orders": [
        order("a", units, due=5 if product == "Cable" else 1, product_type=product)
        for product, units in ORDERED_QUANTITIES.items()
    ],
    "supply_deliveries": [
        delivery("Bulb", 4),
        delivery("Wire", 10, 2),
        delivery("Dust", None),
    ],
}
MATERIALS_RESULTS = {
    "unbuildable_demand": [
        ("Box", 3, "no_bill", None),
        ("Ghost", 1, "undelivered", "Dust"),
        ("Knot", 2, "loop", None),
    ],
    "clear_to_build_by_product": [
        ("Box", 3, None, None, None),
        ("Cable", 4, 0.5, 2, "Wire"),
        ("Ghost", 1, 0.0, 0, "Dust"),
        ("Knot", 2, None, None, None),
        ("Lamp", 8, 0.5, 4, "Bulb"),
    ],
    "component_requirements": [
        ("Bulb", W1, 8, 4, -4, True),
        *(("Bulb", week, 0, 0, -4, True) for week in (W2, W5)),
        ("Dust", W1, 1, 0, -1, True),
        *(("Dust", week, 0, 0, -1, True) for week in (W2, W5)),
        ("Wire", W1, 16, 0, -16, True),
        ("Wire", W2, 0, 10, -6, True),
        ("Wire", W5, 4, 0, -10, True),
    ],
}

OLD = "demand_data_1.csv"
NEW = "demand_data_2.csv"
OLD_SUPPLY = "supply_data_1.csv"
NEW_SUPPLY = "supply_data_2.csv"
CHIP = "Advanced_Chip"
# Each supply file has the same modification time as the demand file after it. The first run can
# build 4 units and the second 6.
FILES = {
    OLD_SUPPLY: f"{W1},,{S1},4 {W1},,{S2},4",
    OLD: f"{W1},,a,X,{CHIP},4 {W2},,b,Y,{CHIP},4 {W5},,c,Y,{CHIP}, {W1},,gone,X,{CHIP},0",
    NEW_SUPPLY: f"{W1},,{S1},1 {W5},,{S1},5 {W1},,{S2},6 ,,{S2},99",
    NEW: f"{W5},,a,X,{CHIP},4 {W2},,b,Y,{CHIP},4 {W1},,c,Y,{CHIP},2 "
    f"{W1},,new,Z,{CHIP},1 {W1},,,Y,,0",
    "master_customer_tiers.csv": "X,1,Retail Y,2,Retail",
}
EXTRACTS_INPUTS = {
    "extract_files": [
        {
            "file_id": file_id,
            "file_name": file_name,
            "modified_at": FIRST_MONDAY + timedelta(days=file_id // 2),
            "finished": True,
            "header_line": infer_extract_kind(file_name).header,
        }
        for file_id, file_name in enumerate(FILES)
    ],
    "extract_lines": [
        {"line_id": 10 * file_id + line_index, "file_id": file_id, "line_text": line}
        for file_id, lines in enumerate(FILES.values())
        for line_index, line in enumerate(lines.split())
    ],
}
EXTRACTS_RESULTS = {
    "snapshot_diff": [
        ("X", "a", "changed", W1, W5, 4, 4),
        ("X", "gone", "removed", W1, None, 0, None),
        ("Y", "c", "changed", W5, W1, None, 2),
        ("Z", "new", "added", None, W1, None, 1),
    ],
    "order_slip_history": [
        ("X", "a", 2, OLD, NEW, W1, W5, 1, 0),
        ("X", "gone", 1, OLD, OLD, W1, W1, 0, 0),
        ("Y", "b", 2, OLD, NEW, W2, W2, 0, 0),
        ("Y", "c", 2, OLD, NEW, W5, W1, 0, 1),
        ("Z", "new", 1, NEW, NEW, W1, W1, 0, 0),
    ],
    "supply_revisions": [
        *((OLD_SUPPLY, component, W1, 4, None, None) for component in (S1, S2)),
        *((OLD_SUPPLY, component, W5, 0, None, None) for component in (S1, S2)),
        (NEW_SUPPLY, S1, W1, 1, -3, -3),
        (NEW_SUPPLY, S1, W5, 5, 5, 2),
        (NEW_SUPPLY, S2, W1, 6, 2, 2),
        (NEW_SUPPLY, S2, W5, 0, 0, 2),
    ],
    "allocation_churn": [
        ("X", 4, 4, 4, 4, 0),
        ("Y", 4, 6, 0, 2, 2),
        ("Z", 0, 1, 0, 0, 0),
    ],
}


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query on the given tables and asserts its full result."""

    def assert_query_result(query_name, expected, **tables):
        assert_same_rows(
            collect_sorted_rows(
                QUERIES[query_name](spark, write_tables(tmp_path, **tables))
            ),
            expected,
        )

    return assert_query_result


@pytest.mark.parametrize("name", ALLOCATION_RESULTS)
def test_allocation(check, name):
    check(name, ALLOCATION_RESULTS[name], **ALLOCATION_INPUTS)


@pytest.mark.parametrize("name", PLANNING_RESULTS)
def test_planning(check, name):
    check(name, PLANNING_RESULTS[name], **PLANNING_INPUTS)


@pytest.mark.parametrize("name", MATERIALS_RESULTS)
def test_materials(check, name):
    check(name, MATERIALS_RESULTS[name], **MATERIALS_INPUTS)


@pytest.mark.parametrize("name", EXTRACTS_RESULTS)
def test_extracts(check, name):
    check(name, EXTRACTS_RESULTS[name], **EXTRACTS_INPUTS)


def test_overlapping_lookahead_double_counts_later_week(check):
    orders = [order("a", 10), order("b", 20, due=5), order("c", None, due=3)]
    expected = [(W1, 10, 30, 30, 30, 30, 0), (W5, 30, 30, 50, 30, 40, 10)]
    check(
        "lookahead_comparison",
        expected,
        demand_orders=orders,
        supply_deliveries=make_kit_deliveries(40),
    )


def test_customer_with_exactly_one_percent_is_heavy_hitter(check):
    orders = [order("a", 982, "X"), order("b", 10, "Y"), order("c", 8, "Z")]
    orders.append(order("d", 0, site="N"))
    expected = [(None, "X", 982, 1000), (None, "Y", 10, 1000)]
    check("approx_heavy_customers", expected, demand_orders=orders)


def test_daily_target_looks_ahead_exactly_seven_days(check):
    rows = [("A", 5, 1), ("B", 9.9, 1), ("C", 4, 2), ("C", 3, 9)]
    records = [
        make_planning_record(*fields, delivery_date=datetime(2026, 1, day, 23))
        for *fields, day in rows
    ]
    expected = [
        (None, date(2026, 1, 1), 5, 9, 0, 4, 4, 4, "-"),
        *(
            (None, date(2026, 1, day), 5, 9, 4, 7, 5, 1, "Supply A")
            for day in range(2, 9)
        ),
        (None, date(2026, 1, 9), 5, 9, 7, 7, 5, -2, "Supply A"),
    ]
    check("daily_commit", expected, planning_records=records)


def test_weeks_of_cover_ends_at_demand_spike_despite_later_correction(check):
    demand = [
        make_planning_record("C", units, due)
        for due, units in enumerate([1, 1, 9, -9, 1, 9], start=1)
    ]
    weekly_cover = [(4, 3, 1), (3, 3, 0), (-6, 3, 0), (3, 6, 1), (2, 6, 0), (-7, 6, 0)]
    expected = [
        (
            None,
            component,
            week_label(week),
            net_stock,
            week_label(runout_week),
            cover_weeks,
        )
        for component in "AB"
        for week, (net_stock, runout_week, cover_weeks) in enumerate(
            weekly_cover, start=1
        )
    ]
    check(
        "weeks_of_cover",
        expected,
        planning_records=[
            make_planning_record("A", 5),
            make_planning_record("B", 5),
            *demand,
        ],
    )


def test_transfer_plan_breaks_surplus_ties_by_site_name(check):
    rows = [("A", 5, "Q"), ("A", 5, "P"), ("C", 7, "R"), ("C", 2, "S"), ("B", 99, None)]
    records = [
        make_planning_record(product, units, site=site) for product, units, site in rows
    ]
    expected = [("A", "P", "R", 5), ("A", "Q", "R", 2), ("A", "Q", "S", 2)]
    check("site_transfer_plan", expected, planning_records=records)


def test_delivery_at_outlier_threshold_is_not_flagged(check):
    deliveries = [
        delivery(None, units) for units in (10, 10, 11, 11, 12, 12, 18, 19, 0, None)
    ]
    expected = [(None, None, W1, FIRST_MONDAY, 19, 10, 12, 1)]
    check(
        "delivery_outliers",
        expected,
        supply_deliveries=[*deliveries, delivery(S1, 999)],
    )


def test_future_order_reduces_current_available_to_promise(check):
    expected = [
        (None, 1, W1, 10, 0, 4, W5),
        (None, 1, W5, 10, 6, 4, W5),
        (None, 2, W1, 10, 0, 4, W5),
        (None, 2, W5, 10, 6, 4, W5),
        ("N", 1, W1, 0, 0, 0, W1),
        ("N", 1, W5, 0, 0, 0, W5),
        ("N", 2, W1, 0, 3, 0, W1),
        ("N", 2, W5, 0, 3, 0, W5),
    ]
    check(
        "available_to_promise",
        expected,
        demand_orders=[order("a", 6, "X", due=5), order("b", 3, "Y", site="N")],
        supply_deliveries=make_kit_deliveries(10),
        customer_tiers=[listing("X", 1), listing("Y", 2)],
    )
