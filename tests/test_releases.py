"""Tests for planned order releases using a worked example and a reference implementation."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from graphlib import TopologicalSorter

import pytest

from tests.awkward import generate_edge_case_tables, write_tables
from tests.building import delivery, order, week_label
from tests.comparing import assert_same_rows, connect, collect_sorted_rows
from tierfill.catalog import QUERIES
from tierfill.plans.materials.releases import plan_releases, write_releases
from tierfill.specs import load_spec_sql


def test_requirements_are_netted_per_level_and_offset_by_lead_time(make, tmp_path):
    def lamp_order(units, delivery_date):
        return order("a", units, product_type="Lamp", delivery_date=delivery_date)

    orders = [
        lamp_order(4, "2026-01-05"),
        lamp_order(1, date(2026, 1, 11)),
        lamp_order(2, datetime(2026, 2, 2)),
    ]
    orders += [
        lamp_order(0, "TBD"),
        order("b", 7, product_type="Knot", delivery_date="1/5/26"),
    ]
    deliveries = [
        delivery("Lamp", 2, delivery_date="1/1/26"),
        delivery("Wire", 9, delivery_date="1/5/26"),
        delivery("Wire", 50, delivery_date="1/1/25", site="Elsewhere"),
    ]
    bom_df = make.bill(
        [("Lamp", "Wire", 1)] * 2 + [("Knot", "Knot", 1), ("Knot", "Wire", 1)]
    )
    lead_time_rows = [("Lamp", 2), ("Lamp", 1), ("Wire", -3)]
    lead_times_df = make.table("product_type string, lead_weeks int", lead_time_rows)
    plan = plan_releases(
        make.orders(orders), make.deliveries(deliveries), bom_df, lead_times_df
    )
    releases_df, excluded_df, quarantine_df = write_releases(plan, str(tmp_path))
    assert collect_sorted_rows(releases_df) == [
        (None, "Lamp", week_label(2), 5, 3, "2025-W52", False),
        (None, "Lamp", week_label(6), 2, 2, week_label(4), False),
        (None, "Wire", "2025-W52", 6, 6, "2025-W52", True),
        (None, "Wire", week_label(4), 4, 0, week_label(4), True),
    ]
    assert collect_sorted_rows(excluded_df) == [("Knot", 7)]
    assert collect_sorted_rows(quarantine_df, "feed", "reasons") == [
        ("demand", "no_positive_quantity,no_date")
    ]


def reference_releases(connection):
    def get_weekly_totals(table):
        totals = defaultdict(Counter)
        for product, site, day, quantity in connection.sql(
            f"""SELECT product_type, site, day, quantity
                FROM {table} JOIN ({load_spec_sql("spelled_dates")}) USING (delivery_date)
                WHERE product_type IS NOT NULL AND quantity > 0"""
        ).fetchall():
            totals[product][day - timedelta(days=day.weekday()), site] += quantity
        return totals

    gross = get_weekly_totals("demand_orders")
    delivered = get_weekly_totals("supply_deliveries")
    levels = connection.sql(load_spec_sql("bom_build_levels")).fetchall()
    blocked = {product for product, level, _ in levels if level is None}
    max_lead_time_sql = "SELECT product_type, greatest(max(lead_weeks), 0) FROM product_lead_times GROUP BY 1"
    lead_weeks = Counter(dict(connection.sql(max_lead_time_sql).fetchall()))
    children = defaultdict(list)
    sorter = TopologicalSorter(dict.fromkeys(gross, ()))
    bom_edges = connection.sql("FROM bill_of_materials WHERE units_per > 0").fetchall()
    for parent, child, units in bom_edges:
        if parent not in blocked:
            children[parent].append((child, units))
            sorter.add(child, parent)
    for product in (
        product for product in sorter.static_order() if product not in blocked
    ):
        stock = Counter()
        for week_start, site in sorted(
            gross[product] + delivered[product], key=lambda week_site: week_site[0]
        ):
            required = gross[product][week_start, site]
            balance = stock[site] + delivered[product][week_start, site] - required
            stock[site], planned = max(balance, 0), max(-balance, 0)
            release_date = week_start - timedelta(weeks=lead_weeks[product])
            for child, units in children[product]:
                gross[child][release_date, site] += planned * units
            if required:
                due_week = f"{week_start:%G-W%V}"
                release_week = f"{release_date:%G-W%V}"
                yield site, product, due_week, required, planned, release_week, not children[
                    product
                ]


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_query_matches_reference_implementation(spark, samples, tmp_path, tables):
    is_sample = tables == "sample"
    folder = (
        str(samples / "sf0.01")
        if is_sample
        else write_tables(tmp_path, **generate_edge_case_tables(1))
    )
    releases = collect_sorted_rows(QUERIES["planned_order_releases"](spark, folder))
    assert releases
    assert_same_rows(releases, reference_releases(connect(folder)))
