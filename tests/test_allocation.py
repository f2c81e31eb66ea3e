"""Test the allocation rules against worked examples and a reference implementation."""

import csv
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.building import delivery, make_kit_deliveries, listing, order, week_label
from tests.comparing import sort_rows, collect_sorted_rows
from tierfill import Allocation, FallbackTier, Recipe
from tierfill.plans.allocation import jobs, policies, service, tiers
from tierfill.plans.allocation.engine import REPORT_SCHEMA
from tierfill.plans.allocation.sequence import FIFO_SORT_KEYS
from tierfill.plans.allocation.waterfall import Waterfall
from tierfill.plans.quality.screening import BadRowsError, validate_and_quarantine
from tierfill.sources.sinks import read_csv

MASTER = [
    *(listing(name, 1) for name in ("X", "X2", "X3", "Twice")),
    *(listing(name, 2) for name in ("Y", "Z", "Twice")),
]

# Each case holds deliveries, orders, and the expected (order_id, allocated_qty, status) rows.
CASES = {
    "tiers, sharing and an unlisted customer": (
        make_kit_deliveries(100),
        [
            order("a", 40),
            order("b", 30, "Y"),
            order("c", 20, "Y", due=2),
            order("d", 25, "Z"),
            order("e", 10, "Unlisted"),
        ],
        [
            ("a", 40, "Full"),
            ("b", 30, "Full"),
            ("c", 10, "Partial"),
            ("d", 20, "Partial"),
            ("e", 0, "Unfulfilled"),
        ],
    ),
    "late supply counts": (
        make_kit_deliveries(10, due=9),
        [order("a", 10)],
        [("a", 10, "Full")],
    ),
    "the rate is a double": (
        make_kit_deliveries(15),
        [order("a", 22)],
        [("a", 14, "Partial")],
    ),
    "a stranded unit is not handed on": (
        make_kit_deliveries(10),
        [
            order("a", 10),
            order("b", 10, "X2"),
            order("c", 10, "X3"),
            order("d", 10, "Y"),
        ],
        [
            ("a", 3, "Partial"),
            ("b", 3, "Partial"),
            ("c", 3, "Partial"),
            ("d", 0, "Unfulfilled"),
        ],
    ),
    "the id decides before the date": (
        make_kit_deliveries(10),
        [
            order("b", 10, delivery_date="2025-12-29"),
            order("a", 10, delivery_date="2026-01-02"),
        ],
        [("a", 10, "Full"), ("b", 0, "Unfulfilled")],
    ),
    "a missing id comes last": (
        make_kit_deliveries(10),
        [order(None, 10), order("z", 10)],
        [(None, 0, "Unfulfilled"), ("z", 10, "Full")],
    ),
    "other products claim supply but raise no target": (
        make_kit_deliveries(100),
        [order("a", 10), order("b", 30, product_type="Module")],
        [("a", 10, "Full"), ("b", 0, "Unfulfilled")],
    ),
    "demand after the first week counts twice in the target": (
        make_kit_deliveries(100),
        [order("a", 10, due=2), order("b", 30, due=2, product_type="Module")],
        [("a", 10, "Full"), ("b", 10, "Partial")],
    ),
    "an order for nothing is full": ([], [order("a", 0)], [("a", 0, "Full")]),
    "two listings claim twice": (
        make_kit_deliveries(100),
        [order("a", 10, "Twice")],
        [("a", 10, "Full")] * 2,
    ),
    "one component builds nothing": (
        [delivery("Subcomponent_1", 100)],
        [order("a", 10)],
        [("a", 0, "Unfulfilled")],
    ),
    "a pool beyond the doubles' precision loses its last unit": (
        make_kit_deliveries(2**60),
        [order("a", 2**53 + 1)],
        [("a", 2**53, "Partial")],
    ),
}


@pytest.fixture(scope="module")
def solved_cases(make):
    """Allocate all cases in one job, using a separate site for each."""
    deliveries = [
        {**row, "site": name} for name, case in CASES.items() for row in case[0]
    ]
    orders = [{**row, "site": name} for name, case in CASES.items() for row in case[1]]
    report = Allocation(
        *make.inputs(orders, deliveries, MASTER), keys=["site"]
    ).report()
    return collect_sorted_rows(report, "site", "order_id", "allocated_qty", "status")


@pytest.mark.parametrize("name", CASES)
def test_worked_example(solved_cases, name):
    assert [row[1:] for row in solved_cases if row[0] == name] == CASES[name][2]


def reference_allocation(orders: list[dict], deliveries: list[dict]) -> list[tuple]:
    """Allocate a single plan in pure Python, one unit at a time."""
    claims = [
        {**row, **entry}
        for row in orders
        for entry in [m for m in MASTER if m["customer_name"] == row["customer_name"]]
        or [listing(row["customer_name"], 99, "Unknown")]
    ]
    claims.sort(key=lambda claim: [claim[column] for column in FIFO_SORT_KEYS])
    unit_claims = [
        i for i, claim in enumerate(claims) for _ in range(claim["quantity"])
    ]
    first_week = min(row["week"] for row in orders + deliveries)
    limits = Counter(Subcomponent_1=0, Subcomponent_2=0, target=0)
    for row in deliveries:
        limits[row["product_type"]] += row["quantity"]
    for i in unit_claims:
        if claims[i]["product_type"] == "Advanced_Chip":
            limits["target"] += 1 if claims[i]["week"] == first_week else 2
    requested_priorities = sorted(claims[i]["priority"] for i in unit_claims)
    granted_priorities = requested_priorities[: min(limits.values())]
    accounts = [
        (claims[i]["priority"], claims[i]["customer_name"]) for i in unit_claims
    ]
    allocated = Counter()
    for position, (i, account) in enumerate(zip(unit_claims, accounts)):
        fill_rate = granted_priorities.count(account[0]) / requested_priorities.count(
            account[0]
        )
        allocated[i] += (
            accounts[: position + 1].count(account)
            <= accounts.count(account) * fill_rate
        )
    columns = ("site", "priority", "customer_name", "week", "order_id", "quantity")
    return [(*map(claim.get, columns), allocated[i]) for i, claim in enumerate(claims)]


@pytest.mark.usefixtures("tiny_tasks")
def test_random_plans_match_reference_allocation(make):
    rng = random.Random(1)
    orders, deliveries, expected = [], [], []
    for site in map(str, range(200)):
        site_orders = [
            order(
                rng.choice("abc"),
                rng.randrange(12),
                rng.choice(
                    ["X", "X2", "Y", "Y", "Y", "Y", "Y", "Z", "Twice", "Unlisted"]
                ),
                due=rng.randint(1, 3),
                delivery_date=rng.choice(["1/5/26", "2026-01-02"]),
                product_type=rng.choice(["Advanced_Chip", "Advanced_Chip", "Module"]),
                site=site,
            )
            for _ in range(rng.randint(1, 15))
        ]
        site_deliveries = [
            delivery(
                f"Subcomponent_{rng.randint(1, 2)}", rng.randrange(30), due, site=site
            )
            for due in rng.choices([1, 2, 3], k=rng.randrange(7))
        ]
        expected += reference_allocation(site_orders, site_deliveries)
        orders += site_orders
        deliveries += site_deliveries
    report = Allocation(
        *make.inputs(orders, deliveries, MASTER), keys=["site"]
    ).report()
    columns = (
        "site",
        "priority",
        "customer_name",
        "week",
        "order_id",
        "quantity",
        "allocated_qty",
    )
    assert collect_sorted_rows(report, *columns) == sort_rows(expected)


@pytest.mark.usefixtures("tiny_tasks")
def test_supply_exhausted_partway_through_duplicate_orders(make):
    orders = [order("a", 3, due=2)] * 300 + [order("z", 100), order("a", 24, due=3)]
    allocation = Allocation(*make.inputs(orders, make_kit_deliveries(512), MASTER))
    assert allocation.hot_customers
    assert Counter(
        collect_sorted_rows(allocation.report(), "week", "allocated_qty")
    ) == {
        (week_label(1), 100): 1,
        (week_label(2), 3): 137,
        (week_label(2), 1): 1,
        (week_label(2), 0): 162,
        (week_label(3), 0): 1,
    }


def test_recipe_and_fallback_tier_are_configurable(make):
    deliveries = [delivery("P", 9), delivery("Q", 8), delivery("R", 6)]
    orders = [
        order("a", 4, "X", product_type="Box"),
        order("b", 4, "New", product_type="Box"),
    ]
    rules = Recipe(("P", "Q", "R"), "Box"), FallbackTier(0, "Trial")
    report = Allocation(*make.inputs(orders, deliveries, MASTER), *rules).report()
    assert collect_sorted_rows(
        report, "priority", "market_segment", "allocated_qty"
    ) == [
        (0, "Trial", 4),
        (1, "Retail", 2),
    ]


@pytest.mark.parametrize("components", [(), ("P", "P")])
def test_recipe_rejects_empty_or_duplicate_components(components):
    with pytest.raises(ValueError):
        Recipe(components, "Box")


def test_clawback_reduces_allocations_but_not_shipments(make):
    orders = [order("a", 10, "Y"), order("b", 10, "X", due=2)]
    waterfall = Waterfall(
        Allocation(*make.inputs(orders, make_kit_deliveries(10), MASTER))
    )
    allocated = collect_sorted_rows(
        waterfall.tier_curves(), "priority", "week", "allocated_cum"
    )
    shipped = collect_sorted_rows(
        waterfall.shipments(), "priority", "week", "shipped_cum"
    )
    assert [row[2] for row in allocated] == [0, 10, 10, 0]
    assert [row[2] for row in shipped] == [0, 0, 10, 10]


VIEWS = {
    "shipments": lambda allocation: Waterfall(allocation).shipments(),
    "clawbacks": lambda allocation: Waterfall(allocation).pool_clawbacks(),
    "first come": policies.first_come_comparison,
    "backlog ages": service.backlog_aging,
}


@pytest.mark.parametrize("name", VIEWS)
def test_site_results_are_independent_of_other_sites(make, name):
    orders = [order("a", 10, "Y"), order("b", 7, "Z", due=2), order("c", 9, "X", due=4)]
    other_orders = [
        order("a", 50, "Y", due=3, site="N"),
        order("d", 5, "Unlisted", site="N"),
    ]
    single_site = Allocation(*make.inputs(orders, make_kit_deliveries(12), MASTER))
    multi_site_inputs = make.inputs(
        orders + other_orders,
        make_kit_deliveries(12) + make_kit_deliveries(40, due=9, site="N"),
        MASTER,
    )
    site_df = VIEWS[name](Allocation(*multi_site_inputs, keys=["site"])).filter(
        "site IS NULL"
    )
    assert (
        collect_sorted_rows(site_df.drop("site"))
        == collect_sorted_rows(VIEWS[name](single_site))
        != []
    )


def test_filters_orders_by_customer_and_fallback_tier(make):
    orders = make.orders(
        [order("a", 1, "Y"), order("b", 1, "Z"), order("c", 1, "Unlisted")]
    )
    master = make.master(MASTER)
    assert collect_sorted_rows(
        tiers.filter_orders_by_tier(orders, master, 2, "Z"), "order_id"
    ) == [("b",)]
    assert collect_sorted_rows(
        tiers.filter_orders_by_tier(orders, master, 99), "order_id"
    ) == [("c",)]


def test_report_is_sorted_and_invalid_rows_are_quarantined(
    spark, make, tmp_path, tiny_tasks
):
    valid_orders = [
        order(order_id, 1, customer, due)
        for due in (3, 1, 2)
        for customer in "ZYX"
        for order_id in "ba"
    ]
    invalid_orders = [order("n", None, None), order("m", -1, due=None)]
    inputs = make.inputs(
        valid_orders + invalid_orders,
        [*make_kit_deliveries(5), delivery("Subcomponent_1", -5)],
        MASTER,
    )
    jobs.allocate(*inputs, f"{tmp_path}/report.csv", f"{tmp_path}/quarantine")

    part_files = sorted((tmp_path / "report.csv").glob("part-*"))
    rows = [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    sort_keys = [[row[column] for column in jobs.REPORT_SORT_KEYS] for row in rows]
    assert len(part_files) > 1 and list(rows[0]) == REPORT_SCHEMA.names
    assert len(sort_keys) == len(valid_orders) and sort_keys == sorted(sort_keys)
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"), "fact", "reasons"
    ) == [
        ("demand", "null_customer,null_quantity"),
        ("demand", "null_week,negative_quantity"),
        ("supply", "negative_quantity"),
    ]


def test_failed_run_preserves_previous_report(spark, make, tmp_path):
    orders, deliveries, master = make.inputs(
        [order("a", 4)], make_kit_deliveries(9), MASTER
    )
    paths = f"{tmp_path}/report.csv", f"{tmp_path}/quarantine"
    previous_rows = collect_sorted_rows(
        jobs.allocate(orders, deliveries, master, *paths)
    )
    failing_orders = orders.withColumn(
        "order_id", F.raise_error("stopped").cast("string")
    )
    with pytest.raises(Exception, match="stopped"):
        jobs.allocate(failing_orders, deliveries, master, *paths)
    assert (
        collect_sorted_rows(read_csv(spark, paths[0], REPORT_SCHEMA)) == previous_rows
    )


def test_rerun_overwrites_only_selected_sites(make, tmp_path):
    def run_allocation(supply, sites_with_orders, sites=None):
        orders = [order("a", 8, site=site) for site in sites_with_orders]
        deliveries = [
            row
            for site in sites_with_orders
            for row in make_kit_deliveries(supply, site=site)
        ]
        report = jobs.allocate_sites(
            *make.inputs(orders, deliveries, MASTER), str(tmp_path), sites
        )
        return collect_sorted_rows(report, "site", "allocated_qty")

    assert run_allocation(2, [None, "", "N", "S"]) == [
        (None, 2),
        ("", 2),
        ("N", 2),
        ("S", 2),
    ]
    assert run_allocation(4, [None, "", "N"], sites=[None, "S"]) == [
        (None, 4),
        ("", 2),
        ("N", 2),
    ]


def test_validation_quarantines_invalid_rows_or_raises_in_strict_mode(make, tmp_path):
    orders = make.orders([order("a", 0, ""), order("b", None), order("b", None)])
    deliveries = make.deliveries([delivery(None, 1), delivery("P", 1, due=None)])
    assert [
        df.count()
        for df in validate_and_quarantine(orders, deliveries, f"{tmp_path}/lax")
    ] == [1, 1, 3]
    with pytest.raises(BadRowsError, match="null_quantity"):
        validate_and_quarantine(orders, deliveries, f"{tmp_path}/strict", strict=True)
    assert not (tmp_path / "strict").exists()
    validated = validate_and_quarantine(
        orders.limit(1), deliveries.limit(1), f"{tmp_path}/strict", strict=True
    )
    assert validated.quarantine.isEmpty()
