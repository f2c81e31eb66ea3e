"""Test the weekly plan and its output files against worked examples."""

import csv
from datetime import date, datetime

import pytest

from tests.building import make_planning_record, week_label
from tests.comparing import collect_sorted_rows
from tierfill import Lookahead, Recipe
from tierfill.plans import curves
from tierfill.plans.planning import jobs, reports, transactions

ALL_LABEL_RECORDS = [
    make_planning_record(product, units, due_week)
    for product, series in {
        "A": (30, 10, 20),
        "B": (30, 10, 5),
        "C": (10, 20, 30),
    }.items()
    for due_week, units in enumerate(series, start=1)
]


def collect_weekly_values(df, column):
    return [value for _, value in collect_sorted_rows(df, "week", column)]


@pytest.mark.parametrize(
    ("demand", "overlap", "shifted"),
    [
        ({1: 10, 2: 20, 3: 30}, [30, 50, 30], [30, 30, 0]),
        ({1: 10}, [10], [10]),
        ({1: 10, 5: 20}, [30, 20], [30, 0]),
    ],
)
def test_computes_targets_for_each_lookahead_mode(make, demand, overlap, shifted):
    weekly = make.table(
        "week string, demand long",
        [(week_label(week), units) for week, units in demand.items()],
    )
    assert (
        collect_weekly_values(curves.with_target(weekly, Lookahead.OVERLAP), "target")
        == overlap
    )
    assert (
        collect_weekly_values(curves.with_target(weekly, Lookahead.SHIFTED), "target")
        == shifted
    )


@pytest.mark.parametrize(
    ("components", "commit", "constraint"),
    [(("B",), 8, "Supply A"), (("A", "B", "D"), 3, "Supply C")],
)
def test_supports_any_number_of_components(make, components, commit, constraint):
    recipe = Recipe(components, "C")
    records = make.records(
        [
            make_planning_record("A", 9),
            make_planning_record("B", 8),
            make_planning_record("D", 3),
            make_planning_record("C", 10),
        ]
    )
    summary = reports.weekly_summary(reports.build_weekly_plan(records, recipe), recipe)
    assert collect_sorted_rows(summary, "commit_cum", "primary_constraint") == [
        (commit, constraint)
    ]


def test_component_labels_after_z_use_two_letters(make):
    recipe = Recipe(tuple(f"P{i}" for i in range(28)), "C")
    records = make.records(
        [
            *(make_planning_record(f"P{i}", 40 - i) for i in range(28)),
            make_planning_record("C", 50),
        ]
    )
    summary = reports.weekly_summary(reports.build_weekly_plan(records, recipe), recipe)
    assert collect_sorted_rows(summary, "supply_aa", "primary_constraint") == [
        (14, "Supply AB")
    ]


def test_delivery_date_accepts_strings_dates_and_timestamps(make):
    expected_date = date(2026, 1, 2)
    raw_dates = [
        "2026-01-02",
        "1/2/26",
        "2026-01-02 23:59",
        expected_date,
        datetime(2026, 1, 2, 8),
        "TBD",
    ]
    records = make.records(
        [make_planning_record("A", 1, delivery_date=value) for value in raw_dates]
    )
    assert (
        collect_sorted_rows(transactions.normalize(records), "delivery_date")
        == [(expected_date,)] * 5
    )

    rows = [("supply", text, 1.0) for text in ("2026-01-02", "1/2/26", "2/30/26")]
    string_dates_df = make.table(
        "feed string, delivery_date string, quantity double", rows
    )
    assert (
        collect_sorted_rows(transactions.normalize(string_dates_df), "delivery_date")
        == [(expected_date,)] * 2
    )
    assert collect_sorted_rows(transactions.get_invalid_records(string_dates_df)) == [
        ("null_date", "supply", "2/30/26", 1.0)
    ]


def test_matrices_support_more_weeks_than_spreadsheet_column_limit(make, tmp_path):
    records = make.records(
        [
            make_planning_record('A, "1"', due_week, due_week)
            for due_week in range(1, 17_001)
        ]
    )
    cells = jobs.write_matrices(records, str(tmp_path), Recipe(('A, "1"',), "C"))
    supplies = collect_sorted_rows(
        cells.filter(cells.metric == 'A, "1"_Supply(Act)'), "week", "cell"
    )
    assert [cell for _, cell in supplies] == list(map(str, range(1, 17_001)))


def test_matrices_have_metrics_as_rows_and_weeks_as_columns(make, tmp_path):
    jobs.write_matrices(make.records(ALL_LABEL_RECORDS), str(tmp_path))

    def read_csv_rows(name):
        (part_file,) = (tmp_path / name).glob("v*/part-*")
        return list(csv.reader(part_file.read_text().splitlines()))

    assert read_csv_rows("Component Commit Summary.csv") == [
        ["Component A Analysis", "2026-W01", "2026-W02", "2026-W03"],
        ["Target (Cum Demand Prior)", "30", "60", "60"],
        ["Supply A (Cumulative)", "30", "40", "60"],
        ["Supply A Standing (Net)", "0", "-20", "0"],
    ]
    summary = read_csv_rows("Summary.csv")
    assert (len(summary), summary[0][0]) == (10, "Metric")
    assert summary[-1] == ["Primary Constraint", "-", "Supply A", "Supply B"]


def test_each_feed_is_written_typed_and_sorted(spark, make, tmp_path):
    new_year = datetime(2027, 1, 1, 23, 59)
    records = [
        make_planning_record("B", -7.9, delivery_date=new_year),
        make_planning_record(None, 7.9),
        make_planning_record("B", 0.2),
    ]
    jobs.write_transactions(
        make.records([*records, make_planning_record("C", 1)]), str(tmp_path)
    )

    supply = spark.read.parquet(f"{tmp_path}/supply").drop("feed", "site")
    assert list(map(tuple, supply.collect())) == [
        ("2026-W01", date(2025, 12, 29), "B", 0, 1),
        ("2026-W01", date(2025, 12, 29), None, 7, 2),
        ("2026-W53", date(2027, 1, 1), "B", -7, 3),
    ]
    assert spark.read.parquet(f"{tmp_path}/demand").count() == 1
