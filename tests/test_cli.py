"""End-to-end tests for the CLI commands."""

from pathlib import Path

import pytest

from tests.awkward import write_tables
from tests.building import (
    make_change_event,
    delivery,
    listing,
    order,
    make_planning_record,
)
from tests.comparing import collect_sorted_rows
from tierfill.catalog import QUERIES
from tierfill.cli import main
from tierfill.plans.allocation.jobs import REPORT_FILE

RULE_ARGS = "--components P Q --product Box --fallback-priority 0 --fallback-segment Trial".split()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    box_fields = {"product_type": "Box", "site": "N"}
    tables_dir = write_tables(
        tmp_path_factory.mktemp("tables"),
        demand_orders=[
            order("a", 4, "X", **box_fields),
            order("b", 4, "New", **box_fields),
            order("c", -1),
        ],
        supply_deliveries=[delivery("P", 9, site="N"), delivery("Q", 6, site="N")],
        customer_tiers=[listing("X", 1)],
        planning_records=[make_planning_record("P", 3), make_planning_record("C", 5)],
        order_changes=[make_change_event(1, 1, "cancel", order("b", None, "New"))],
        bill_of_materials=[{"parent_type": "Box", "child_type": "P", "units_per": 2}],
    )
    return ["--tables", tables_dir]


def collect_segment_allocations(report):
    return [
        tuple(map(str, row))
        for row in collect_sorted_rows(report, "market_segment", "allocated_qty")
    ]


@pytest.mark.parametrize(
    ("command", "table", "column", "expected"),
    [
        ("plan --components P", "weekly_summary", "backlog", [-2]),
        ("plan --by-site", "site_weekly_summary", "backlog", [-5]),
        ("screen", "quarantine", "order_id", ["c"]),
        (f"refresh {' '.join(RULE_ARGS)}", "report", "allocated_qty", [4]),
        ("explode-bill", "flattened_bill", "units_needed", [2]),
        ("releases", "left_out", "ordered", []),
        ("stream order-intake", "accepted", "priority", [1, 99]),
        ("query tier_members", "tier_members", "customer_name", ["New", "X"]),
    ],
)
def test_command_writes_expected_table(
    spark, tables, tmp_path, command, table, column, expected
):
    main([*command.split(), *tables, "--output", str(tmp_path)])
    output_df = spark.read.parquet(f"{tmp_path}/{table}", recursiveFileLookup=True)
    assert collect_sorted_rows(output_df, column) == list(zip(expected))


def test_unarchive_restores_retired_snapshot(spark, tables, tmp_path, capsys):
    drop_dir = f"{tmp_path}/drop"
    archive_dir = f"{tmp_path}/archive"
    filename = "demand_data_20251229_000000.csv"
    main(["publish", *tables, "--output", drop_dir, "--keep", "0"])
    published_rows = collect_sorted_rows(
        spark.read.csv(f"{drop_dir}/{filename}", header=True)
    )
    main(
        [
            "archive",
            "--drop-folder",
            drop_dir,
            "--output",
            archive_dir,
            "--retire-all-but",
            "0",
        ]
    )
    assert not Path(drop_dir, filename).exists()
    main(["unarchive", filename, "--archive", archive_dir, "--output", drop_dir])
    assert (
        collect_sorted_rows(spark.read.csv(f"{drop_dir}/{filename}", header=True))
        == published_rows
    )

    main(["versions", archive_dir, "--expired", "0"])
    main(["versions", archive_dir])
    assert (
        len(capsys.readouterr().out.splitlines())
        == len(list(Path(archive_dir).glob("*/v*")))
        == 5
    )


def test_restored_archive_can_be_backfilled(spark, samples, tmp_path):
    main(
        [
            "restore",
            "--tables",
            str(samples / "sf0.001"),
            "--output",
            f"{tmp_path}/drop",
        ]
    )
    main(["backfill", "--drop-folder", f"{tmp_path}/drop", "--output", str(tmp_path)])
    assert (
        spark.read.parquet(f"{tmp_path}/history")
        .select("demand_file")
        .distinct()
        .count()
        > 1
    )


def test_invalid_input_exits_with_error_message(tables, tmp_path):
    with pytest.raises(SystemExit, match=r"supply_data_\*\.csv"):
        main(
            [
                "allocate-folder",
                "--drop-folder",
                str(tmp_path),
                "--output",
                str(tmp_path),
            ]
        )
    with pytest.raises(SystemExit, match="negative_quantity"):
        main(["screen", "--strict", *tables, "--output", str(tmp_path)])


def test_every_query_is_listed_and_documented(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"### {name}\n" not in guide] == []
