"""Tests for file selection, loading, publishing and backfilling with on-disk drop folders.

All extracts, including their malformed lines, are synthetic.
"""

from datetime import date

import pytest

from tests.awkward import generate_edge_case_tables, write_tables
from tests.building import write_extract_file, listing, order
from tests.comparing import collect_sorted_rows
from tierfill import Allocation, DropFolder, Tables
from tierfill.plans.snapshots import history, loading
from tierfill.plans.snapshots.publishing import publish, write_snapshot
from tierfill.sources.archive import ExtractArchive
from tierfill.sources.extracts import DEMAND, KINDS, MASTER, SUPPLY


def supply_lines(units):
    return [f"2026-W01,1/1/26,Subcomponent_{i},{units}" for i in (1, 2)]


def demand_line(order_id, units):
    return f'2026-W01,2026-01-01,{order_id},"X, ""Inc.""",Advanced_Chip,{units}'


def test_selects_most_recently_modified_usable_file(spark, tmp_path):
    write_extract_file(tmp_path, SUPPLY, "1", hour=5)
    write_extract_file(tmp_path, SUPPLY, "2", hour=5)
    write_extract_file(tmp_path, SUPPLY, "3", hour=4)
    write_extract_file(tmp_path, SUPPLY, "4", hour=9).with_suffix(
        ".csv.writing"
    ).touch()
    write_extract_file(tmp_path, SUPPLY, "5").write_text("week,qty\n")
    write_extract_file(tmp_path, SUPPLY, "6").write_text("")
    write_extract_file(tmp_path / "supply_data_7.csv", SUPPLY, "part", hour=9)

    source = DropFolder(spark, str(tmp_path))
    assert [file.name[12] for file in source.usable(SUPPLY)] == ["3", "1", "2"]
    with pytest.raises(FileNotFoundError, match=r"demand_data_\*\.csv"):
        source.latest(DEMAND)
    with pytest.raises(ValueError, match="supply_data_5.csv"):
        source.records(SUPPLY, [source.named("supply_data_5.csv")])

    (tmp_path / "supply_data_7.csv" / "_SUCCESS").touch()
    assert DropFolder(spark, str(tmp_path)).latest(SUPPLY).name == "supply_data_7.csv"


def test_only_first_line_is_header_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 200)
    write_extract_file(
        tmp_path / "in", SUPPLY, "1", *[SUPPLY.header, "", *supply_lines(1)] * 10
    )
    audit_df = loading.audit_extracts(
        DropFolder(spark, f"{tmp_path}/in"), f"{tmp_path}/malformed"
    )
    assert collect_sorted_rows(audit_df) == [
        ("supply_data_1.csv", "supply", True, 40, 10, 20, 10)
    ]
    quarantined = collect_sorted_rows(spark.read.parquet(f"{tmp_path}/malformed"))
    assert quarantined == [("supply_data_1.csv", SUPPLY.header)] * 10


def test_reload_overwrites_only_selected_snapshot(spark, tmp_path):
    folder = tmp_path / "in"
    output = f"{tmp_path}/out"
    write_extract_file(folder, SUPPLY, "1", "w,2026-01-02,P,1")
    write_extract_file(folder, SUPPLY, "2", "w,TBD,P,2", "w,1/2/26,P,12 pcs")
    loading.load_snapshots(DropFolder(spark, str(folder)), SUPPLY, output)
    malformed_df = spark.read.parquet(f"{output}/malformed_lines")
    assert collect_sorted_rows(malformed_df, "line_text") == [("w,1/2/26,P,12 pcs",)]

    (folder / "supply_data_2.csv").write_bytes(
        f"{SUPPLY.header}\r\n,,,3\r\nw,1/3/26,P,4".encode()
    )
    source = DropFolder(spark, str(folder))
    snapshots_df = loading.load_snapshots(
        source, SUPPLY, output, [source.named("supply_data_2.csv")]
    )
    assert collect_sorted_rows(snapshots_df, "quantity", "delivery_date") == [
        (1, date(2026, 1, 2)),
        (3, None),
        (4, date(2026, 1, 3)),
    ]
    assert (
        spark.read.schema(malformed_df.schema)
        .parquet(f"{output}/malformed_lines")
        .isEmpty()
    )


def test_archive_restore_preserves_files_and_lines(spark, tmp_path):
    tables = generate_edge_case_tables(4)
    archive = ExtractArchive(Tables(spark, write_tables(tmp_path / "tables", **tables)))
    restored = archive.restore(f"{tmp_path}/restored", lines_per_part=30)
    usable_files = [file for kind in KINDS for file in archive.newest_first(kind)]
    assert [
        file for kind in KINDS for file in restored.newest_first(kind)
    ] == usable_files
    for name, kind, is_usable in collect_sorted_rows(
        archive.listing, "file_name", "kind", "usable"
    ):
        file = archive.named(name)
        assert (kind, is_usable) == (file.kind and file.kind.name, file.usable)
    assert collect_sorted_rows(restored.lines(usable_files)) == collect_sorted_rows(
        archive.lines(usable_files)
    )
    part_files = sorted((tmp_path / "restored" / MASTER.pattern).glob("part-*"))
    assert len(part_files) > 1
    written_lines = [
        line
        for part in part_files
        for line in part.read_bytes().decode().split("\n")[1:-1]
    ]
    master_id = tables["extract_files"][-1]["file_id"]
    assert written_lines == [
        x["line_text"] for x in tables["extract_lines"] if x["file_id"] == master_id
    ]


def test_archive_pagination_handles_timestamp_ties(
    spark, tmp_path, monkeypatch, configure
):
    configure("spark.sql.session.timeZone", "+05:45")
    archive = ExtractArchive(
        Tables(spark, write_tables(tmp_path, **generate_edge_case_tables(4)))
    )
    single_page_runs = list(history.iter_runs(archive))
    monkeypatch.setattr("tierfill.operators.fetching.PAGE_ROWS", 1)
    assert (
        len(single_page_runs) > 1
        and list(history.iter_runs(archive)) == single_page_runs
    )


def test_archive_selection_and_audit_handle_over_a_million_files(spark, tmp_path):
    num_files = 1_000_001
    spark.range(num_files).selectExpr(
        "id AS file_id",
        "concat('supply_data_', id, '.csv') AS file_name",
        "timestampadd(SECOND, id DIV 2, TIMESTAMP_NTZ '2026-01-01') AS modified_at",
        "id < 1000000 AS finished",
        f"'{SUPPLY.header}' AS header_line",
    ).write.parquet(f"{tmp_path}/listing")
    lines = [{"file_id": 999_999, "line_id": 1, "line_text": "w,1/2/26,P,7"}]
    folder = write_tables(tmp_path / "tables", extract_lines=lines)
    archive = ExtractArchive(
        Tables(spark, folder, {"extract_files": f"{tmp_path}/listing"})
    )

    latest_files_df = loading.get_latest_files_with_line_counts(archive).drop(
        "modified_at"
    )
    assert collect_sorted_rows(latest_files_df) == [
        ("supply", "supply_data_999999.csv", num_files - 1, 1)
    ]
    assert not archive.named("supply_data_1000000.csv").usable
    assert collect_sorted_rows(archive.records(SUPPLY), "quantity") == [(7,)]
    audit_df = loading.audit_extracts(archive, f"{tmp_path}/malformed")
    assert collect_sorted_rows(audit_df.selectExpr("count(*)", "sum(good_lines)")) == [
        (num_files, 1)
    ]


def test_failed_publish_does_not_expose_partial_snapshot(spark, make, tmp_path):
    orders_df, deliveries_df, master_df = make.inputs([order("a", 1)], [], [])
    failing_df = orders_df.repartition(1).selectExpr(
        "* EXCEPT (order_id)", "string(raise_error('stopped')) AS order_id"
    )
    with pytest.raises(Exception, match="stopped"):
        publish(failing_df, deliveries_df, master_df, str(tmp_path))
    assert all(
        file.kind is not DEMAND for file in DropFolder(spark, str(tmp_path)).files
    )


def test_backfill_recomputes_only_incomplete_or_requested_runs(spark, tmp_path):
    folder = tmp_path / "in"
    table_path = tmp_path / "history"
    write_extract_file(folder, DEMAND, "early", demand_line("too early", 8), hour=0)
    write_extract_file(folder, DEMAND, "empty", hour=1)
    for hour, suffix in enumerate("abc", start=1):
        write_extract_file(folder, DEMAND, suffix, demand_line(suffix, 8), hour=hour)

    def run_backfill(supply_units, **options):
        write_extract_file(folder, SUPPLY, "1", *supply_lines(supply_units), hour=1)
        reports_df = history.backfill(
            DropFolder(spark, str(folder)), str(table_path), **options
        )
        return collect_sorted_rows(reports_df, "order_id", "allocated_qty")

    assert run_backfill(2, runs_per_job=3) == [("a", 2), ("b", 2), ("c", 2)]
    assert (table_path / "demand_file_key=demand_data_empty.csv" / "_SUCCESS").exists()
    (table_path / "demand_file_key=demand_data_b.csv" / "_SUCCESS").unlink()
    assert run_backfill(4, redo=["demand_data_c.csv"]) == [("a", 2), ("b", 4), ("c", 4)]


def test_backfill_recomputes_run_when_any_input_changes(spark, tmp_path):
    folder = tmp_path / "in"

    def run_backfill():
        reports_df = history.backfill(
            DropFolder(spark, str(folder)), f"{tmp_path}/history"
        )
        return collect_sorted_rows(
            history.aggregate_run_totals(reports_df),
            "supply_file",
            "priority",
            "allocated",
        )

    write_extract_file(folder, SUPPLY, "1", *supply_lines(2), hour=0)
    write_extract_file(folder, DEMAND, "1", "2026-W01,,a,X,Advanced_Chip,8", hour=2)
    write_extract_file(folder, SUPPLY, "3", *supply_lines(8), hour=3)
    assert run_backfill() == [("supply_data_1.csv", 99, 2)]
    write_extract_file(folder, SUPPLY, "2", *supply_lines(4), hour=1)
    assert run_backfill() == [("supply_data_2.csv", 99, 4)]
    write_extract_file(folder, DEMAND, "1", "2026-W01,,a,X,Advanced_Chip,8", hour=4)
    assert run_backfill() == [("supply_data_3.csv", 99, 8)]
    write_extract_file(folder, MASTER, "", "X,1,Retail")
    assert run_backfill() == [("supply_data_3.csv", 1, 8)]


def test_master_remains_usable_after_interrupted_overwrite(
    spark, make, tmp_path, monkeypatch, stop_between_renames
):
    def publish_priority(priority):
        write_snapshot(make.master([listing("X", priority)]), str(tmp_path), MASTER)

    def read_priorities():
        source = DropFolder(spark, str(tmp_path))
        return collect_sorted_rows(
            source.records(MASTER, source.usable(MASTER)), "priority"
        )

    publish_priority(1)
    stop_between_renames()
    for priority in (2, 3):
        with pytest.raises(OSError, match="stopped"):
            publish_priority(priority)
        assert read_priorities() == [(1,)]
    monkeypatch.undo()
    publish_priority(4)
    assert read_priorities() == [(4,)]
    (tmp_path / MASTER.pattern).rename(tmp_path / "withdrawn")
    assert read_priorities() == []


def test_long_header_is_not_counted_as_data(spark, tmp_path):
    write_extract_file(tmp_path / "in", SUPPLY, "1").write_text(
        "column," * 3000 + "\nline\n"
    )
    audit_df = loading.audit_extracts(
        DropFolder(spark, f"{tmp_path}/in"), f"{tmp_path}/malformed"
    )
    assert collect_sorted_rows(audit_df, "usable", "line_count") == [(False, 1)]
