"""Tests for the snapshot archive against a full-file comparison. All extracts are synthetic."""

from collections import Counter
from datetime import date
from itertools import groupby
from random import Random

import pytest

from tests.building import write_extract_file, corrupt_file_preserving_metadata
from tests.comparing import sort_rows, collect_sorted_rows
from tierfill.plans.snapshots.archiving import RETIRED_DIR, SnapshotArchive
from tierfill.sources.extracts import DEMAND, SUPPLY

RUN_COLUMNS = ("quantity", "from_file", "until_file", "copies")


def write_supply_snapshot(folder, suffix, quantities, hour):
    return write_extract_file(
        folder, SUPPLY, suffix, *(f",TBD,P,{units}" for units in quantities), hour=hour
    )


def reference_snapshot_runs(files):
    """Yield row validity intervals for supply snapshots given as ``suffix: (quantities, hour)``."""
    suffixes = sorted(files, key=lambda suffix: (files[suffix][1], suffix))
    file_names = [*map(SUPPLY.file_name, suffixes), None]
    counts = [Counter(files[x][0]) for x in suffixes]
    for units in set().union(*counts):
        for copies, run in groupby(range(len(counts)), key=lambda i: counts[i][units]):
            indices = list(run)
            if copies:
                yield units, file_names[indices[0]], file_names[indices[-1] + 1], copies


def test_history_is_independent_of_arrival_order(spark, tmp_path):
    rng = Random(2)
    folder = tmp_path / "drop"
    files = {}
    archive = SnapshotArchive(spark, f"{tmp_path}/archive")
    # Cover newer files, late files in the middle and at the start of the history, a timestamp
    # tie, a file rewritten as the latest, and a file rewritten with its original timestamp.
    for arrivals in (
        {"c": 3, "e": 6},
        {"f": 7},
        {"d": 4, "a": 0, "b": 3},
        {"c": 9},
        {"d": 4},
    ):
        for suffix, hour in arrivals.items():
            size = 0 if suffix == "b" else 40 + len(files)
            files[suffix] = [99] * bool(size) + rng.choices(range(10, 35), k=size), hour
            write_supply_snapshot(folder, suffix, *files[suffix])
        history_df = archive.history(archive.update(str(folder)))
        assert collect_sorted_rows(history_df, *RUN_COLUMNS) == sort_rows(
            reference_snapshot_runs(files)
        )
    for suffix in "bdc":
        restored_df = archive.restore(SUPPLY.file_name(suffix))
        assert collect_sorted_rows(restored_df) == [
            (None, None, "P", units) for units in sorted(files[suffix][0])
        ]


def test_update_skips_archived_files_and_does_not_rewrite_ended_runs(spark, tmp_path):
    folder = tmp_path / "drop"
    archive = SnapshotArchive(spark, f"{tmp_path}/archive")
    files = [
        write_extract_file(
            folder,
            DEMAND,
            "1",
            "w,2026-01-02,a,X,P,1",
            "w,,gone,X,P,1",
            "cut,off",
            hour=1,
        ),
        write_extract_file(folder, DEMAND, "2", "w,1/2/26,a,X,P,1\r", hour=2),
    ]
    first_commit = archive.update(str(folder))
    for file in files:
        corrupt_file_preserving_metadata(file)
    assert archive.update(str(folder)).number == first_commit.number

    write_extract_file(folder, DEMAND, "3", "w,1/2/26,a,X,P,1", "also,cut", hour=3)
    second_commit = archive.update(str(folder))
    assert str(second_commit.versions("ended_runs")[0]) == str(
        first_commit.versions("ended_runs")[0]
    )
    assert collect_sorted_rows(
        archive.history(), "order_id", "delivery_date", *RUN_COLUMNS[1:3]
    ) == [
        ("a", date(2026, 1, 2), "demand_data_1.csv", None),
        ("gone", None, "demand_data_1.csv", "demand_data_2.csv"),
    ]
    assert collect_sorted_rows(second_commit.read("malformed_lines"), "line_text") == [
        ("also,cut",),
        ("cut,off",),
    ]


def test_retired_files_are_restorable_and_modified_files_are_not_retired(
    spark, tmp_path
):
    folder = tmp_path / "drop"
    archive = SnapshotArchive(spark, f"{tmp_path}/archive")
    for hour in range(1, 5):
        write_supply_snapshot(folder, str(hour), [hour, hour], hour)
    write_extract_file(folder, DEMAND, "0")
    original_history = collect_sorted_rows(archive.history(archive.update(str(folder))))
    modified_file = write_supply_snapshot(folder, "2", [2, 2, 2], 2)

    assert archive.retire(str(folder), keep=1) == 2
    assert sorted(file.name[12] for file in folder.glob(f"{RETIRED_DIR}/*/*")) == [
        "1",
        "3",
    ]
    assert sorted(file.name[12] for file in folder.glob("*.csv")) == ["0", "2", "4"]
    modified_file.unlink()
    assert (
        collect_sorted_rows(archive.history(archive.update(str(folder))))
        == original_history
    )
    assert collect_sorted_rows(archive.restore("supply_data_3.csv"), "quantity") == [
        (3,),
        (3,),
    ]
    with pytest.raises(FileNotFoundError, match="supply_data_9.csv"):
        archive.restore("supply_data_9.csv")
