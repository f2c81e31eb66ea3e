"""Test file listing and index caching for large drop folders. All extracts are synthetic."""

import pytest

from tests.building import write_extract_file
from tests.comparing import collect_sorted_rows
from tierfill import DropFolder
from tierfill.sources.extracts import MASTER, SUPPLY
from tierfill.sources.location import Location


@pytest.fixture
def opened(monkeypatch):
    """Record the names of extract files opened on the driver."""
    names = []
    original_read_start = Location.read_start

    def spy_read_start(self, size):
        if "/drop/" in str(self):
            names.append(self.name)
        return original_read_start(self, size)

    monkeypatch.setattr(Location, "read_start", spy_read_start)
    return names


def test_only_new_and_changed_entries_are_opened(spark, tmp_path, opened):
    folder = tmp_path / "drop"

    def scan_folder():
        opened.clear()
        source = DropFolder.indexed(spark, str(folder), str(tmp_path))
        return "".join(sorted(file.name[12] for file in source.usable(SUPPLY))), sorted(
            opened
        )

    assert scan_folder() == ("", [])
    first, second, third = (
        write_extract_file(folder, SUPPLY, suffix) for suffix in "123"
    )
    marker = third.with_suffix(".csv.writing")
    marker.touch()
    part_file = write_extract_file(folder / "supply_data_4.csv", SUPPLY, "part")
    assert scan_folder()[0] == "12"
    assert scan_folder() == ("12", [])

    marker.unlink()
    (part_file.parent / "_SUCCESS").touch()
    assert scan_folder() == ("1234", ["_SUCCESS", third.name])
    assert scan_folder() == ("1234", [])

    first.unlink()
    second.write_text("week,qty\n")
    part_file.write_text("week,qty\n")
    assert scan_folder() == ("3", ["_SUCCESS", second.name, part_file.name])


def test_marker_deleted_during_listing_does_not_raise(spark, tmp_path, monkeypatch):
    marker = write_extract_file(tmp_path, SUPPLY, "1").with_suffix(".csv.writing")
    original_names = Location.names
    marker.touch()

    def list_then_remove_marker(folder):
        names = original_names(folder)
        marker.unlink(missing_ok=True)
        return names

    monkeypatch.setattr(Location, "names", list_then_remove_marker)
    assert [file.finished for file in DropFolder(spark, str(tmp_path)).files] == [False]


def test_single_scan_distinguishes_file_names_with_special_characters(spark, tmp_path):
    folder = tmp_path / "in [1] +%20"
    suffixes = ["a b", "a+b", "a%20b", "[ab]*", "é=1"]
    for quantity, suffix in enumerate(suffixes):
        write_extract_file(folder, SUPPLY, suffix, f"w,,P,{quantity}")
    records = DropFolder(spark, str(folder)).records(SUPPLY)
    names = map(SUPPLY.file_name, suffixes)
    assert collect_sorted_rows(records, "quantity", "file_name") == list(
        enumerate(names)
    )
