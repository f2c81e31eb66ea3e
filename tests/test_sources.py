"""Tests for safe overwrites, CSV round trips and scratch storage."""

import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.comparing import sort_rows, collect_sorted_rows
from tierfill.session import run_concurrently
from tierfill.sources import scratch, sinks
from tierfill.sources.divided_table import PartitionedTable
from tierfill.sources.location import Location


def test_csv_round_trip_preserves_arbitrary_text(make, tmp_path):
    rng = random.Random(10)
    # Generate text from characters that CSV parsers treat specially.
    alphabet = [*'"",, \\#\r\n\t\0\'a', "é", "\ufeff", "\U0001f600"]

    def random_text():
        return (
            "".join(rng.choices(alphabet, k=rng.randrange(5)))
            if rng.random() < 0.9
            else None
        )

    rows = [
        (random_text(), rng.choice([None, -1]), random_text()) for _ in range(5000)
    ] + [("a", None, "b")]
    written_df = sinks.write_csv(
        make.table("a string, n int, b string", rows), f"{tmp_path}/[x] *.csv"
    )
    assert collect_sorted_rows(written_df) == sort_rows(rows)


def test_table_can_be_overwritten_by_query_that_reads_it(spark, make, tmp_path):
    path = f"{tmp_path}/table"
    original_df = sinks.write_table(make.table("n int", [(1,)]), path)
    sinks.write_table(original_df.selectExpr("n + 1 AS n"), path, notes={"why": "test"})
    assert collect_sorted_rows(spark.read.parquet(path)) == [(2,)]
    assert Location(spark, path).notes() == {"why": "test"}
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/{sinks.REPLACED}/table/*")
    ) == [(1,)]


def test_interrupted_swap_leaves_old_table_readable(
    spark, make, tmp_path, monkeypatch, stop_between_renames
):
    path = f"{tmp_path}/table"
    old_df = make.table("n int", [(1,)])
    new_df = make.table("n int", [(2,)])
    sinks.write_table(old_df, path)
    stop_between_renames()
    with pytest.raises(OSError, match="stopped"):
        sinks.write_table(new_df, path)
    assert collect_sorted_rows(sinks.read_table(spark, path, old_df.schema)) == [(1,)]
    monkeypatch.undo()
    assert collect_sorted_rows(sinks.write_table(new_df, path)) == [(2,)]


def test_partition_overwrite_handles_arbitrary_partition_values(
    spark, make, tmp_path, stop_between_renames
):
    names = [None, "", "007", "7", "~null", "a/b=c", "_x", "工房", "x" * 900, "plain\n"]
    table = PartitionedTable(spark, f"{tmp_path}/table", "name")
    old_df, new_df = (
        make.table("name string, n int", [(name, n) for name in names]) for n in (1, 2)
    )
    table.overwrite(old_df)
    table.replace(new_df, names[::2])
    expected = sort_rows((name, 2 - i % 2) for i, name in enumerate(names))
    assert collect_sorted_rows(table.read(old_df.schema)) == expected
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/table"), "name", "n")
        == expected
    )

    stop_between_renames()
    with pytest.raises(OSError, match="stopped"):
        table.replace(new_df, [""])
    assert collect_sorted_rows(table.read(old_df.schema)) == expected


def test_scratch_tables_are_written_under_checkpoint_dir(spark, make):
    (file,) = scratch.materialize(make.table("n int", [(1,)]).coalesce(1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(urlparse(file).path).is_relative_to(urlparse(checkpoint_dir).path)


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(
        master="yarn", applicationId="made-up", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "step")


def test_scratch_scope_deletes_only_its_own_files(spark, make):
    def write_scratch_file() -> Path:
        (file,) = scratch.materialize(
            make.table("n int", [(1,)]).coalesce(1)
        ).inputFiles()
        return Path(urlparse(file).path)

    existing_file = write_scratch_file()
    with scratch.scratch_scope(spark):
        scoped_files = [
            write_scratch_file(),
            *run_concurrently(spark, write_scratch_file),
        ]
        assert all(file.exists() for file in scoped_files)
    assert [
        file.exists() for file in (existing_file, *scoped_files, write_scratch_file())
    ] == [True, False, False, True]
