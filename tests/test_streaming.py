"""Tests for streaming jobs across micro-batches, including late data, restarts and replays."""

import time
from dataclasses import replace
from datetime import date
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException, StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tests.awkward import generate_edge_case_tables, write_tables
from tests.building import make_change_event, delivery, write_extract_file, order
from tests.comparing import assert_matches_sql, connect, collect_sorted_rows
from tierfill import Tables
from tierfill.operators.upsert import latest_per_key
from tierfill.sources.extracts import DEMAND, MASTER, SUPPLY
from tierfill.sources.retention import KEEP_VERSIONS_KEY
from tierfill.sources.schemas import TABLE_SCHEMAS
from tierfill.sources.versioned import LogTable
from tierfill.streaming import orders, supply
from tierfill.streaming.snapshots import build_snapshot_allocation_job
from tierfill.streaming.tables import AppendTables

ORDERS = "demand_orders"
DELIVERIES = "supply_deliveries"
CHANGES = "order_changes"

# Maps each reference SQL statement name to (job factory, streaming tables, static tables).
JOBS = {
    "stream_order_intake": (orders.order_intake, [ORDERS], ["customer_tiers"]),
    "stream_dedupe_orders": (orders.distinct_orders, [ORDERS], []),
    "stream_order_book": (orders.order_states, [CHANGES], []),
    "stream_booking_rate": (orders.booking_rate, [ORDERS], ["customer_tiers"]),
    "stream_commit_board": (supply.commit_board, [ORDERS, DELIVERIES], []),
    "stream_delivery_gaps": (supply.delivery_gaps, [DELIVERIES], []),
}


def write_input_batch(input_dir, table, rows):
    folder = input_dir / f"{table}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    batch = pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table]))
    pq.write_table(batch, folder / f"{len(list(folder.iterdir()))}.parquet")


def fail_before_commit(job):
    """Return a copy of the job that fails after writing a batch but before committing it."""

    def write_then_fail(batch_df, batch_id):
        job.store_batch(batch_df, batch_id)
        raise RuntimeError("stopped")

    return replace(job, store_batch=write_then_fail)


@pytest.mark.parametrize("name", JOBS)
def test_streaming_matches_batch_result_after_restart(spark, tmp_path, configure, name):
    configure("spark.sql.shuffle.partitions", 2)
    rows_by_table = generate_edge_case_tables(seed=5)
    batch_source = Tables(spark, write_tables(tmp_path / "whole", **rows_by_table))
    stream_source = Tables(spark, f"{tmp_path}/inbox")
    job_factory, streaming_tables, static_tables = JOBS[name]

    def build_job():
        return job_factory(
            *map(stream_source.stream, streaming_tables),
            *map(batch_source.read, static_tables),
            f"{tmp_path}/out",
        )

    for batch_index in range(3):
        for table in streaming_tables:
            write_input_batch(
                tmp_path / "inbox", table, rows_by_table[table][batch_index::3]
            )
        if batch_index == 1:
            with pytest.raises(StreamingQueryException, match="stopped"):
                fail_before_commit(build_job()).catch_up()
        else:
            build_job().catch_up()
    result_df = build_job().result()
    if name == "stream_order_intake":
        result_df = result_df.drop("delivery_date")
    assert_matches_sql(result_df, name, connect(batch_source.folder))
    assert not (tmp_path / "out" / "_progress" / "state").exists()


def test_late_delivery_records_shorten_then_close_gap(spark, tmp_path, configure):
    configure("spark.sql.shuffle.partitions", 2)

    def ingest_deliveries(*days):
        rows = [
            delivery("Subcomponent_1", 1, site="N", delivery_date=f"1/{day}/26")
            for day in days
        ]
        write_input_batch(tmp_path, DELIVERIES, rows)
        deliveries_df = Tables(spark, str(tmp_path)).stream(DELIVERIES)
        job = supply.delivery_gaps(deliveries_df, f"{tmp_path}/out")
        return collect_sorted_rows(job.catch_up(), "last_delivery", "dry_days")

    assert ingest_deliveries(1, 9) == [(date(2026, 1, 1), 7)]
    assert ingest_deliveries(3) == [(date(2026, 1, 3), 5)]
    assert ingest_deliveries(6) == []


def test_small_batches_are_compacted_without_loss_or_duplicates(
    spark, tmp_path, configure
):
    configure(KEEP_VERSIONS_KEY, 0)
    tables = AppendTables(spark, str(tmp_path), merge_every=2)
    version_counts = []
    for batch_id in range(9):
        batch_df = spark.range(batch_id, batch_id + 1, numPartitions=1)
        for _ in range(2):
            tables.append(batch_id, {"a": batch_df})
        version_counts.append(len(list(tmp_path.glob("a/v*"))))
    assert collect_sorted_rows(tables.read("a", batch_df.schema)) == list(zip(range(9)))
    assert version_counts == [1, 1, 2, 1, 2, 2, 3, 2, 3]


def test_append_is_atomic_across_tables_and_rejects_out_of_order_batches(
    spark, tmp_path
):
    tables = AppendTables(spark, str(tmp_path))
    batch_df = spark.range(1)
    failing_df = batch_df.where("raise_error('stopped') IS NULL")

    def get_row_counts():
        return [tables.read(table, batch_df.schema).count() for table in "ab"]

    tables.append(0, {"a": batch_df, "b": batch_df})
    with pytest.raises(SparkRuntimeException, match="stopped"):
        tables.append(1, {"a": batch_df, "b": failing_df})
    assert get_row_counts() == [1, 1]
    tables.append(1, {"a": batch_df, "b": batch_df})
    for batch_id in (0, 3):
        with pytest.raises(ValueError, match="expects batch 2"):
            tables.append(batch_id, {"a": batch_df, "b": batch_df})
    assert get_row_counts() == [2, 2]


def test_log_table_compacts_changes_and_is_idempotent_on_replay(spark, make, tmp_path):
    batches = [[("a", 0), (None, 0)], [("b", 1)], [(None, 2)], [], [("a", 4)]]
    schema = make.table("key string, n int", []).schema
    get_latest_records = partial(latest_per_key, keys=["key"], version=["n"])
    table = LogTable(spark, str(tmp_path), schema, get_latest_records, fold_every=3)
    expected = {}
    for batch_id in (0, 1, 1, 2, 2, 3, 4):
        table.add(make.table("key string, n int", batches[batch_id]), batch_id)
        expected.update(batches[batch_id])
        assert sorted(collect_sorted_rows(table.read()), key=str) == sorted(
            expected.items(), key=str
        )
    assert {int(file.split("/")[-2][1:11]) for file in table.read().inputFiles()} == {
        4,
        5,
    }


def test_aggregates_count_rows_once_across_compactions_and_replays(
    spark, make, tmp_path
):
    batch_df = make.table("key string, n long", [("a", 1), ("a", 1), (None, 1)])

    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    table = LogTable(spark, str(tmp_path), batch_df.schema, sum_by_key, fold_every=2)
    for batch_id in (0, 1, 1, 2, 2, 3):
        table.add(sum_by_key(batch_df), batch_id)
        assert collect_sorted_rows(table.read()) == [
            (None, batch_id + 1),
            ("a", 2 * batch_id + 2),
        ]


def test_change_events_are_deduplicated_across_micro_batches(
    spark, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", 2)
    amend_event = make_change_event(1, 5, "amend", order("a", 3))
    cancel_event = make_change_event(2, 4, "cancel", order("a", 0))
    for batch in (
        [amend_event, amend_event],
        [amend_event],
        [cancel_event, amend_event],
        [cancel_event],
    ):
        write_input_batch(tmp_path, CHANGES, batch)
    changes_df = Tables(spark, str(tmp_path)).stream(CHANGES, files_per_batch=1)
    states_df = orders.order_states(changes_df, f"{tmp_path}/out").catch_up()
    assert collect_sorted_rows(states_df, "is_open", "quantity", "change_count") == [
        (True, 3, 2)
    ]


def test_report_uses_latest_extracts_and_ignores_other_files(spark, tmp_path):
    folder = tmp_path / "drop"
    output = tmp_path / "out"

    def write_supply_extract(suffix, units, hour):
        lines = (f"2026-W01,,Subcomponent_{i},{units}" for i in (1, 2))
        write_extract_file(folder, SUPPLY, suffix, *lines, hour=hour)

    def run_job():
        report_df = build_snapshot_allocation_job(
            spark, str(folder), str(output)
        ).catch_up()
        return (
            collect_sorted_rows(report_df, "supply_file", "priority", "allocated_qty"),
            report_df.inputFiles(),
        )

    write_supply_extract("1", 2, hour=1000)
    write_extract_file(folder, DEMAND, "1", "2026-W01,,a,X,Advanced_Chip,8", hour=1000)
    assert run_job()[0] == []

    write_extract_file(folder, MASTER, "", "X,1,Retail", hour=0)
    first_result = run_job()
    assert first_result[0] == [("supply_data_1.csv", 1, 2)]

    write_supply_extract("0", 6, hour=999)
    (folder / "notes.txt").write_text("stray")
    assert run_job() == first_result

    write_supply_extract("2", 4, hour=1001)
    assert run_job()[0] == [("supply_data_2.csv", 1, 4)]

    write_extract_file(folder, MASTER, "", "X,3,Retail", hour=1002)
    assert run_job()[0] == [("supply_data_2.csv", 3, 4)]


def test_stream_detects_late_success_marker_and_master_overwrite(spark, tmp_path):
    folder = tmp_path / "drop"
    write_extract_file(folder / "supply_data_1.csv", SUPPLY, "part")
    write_extract_file(folder, DEMAND, "1", "2026-W01,,a,X,Advanced_Chip,8")
    write_extract_file(folder, MASTER, "", "X,1,Retail")
    job = build_snapshot_allocation_job(spark, str(folder), f"{tmp_path}/out")
    assert job.catch_up().isEmpty()
    (folder / "supply_data_1.csv" / "_SUCCESS").touch()
    assert collect_sorted_rows(job.catch_up(), "priority") == [(1,)]

    query = job.start(every="200 milliseconds")

    def wait_for_full_batch():
        target_count = len(query.recentProgress) + 2
        deadline = time.monotonic() + 120
        while len(query.recentProgress) < target_count:
            assert query.isActive and time.monotonic() < deadline
            time.sleep(0.1)

    try:
        wait_for_full_batch()
        write_extract_file(tmp_path, MASTER, "", "X,3,Retail", hour=1).replace(
            folder / MASTER.pattern
        )
        wait_for_full_batch()
    finally:
        query.stop()
    assert collect_sorted_rows(job.result(), "priority") == [(3,)]
