"""Lookup joins broadcast only after a size check, and salt skewed keys."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tests.test_plan_shapes import get_executed_plan, get_max_partition_size
from tierfill.llm.steps import (
    BROADCAST_BYTES_KEY,
    run_stages,
    lookup_join,
    split_by_bloom_filter,
    sparse_lookup_join,
    materialize_to_scratch,
)

NUM_ROWS = 24_000


@pytest.fixture
def sides(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(NUM_ROWS, numPartitions=40).select(
        F.expr("IF(id % 2 = 0, 0, id) AS key")
    )
    return df, materialize_to_scratch(df.groupBy("key").count())


def test_broadcasts_only_below_size_threshold(sides, configure):
    assert "BroadcastHashJoin" in get_executed_plan(lookup_join(*sides, ["key"]))
    configure(BROADCAST_BYTES_KEY, 100_000)
    assert "Broadcast" not in get_executed_plan(lookup_join(*sides, ["key"]))


@pytest.mark.usefixtures("as_if_large")
def test_salts_skewed_key_without_dropping_rows(sides):
    joined_df = lookup_join(*sides, ["key"], matches="count")
    assert (
        joined_df.count() == NUM_ROWS
        and get_max_partition_size(joined_df) < NUM_ROWS / 4
    )


@pytest.mark.usefixtures("as_if_large")
def test_unmatched_rows_bypass_shuffle(spark):
    df = spark.range(NUM_ROWS).selectExpr("nullif(id, 7) AS key")
    lookup_df = materialize_to_scratch(
        df.filter("key % 10 = 0").withColumn("value", F.lit(1))
    )
    candidates_df, _ = split_by_bloom_filter(df, lookup_df, ["key"])
    assert NUM_ROWS / 10 <= candidates_df.count() < 1.1 * NUM_ROWS / 10
    for how in ("inner", "left", "left_semi", "left_anti"):
        expected = collect_sorted_rows(df.join(lookup_df, "key", how))
        assert (
            collect_sorted_rows(sparse_lookup_join(df, lookup_df, ["key"], how))
            == expected
        )


def test_run_stages_deletes_intermediate_tables(spark):
    files = []

    def increment_ids(df):
        result_df = materialize_to_scratch(df.selectExpr("id + 1 AS id"))
        files.extend([*df.inputFiles(), *result_df.inputFiles()])
        return result_df

    assert collect_sorted_rows(run_stages(spark.range(1), [increment_ids] * 3)) == [
        (3,)
    ]
    assert files and not any(Path(urlparse(file).path).exists() for file in files)
