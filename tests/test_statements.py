"""Tests that every deterministic query matches its reference SQL statement."""

import pytest

from tests.awkward import generate_edge_case_tables, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows, connect
from tierfill.catalog import QUERIES
from tierfill.specs import statements

QUERIES_WITH_SQL = [name for name in QUERIES if name in statements()]
QUERIES_REQUIRING_EXTRACTS = ["allocation_from_drop_folder", "executive_summary"]


@pytest.fixture(scope="module")
def sample(samples):
    folder = str(samples / "sf0.001")
    return folder, connect(folder)


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    folder = write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=3)
    )
    return folder, connect(folder)


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_tables(spark, sample, name):
    folder, connection = sample
    assert_matches_sql(QUERIES[name](spark, folder), name, connection)


@pytest.mark.usefixtures("tiny_tasks")
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_case_and_skewed_tables(
    spark, awkward, configure, name
):
    configure("spark.sql.session.timeZone", "+05:45")
    folder, connection = awkward
    assert_matches_sql(QUERIES[name](spark, folder), name, connection)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_REQUIRING_EXTRACTS]
)
def test_query_returns_no_rows_on_empty_tables(spark, empty, name):
    assert QUERIES[name](spark, empty).collect() == []


@pytest.mark.parametrize("name", QUERIES_REQUIRING_EXTRACTS)
def test_query_raises_on_empty_drop_folder(spark, empty, name):
    with pytest.raises(FileNotFoundError, match=r"supply_data_\*\.csv"):
        QUERIES[name](spark, empty)


@pytest.mark.parametrize(
    "other", [[(1, "a")], [(1, "a"), (2, "a")], [(1, "a"), (1, None)]]
)
def test_row_comparison_detects_missing_duplicates_and_changed_values(other):
    with pytest.raises(AssertionError):
        assert_same_rows([(1, "a"), (1, "a")], other)
