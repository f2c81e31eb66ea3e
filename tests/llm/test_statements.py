"""Queries match their SQL equivalents, and native queries use no Python UDFs."""

import re

import duckdb
import pytest

from tests.comparing import assert_matches_sql
from tierfill.llm import queries, steps


@pytest.mark.parametrize(
    "name", ["exact_copies", "pages_without_boilerplate", "phrase_collocations"]
)
def test_query_matches_sql_on_sample_tables(spark, samples, name):
    database = duckdb.connect()
    database.read_parquet(str(samples / "sf0.01/documents.parquet")).create_view(
        "documents"
    )
    assert_matches_sql(
        getattr(queries, name)(spark, str(samples / "sf0.01")), name, database
    )


@pytest.mark.parametrize(
    "query", [queries.exact_copies, queries.benchmark_contamination]
)
def test_plans_have_no_python_udfs_or_cross_joins(spark, samples, monkeypatch, query):
    dfs, materialize = [], steps.materialize
    monkeypatch.setattr(
        steps, "materialize", lambda df: dfs.append(df) or materialize(df)
    )
    dfs.append(query(spark, str(samples / "sf0.001")))
    plans = "".join(df._jdf.queryExecution().executedPlan().toString() for df in dfs)
    assert len(dfs) > 2 and not re.search(
        "Python|Pandas|Arrow|RDD|NestedLoop|Cartesian", plans
    )
