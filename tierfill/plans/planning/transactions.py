"""Normalize raw planning records into typed transactions and aggregate them by week."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfill.functions.dates import as_date, iso_week, week_index, week_label
from tierfill.functions.units import truncate_units
from tierfill.operators.joins import join_summary
from tierfill.operators.running import SumBefore, with_running_aggregates
from tierfill.plans.curves import DEMAND_FEED, SUPPLY_FEED, recipe_totals
from tierfill.rules import Recipe
from tierfill.sources.scratch import materialize

# Maps each rejection reason to the predicate that a valid record must satisfy.
# Spark orders NaN above every number, so the range check also rejects NaN.
_VALIDATION_RULES = {
    "unknown_feed": f"feed IN ('{SUPPLY_FEED}', '{DEMAND_FEED}')",
    "null_date": "_day IS NOT NULL",
    "unusable_quantity": "quantity BETWEEN -1e12 AND 1e12",
}
_VALID_PREDICATE = " AND ".join(_VALIDATION_RULES.values())


def normalize(records: DataFrame) -> DataFrame:
    """Return valid records with a parsed date, its ISO ``week`` and an integer quantity.

    Dates may be strings. Negative quantities (corrections) and duplicate records are kept.
    """
    valid_records = records.withColumn(
        "_day", as_date(records, "delivery_date")
    ).filter(_VALID_PREDICATE)
    typed_records = valid_records.withColumns(
        {"delivery_date": F.col("_day"), "quantity": truncate_units("quantity")}
    )
    other_columns = [column for column in records.columns if column != "feed"]
    return typed_records.select(
        "feed", iso_week("delivery_date").alias("week"), *other_columns
    )


def get_invalid_records(records: DataFrame) -> DataFrame:
    """Return the records rejected by :func:`normalize`, with ``reasons`` as the first column."""
    reasons_sql = ", ".join(
        f"IF({rule}, NULL, '{reason}')" for reason, rule in _VALIDATION_RULES.items()
    )
    parsed_records = records.withColumn("_day", as_date(records, "delivery_date"))
    invalid_records = parsed_records.filter(f"({_VALID_PREDICATE}) IS NOT TRUE")
    return invalid_records.selectExpr(
        f"concat_ws(',', {reasons_sql}) AS reasons", "* EXCEPT (_day)"
    )


def with_sort_rank(transactions: DataFrame) -> DataFrame:
    """Add each transaction's rank within its feed by week and product. Ties share a rank.

    Ranks are computed from group counts to avoid sorting the transactions.
    """
    group_keys = ["feed", "week", "product_type"]
    group_counts = materialize(transactions.groupBy(*group_keys).count())
    ranks = with_running_aggregates(
        group_counts, group_keys[:1], group_keys[1:], {"ahead": SumBefore("count")}
    )
    return join_summary(
        transactions,
        ranks.selectExpr(*group_keys, "ahead + 1 AS sort_rank"),
        group_keys,
    )


def aggregate_weekly_totals(
    records: DataFrame, recipe: Recipe, keys: Sequence[str] = ()
) -> DataFrame:
    """Sum component supply and product demand for each week that has a valid record.

    Records are grouped by week index, so labels are formatted once per week instead of per record.
    """
    return (
        normalize(records)
        .groupBy(*keys, week_index("delivery_date").alias("week_index"))
        .agg(*recipe_totals(recipe))
        .withColumn("week", week_label("week_index"))
    )
