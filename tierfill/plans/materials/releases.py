"""Material requirements planning (MRP): planned order releases by site and week.

Items are netted level by level from the top of the BOM, so an item's full gross requirement is
known before its stock is applied. Its net requirement becomes dependent demand for its children,
offset earlier by its lead time. Weeks are derived from delivery dates, and a null site is treated
as a separate site.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierfill.functions.dates import as_date, week_index, week_label
from tierfill.functions.units import sum_columns
from tierfill.operators.joins import union_all
from tierfill.plans.curves import DEMAND_FEED, as_transactions
from tierfill.plans.materials.bill import heights, get_max_lead_times, get_bom_edges
from tierfill.session import run_concurrently
from tierfill.sources.commits import commit_tables
from tierfill.sources.scratch import materialize

_NETTING_KEYS = ["site", "product_type", "week_index"]
# Maps each rejection reason for an order or delivery to the predicate that triggers it.
_REJECTION_RULES = {
    "null_product": "product_type IS NULL",
    "no_positive_quantity": "(quantity > 0) IS NOT TRUE",
    "no_date": "week_index IS NULL",
}


class ReleasePlan(NamedTuple):
    """The output tables of one MRP run."""

    releases: DataFrame
    """One row per ``site``, ``product_type`` and ``week`` with a ``gross`` requirement, including
    the ``planned`` quantity net of stock, its ``release_week`` and the ``is_bought`` flag."""

    left_out: DataFrame
    """Each ordered ``product_type`` in or dependent on a BOM cycle, with its ``ordered`` units."""

    quarantine: DataFrame
    """Rejected orders and deliveries, with their ``feed`` and ``reasons``."""


def plan_releases(
    orders: DataFrame, deliveries: DataFrame, bom: DataFrame, lead_times: DataFrame
) -> ReleasePlan:
    """Net orders against deliveries at every BOM level.

    ``delivery_date`` may be a string, date or timestamp column.
    """
    spark = orders.sparkSession
    transactions = as_transactions(
        _with_rejection_reasons(orders), _with_rejection_reasons(deliveries)
    )
    quantities = transactions.filter("reasons = ''").selectExpr(
        *_NETTING_KEYS,
        f"IF(feed = '{DEMAND_FEED}', quantity, 0) AS gross",
        "quantity - gross AS delivered",
    )
    totals, (levels, blocked_items) = run_concurrently(
        spark, partial(materialize, _totalled(quantities)), partial(heights, bom)
    )
    blocked_demand = totals.filter("gross > 0").join(
        blocked_items, "product_type", "left_semi"
    )
    return ReleasePlan(
        _net_requirements_by_level(
            totals.join(blocked_items, "product_type", "left_anti"),
            bom,
            levels,
            lead_times,
        ),
        blocked_demand.groupBy("product_type").agg(F.sum("gross").alias("ordered")),
        transactions.filter("reasons <> ''").drop("week_index"),
    )


def write_releases(plan: ReleasePlan, folder: str) -> ReleasePlan:
    """Commit the ``releases``, ``left_out`` and ``quarantine`` tables to ``folder``."""
    return ReleasePlan(*commit_tables(folder, plan._asdict()))


def _with_rejection_reasons(df: DataFrame) -> DataFrame:
    reasons = (
        F.when(F.expr(rule), reason) for reason, rule in _REJECTION_RULES.items()
    )
    with_week = df.withColumn(
        "week_index", week_index(as_date(df, "delivery_date")).cast("long")
    )
    date_string = F.col("delivery_date").cast("string")
    return with_week.withColumns(
        {"delivery_date": date_string, "reasons": F.concat_ws(",", *reasons)}
    )


def _totalled(df: DataFrame) -> DataFrame:
    return df.groupBy(*_NETTING_KEYS).agg(*sum_columns("gross", "delivered"))


def _net_requirements_by_level(
    totals: DataFrame, bom: DataFrame, levels: DataFrame, lead_times: DataFrame
) -> DataFrame:
    """Net requirements top-down, partitioning by level so each pass reads only its own rows."""

    def materialize_by_level(df: DataFrame) -> DataFrame:
        return materialize(df.join(levels, "product_type", "left").fillna(0), ["level"])

    max_lead_times = materialize(get_max_lead_times(lead_times))
    edges = get_bom_edges(bom).withColumnRenamed("parent", "product_type")
    (max_level,) = levels.agg(F.max("level")).first()
    requirement_dfs = [materialize_by_level(totals)]
    release_dfs = []
    for level in range(max_level or 0, -1, -1):
        level_totals = _totalled(
            union_all(requirement_dfs).filter(F.col("level") == level)
        )
        level_releases = (
            _with_planned_quantity(level_totals)
            .join(max_lead_times, "product_type", "left")
            .fillna({"lead": 0})
        )
        release_dfs.append(
            materialize(level_releases.withColumn("is_bought", F.lit(level == 0)))
        )
        if level > 0:
            release_components = (
                release_dfs[-1].filter("planned > 0").join(edges, "product_type")
            )
            requirement_dfs.append(
                materialize_by_level(_compute_dependent_demand(release_components))
            )
    return union_all(release_dfs).select(
        "site",
        "product_type",
        week_label("week_index").alias("week"),
        "gross",
        "planned",
        week_label(F.expr("week_index - lead")).alias("release_week"),
        "is_bought",
    )


def _compute_dependent_demand(release_components: DataFrame) -> DataFrame:
    key_exprs = ("site", "child AS product_type", "week_index - lead AS week_index")
    return _totalled(
        release_components.selectExpr(
            *key_exprs, "planned * units AS gross", "0L AS delivered"
        )
    )


def _with_planned_quantity(totals: DataFrame) -> DataFrame:
    """Add ``planned``, the weekly increase in the running maximum of the cumulative deficit."""
    week_window = Window.partitionBy("site", "product_type").orderBy("week_index")
    return (
        totals.withColumn("deficit", F.expr("sum(gross - delivered)").over(week_window))
        .withColumn("deepest", F.greatest(F.max("deficit").over(week_window), F.lit(0)))
        .withColumn(
            "planned", F.col("deepest") - F.lag("deepest", 1, 0).over(week_window)
        )
        .filter("gross > 0")
        .select(*_NETTING_KEYS, "gross", "planned")
    )
