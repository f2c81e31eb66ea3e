"""Customer priority history and the impact of priority changes.

In this module a customer has one priority at a time: initially the highest among their master
rows, then the one set by the latest change. A deletion or null priority maps to the fallback tier.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierfill.functions.units import sum_where
from tierfill.operators.joins import join_summary, union_all
from tierfill.operators.running import MaxBefore, with_running_aggregates, rows_before
from tierfill.operators.skew import find_hot_groups
from tierfill.operators.upsert import latest_per_key
from tierfill.plans.allocation import engine
from tierfill.plans.changes.merging import CHANGE_SORT_KEYS
from tierfill.plans.quality.screening import accepted_orders
from tierfill.rules import DEFAULT_FALLBACK, FallbackTier
from tierfill.sources.scratch import materialize

_CUSTOMER_KEY = ["customer_name"]

# A customer's timeline sorts by stage first: initial state, timestamped events, closing sentinel.
_OPENING, _DATED, _CLOSING = 0, 1, 2


def build_priority_history(
    master: DataFrame, changes: DataFrame, fallback: FallbackTier = DEFAULT_FALLBACK
) -> DataFrame:
    """Build an SCD Type 2 history of customer priorities as ``[valid_from, valid_to)`` periods.

    Consecutive equal priorities form one period. Each transition closes the period opened by the
    previous one, and a null-priority sentinel closes the last, so only preceding rows are needed.
    """
    boundary_rows = _get_first_and_last_priorities(
        master, changes, fallback
    ).selectExpr(
        "customer_name",
        f"stack(2, {_OPENING}, first_priority, {_CLOSING}, NULL) AS (stage, priority)",
    )
    dedup_keys = [*_CUSTOMER_KEY, "changed_at"]
    updates = latest_per_key(
        _get_priority_updates(changes, fallback), dedup_keys, ["change_id"]
    )
    timeline = union_all([boundary_rows, updates.withColumn("stage", F.lit(_DATED))])
    sort_keys = ["stage", "changed_at"]
    lag_aggregates = {"before": MaxBefore(F.struct(*sort_keys, "priority"))}
    hot = find_hot_groups(changes, _CUSTOMER_KEY)
    transitions = with_running_aggregates(
        timeline, _CUSTOMER_KEY, sort_keys, lag_aggregates, hot
    ).filter("priority IS DISTINCT FROM before.priority")
    return (
        with_running_aggregates(
            transitions.drop("before"),
            _CUSTOMER_KEY,
            sort_keys,
            {**lag_aggregates, "turns": rows_before()},
            hot,
        )
        .filter("turns > 0")
        .selectExpr(
            "customer_name",
            "int(turns) AS period_no",
            "before.priority",
            "before.changed_at AS valid_from",
            "changed_at AS valid_to",
        )
    )


def with_booked_priority(
    orders: DataFrame,
    master: DataFrame,
    changes: DataFrame,
    fallback: FallbackTier = DEFAULT_FALLBACK,
) -> DataFrame:
    """Return each valid order with its customer's priority as of booking and after all changes.

    Orders and changes are unioned into one timeline per customer and the priority is forward-filled.
    A range join on validity periods would pair each of a customer's orders with each change.
    """
    columns = ["week", "order_id", "customer_name", "quantity", "booked_at"]
    initial_rows = _get_first_and_last_priorities(master, changes, fallback).selectExpr(
        "customer_name",
        f"{_OPENING} AS stage",
        "first_priority AS priority",
        "last_priority",
    )
    updates = _get_priority_updates(changes, fallback).selectExpr(
        "*", "changed_at AS at"
    )
    bookings = accepted_orders(orders).selectExpr(*columns, "booked_at AS at")
    events = union_all([updates, bookings]).withColumn("stage", F.lit(_DATED))
    # Orders have a null change_id, so they sort after changes with the same timestamp.
    sort_keys = ["stage", "at", "change_id"]
    has_priority = F.col("priority").isNotNull()
    forward_fills = {
        "in_force": MaxBefore(F.when(has_priority, F.struct(*sort_keys, "priority"))),
        "final": MaxBefore("last_priority"),
    }
    fallback_priority = F.lit(fallback.priority)
    hot = find_hot_groups(events, _CUSTOMER_KEY)
    return (
        with_running_aggregates(
            union_all([initial_rows, events]).drop("changed_at"),
            _CUSTOMER_KEY,
            sort_keys,
            forward_fills,
            hot,
        )
        .filter(~has_priority)
        .select(
            *columns,
            F.coalesce("in_force.priority", fallback_priority).alias("booked_priority"),
            F.coalesce("final", fallback_priority).alias("current_priority"),
        )
        .withColumn("demoted", F.expr("current_priority > booked_priority"))
    )


def master_swap_impact(
    allocation: engine.Allocation, new_master: DataFrame
) -> DataFrame:
    """Compare each customer's highest priority and allocation under the current and new masters.

    Orders are aggregated once; only the much smaller account totals are allocated under both.
    """
    totals = materialize(allocation.customer_totals)
    old_accounts, new_accounts = (
        engine.build_tier_accounts(totals, master, allocation.fallback)
        for master in (allocation.master, new_master)
    )
    accounts = materialize(
        old_accounts.withColumn("is_new", F.lit(False)).union(
            new_accounts.withColumn("is_new", F.lit(True))
        )
    )
    keys = [*allocation.keys, "is_new"]
    claims = join_summary(
        engine.compute_tier_claims(accounts, keys), allocation.supply, allocation.keys
    )
    grants = materialize(engine.compute_tier_grants(claims, allocation.recipe))
    pools = engine.compute_customer_pools(accounts, grants, keys)
    is_new = F.col("is_new")
    return (
        pools.groupBy(*allocation.keys, "customer_name")
        .agg(
            _best_priority(~is_new).alias("old_priority"),
            _best_priority(is_new).alias("new_priority"),
            sum_where(~is_new, "handed_out").alias("old_allocated"),
            sum_where(is_new, "handed_out").alias("new_allocated"),
        )
        .withColumn("gain", F.expr("new_allocated - old_allocated"))
    )


def _best_priority(condition: Column) -> Column:
    return F.min(F.when(condition, F.col("priority")))


def _get_priority_updates(changes: DataFrame, fallback: FallbackTier) -> DataFrame:
    """Return the effective priority set by each change."""
    explicit_priority = F.expr("IF(change_type = 'delete', NULL, priority)")
    priority = F.coalesce(explicit_priority, F.lit(fallback.priority))
    return changes.select(
        "customer_name", *CHANGE_SORT_KEYS, priority.alias("priority")
    )


def _get_first_and_last_priorities(
    master: DataFrame, changes: DataFrame, fallback: FallbackTier
) -> DataFrame:
    """Return ``first_priority`` (before any change) and ``last_priority`` per non-null customer."""
    master_priorities = master.select("customer_name", "priority").fillna(
        {"priority": fallback.priority}
    )
    is_change = F.col("change_id").isNotNull()
    first = F.coalesce(_best_priority(~is_change), F.lit(fallback.priority))
    last = F.max_by("priority", F.when(is_change, F.struct(*CHANGE_SORT_KEYS)))
    return (
        union_all([master_priorities, _get_priority_updates(changes, fallback)])
        .dropna(subset=_CUSTOMER_KEY)
        .groupBy("customer_name")
        .agg(
            first.alias("first_priority"),
            F.coalesce(last, first).alias("last_priority"),
        )
    )
