"""Data quality rules that filter out invalid rows before allocation.

A row without a week cannot be assigned to a plan week, an order without a customer cannot be
queued, and a null or negative quantity would corrupt the pools shared with other orders.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierfill.operators.joins import union_all
from tierfill.session import run_concurrently
from tierfill.sources.sinks import write_table

# Maps each rejection reason to its SQL predicate. Reasons are reported in this order.
ORDER_RULES = {
    "null_week": "week IS NULL",
    "null_customer": "customer_name IS NULL",
    "null_quantity": "quantity IS NULL",
    "negative_quantity": "quantity < 0",
}
DELIVERY_RULES = {
    reason: rule for reason, rule in ORDER_RULES.items() if reason != "null_customer"
}


class BadRowsError(ValueError):
    """Raised when a row fails validation in strict mode."""


class ValidationResult(NamedTuple):
    """The persisted valid and quarantine tables, which together contain every input row."""

    orders: DataFrame
    deliveries: DataFrame
    quarantine: DataFrame


def violates_any_rule(rules: Mapping[str, str]) -> Column:
    """Return a boolean column that is true for rows violating any of ``rules``."""
    return F.expr(_build_rejection_predicate(rules))


def accepted_orders(orders: DataFrame) -> DataFrame:
    """Return the orders that pass all validation rules."""
    return orders.filter(f"NOT ({_build_rejection_predicate(ORDER_RULES)})")


def accepted_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the deliveries that pass all validation rules."""
    return deliveries.filter(f"NOT ({_build_rejection_predicate(DELIVERY_RULES)})")


def get_rejected_orders(orders: DataFrame) -> DataFrame:
    """Return invalid orders with ``fact`` and comma-separated ``reasons`` columns prepended."""
    return _select_rejected(orders, "demand", ORDER_RULES)


def get_rejected_rows(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the union of rejected orders and rejected deliveries."""
    return union_all(
        [
            get_rejected_orders(orders),
            _select_rejected(deliveries, "supply", DELIVERY_RULES),
        ]
    )


def validate_and_quarantine(
    orders: DataFrame, deliveries: DataFrame, output_dir: str, strict: bool = False
) -> ValidationResult:
    """Write valid orders, valid deliveries and quarantined rows as tables in ``output_dir``.

    If ``strict`` is set, any invalid row fails the job before anything is written.
    """
    rejected = get_rejected_rows(orders, deliveries)
    if strict and (sample_row := rejected.first()):
        raise BadRowsError(f"The input has bad rows, for example {sample_row.asDict()}")
    tables = run_concurrently(
        orders.sparkSession,
        lambda: write_table(accepted_orders(orders), f"{output_dir}/accepted_orders"),
        lambda: write_table(
            accepted_deliveries(deliveries), f"{output_dir}/accepted_deliveries"
        ),
        lambda: write_table(rejected, f"{output_dir}/quarantine"),
    )
    return ValidationResult(*tables)


def _select_rejected(df: DataFrame, fact: str, rules: Mapping[str, str]) -> DataFrame:
    reasons_sql = ", ".join(
        f"IF({rule}, '{reason}', NULL)" for reason, rule in rules.items()
    )
    return df.filter(_build_rejection_predicate(rules)).selectExpr(
        f"'{fact}' AS fact", f"concat_ws(',', {reasons_sql}) AS reasons", "*"
    )


def _build_rejection_predicate(rules: Mapping[str, str]) -> str:
    return " OR ".join(rules.values())
