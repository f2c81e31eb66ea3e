"""Factories for synthetic input rows. Fields that a test omits get neutral defaults."""

import os
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierfill.sources import schemas
from tierfill.sources.extracts import ExtractKind
from tierfill.sources.tables import from_records

FIRST_MONDAY = datetime(2025, 12, 29)


def week_label(week_number: int) -> str:
    return f"2026-W{week_number:02d}"


def order(order_id, quantity, customer="X", due=1, **overrides) -> dict:
    return {
        "week": due and week_label(due),
        "order_id": order_id,
        "customer_name": customer,
        "product_type": "Advanced_Chip",
        "quantity": quantity,
        "booked_at": FIRST_MONDAY,
        **overrides,
    }


def delivery(product, quantity, due=1, **overrides) -> dict:
    return order(None, quantity, None, due, product_type=product, **overrides)


def make_kit_deliveries(quantity, due=1, **overrides) -> list[dict]:
    """Return one delivery of ``quantity`` units for each of the two components."""
    return [delivery(f"Subcomponent_{i}", quantity, due, **overrides) for i in (1, 2)]


def listing(customer, priority, segment="Retail") -> dict:
    return {"customer_name": customer, "priority": priority, "market_segment": segment}


def make_planning_record(product, quantity, due=1, **overrides) -> dict:
    return {
        "feed": "demand" if product == "C" else "supply",
        "delivery_date": FIRST_MONDAY + timedelta(weeks=due - 1),
        "product_type": product,
        "quantity": quantity,
        **overrides,
    }


def make_change_event(change_id, day_offset, change_type, values) -> dict:
    changed_at = FIRST_MONDAY + timedelta(days=day_offset)
    return {
        **values,
        "change_id": change_id,
        "changed_at": changed_at,
        "change_type": change_type,
    }


def write_extract_file(
    folder: Path, kind: ExtractKind, suffix: str, *lines: str, hour: int = 0
) -> Path:
    """Write a single-file extract with its mtime set to ``hour`` hours after ``FIRST_MONDAY``."""
    folder.mkdir(parents=True, exist_ok=True)
    path = folder / kind.file_name(suffix)
    path.write_bytes("\n".join([kind.header, *lines]).encode())
    mtime = (FIRST_MONDAY + timedelta(hours=hour)).timestamp()
    os.utime(path, (mtime, mtime))
    return path


def corrupt_file_preserving_metadata(path: Path) -> None:
    """Corrupt a file but preserve its size and mtime, so that only a read detects the change."""
    original_stat = path.stat()
    path.write_bytes(b"?" * original_stat.st_size)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


class DataFrameBuilder:
    """Build typed DataFrames from lists of rows."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def table(self, columns: str, rows) -> DataFrame:
        schema = StructType.fromDDL(columns)
        return from_records(
            self.spark, (dict(zip(schema.names, row)) for row in rows), schema
        )

    def orders(self, rows) -> DataFrame:
        return from_records(self.spark, rows, schemas.ORDERS)

    def deliveries(self, rows) -> DataFrame:
        return from_records(self.spark, rows, schemas.DELIVERIES)

    def master(self, rows) -> DataFrame:
        return from_records(self.spark, rows, schemas.MASTER)

    def inputs(
        self, orders, deliveries, master
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        return self.orders(orders), self.deliveries(deliveries), self.master(master)

    def records(self, rows) -> DataFrame:
        return from_records(self.spark, rows, schemas.PLANNING_RECORDS)

    def order_changes(self, rows) -> DataFrame:
        return from_records(self.spark, rows, schemas.ORDER_CHANGES)

    def tier_changes(self, rows) -> DataFrame:
        return from_records(self.spark, rows, schemas.TIER_CHANGES)

    def bill(self, edges) -> DataFrame:
        return self.table("parent_type string, child_type string, units_per int", edges)
