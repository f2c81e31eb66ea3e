"""Explicit schemas for all input tables. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
FLAG = BooleanType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ORDER_FIELDS = {
    "week": TEXT,
    "delivery_date": TEXT,
    "order_id": TEXT,
    "customer_name": TEXT,
    "product_type": TEXT,
    "quantity": LONG,
    "site": TEXT,
}
_MASTER_FIELDS = {"customer_name": TEXT, "priority": INT, "market_segment": TEXT}
_CHANGE_FIELDS = {"change_id": LONG, "changed_at": TIMESTAMP_NTZ, "change_type": TEXT}

# Rows that match on all of these columns are duplicates of the same order.
ORDER_COLUMNS = tuple(_ORDER_FIELDS)
# Order IDs are reused across customers, so changes and snapshots use this composite key.
ORDER_KEY = ("customer_name", "order_id")

ORDERS = build_schema(**_ORDER_FIELDS, booked_at=TIMESTAMP_NTZ)
DELIVERIES = build_schema(
    week=TEXT,
    delivery_date=TEXT,
    product_type=TEXT,
    quantity=LONG,
    site=TEXT,
    booked_at=TIMESTAMP_NTZ,
)
MASTER = build_schema(**_MASTER_FIELDS)
PLANNING_RECORDS = build_schema(
    feed=TEXT,
    delivery_date=TIMESTAMP_NTZ,
    product_type=TEXT,
    quantity=DoubleType(),
    site=TEXT,
)
ORDER_CHANGES = build_schema(**_CHANGE_FIELDS, **_ORDER_FIELDS)
TIER_CHANGES = build_schema(**_CHANGE_FIELDS, **_MASTER_FIELDS)
BILL_OF_MATERIALS = build_schema(parent_type=TEXT, child_type=TEXT, units_per=INT)
LEAD_TIMES = build_schema(product_type=TEXT, lead_weeks=INT)
LANES = build_schema(lane_id=LONG, from_site=TEXT, to_site=TEXT, transit_weeks=INT)
SCENARIOS = build_schema(
    scenario_id=LONG,
    scenario_name=TEXT,
    supply_1_pct=INT,
    supply_2_pct=INT,
    delay_weeks=INT,
)
EXTRACT_FILES = build_schema(
    file_id=LONG,
    file_name=TEXT,
    modified_at=TIMESTAMP_NTZ,
    finished=FLAG,
    header_line=TEXT,
)
EXTRACT_LINES = build_schema(line_id=LONG, file_id=LONG, line_text=TEXT)

TABLE_SCHEMAS = {
    "demand_orders": ORDERS,
    "supply_deliveries": DELIVERIES,
    "customer_tiers": MASTER,
    "planning_records": PLANNING_RECORDS,
    "order_changes": ORDER_CHANGES,
    "tier_changes": TIER_CHANGES,
    "bill_of_materials": BILL_OF_MATERIALS,
    "product_lead_times": LEAD_TIMES,
    "site_lanes": LANES,
    "supply_scenarios": SCENARIOS,
    "extract_files": EXTRACT_FILES,
    "extract_lines": EXTRACT_LINES,
}
