"""Small input tables covering the edge cases allowed by each table's data contract.

All data, including the corrupted text, is synthetic. Low-cardinality values make ties, duplicates
and nulls common, and the orders are heavily skewed toward one customer and one duplicated row.
"""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tierfill.sources.extracts import DEMAND, MASTER, SUPPLY, ExtractKind
from tierfill.sources.schemas import TABLE_SCHEMAS

NAMES = [
    *["Big"] * 8,
    *["big", "Big ", " Big", "Bi", "Bog", "Bigg", "B ig"],
    *[
        "",
        " ",
        '"',
        '""',
        'Quote "Q", Inc.',
        "back\\slash\\",
        "#hash",
        "tab\there",
        "null",
    ],
    *["Zoë", "Zoe\u0308", "工房", "～", "\U0001f600", "x" * 900, "x" * 899],
    *["two\nlines", "dos\r\nlines", "mac\rline"],
]
WEEKS = [
    *(f"2026-W{week:02d}" for week in (1, 2, 3, 9, 53)),
    "2027-W01",
    "2027-W53",
    "",
    "w",
]
DATES = [
    *[
        "2026-01-01",
        "2026-01-06",
        "2026-01-20",
        "2027-01-01",
        "2024-02-29",
        "1/9/26",
        "01/02/99",
    ],
    *[
        "2026-02-30",
        "2026-1-5",
        " 2026-01-05",
        "2026-01-05\n",
        "1/9/2026",
        "13/1/26",
        "",
        "TBD",
    ],
]
SITES = [
    *["North"] * 2,
    "north",
    "South/East=1",
    "",
    "~null",
    "__HIVE_DEFAULT_PARTITION__",
    "007",
]
SEGMENTS = ["Retail", "Cloud, Edge", "", "Unknown"]
COMPONENTS = ["Subcomponent_1", "Subcomponent_2"]
START = datetime(2025, 12, 28, 23, 59, 59, 999_999)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    gen = _RowGenerator(seed)
    orders = [gen.order() for _ in range(250)]
    files, lines = gen.extracts()
    return {
        "demand_orders": gen.shuffled(
            orders + [gen.copied_order()] * 120 + orders[:20]
        ),
        "supply_deliveries": gen.with_repeats([gen.delivery() for _ in range(200)]),
        "customer_tiers": gen.with_repeats([gen.listing() for _ in range(25)]),
        "planning_records": gen.with_repeats(
            [gen.planning_record() for _ in range(400)]
        ),
        "order_changes": gen.with_repeats([gen.order_change(i) for i in range(80)]),
        "tier_changes": gen.with_repeats([gen.tier_change(i) for i in range(40)]),
        "bill_of_materials": gen.with_repeats(gen.bill()),
        "supply_scenarios": [gen.scenario(i) for i in range(10)],
        "product_lead_times": [gen.lead_time() for _ in range(20)],
        "site_lanes": [gen.lane(i) for i in range(30)],
        "extract_files": files,
        "extract_lines": lines,
    }


class _RowGenerator(random.Random):
    def maybe(self, values: list):
        return None if self.random() < 0.06 else self.choice(values)

    def shuffled(self, rows: list) -> list:
        return self.sample(rows, len(rows))

    def with_repeats(self, rows: list) -> list:
        return self.shuffled(rows + self.choices(rows, k=len(rows) // 5))

    def moment(self) -> datetime:
        days = self.choice([0, 1, 7, 30, 200, 400])
        return START + timedelta(days=days, microseconds=self.randrange(3))

    def order(self) -> dict:
        return {
            "week": self.maybe(WEEKS),
            "delivery_date": self.maybe(DATES),
            "order_id": self.maybe(["a", "b", "B", "c", "", "é"]),
            "customer_name": self.maybe(NAMES),
            "product_type": self.maybe(
                ["Advanced_Chip"] * 5 + ["P0", "P1", "P2", "P5", "Lid", ""]
            ),
            "quantity": self.maybe([-3, 0, 1, 1, 2, 3, 7, 22, 49, 200]),
            "site": self.maybe(SITES),
            "booked_at": self.moment(),
        }

    def copied_order(self) -> dict:
        return {
            **self.order(),
            "week": "2026-W02",
            "customer_name": "Big",
            "quantity": 9,
        }

    def delivery(self) -> dict:
        return {
            **self.order(),
            "product_type": self.maybe(
                [*COMPONENTS * 3, "Lid", "subcomponent_1", "Advanced_Chip"]
            ),
            "quantity": self.maybe([-5, 0, *[40, 41, 50, 55, 60] * 4, 900]),
        }

    def listing(self) -> dict:
        return {
            "customer_name": self.maybe(NAMES),
            "priority": self.maybe([-1, 1, 1, 2, 12, 99, 120]),
            "market_segment": self.maybe(SEGMENTS),
        }

    def planning_record(self) -> dict:
        edge_values = [float("nan"), float("inf"), -float("inf"), 1e12 + 1, -0.5, 0.0]
        day = START + timedelta(
            days=self.choice([0, 1, 2, 9, 30, 31, 60, 75, 150, 368, 369, 380])
        )
        feed, product = self.choice(
            [("supply", "A"), ("supply", "B"), ("demand", "C")] * 4
            + [
                ("supply", "C"),
                ("demand", "A"),
                ("Supply", "A"),
                ("demand", None),
                ("supply", "a"),
            ]
        )
        return {
            "feed": feed,
            "delivery_date": self.maybe([day]),
            "product_type": product,
            "quantity": self.maybe(
                [*edge_values, *[7.9, -7.9, 10.0, 10.0, 20.0, 33.3, -41.0] * 3]
            ),
            "site": self.maybe(SITES),
        }

    def order_change(self, index: int) -> dict:
        return {
            **self.order(),
            "change_id": index * 7 % 81,
            "changed_at": self.moment(),
            "change_type": self.choice(["new", "amend", "cancel", "cancel", "CANCEL"]),
            "order_id": self.choice(["a", "b", "z", ""]),
            "customer_name": self.choice(NAMES),
        }

    def tier_change(self, index: int) -> dict:
        return {
            **self.listing(),
            "change_id": index * 7 % 41 - 20,
            "changed_at": self.moment(),
            "change_type": self.choice(["set", "set", "delete", "other"]),
            "customer_name": self.choice(NAMES[:20] + ["Newcomer"]),
        }

    def scenario(self, scenario_id: int) -> dict:
        percentages = [None, -10, 0, 33, 100, 157, 2**31 - 1]
        return {
            "scenario_id": scenario_id,
            "supply_1_pct": self.choice(percentages),
            "supply_2_pct": self.choice(percentages),
            "delay_weeks": self.choice([None, 0, 1, 3, -2, 500, 2**31 - 1, -(2**31)]),
        }

    def bill(self) -> list[dict]:
        edges = [("Advanced_Chip", component, 1) for component in COMPONENTS]
        for parent in range(12):
            children = [f"P{child}" for child in range(parent + 1, 12)] + [
                *COMPONENTS,
                "Lid",
            ]
            for _ in range(3):
                edges.append(
                    (f"P{parent}", self.choice(children), self.maybe([0, 1, 1, 2, 3]))
                )
        cycles = "L1 L2, L2 L1, L2 Bridge, Bridge L3, L3 L3, L3 Lid, Top L1, Top P9"
        edges += [(*edge.split(), 2) for edge in cycles.split(", ")] + [
            ("P11", "P0", -1)
        ]
        return [
            dict(zip(TABLE_SCHEMAS["bill_of_materials"].names, edge)) for edge in edges
        ]

    def lead_time(self) -> dict:
        names = ["Advanced_Chip", "Lid", *COMPONENTS, *(f"P{i}" for i in range(12))]
        return {
            "product_type": self.choice(names),
            "lead_weeks": self.maybe([-2, 0, 1, 3, 60]),
        }

    def lane(self, lane_id: int) -> dict:
        endpoints = {
            column: self.choice([*SITES, "Depot"])
            for column in ("from_site", "to_site")
        }
        return {
            "lane_id": lane_id,
            **endpoints,
            "transit_weeks": self.maybe([-1, 0, 0, 1, 2, 4]),
        }

    def extracts(self) -> tuple[list[dict], list[dict]]:
        specs = [
            (kind.file_name(suffix), kind)
            for kind in (SUPPLY, DEMAND)
            for suffix in "0123"
        ]
        specs += [
            ("demand_data_[a] {b}%41+*.csv", DEMAND),
            ("supply_data_.csv", SUPPLY),
            ("supply_data_12:30.csv", SUPPLY),
            ("demand_data_ü.csv", DEMAND),
            ("demand_data_4.csv.bak", DEMAND),
            ("Supply_Data_5.csv", SUPPLY),
            ("_hidden", DEMAND),
            (MASTER.pattern, MASTER),
        ]
        files, lines = [], []
        for file_id, (name, kind) in enumerate(specs, start=2**40):
            force_valid = kind is MASTER or name.endswith("_0.csv")
            headers = [kind.header, kind.header + "\r"]
            malformed = [None, kind.header + "\r\r", "\ufeff" + kind.header]
            files.append(
                {
                    "file_id": file_id,
                    "file_name": name,
                    "modified_at": START + timedelta(microseconds=self.randrange(4)),
                    "finished": force_valid or self.random() < 0.9,
                    "header_line": self.choice(
                        headers if force_valid else headers * 6 + malformed
                    ),
                }
            )
            count = self.choice([60] if force_valid else [0, 60, 60, 60, 60])
            lines += [
                {"file_id": file_id, "line_text": self.line(kind)} for _ in range(count)
            ]
        lines.append({"file_id": -1, "line_text": "belongs to no file"})
        return files, [
            {**line, "line_id": i} for i, line in enumerate(self.with_repeats(lines))
        ]

    def line(self, kind: ExtractKind) -> str:
        factories = {
            SUPPLY.name: self.delivery,
            DEMAND.name: self.order,
            MASTER.name: self.listing,
        }
        row = factories[kind.name]()
        if self.random() < 0.15:
            numbers = [
                "+5",
                "007",
                "-0",
                "12 pcs",
                " 3",
                "1.0",
                "1e2",
                "٣",
                "9" * 19,
                str(2**31),
            ]
            row["priority"], row["quantity"] = self.choice(numbers), self.choice(
                numbers[:-1]
            )
        buffer = io.StringIO()
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        fields = map(row.get, kind.schema.names)
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        line = buffer.getvalue().replace("\n", "")
        malformed = [
            "",
            "\r",
            " ",
            kind.header,
            line + ",",
            line[: len(line) // 2],
            f'x"{line}',
        ]
        return self.choice(malformed if self.random() < 0.15 else [line, line + "\r"])
