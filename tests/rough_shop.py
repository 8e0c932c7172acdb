"""Generate a small shop dataset of edge cases. All data, including the corrupted bytes, is synthetic.

Low-cardinality IDs and timestamps produce ties, reused IDs and long change histories. Timestamps cluster
around the cutoffs that the plans use, and null or malformed values are injected wherever they can occur.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowtide.plans.common import midnight_ms
from rowtide.plans.common_sql import IMAGE_FIELDS
from rowtide.sources.inputs import SCHEMAS
from tests import plain_wire

BIG_ID = 2**62 + 1
DAYS = [
    "2025-01-30",
    "2025-02-01",
    "2025-02-15",
    "2025-03-01",
    "2025-03-15",
    "2025-03-25",
    "2025-03-27",
]
TIME_OFFSETS_MS = [
    0,
    0,
    0,
    1,
    -1,
    15_000,
    60_000,
    60_001,
    -60_000,
    600_000,
    1_800_000,
    1_800_001,
    86_400_000,
]
TEXTS = [
    "",
    None,
    "a",
    "A",
    " a",
    "a|b",
    "b",
    'say "hi"\n',
    "tab\t",
    "Café ☕",
    "𝒳",
    "<null>",
    "back\\slash",
]
MONEY_TEXTS = [
    "1.50",
    "1.5",
    "20",
    "-3.25",
    "99999999.99",
    "100000000",
    "NaN",
    "",
    None,
    "1.50\n",
    " 2",
    "1e3",
    "0.005",
]
EMAILS = [f"user{n}@example.test" for n in range(150)] + [
    " USER1@example.test ",
    "",
    " ",
    None,
    "É@x.test",
    "é@x.test",
]
STATUSES = (
    ["PENDING"] * 5
    + ["PROCESSING"] * 2
    + ["SHIPPED", "CANCELLED", "cancelled", "DELETED", "", None]
)
COUNTS = [1, 1, 2, 3, 7, 0, -2, None, 2**31 - 1, -(2**31)]
INTEGER_TEXTS = [
    "n/a",
    "2.0",
    " 3",
    "+4",
    "",
    "007",
    "-0",
    "5\n",
    "2147483648",
    "9223372036854775808",
    "٣",
]
PRICE_TEXTS = [
    "0.005",
    "-0.005",
    "+7",
    "99999999.994",
    "99999999.995",
    str(10**45),
    f"0.{1:051}",
    ".5",
    "5.",
]


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table as Parquet. Tables with no rows provided are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


class EdgeCaseShopGenerator(random.Random):
    def key(self, max_id: int) -> int | None:
        return self.choice(
            [
                1,
                1,
                self.choice([0, None, -5, BIG_ID]),
                *(self.randint(1, max_id) for _ in range(6)),
            ]
        )

    def moment(self) -> int:
        return midnight_ms(self.choice(DAYS)) + self.choice(TIME_OFFSETS_MS)

    def row_time(self) -> datetime:
        return datetime(2025, 3, 1) + timedelta(
            hours=self.randint(0, 3), microseconds=self.choice([0, 250_000, 1])
        )

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 10)
        self.shuffle(rows)
        return rows

    def row(self, table: str) -> dict:
        max_id = {"users": 60, "products": 12, "orders": 50, "order_items": 150}[table]
        choices = {
            "email": EMAILS,
            "status": STATUSES,
            "quantity": COUNTS,
            "stock_quantity": COUNTS,
        }
        choices |= dict.fromkeys(["price", "total_amount", "unit_price"], MONEY_TEXTS)
        max_ids = {"id": max_id, "user_id": 15, "order_id": 50, "product_id": 14}
        max_choices = 1 if table == "products" and self.random() < 0.5 else None
        return {
            name: (
                self.key(max_ids[name])
                if name in max_ids
                else self.choice(choices.get(name, TEXTS)[:max_choices])
            )
            for name in IMAGE_FIELDS[table][1]
        }

    def change(self) -> tuple[str, str, dict | None, dict | None]:
        table = self.choice(
            [
                "users",
                "products",
                "products",
                "orders",
                "orders",
                "order_items",
                "order_items",
            ]
        )
        operation = self.choice(["INSERT"] * 3 + ["UPDATE"] * 3 + ["DELETE"])
        after = self.row(table)
        before = after | dict(
            self.sample(list(self.row(table).items()), self.randint(0, 2))
        )
        if self.random() < 0.05:
            before, after = (
                self.choice([None, dict.fromkeys(after)]) for _ in range(2)
            )
        if (operation == "INSERT") != (self.random() < 0.05):
            before = None
        if (operation == "DELETE") != (self.random() < 0.05):
            after = None
        return table, operation, before, after

    def events(self, count: int) -> list[dict]:
        events = []
        for seq in range(-20, 3 * count - 20, 3):
            table, operation, before, after = self.change()
            extra_rows = (
                {"user_row": self.row("users"), "item_row": self.row("order_items")}
                if self.random() < 0.1
                else {}
            )
            images = [
                (
                    {**extra_rows, IMAGE_FIELDS[table][0]: row}
                    if row or extra_rows
                    else None
                )
                for row in (before, after)
            ]
            event = {
                "msg_key": self.choice(
                    [None, "", *[f"{table}:{(after or before or {}).get('id')}"] * 8]
                ),
                "table_name": (
                    table
                    if self.random() < 0.96
                    else self.choice(["Users", "", "a/b=c"])
                ),
                "operation": (
                    operation if self.random() < 0.98 else self.choice(["delete", ""])
                ),
                "before_image": images[0],
                "after_image": images[1],
            }
            payload = self.choice(events) if events and self.random() < 0.05 else event
            events.append(
                payload
                | {"seq": seq, "event_ms": self.moment(), "stored_ms": self.moment()}
            )
        return self.with_repeats(events)

    def records(self, count: int) -> list[dict]:
        records = []
        for i in range(count):
            table, operation, *rows = self.change()
            value = plain_wire.encode(
                table,
                operation,
                self.moment(),
                *(row and list(row.values()) for row in rows),
            )
            edge_case_values = [
                None,
                b"",
                value[: self.randrange(len(value))],
                value + plain_wire.field(99, "x" * 300),
                value + plain_wire.field(2, b"\xff\xfe"),
                value + plain_wire.field(1, "notes"),
                value + plain_wire.field(1, "users"),
                plain_wire.encode_message(
                    [
                        "orders",
                        "INSERT",
                        1,
                        None,
                        plain_wire.field(1, plain_wire.field(2, b"\xc3")),
                    ]
                ),
                b"\x00\x01",
            ]
            key = f"{table}:{(rows[operation != 'DELETE'] or {}).get('id')}".encode()
            records.append(
                {
                    "offset_no": 2**32 + i // 3 * 2,
                    "partition_no": i % 3,
                    "stored_ms": self.moment(),
                    "msg_key": self.choice([None, b"", b"\xff", *[key] * 9]),
                    "msg_value": (
                        self.choice(edge_case_values)
                        if i % 3 and self.random() < 0.3
                        else value
                    ),
                }
            )
        return self.with_repeats(records)

    def log(self, count: int) -> tuple[list[dict], list[dict]]:
        messages, relations, schemas = [], [], {}
        for lsn in range(count):
            table, operation, *rows = self.change()
            relation_id = list(IMAGE_FIELDS).index(table)
            columns = schemas.get(relation_id, IMAGE_FIELDS[table][1])

            def make_wal_values(row: dict | None) -> list | None:
                values = row and [
                    None if row.get(column) is None else str(row[column])
                    for column in columns
                ]
                values = values and [
                    self.choice(INTEGER_TEXTS) if self.random() < 0.06 else text
                    for text in values
                ]
                return values and self.choice(
                    [[], values[:-1], [*values, "extra"], *[values] * 12]
                )

            written_ms = self.moment()
            message = {
                "lsn": lsn,
                "kind": self.choice(
                    [operation] * 12
                    + ["BEGIN", "BEGIN", "COMMIT", "COMMIT", "TRUNCATE"]
                ),
                "xid": self.choice([None, 7, lsn]),
                "relation_id": self.choice([None, 99, *[relation_id] * 20]),
                "old_values": make_wal_values(rows[0]),
                "new_values": make_wal_values(rows[1]),
                "size_bytes": self.choice([0, 40, 2**31 - 1]),
                "written_ms": written_ms,
                "received_ms": written_ms
                + self.choice([0, 1, -20_000, 15_000, 15_001, 100_000]),
            }
            messages.append(message)
            if self.random() < 0.1:
                messages.append(
                    message
                    | {
                        "received_ms": message["received_ms"] + 60_000,
                        "new_values": None,
                    }
                )
            if self.random() < 0.12:
                extra_columns = self.sample(
                    ["id", "note", "Note", None], self.randint(0, 2)
                )
                new_columns = self.sample(
                    IMAGE_FIELDS[table][1] + extra_columns, len(IMAGE_FIELDS[table][1])
                )
                schemas[relation_id] = self.choice([columns, new_columns])
                table_name = table if self.random() < 0.9 else "notes"
                metadata = {
                    "table_name": table_name,
                    "column_names": schemas[relation_id],
                }
                relations.append({"lsn": lsn, "relation_id": relation_id, **metadata})
        return self.with_repeats(messages), self.with_repeats(relations)

    def source_rows(self, table: str, count: int) -> list[dict]:
        not_null_defaults = {"email": "", "name": "", "quantity": 0}
        rows_by_id = {}
        for _ in range(count):
            row = self.row(table)
            for name, value in row.items():
                if name.endswith("_at"):
                    row[name] = self.choice([None, self.row_time(), self.row_time()])
                elif name in ("price", "total_amount", "unit_price"):
                    row[name] = Decimal(
                        self.choice(
                            ["1.50", "1.50", "0.00", "-0.50", "20.00", "99999999.99"]
                        )
                    )
                elif value is None:
                    row[name] = not_null_defaults.get(name)
            rows_by_id[row["id"]] = row
        return [row for row in rows_by_id.values() if row["id"] is not None]

    def cart_lines(self, cart_count: int) -> list[dict]:
        lines = [
            {
                "cart_id": cart_id,
                "line_no": line_no,
                "user_id": self.key(30),
                "product_id": self.key(13),
                "quantity": self.choice(COUNTS + [1, 2] * 4),
                "requested_at": self.row_time(),
            }
            for cart_id in range(cart_count)
            for line_no in self.sample(range(-1, 9), self.randint(1, 3))
        ]
        return self.with_repeats(lines)

    def writes(self, count: int) -> list[dict]:
        text_values = TEXTS + [
            "x" * 100,
            "𝒳" * 100,
            "x" * 100 + " ",
            "𝒳" * 255,
            "x" * 256,
        ]
        stock_values = ["5", "-1", None] * 8 + INTEGER_TEXTS
        choices = {
            "price": MONEY_TEXTS[:5] * 5 + MONEY_TEXTS + PRICE_TEXTS,
            "stock_quantity": stock_values,
        }
        field_names = [
            "name",
            "name",
            "price",
            "price",
            "category",
            "brand",
            "stock_quantity",
            "Name",
            "id",
            None,
        ]

        def make_assignments() -> list | None:
            sampled_names = self.sample(field_names, self.randint(0, 7))
            assignments = [
                {
                    "field_name": name,
                    "field_text": self.choice(choices.get(name, text_values)),
                }
                for name in sampled_names
            ]
            return self.choice([None, [*assignments, None], *[assignments] * 15])

        writes = [
            {
                "write_id": write_id,
                "product_id": self.key(25),
                "operation": self.choice(["INSERT", "UPDATE"]),
                "submitted_at": self.row_time(),
                "assignments": make_assignments(),
            }
            for write_id in range(count)
        ]
        return self.with_repeats(writes)

    def tables(self) -> dict[str, list[dict]]:
        messages, relations = self.log(500)
        snapshot = {
            f"src_{table}": self.source_rows(table, 70) for table in IMAGE_FIELDS
        }
        backup = {
            row["id"]: row
            for row in self.source_rows("orders", 30) + snapshot["src_orders"][::2]
        }
        commits = [
            {
                "commit_id": commit_id,
                "group_name": self.choice(["warehouse", "Warehouse", "", "audit"]),
                "partition_no": self.choice([0, 1, 7]),
                "next_offset": 2**32 + self.randint(-5, 260),
                "committed_ms": self.moment(),
            }
            for commit_id in range(14)
        ]
        return snapshot | {
            "cdc_events": self.events(1100),
            "topic_records": self.records(330),
            "wal_messages": messages,
            "wal_relations": relations,
            "consumer_commits": commits,
            "src_orders_backup": list(backup.values()),
            "cart_lines": self.cart_lines(90),
            "product_writes": self.writes(600),
        }
