"""A small shop dataset covering the edge cases its schemas allow. All data, including malformed JSON, is synthetic.

Values come from small pools, so ties, duplicates and collisions are frequent. Foreign keys are skewed: one user,
product, order and category each account for a third of the referencing rows. IDs include negative and 64-bit values.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.building import REPLICAS, row_to_json
from tillhouse import model
from tillhouse.model import (
    CATEGORIES,
    ORDER_DETAILS,
    ORDERS,
    PRODUCTS,
    REVIEWS,
    SHOP_TABLES,
    USERS,
    Field,
    Table,
)

_ROW_COUNTS = {
    "users": 40,
    "productcategories": 24,
    "products": 90,
    "orders": 150,
    "orderdetails": 900,
    "reviews": 200,
    "loyaltypoints": 150,
}

# Query cutoff dates, a leap day, and the hours that daylight saving time skips and repeats in New York.
_TIMESTAMPS = [
    datetime(2023, 12, 31, 23, 59, 59),
    datetime(2024, 2, 29, 8),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 9, 15),
    datetime(2024, 11, 1),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 12, 1),
    datetime(2024, 12, 12),
    datetime(2024, 12, 25),
    datetime(2025, 1, 1),
]
_TIME_OFFSETS = [timedelta(0)] * 3 + [
    timedelta(microseconds=micros) for micros in (-1, 1, 120_000)
]
_TIME_OFFSETS += [timedelta(days=days) for days in (-7, 1, 7)]

_TEXTS = [
    "",
    " padded ",
    "Größe",
    'say "4.0", \\ 1e2\n',
    "箱 📦",
    "plain",
    "plain",
    "Plain",
    "null",
    "é" * 51,
    "long " * 30,
]
_VALUE_POOLS = {
    "first_name": ["Ann"] * 12 + _TEXTS,
    "last_name": ["Lee"] * 12 + _TEXTS,
    "phone": [
        "",
        "n/a",
        "²",
        "+٩٩٩",
        "9" * 25,
        "9" * 21,
        *(f"+9 ({n})" for n in range(14)),
        *(f"+9{n}" for n in range(14)),
    ],
    "loyalty_status": [*model.LOYALTY_TIERS * 4, "gold", " Gold", ""],
    "status": [*model.ORDER_STATUSES, "RETURNED", "Pending "],
    "reason": ["Promotion", " PROMOTION ", "\tpromotion", "Order", "", "r" * 256],
    "rating": [1, 2, 3, 4, 5] * 4 + [0, 6, -3],
    "quantity": [1, 1, 2, 5, 0, 2_000_000_000],
    "stock_quantity": [0, 7, 7, -1],
    "points": [0, 10, 500, -20, -400, 2**31 - 1, -(2**31)],
}
_AMOUNTS = [
    Decimal(amount)
    for amount in (
        "0.00",
        "0.01",
        "2.50",
        "2.50",
        "5.00",
        "10.01",
        "-0.03",
        "99999999.99",
    )
]
_BAD_VALUES = [
    None,
    "soon",
    "4",
    " 4",
    True,
    -1,
    1.5,
    "10.005",
    2**63,
    "2024-02-30T00:00:00",
    "2024-11-05 08:30:00",
    "2024-11-05",
]
_BAD_PAYLOADS = [None, "", "null", "[1, 2]", '"ping"', "{}", "{'user_id': 1}"]


class EdgeCaseShopGenerator:
    """Builds the rows of all input tables from a seed."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.ids = {
            name: [1, 0, -7, 2**62 + 1, 2**62 + 2, *range(2, size - 3)]
            for name, size in _ROW_COUNTS.items()
        }
        self.stored = {
            table: [self._row(table, key) for key in self.ids[table.name]]
            for table in SHOP_TABLES
        }

    def tables(self) -> dict[Table, list[dict]]:
        categories, reviews = self.stored[CATEGORIES], self.stored[REVIEWS]
        # A ten-level hierarchy, a cycle with a child category, and a self-referencing category.
        parents = {
            1: None,
            **{key: key - 1 for key in range(2, 11)},
            11: 12,
            12: 13,
            13: 11,
            14: 13,
            15: 15,
            16: 999,
        }
        for row in categories:
            row["parent_category_id"] = parents.get(
                row["category_id"], row["parent_category_id"]
            )
        reviews += [
            {**self.random.choice(reviews[:8]), "review_id": 5000 + index}
            for index in range(60)
        ]
        return {
            **self.stored,
            model.AUDIT_LOG: self._log(700),
            model.TOPIC_MESSAGES: self._messages(500),
            model.INTAKE_ROWS: self._intake(900),
            model.DELETE_REQUESTS: self._delete_requests(),
            model.CATEGORY_GROUPS: [
                {
                    "group_no": 9,
                    "group_name": None,
                    "subcategories": ["b", None, "b", " a "],
                },
                {"group_no": -2, "group_name": "Empty", "subcategories": []},
                {
                    "group_no": 2**62,
                    "group_name": "n" * 120,
                    "subcategories": [str(n) for n in range(40)],
                },
                {"group_no": 4, "group_name": "None", "subcategories": None},
            ],
            model.REJECTED_MESSAGES: [
                {
                    **row,
                    "reject_id": -index,
                    "msg_offset": row["msg_offset"] // 2,
                    "rejected_at": row["received_at"],
                }
                for index, row in enumerate(self._messages(300))
            ],
            **{replica: self._drifted(table) for table, replica in REPLICAS.items()},
        }

    def _drifted(self, table: Table) -> list[dict]:
        """Build a replica of the table with missing rows, extra rows, and modified fields or entire rows."""
        rows = [dict(row) for row in self.stored[table][2:]]
        for row in rows:
            if table.status and row[table.status] and self.random.random() < 0.9:
                row[table.status] = row[table.status].lower()
            for field in self.random.sample(
                table.value_fields, self.random.choice([0, 0, 0, 1, 3])
            ):
                row[field.name] = self._value(field)
        return rows + [self._row(table, key) for key in (-(2**62), 70_000)]

    def _key(self, table_name: str, new: float = 0.1) -> int:
        """The hot id, another stored one, or with probability ``new`` one that is not stored."""
        draw = self.random.random()
        if draw < new:
            return 7000 + self.random.randrange(25)
        return (
            1
            if draw < new + (1 - new) / 3
            else self.random.choice(self.ids[table_name])
        )

    def _time(self) -> datetime:
        return self.random.choice(_TIMESTAMPS) + self.random.choice(_TIME_OFFSETS)

    def _value(self, field: Field):
        if not field.required and self.random.random() < 0.12:
            return None
        if field.parent:
            return self._key(field.parent)
        if field.name == "email":
            template = self.random.choice(
                ["a{}@x.example"] * 4
                + ["A{}@X.example", "ü{}@x.example", "Ü{}@x.example"]
            )
            return template.format(self.random.randrange(45))
        if field.type == model.TIME:
            return self._time()
        return self.random.choice(
            _AMOUNTS
            if field.type == model.MONEY
            else _VALUE_POOLS.get(field.name, _TEXTS)
        )

    def _row(self, table: Table, key: int) -> dict:
        return {
            table.id: key,
            **{field.name: self._value(field) for field in table.value_fields},
        }

    def _json(self, row: dict) -> str | None:
        """Serialize the row to JSON, corrupting about one payload in four."""
        draw = self.random.random()
        key = self.random.choice(list(row))
        if draw < 0.04:
            return self.random.choice(
                [
                    *_BAD_PAYLOADS,
                    row_to_json(row)[:-3],
                    row_to_json(row) + " x",
                    f"[{row_to_json(row)}]",
                ]
            )
        if draw < 0.11:
            return row_to_json(
                {
                    name.upper() if name == key else name: value
                    for name, value in row.items()
                }
            )
        if draw < 0.21:
            return row_to_json({**row, key: self.random.choice(_BAD_VALUES)})
        if draw < 0.26:
            return row_to_json({"client": {key: 1, "tags": [2.5]}, "a.b": [], **row})
        return row_to_json(row)

    def _log(self, count: int) -> list[dict]:
        entries = []
        for log_id, change_id in enumerate(
            self.random.sample(range(2**60, 2**60 + 2 * count), count)
        ):
            table = self.random.choice(
                [*SHOP_TABLES, USERS, ORDERS, PRODUCTS, ORDER_DETAILS]
            )
            key = self._key(table.name, new=0.4)
            operation = self.random.choice(
                ["INSERT"] * 8 + ["UPDATE"] * 8 + ["DELETE"] * 3 + ["insert"]
            )
            existing_rows = [row for row in self.stored[table] if row[table.id] == key]
            after_image = self.random.choice([*existing_rows, self._row(table, key)])
            entries.append(
                {
                    "log_id": log_id,
                    "change_id": change_id,
                    "table_name": (
                        table.name
                        if self.random.random() < 0.97
                        else table.name.title()
                    ),
                    "operation": operation,
                    "user_id": self.random.choice([None, 99]),
                    "operation_time": (
                        self._time() if self.random.random() < 0.9 else None
                    ),
                    "old_data": (
                        None
                        if operation == "INSERT"
                        else self._json(self._row(table, key))
                    ),
                    "new_data": (
                        None if operation == "DELETE" else self._json(after_image)
                    ),
                    "is_processed": self.random.choice(
                        [False, False, False, True, True, None]
                    ),
                }
            )
        return entries

    def _messages(self, count: int) -> list[dict]:
        """Generate messages in arrival order, with duplicate deliveries inserted at random later positions."""
        deliveries = []
        received_at = datetime(2024, 12, 24, 12)
        for offset in range(count):
            received_at += self.random.choice(
                [
                    timedelta(0),
                    timedelta(minutes=1),
                    timedelta(minutes=5),
                    timedelta(microseconds=1),
                ]
            )
            topic, table = self.random.choice(
                [("new_user_events", USERS)] + [("new_review_events", REVIEWS)] * 2
            )
            text = self._json(
                {field.name: self._value(field) for field in table.value_fields}
            )
            payload = None if text is None else text.encode()
            deliveries.append(
                {
                    "topic": topic if self.random.random() < 0.97 else topic.upper(),
                    "msg_partition": self.random.randrange(3),
                    "msg_offset": 2**40 - offset,
                    "received_at": received_at,
                    "msg_value": (
                        payload
                        if self.random.random() < 0.98
                        else b'{"email": "\xff\xed\xa0\x80"}'
                    ),
                }
            )
        deliveries.sort(
            key=lambda row: (
                row["received_at"],
                row["msg_partition"],
                row["msg_offset"],
            )
        )
        for _ in range(count // 3):
            index = self.random.choice([3, self.random.randrange(len(deliveries))])
            deliveries.insert(
                self.random.randint(index, len(deliveries)), deliveries[index]
            )
        return deliveries

    def _intake(self, count: int) -> list[dict]:
        rows = []
        for intake_id in self.random.sample(range(-50, 3 * count), count):
            table = self.random.choice([*SHOP_TABLES, USERS])
            table_name = (
                table.name
                if self.random.random() < 0.97
                else self.random.choice([None, "", "Users"])
            )
            row_json = self._json(self._row(table, self._key(table.name, new=0.8)))
            rows.append(
                {"intake_id": intake_id, "table_name": table_name, "row_json": row_json}
            )
        return rows

    def _delete_requests(self) -> list[dict]:
        targets = [
            {},
            {"category_id": 15},
            {"category_id": 3},
            {"category_id": 3, "user_id": 5},
            {"category_id": 999},
        ]
        for table in (USERS, PRODUCTS, ORDERS):
            targets += [
                {table.id: key}
                for key in (*self.random.sample(self.ids[table.name], 4), 7001, 7002)
            ]
        return [
            {"request_id": request_id, **target}
            for request_id, target in enumerate(targets)
        ]
