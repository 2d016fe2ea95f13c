"""Test data builders. All names, emails, phone numbers and texts in the tests are synthetic."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse import model
from tillhouse.model import Table

REPLICAS = {
    table: replace(table, file_name=f"replica_{table.name}")
    for table in (model.USERS, model.PRODUCTS, model.ORDERS)
}

INPUT_TABLES = (
    *model.SHOP_TABLES,
    model.AUDIT_LOG,
    model.TOPIC_MESSAGES,
    model.INTAKE_ROWS,
    model.DELETE_REQUESTS,
    model.CATEGORY_GROUPS,
    model.REJECTED_MESSAGES,
    *REPLICAS.values(),
)

NOON = datetime(2024, 12, 20, 12)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "decimal(10,2)": pa.decimal128(10, 2),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def make_arrow_table(table: Table, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from mappings or sequences in column order. Omitted columns are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(table.columns, row))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema((field.name, _ARROW_TYPES[field.type]) for field in table.fields),
    )


def make_dataframe(
    spark: SparkSession, table: Table, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def append_parquet_file(
    data_dir: Path, table: Table, rows: Iterable[Mapping | Sequence]
) -> None:
    """Append a Parquet file to a table, with an increasing modification time so streams read the files in order."""
    table_dir = data_dir / f"{table.file_name or table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    file_path = table_dir / f"part-{file_index:03d}.parquet"
    pq.write_table(make_arrow_table(table, rows), file_path)
    os.utime(file_path, (NOON.timestamp() + file_index,) * 2)


def write_input_tables(
    data_dir: Path, tables: Mapping[Table, Sequence], files: int = 1
) -> str:
    """Write each input table as ``files`` Parquet files. Tables missing from ``tables`` are written empty."""
    for table in INPUT_TABLES:
        rows = tables.get(table, [])
        for part in range(files):
            append_parquet_file(
                data_dir,
                table,
                rows[len(rows) * part // files : len(rows) * (part + 1) // files],
            )
    return str(data_dir)


def row_to_json(row: Mapping) -> str:
    return json.dumps(
        row,
        default=lambda value: (
            float(value) if isinstance(value, Decimal) else value.isoformat()
        ),
    )


def make_user(user_id: int, **overrides) -> dict:
    defaults = {
        "first_name": "Ann",
        "last_name": "Lee",
        "email": f"user{user_id}@shop.example",
        "phone": f"+9{user_id}",
    }
    return {
        "user_id": user_id,
        **defaults,
        "registration_date": NOON,
        "loyalty_status": "Gold",
        **overrides,
    }


def make_category(
    category_id: int, parent: int | None = None, name: str = "Books"
) -> dict:
    return {"category_id": category_id, "name": name, "parent_category_id": parent}


def make_product(product_id: int, category_id: int | None = None, **overrides) -> dict:
    defaults = {"price": Decimal("1.10"), "stock_quantity": 3, "creation_date": NOON}
    return {
        "product_id": product_id,
        "name": "atlas",
        "description": None,
        "category_id": category_id,
        **defaults,
        **overrides,
    }


def make_order(
    order_id: int, user_id: int | None, amount: str = "10.00", **overrides
) -> dict:
    defaults = {
        "order_date": NOON,
        "total_amount": Decimal(amount),
        "status": "Completed",
        "delivery_date": None,
    }
    return {"order_id": order_id, "user_id": user_id, **defaults, **overrides}


def make_order_detail(
    line_id: int, order_id: int | None, product_id: int | None, **overrides
) -> dict:
    defaults = {
        "quantity": 1,
        "price_per_unit": Decimal("2.50"),
        "total_price": Decimal("2.50"),
    }
    return {
        "order_detail_id": line_id,
        "order_id": order_id,
        "product_id": product_id,
        **defaults,
        **overrides,
    }


def make_review(
    review_id: int, user_id: int, product_id: int, rating: int = 4, **overrides
) -> dict:
    defaults = {"rating": rating, "review_text": None, "created_at": NOON}
    return {
        "review_id": review_id,
        "user_id": user_id,
        "product_id": product_id,
        **defaults,
        **overrides,
    }


def make_log_entry(
    change_id: int, table: Table, row: Mapping, operation: str = "INSERT", **overrides
) -> dict:
    """Build an unprocessed audit log entry with ``row`` as its after image, or its before image for a DELETE."""
    row_image = {"old_data" if operation == "DELETE" else "new_data": row_to_json(row)}
    defaults = {
        "table_name": table.name,
        "operation": operation,
        "operation_time": NOON,
        "is_processed": False,
    }
    return {
        "log_id": change_id,
        "change_id": change_id,
        **defaults,
        **row_image,
        **overrides,
    }


def make_message(
    offset: int, payload: Mapping | bytes | None, topic: str | None = None, **overrides
) -> dict:
    """Build a topic message from raw bytes, or from a user or review serialized as JSON without its ID."""
    if isinstance(payload, Mapping):
        topic = topic or (
            "new_review_events" if "review_id" in payload else "new_user_events"
        )
        payload = row_to_json(dict(list(payload.items())[1:])).encode()
    return {
        "topic": topic,
        "msg_partition": 0,
        "msg_offset": offset,
        "received_at": NOON,
        "msg_value": payload,
        **overrides,
    }
