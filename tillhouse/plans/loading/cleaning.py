"""Prepare intake rows: apply defaults, normalize phone numbers, assign ids and profile JSON fields."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr

from tillhouse.functions.json_rows import (
    JSON_FIELDS,
    is_key_missing_sql,
    parse_json_objects,
    parse_json_rows,
    explode_json_types,
)
from tillhouse.functions.text import clean_phone
from tillhouse.functions.times import bind_as_of
from tillhouse.model import (
    PRODUCTS,
    SHOP_TABLES,
    TABLE_BY_NAME,
    USERS,
    Table,
    get_distinct_fields,
    case_by_table,
    in_list_sql,
)
from tillhouse.operators.keys import union_all
from tillhouse.operators.ordered import add_running_aggregates
from tillhouse.sources.stores import Store, filter_by_table


def with_defaults(df: DataFrame, table: Table, as_of: datetime) -> DataFrame:
    """Add any table columns missing from a typed DataFrame, filled with their default or null if they have none."""
    missing_columns = {
        field.name: expr(
            f"CAST({bind_as_of(field.default or 'NULL', as_of)} AS {field.type})"
        )
        for field in table.fields
        if field.name not in df.columns
    }
    return df.withColumns(missing_columns)


def preview_defaults(intake: DataFrame, as_of: datetime) -> DataFrame:
    """Return each intake row's timestamp and stock quantity after applying defaults, and whether a default was used."""
    tables = [
        table for table in SHOP_TABLES if any(field.default for field in table.fields)
    ]
    incoming_df = intake.filter(
        in_list_sql("table_name", [table.name for table in tables])
    )
    parsed_df = parse_json_rows(
        incoming_df,
        "row_json",
        [field for field in get_distinct_fields(tables) if field.default],
        as_of,
    )

    def is_defaulted_sql(table: Table) -> str:
        return " OR ".join(
            is_key_missing_sql(field) for field in table.fields if field.default
        )

    return parsed_df.filter(f"{JSON_FIELDS} IS NOT NULL").selectExpr(
        "intake_id",
        "table_name",
        f"{case_by_table(lambda table: table.time, tables)} AS row_time",
        f"IF(table_name = '{PRODUCTS.name}', stock_quantity, NULL) AS stock_quantity",
        f"{case_by_table(is_defaulted_sql, tables)} AS defaulted",
    )


def preview_cleaned_phones(intake: DataFrame) -> DataFrame:
    """Return the raw and normalized phone number of each incoming user."""
    users = parse_json_objects(filter_by_table(intake, USERS), "row_json").filter(
        f"{JSON_FIELDS} IS NOT NULL"
    )
    raw_phones = users.selectExpr("intake_id", f"{JSON_FIELDS}['phone'] AS raw_phone")
    return raw_phones.withColumn("phone", clean_phone("raw_phone"))


def assign_sequential_ids(intake: DataFrame, store: Store) -> DataFrame:
    """Assign each intake row a ``new_id`` that continues its table's id sequence in arrival order."""
    max_ids = union_all(
        store.read_or_empty(table).selectExpr(
            f"'{table.name}' AS table_name", f"coalesce(max({table.id}), 0) AS last_id"
        )
        for table in SHOP_TABLES
    )
    incoming_df = intake.filter(in_list_sql("table_name", TABLE_BY_NAME)).select(
        "intake_id", "table_name"
    )
    numbered_df = add_running_aggregates(
        incoming_df, ["table_name"], ["intake_id"], totals={"place": "1"}
    )
    # Safe to broadcast: max_ids has one row per shop table.
    return numbered_df.join(broadcast(max_ids), "table_name").selectExpr(
        "intake_id", "table_name", "last_id + place AS new_id"
    )


def profile_fields(intake: DataFrame) -> DataFrame:
    """Count intake rows by table, top-level key and JSON type, and flag whether each key is in the table's schema."""
    return (
        explode_json_types(
            intake.filter(in_list_sql("table_name", TABLE_BY_NAME)), "row_json"
        )
        .groupBy("table_name", "field_name", "json_type")
        .agg(count("*").alias("row_count"), F.min("intake_id").alias("first_intake_id"))
        .withColumn(
            "is_column",
            expr(case_by_table(lambda table: in_list_sql("field_name", table.columns))),
        )
    )
