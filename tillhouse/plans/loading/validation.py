"""Validate rows against the model's column rules, unique keys and foreign keys."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions.json_rows import JSON_FIELDS, parse_json_rows
from tillhouse.functions.rules import invalid_columns_sql
from tillhouse.model import SHOP_TABLES, TABLE_BY_NAME, Field, Table, in_list_sql
from tillhouse.operators.keys import union_all
from tillhouse.sources.stores import Store, filter_by_table
from tillhouse.workspace import pin

# Reported instead of column names when the input is not a JSON object.
INVALID_JSON_ERROR = "json"


def intake_errors_sql(table: Table, strict_at: datetime | None = None) -> str:
    """Build a SQL expression listing a parsed JSON row's validation errors, or an empty string if it is valid."""
    return f"IF({JSON_FIELDS} IS NULL, '{INVALID_JSON_ERROR}', {invalid_columns_sql(table.fields, strict_at)})"


def validate_intake(intake: DataFrame, table: Table, as_of: datetime) -> DataFrame:
    """List the invalid columns of each raw intake row for ``table``.

    ``storage_errors`` covers type mismatches and database constraints; ``strict_errors`` adds the loader's rules.
    """
    parsed_df = parse_json_rows(
        filter_by_table(intake, table), "row_json", table.fields
    )
    return parsed_df.selectExpr(
        "intake_id",
        f"{intake_errors_sql(table)} AS storage_errors",
        f"{intake_errors_sql(table, as_of)} AS strict_errors",
    )


def validate(df: DataFrame, table: Table, as_of: datetime) -> DataFrame:
    """Add ``storage_errors`` and ``strict_errors`` to rows that already have the table's column types."""
    return df.selectExpr(
        "*",
        f"{invalid_columns_sql(table.fields, from_json=False)} AS storage_errors",
        f"{invalid_columns_sql(table.fields, as_of, from_json=False)} AS strict_errors",
    )


def find_rule_violations(store: Store, as_of: datetime) -> DataFrame:
    """Return stored rows that fail the loader's validation at ``as_of``, with their invalid columns."""
    return union_all(
        validate(store.read(table), table, as_of)
        .filter("strict_errors != ''")
        .selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.id} AS row_id",
            "storage_errors",
            "strict_errors",
        )
        for table in SHOP_TABLES
    )


def find_duplicate_keys(intake: DataFrame, store: Store) -> DataFrame:
    """Return ids and emails that occur more than once in the stored and incoming rows combined."""
    unique_keys = [
        (table, field)
        for table in SHOP_TABLES
        for field in table.fields
        if field.unique
    ]
    fields = [field for _, field in unique_keys]
    parsed_df = parse_json_rows(
        intake.filter(in_list_sql("table_name", TABLE_BY_NAME)), "row_json", fields
    )
    incoming_df = pin(parsed_df.select("table_name", *(field.name for field in fields)))

    def find_column_duplicates(table: Table, column: str) -> DataFrame:
        return (
            store.read_or_empty(table)
            .selectExpr(column, "true AS stored")
            .unionByName(
                filter_by_table(incoming_df, table).selectExpr(
                    column, "false AS stored"
                )
            )
            .filter(f"{column} IS NOT NULL")
            .groupBy(column)
            .agg(
                expr("count_if(stored) AS stored_rows"),
                expr("count_if(NOT stored) AS offered_rows"),
            )
            .filter("stored_rows + offered_rows > 1")
            .selectExpr(
                f"'{table.name}' AS table_name",
                f"'{column}' AS column_name",
                f"CAST({column} AS string) AS key_value",
                "stored_rows",
                "offered_rows",
            )
        )

    return union_all(
        find_column_duplicates(table, field.name) for table, field in unique_keys
    )


def find_orphans(store: Store) -> DataFrame:
    """Return one row per stored, non-null foreign key reference that has no match in the parent table."""

    def find_foreign_key_violations(table: Table, foreign_key: Field) -> DataFrame:
        parent = TABLE_BY_NAME[foreign_key.parent]
        child_keys = store.read(table).selectExpr(
            f"{table.id} AS row_id", f"{foreign_key.name} AS missing_id"
        )
        parent_ids = store.read(parent).selectExpr(f"{parent.id} AS missing_id")
        unmatched_df = child_keys.filter("missing_id IS NOT NULL").join(
            parent_ids, "missing_id", "left_anti"
        )
        return unmatched_df.selectExpr(
            f"'{table.name}' AS table_name",
            "row_id",
            f"'{foreign_key.name}' AS column_name",
            "missing_id",
        )

    return union_all(
        find_foreign_key_violations(table, key)
        for table in SHOP_TABLES
        for key in table.foreign_keys
    )
