"""DuckDB reference SQL for testing the loading queries."""

from tillhouse.functions.duckdb_sql import (
    STORAGE_VIOLATIONS,
    normalize_phone,
    union_shop_tables,
    list_invalid_columns,
    parse_json_object,
    extract_json_string,
    extract_typed_field,
    extract_typed_columns,
)
from tillhouse.model import (
    CATEGORIES,
    LOYALTY_POINTS,
    ORDER_DETAILS,
    ORDERS,
    PRODUCTS,
    REVIEWS,
    SHOP_TABLES,
    TABLE_BY_NAME,
    USERS,
    Field,
    Table,
)

# SQL predicates that detect loader rule violations, by table and column.
_STRICT_VIOLATIONS = {
    "users": {
        "first_name": "length(first_name) > 50",
        "last_name": "length(last_name) > 50",
        "email": r"NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+')",
        "phone": "phone IS NULL",
        "loyalty_status": "loyalty_status IS NULL",
    },
    "orders": {
        "user_id": "user_id IS NULL",
        "order_date": "order_date > '2025-01-01'",
        "delivery_date": "delivery_date < order_date",
    },
    "orderdetails": {"product_id": "product_id IS NULL"},
}

_NOW = "TIMESTAMP '2025-01-01'"
_DEFAULTS = {
    "registration_date": _NOW,
    "creation_date": _NOW,
    "created_at": _NOW,
    "stock_quantity": "0",
}


def _intake_rows_sql(table: Table) -> str:
    return f"(SELECT *, {parse_json_object('row_json')} AS doc FROM intake_rows WHERE table_name = '{table.name}')"


def _errors_sql(table: Table, strict: bool) -> str:
    rules = [
        STORAGE_VIOLATIONS[table.name],
        _STRICT_VIOLATIONS.get(table.name, {}) if strict else {},
    ]
    return f"CASE WHEN doc IS NULL THEN 'json' ELSE {list_invalid_columns(table.fields, *rules)} END"


def _validation_sql(table: Table) -> str:
    error_columns = f"{_errors_sql(table, False)} AS errors"
    if table.name in _STRICT_VIOLATIONS:
        error_columns = f"{_errors_sql(table, False)} AS storage_errors, {_errors_sql(table, True)} AS strict_errors"
    return f"SELECT intake_id, {error_columns} FROM (SELECT *, {extract_typed_columns('doc', table.fields)} FROM {_intake_rows_sql(table)})"


def _missing_key_sql(key: str) -> str:
    return f"NOT list_contains(json_keys(doc), '{key}')"


def _prepared_rows_sql(table: Table) -> str:
    """Return SQL for a table's intake rows, with defaults applied and phone numbers normalized."""

    def field_value_sql(field: Field) -> str:
        if field.name in _DEFAULTS:
            return f"CASE WHEN {_missing_key_sql(field.name)} THEN {_DEFAULTS[field.name]} ELSE {extract_typed_field('doc', field)} END"
        return (
            normalize_phone(extract_typed_field("doc", field))
            if field.name == "phone"
            else extract_typed_field("doc", field)
        )

    columns = ", ".join(
        f"{field_value_sql(field)} AS {field.name}" for field in table.fields
    )
    return f"(SELECT *, {columns} FROM {_intake_rows_sql(table)})"


def _load_ctes_sql(table: Table) -> str:
    """Return the ``checked_<table>`` CTE. The CTEs of its parent tables must be defined first."""
    orphan_checks = ["false"]
    for key in table.foreign_keys:
        parent = TABLE_BY_NAME[key.parent]
        parent_ids_sql = f"SELECT {parent.id} FROM {parent.file_name}"
        if parent is not table:
            parent_ids_sql += f" UNION ALL SELECT {parent.id} FROM checked_{parent.name} WHERE outcome IS NULL"
        orphan_checks.append(
            f"({key.name} IS NOT NULL AND {key.name} NOT IN ({parent_ids_sql}))"
        )
    query = f"""SELECT *, CASE WHEN {_errors_sql(table, True)} <> '' THEN 'invalid'
                               WHEN {" OR ".join(orphan_checks)} THEN 'orphan' END AS outcome FROM {_prepared_rows_sql(table)}"""
    for column, outcome in zip(
        table.unique_columns, ("duplicate_id", "duplicate_email")
    ):
        is_intake_duplicate = (
            f"row_number() OVER (PARTITION BY outcome, {column} ORDER BY intake_id) > 1"
        )
        is_duplicate = f"{is_intake_duplicate} OR {column} IN (SELECT {column} FROM {table.file_name})"
        rejection_sql = f"CASE WHEN {is_duplicate} THEN '{outcome}' END"
        query = f"SELECT * REPLACE (coalesce(outcome, {rejection_sql}) AS outcome) FROM ({query})"
    return f"checked_{table.name} AS ({query})"


def _outcomes_sql(table: Table) -> str:
    return f"""SELECT intake_id, table_name, coalesce(j.outcome, 'loaded') AS outcome,
                      CASE WHEN j.outcome IS NULL THEN {table.id} END AS row_id FROM checked_{table.name} j"""


def _defaulted_fields_sql(table: Table) -> str:
    is_defaulted = " OR ".join(
        _missing_key_sql(column) for column in table.columns if column in _DEFAULTS
    )
    stock_sql = "stock_quantity" if table is PRODUCTS else "NULL::INTEGER"
    return f"""SELECT intake_id, table_name, {table.time} AS row_time, {stock_sql} AS stock_quantity, {is_defaulted} AS defaulted
               FROM {_prepared_rows_sql(table)} WHERE doc IS NOT NULL"""


def _key_values_sql(table: Table) -> str:
    incoming_sql = f"(SELECT {extract_typed_columns('doc', table.fields)} FROM {_intake_rows_sql(table)})"
    return " UNION ALL ".join(
        f"""SELECT '{table.name}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS key_value,
                   {is_stored} AS is_stored FROM {source}"""
        for column in table.unique_columns
        for source, is_stored in ((table.file_name, True), (incoming_sql, False))
    )


def _orphans_sql(table: Table, key: Field) -> str:
    parent = TABLE_BY_NAME[key.parent]
    return f"""
    SELECT '{table.name}' AS table_name, {table.id} AS row_id, '{key.name}' AS column_name, {key.name} AS missing_id
    FROM {table.file_name}
    WHERE {key.name} IS NOT NULL AND {key.name} NOT IN (SELECT {parent.id} FROM {parent.file_name})"""


def _new_ids_sql(table: Table) -> str:
    return f"""SELECT intake_id, table_name,
                      (SELECT coalesce(max({table.id}), 0) FROM {table.file_name})
                      + row_number() OVER (ORDER BY intake_id) AS new_id
               FROM intake_rows WHERE table_name = '{table.name}'"""


def _json_keys_sql(table: Table) -> str:
    return f"SELECT *, unnest(json_keys(doc)) AS field_name, {table.columns} AS known FROM {_intake_rows_sql(table)}"


def _stored_errors_sql(table: Table) -> str:
    return f"""SELECT '{table.name}' AS table_name, {table.id} AS row_id, {_errors_sql(table, False)} AS storage_errors,
                      {_errors_sql(table, True)} AS strict_errors
               FROM (SELECT *, '{{}}'::JSON AS doc FROM {table.file_name})"""


VALIDATE_USERS = _validation_sql(USERS)
VALIDATE_CATEGORIES = _validation_sql(CATEGORIES)
VALIDATE_PRODUCTS = _validation_sql(PRODUCTS)
VALIDATE_ORDERS = _validation_sql(ORDERS)
VALIDATE_ORDER_DETAILS = _validation_sql(ORDER_DETAILS)
VALIDATE_REVIEWS = _validation_sql(REVIEWS)
VALIDATE_LOYALTY_POINTS = _validation_sql(LOYALTY_POINTS)

LOAD_SHOP_TABLES = f"""
WITH {", ".join(map(_load_ctes_sql, SHOP_TABLES))}
{union_shop_tables(_outcomes_sql)}
UNION ALL SELECT intake_id, table_name, 'unknown_table', NULL FROM intake_rows
WHERE table_name IS NULL OR table_name NOT IN {tuple(TABLE_BY_NAME)}"""

AUDIT_STORED_ROWS = (
    f"SELECT * FROM ({union_shop_tables(_stored_errors_sql)}) WHERE strict_errors <> ''"
)

FILL_DEFAULTS = " UNION ALL ".join(
    map(_defaulted_fields_sql, (USERS, PRODUCTS, REVIEWS, LOYALTY_POINTS))
)

CLEAN_PHONES = f"""
SELECT intake_id, {extract_json_string("doc", "phone")} AS raw_phone, {normalize_phone("raw_phone")} AS phone
FROM {_intake_rows_sql(USERS)} WHERE doc IS NOT NULL"""

CHECK_UNIQUE = f"""
SELECT table_name, column_name, key_value,
       count(*) FILTER (is_stored) AS stored_rows, count(*) FILTER (NOT is_stored) AS offered_rows
FROM ({union_shop_tables(_key_values_sql)}) WHERE key_value IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 1"""

CHECK_FOREIGN_KEYS = " UNION ALL ".join(
    _orphans_sql(table, key) for table in SHOP_TABLES for key in table.foreign_keys
)

ASSIGN_IDS = union_shop_tables(_new_ids_sql)

PROFILE_JSON_FIELDS = f"""
SELECT table_name, field_name,
       CASE json_type(doc, '/' || replace(replace(field_name, '~', '~0'), '/', '~1'))
            WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
       count(*) AS row_count, min(intake_id) AS first_intake_id, bool_or(list_contains(known, field_name)) AS is_column
FROM ({union_shop_tables(_json_keys_sql)}) GROUP BY 1, 2, 3"""
