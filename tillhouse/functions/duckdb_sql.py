"""DuckDB SQL fragments that the ``sql`` modules use to define each query's expected result.

The tests run that SQL as a reference implementation. It takes only column names and types from the
model; rules and logic are reimplemented independently, favoring simplicity over scalability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from tillhouse.model import (
    ID,
    INT,
    MONEY,
    REVIEWS,
    SHOP_TABLES,
    TEXT,
    TIME,
    USERS,
    Field,
    Table,
)

_TYPES = {
    ID: ("BIGINT", "-?[0-9]+"),
    INT: ("INTEGER", "-?[0-9]+"),
    MONEY: ("DECIMAL(10,2)", r"-?[0-9]+(\.[0-9]+)?"),
    TIME: ("TIMESTAMP", r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?"),
}


def parse_json_object(json_expr: str) -> str:
    """Return SQL that parses a string as JSON, yielding null unless it is an object."""
    return f"(CASE WHEN json_valid({json_expr}) THEN CASE WHEN json_type({json_expr}) = 'OBJECT' THEN ({json_expr})::JSON END END)"


def extract_json_string(document: str, key: str) -> str:
    return f"json_extract_string({document}, '$.{key}')"


def extract_typed_field(document: str, field: Field) -> str:
    """Return SQL that extracts a JSON field and casts it, yielding null if it is missing or has the wrong type."""
    raw_value = extract_json_string(document, field.name)
    if field.type == TEXT:
        return raw_value
    sql_type, pattern = _TYPES[field.type]
    return f"(CASE WHEN regexp_full_match({raw_value}, '{pattern}') THEN try_cast({raw_value} AS {sql_type}) END)"


def extract_typed_columns(document: str, fields: Iterable[Field]) -> str:
    return ", ".join(
        f"{extract_typed_field(document, field)} AS {field.name}" for field in fields
    )


def concat_matching_names(conditions: Mapping[str, str]) -> str:
    """Return SQL for a comma-separated list of the names whose condition is true."""
    return f"concat_ws(',', {', '.join(f'CASE WHEN {condition} THEN {name!r} END' for name, condition in conditions.items())})"


def list_invalid_columns(fields: Iterable[Field], *rules: Mapping[str, str]) -> str:
    """Return SQL listing the columns of ``doc`` that have the wrong type or match a violation in ``rules``."""

    def is_invalid_sql(name: str) -> str:
        type_mismatch = (
            f"({name} IS NULL AND {extract_json_string('doc', name)} IS NOT NULL)"
        )
        return " OR ".join(
            [type_mismatch, *(rule[name] for rule in rules if name in rule)]
        )

    return concat_matching_names(
        {field.name: is_invalid_sql(field.name) for field in fields}
    )


def union_shop_tables(build_select: Callable[[Table], str]) -> str:
    return "\nUNION ALL ".join(map(build_select, SHOP_TABLES))


def normalize_phone(phone: str) -> str:
    return rf"left(regexp_replace({phone}, '[^\p{{Nd}}+]', '', 'g'), 20)"


def mean_of_ratings(rating: str) -> str:
    """Return SQL for the mean of integer ratings, rounded half up to two decimal places in integer arithmetic."""
    total = f"sum({rating})"
    count = f"count({rating})"
    return (
        f"(sign({total}) * ((200 * abs({total}) + {count}) // (2 * {count})) / 100.0)"
    )


def mean_of_amounts(amount: str) -> str:
    """Return SQL for the mean amount, rounded half up to six and then two decimal places in integer arithmetic."""
    total_cents = f"(sum({amount}) * 100)::HUGEINT"
    count = f"count({amount})"
    rounded = (
        f"((20000 * abs({total_cents}) + {count}) // (2 * {count}) + 5000) // 10000"
    )
    return f"((sign({total_cents}) * ({rounded}))::BIGINT * 0.01)::DECIMAL(11,2)"


# Predicates that are true when a storage rule is violated, by table and column.
STORAGE_VIOLATIONS = {
    "users": {
        "user_id": "user_id IS NULL",
        "first_name": "first_name IS NULL OR length(first_name) > 100",
        "last_name": "last_name IS NULL OR length(last_name) > 100",
        "email": "email IS NULL OR length(email) > 255",
        "phone": "length(phone) > 20",
        "registration_date": "registration_date IS NULL",
        "loyalty_status": "loyalty_status NOT IN ('Gold', 'Silver', 'Bronze')",
    },
    "productcategories": {
        "category_id": "category_id IS NULL",
        "name": "name IS NULL OR length(name) > 100",
    },
    "products": {
        "product_id": "product_id IS NULL",
        "name": "name IS NULL OR length(name) > 100",
        "price": "price IS NULL OR price < 0",
        "stock_quantity": "stock_quantity IS NULL OR stock_quantity < 0",
    },
    "orders": {
        "order_id": "order_id IS NULL",
        "order_date": "order_date IS NULL",
        "total_amount": "total_amount IS NULL OR total_amount < 0",
        "status": """status IS NULL OR status NOT IN
            ('Pending', 'Completed', 'Canceled', 'Processing', 'Shipped', 'Delivered', 'Returned', 'Failed')""",
    },
    "orderdetails": {
        "order_detail_id": "order_detail_id IS NULL",
        "quantity": "quantity IS NULL OR quantity <= 0",
        "price_per_unit": "price_per_unit IS NULL OR price_per_unit < 0",
        "total_price": "total_price IS NULL OR total_price < 0",
    },
    "reviews": {
        "review_id": "review_id IS NULL",
        "user_id": "user_id IS NULL",
        "product_id": "product_id IS NULL",
        "rating": "rating IS NULL OR rating < 1 OR rating > 5",
    },
    "loyaltypoints": {
        "loyalty_id": "loyalty_id IS NULL",
        "user_id": "user_id IS NULL",
        "points": "points IS NULL",
        "reason": "reason IS NULL OR length(reason) > 255",
    },
}

_ROW_ID = " ".join(
    f"WHEN '{table.name}' THEN {extract_typed_field('image', table.fields[0])}"
    for table in SHOP_TABLES
)

# Defines `entries`: the parseable audit log entries, with `row_id` and the JSON objects `image`, `old_row` and `new_row`.
VALID_ENTRIES_CTE = f"""
entries AS (
    SELECT * FROM (
        SELECT *, CASE table_name {_ROW_ID} END AS row_id
        FROM (SELECT * EXCLUDE (user_id), {parse_json_object("old_data")} AS old_row, {parse_json_object("new_data")} AS new_row,
                     CASE WHEN operation = 'DELETE' THEN old_row ELSE new_row END AS image
              FROM audit_log WHERE operation IN ('INSERT', 'UPDATE', 'DELETE')))
    WHERE row_id IS NOT NULL)"""


def select_latest_entries(table: Table) -> str:
    """Return a subquery for the latest entry in ``entries`` for each row of a table."""
    return f"""(SELECT * FROM entries WHERE table_name = '{table.name}'
                QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY change_id DESC) = 1)"""


def select_merged_rows(table: Table) -> str:
    """Return a subquery for a stored table with all ``entries`` applied, plus ``last_change_id``."""
    return f"""(
        SELECT *, NULL::BIGINT AS last_change_id FROM {table.file_name}
        WHERE {table.id} NOT IN (SELECT row_id FROM entries WHERE table_name = '{table.name}')
        UNION ALL
        SELECT {extract_typed_columns("image", table.fields)}, change_id FROM {select_latest_entries(table)} WHERE operation <> 'DELETE')"""


def select_first_inserts(table: Table, condition: str = "true") -> str:
    """Return a subquery for each row as of its first INSERT entry matching ``condition``, plus ``change_id``."""
    return f"""(
        SELECT {extract_typed_columns("image", table.fields)}, change_id FROM entries
        WHERE table_name = '{table.name}' AND operation = 'INSERT' AND {condition}
        QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY change_id) = 1)"""


def select_replicated_rows(table: Table, condition: str = "true") -> str:
    """Return a subquery for the rows that replication inserts into a stored table."""
    return select_first_inserts(
        table,
        f"NOT is_processed AND row_id NOT IN (SELECT {table.id} FROM {table.file_name}) AND {condition}",
    )


def _list_missing_keys(table: Table) -> str:
    return concat_matching_names(
        {
            field.name: f"NOT list_contains(json_keys(doc), '{field.name}')"
            for field in table.value_fields
        }
    )


# Defines `messages`: deduplicated messages with their fields, `reason` and `bad_fields`. The valid ones feed
# `valid_reviews`, `new_reviews` (those whose user and product exist) and `new_users` (the first message per new email).
DECODED_MESSAGES_CTE = f"""
messages AS (
    SELECT *, CASE reason WHEN 'missing_key' THEN absent WHEN 'invalid' THEN offending ELSE '' END AS bad_fields
    FROM (
        SELECT *,
               CASE topic WHEN 'new_user_events' THEN {_list_missing_keys(USERS)} ELSE {_list_missing_keys(REVIEWS)} END AS absent,
               CASE topic WHEN 'new_user_events' THEN {list_invalid_columns(USERS.value_fields, STORAGE_VIOLATIONS["users"])}
                          ELSE {list_invalid_columns(REVIEWS.value_fields, STORAGE_VIOLATIONS["reviews"])} END AS offending,
               CASE WHEN topic NOT IN ('new_user_events', 'new_review_events') THEN 'unknown_topic'
                    WHEN msg_value IS NULL THEN 'no_value' WHEN body IS NULL THEN 'bad_utf8'
                    WHEN doc IS NULL THEN 'bad_json' WHEN absent <> '' THEN 'missing_key'
                    WHEN offending <> '' THEN 'invalid' END AS reason
        FROM (SELECT *, {extract_typed_columns("doc", (*USERS.value_fields, *REVIEWS.value_fields))}
              FROM (SELECT *, {parse_json_object("body")} AS doc
                    FROM (SELECT DISTINCT *, try(decode(msg_value)) AS body FROM topic_messages))))),
valid_reviews AS (SELECT * FROM messages WHERE reason IS NULL AND topic = 'new_review_events'),
new_reviews AS (
    SELECT * FROM valid_reviews
    WHERE user_id IN (SELECT user_id FROM shop_users) AND product_id IN (SELECT product_id FROM shop_products)),
new_users AS (
    SELECT * FROM messages
    WHERE reason IS NULL AND topic = 'new_user_events' AND email NOT IN (SELECT email FROM shop_users)
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY received_at, msg_partition, msg_offset) = 1)"""
