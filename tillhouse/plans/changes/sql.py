"""The change log queries in DuckDB's SQL, for the tests to compare them with."""

from tillhouse.functions.duckdb_sql import (
    VALID_ENTRIES_CTE,
    union_shop_tables,
    select_latest_entries,
    concat_matching_names,
    select_merged_rows,
    select_replicated_rows,
    extract_json_string,
    extract_typed_field,
    extract_typed_columns,
)
from tillhouse.model import ORDERS, PRODUCTS, USERS, Table


def _control_columns_sql(table: Table) -> str:
    return f"""lower({table.status or "NULL::VARCHAR"}) AS status, {table.amount or "NULL"}::DECIMAL(10,2) AS amount,
               {table.time or "NULL"}::TIMESTAMP AS row_time"""


def _stored_control_rows_sql(table: Table) -> str:
    return f"SELECT '{table.name}' AS table_name, {table.id} AS row_id, {_control_columns_sql(table)} FROM {table.file_name}"


def _added_control_rows_sql(table: Table) -> str:
    return f"""SELECT '{table.name}' AS table_name, {table.id} AS row_id, change_id, {_control_columns_sql(table)}
               FROM {select_replicated_rows(table)}"""


def _comparison_sql(table: Table) -> str:
    unequal = concat_matching_names(
        {
            field.name: f"s.{field.name} IS DISTINCT FROM {extract_typed_field('image', field)}"
            for field in table.fields
        }
    )
    return f"""
    SELECT table_name, row_id, change_id, operation, s.{table.id} IS NOT NULL AS is_stored, {unequal} AS unequal
    FROM {select_latest_entries(table)} e LEFT JOIN {table.file_name} s ON s.{table.id} = row_id WHERE is_processed"""


def _discontinuities_sql(table: Table) -> str:
    def differs(row: str) -> str:
        return " OR ".join(
            f"{extract_typed_field(row, field)} IS DISTINCT FROM {extract_typed_field('left_row', field)}"
            for field in table.fields
        )

    return f"""
    SELECT table_name, row_id, change_id, previous_change_id,
           CASE WHEN was_deleted THEN CASE WHEN operation <> 'INSERT' THEN 'after_delete' END
                WHEN operation = 'INSERT' AND ({differs("new_row")}) THEN 'conflicting_insert'
                WHEN operation = 'INSERT' THEN 'repeated_insert'
                WHEN {differs("old_row")} THEN 'missed_change' END AS finding
    FROM (SELECT *, lag(change_id) OVER w AS previous_change_id, lag(image) OVER w AS left_row,
                 lag(operation) OVER w = 'DELETE' AS was_deleted
          FROM entries WHERE table_name = '{table.name}' WINDOW w AS (PARTITION BY row_id ORDER BY change_id))
    WHERE previous_change_id IS NOT NULL AND finding IS NOT NULL"""


PENDING_CHANGES = """
SELECT change_id, row_number() OVER (ORDER BY change_id) AS queue_position,
       table_name, operation, user_id, operation_time, old_data, new_data
FROM audit_log WHERE NOT is_processed ORDER BY change_id"""

CHANGE_BATCH_SUMMARY = """
SELECT table_name, operation, count(*) AS change_count, min(change_id) AS first_change_id,
       max(change_id) AS last_change_id, min(operation_time) AS oldest_time, operation <> 'INSERT' AS skipped,
       max(max(change_id)) OVER () AS high_water_mark
FROM audit_log WHERE NOT is_processed GROUP BY 1, 2"""

MARK_PROCESSED = """
WITH log AS (SELECT *, coalesce(NOT is_processed AND operation_time < '2024-12-25', false) AS in_batch FROM audit_log)
SELECT change_id, CASE WHEN in_batch THEN true ELSE log.is_processed END AS is_processed, in_batch AS acknowledged,
       coalesce(NOT in_batch AND NOT log.is_processed
                AND change_id < (SELECT max(change_id) FROM log WHERE in_batch), false) AS left_behind
FROM log"""

COMPACT_CHANGE_LOG = f"""
WITH {VALID_ENTRIES_CTE}
SELECT table_name, row_id,
       CASE WHEN opening = 'INSERT' AND closing = 'DELETE' THEN 'NONE' WHEN opening = 'INSERT' THEN 'INSERT'
            WHEN closing = 'DELETE' THEN 'DELETE' ELSE 'UPDATE' END AS net_operation,
       change_count, last_change_id,
       CASE WHEN opening <> 'INSERT' THEN first_old END AS old_data,
       CASE WHEN closing <> 'DELETE' THEN last_new END AS new_data
FROM (SELECT table_name, row_id, count(*) AS change_count, max(change_id) AS last_change_id,
             first(operation ORDER BY change_id) AS opening, last(operation ORDER BY change_id) AS closing,
             first(old_data ORDER BY change_id) AS first_old, last(new_data ORDER BY change_id) AS last_new
      FROM entries WHERE NOT is_processed GROUP BY 1, 2)"""

BOOTSTRAP_REPLICA = f"""
SELECT table_name, status, count(*) AS row_count, min(row_id) AS min_id, max(row_id) AS max_id,
       sum(amount)::DECIMAL(20,2) AS amount_total, max(row_time) AS latest_time
FROM ({union_shop_tables(_stored_control_rows_sql)}) GROUP BY 1, 2"""

REPLICATE_CHANGES = (
    f"WITH {VALID_ENTRIES_CTE} {union_shop_tables(_added_control_rows_sql)}"
)

SKIPPED_CHANGES = f"""
WITH {VALID_ENTRIES_CTE}
SELECT table_name, operation, count(*) AS skipped_entries, count(*) FILTER (NOT is_readable) AS unreadable
FROM (SELECT *, log_id IN (SELECT log_id FROM entries) AS is_readable FROM audit_log WHERE NOT is_processed)
WHERE operation <> 'INSERT' OR NOT is_readable GROUP BY 1, 2"""

MERGE_ORDER_CHANGES = f"""
WITH {VALID_ENTRIES_CTE}
SELECT order_id, user_id, order_date, total_amount, lower(status) AS status, delivery_date FROM {select_merged_rows(ORDERS)}"""

RESTORE_PRODUCTS_AS_OF = f"""
WITH {VALID_ENTRIES_CTE},
timed AS (SELECT * FROM entries WHERE table_name = 'products' AND operation_time IS NOT NULL),
earlier AS (SELECT * FROM timed WHERE operation_time <= '2024-12-12'
            QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY change_id DESC) = 1),
later AS (SELECT * FROM timed WHERE row_id NOT IN (SELECT row_id FROM earlier)
          QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY change_id) = 1)
SELECT * FROM shop_products WHERE product_id NOT IN (SELECT row_id FROM timed)
UNION ALL SELECT row_id, {extract_typed_columns("new_row", PRODUCTS.value_fields)} FROM earlier WHERE operation <> 'DELETE'
UNION ALL SELECT row_id, {extract_typed_columns("old_row", PRODUCTS.value_fields)} FROM later WHERE operation <> 'INSERT'"""

RECONCILE_REPLICA = f"""
WITH {VALID_ENTRIES_CTE}
SELECT * FROM (
    SELECT table_name, row_id, change_id,
           CASE WHEN operation = 'DELETE' THEN CASE WHEN is_stored THEN 'not_deleted' END
                WHEN NOT is_stored THEN 'missing' WHEN unequal <> '' THEN 'differs' END AS finding,
           CASE WHEN finding = 'differs' THEN unequal ELSE '' END AS differing_columns
    FROM ({union_shop_tables(_comparison_sql)}))
WHERE finding IS NOT NULL"""

CHANGE_LOG_BREAKS = (
    f"WITH {VALID_ENTRIES_CTE} {union_shop_tables(_discontinuities_sql)}"
)

USER_TIER_HISTORY = f"""
WITH {VALID_ENTRIES_CTE},
changes AS (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY change_id) AS step
            FROM entries WHERE table_name = 'users'),
states AS (
    SELECT user_id, 0 AS step, false AS gone, loyalty_status, NULL::TIMESTAMP AS since
    FROM shop_users WHERE user_id NOT IN (SELECT row_id FROM changes)
    UNION ALL SELECT row_id, 0, false, {extract_json_string("old_row", "loyalty_status")}, NULL
    FROM changes WHERE step = 1 AND operation <> 'INSERT'
    UNION ALL SELECT row_id, step, operation = 'DELETE',
                     CASE WHEN operation <> 'DELETE' THEN {extract_json_string("new_row", "loyalty_status")} END, operation_time
    FROM changes),
runs AS (SELECT * FROM states WINDOW w AS (PARTITION BY user_id ORDER BY step)
         QUALIFY gone IS DISTINCT FROM lag(gone) OVER w OR loyalty_status IS DISTINCT FROM lag(loyalty_status) OVER w)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY step)::INTEGER AS version_no,
       loyalty_status, since AS valid_from, valid_to, is_current
FROM (SELECT *, lead(since) OVER w AS valid_to, lead(step) OVER w IS NULL AS is_current
      FROM runs WINDOW w AS (PARTITION BY user_id ORDER BY step))
WHERE NOT gone"""

TIER_AT_ORDER_TIME = f"""
WITH {VALID_ENTRIES_CTE}
SELECT order_id, user_id,
       lower(CASE WHEN row_id IS NULL THEN loyalty_status
                  ELSE {extract_json_string("old_row", "loyalty_status")} END) AS tier_at_order,
       lower(loyalty_status) AS stored_tier
FROM shop_orders JOIN shop_users USING (user_id)
LEFT JOIN (SELECT * FROM entries WHERE table_name = 'users' AND operation = 'UPDATE') e
       ON row_id = user_id AND operation_time > order_date
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY operation_time, change_id) = 1"""

ORDER_STATUS_TRANSITIONS = f"""
WITH {VALID_ENTRIES_CTE},
steps AS (SELECT *, lower({extract_json_string("old_row", "status")}) AS from_status,
                 lower({extract_json_string("new_row", "status")}) AS to_status
          FROM entries WHERE table_name = 'orders'),
waits AS (SELECT *, epoch_us(operation_time)
                    - epoch_us(lag(operation_time) OVER (PARTITION BY row_id ORDER BY change_id)) AS micros
          FROM steps WHERE operation = 'INSERT' OR (operation = 'UPDATE' AND from_status <> to_status))
SELECT from_status, to_status, count(*) AS move_count, count(DISTINCT row_id) AS order_count,
       avg(micros) / 3600e6 AS mean_wait_hours
FROM waits WHERE operation = 'UPDATE' GROUP BY 1, 2"""

ARCHIVE_CHANGE_LOG = """
SELECT CASE WHEN is_processed AND operation_time < '2024-12-15' THEN 'archive' ELSE 'live' END AS kept_in,
       table_name, operation_time::DATE AS log_day, count(*) AS entry_count,
       count(*) FILTER (NOT is_processed) AS pending_count,
       min(change_id) AS first_change_id, max(change_id) AS last_change_id,
       sum(strlen(concat(old_data, new_data)))::BIGINT AS image_bytes
FROM audit_log GROUP BY 1, 2, 3"""


def _replica_diff_sql(table: Table) -> str:
    spelled = {
        name: f"lower(s.{name})" if name == table.status else f"s.{name}"
        for name in table.columns
    }
    unequal = concat_matching_names(
        {name: f"{value} IS DISTINCT FROM r.{name}" for name, value in spelled.items()}
    )
    return f"""
        SELECT '{table.name}' AS table_name, {table.id} AS row_id,
               CASE WHEN r.{table.id} IS NULL THEN 'missing' WHEN s.{table.id} IS NULL THEN 'extra'
                    ELSE 'differs' END AS finding,
               CASE WHEN finding = 'differs' THEN {unequal} ELSE '' END AS differing_columns
        FROM {table.file_name} s FULL JOIN replica_{table.name} r USING ({table.id}) WHERE {unequal} <> ''"""


COMPARE_REPLICA = " UNION ALL ".join(map(_replica_diff_sql, (USERS, PRODUCTS, ORDERS)))
