"""Read and acknowledge change log entries.

An entry is *pending* if its ``is_processed`` is false; a null flag is not pending. Its *row image* is
``old_data`` for a DELETE and ``new_data`` otherwise. It is *parseable* if it names a shop table and a
known operation and its row image contains the row's ID.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr

from tillhouse.functions.json_rows import (
    JSON_FIELDS,
    parse_json_objects,
    typed_columns_sql,
    cast_json_value_sql,
)
from tillhouse.model import (
    AUDIT_LOG,
    ID,
    OPERATIONS,
    SHOP_TABLES,
    Table,
    case_by_table,
    in_list_sql,
)
from tillhouse.operators.checksums import range_checksums, unmatched_ranges
from tillhouse.operators.keys import first_per_key, flag_matches
from tillhouse.operators.ordered import add_global_row_number
from tillhouse.sources.database import JdbcStore
from tillhouse.sources.stores import Store
from tillhouse.sources.upserts import DELETED

# Changes are ordered by change_id, with log_id (arrival order) as the tiebreaker.
CHANGE_ORDER = ["change_id", "log_id"]

# Tracks processed entries whose is_processed flag is still false, since files cannot be updated in place.
ACKNOWLEDGEMENTS = Table.of("acknowledged_entries", log_id=ID)


def filter_pending(log: DataFrame) -> DataFrame:
    return log.filter("is_processed = false")


def with_row_ids(log: DataFrame, tables: Sequence[Table] = SHOP_TABLES) -> DataFrame:
    """Add each entry's parsed row image as ``json_fields``, and its ``row_id``, which is null for unparseable entries.

    The log's ``user_id`` (who made the change) is dropped to avoid a collision with the row image's ``user_id``.
    """
    id_key = case_by_table(lambda table: f"'{table.id}'", tables)
    row_id = cast_json_value_sql(f"{JSON_FIELDS}[{id_key}]", ID)
    parsed = parse_json_objects(
        log.drop("user_id"), "IF(operation = 'DELETE', old_data, new_data)"
    )
    return parsed.selectExpr(
        "*", f"IF({in_list_sql('operation', OPERATIONS)}, {row_id}, NULL) AS row_id"
    )


def filter_parseable(
    log: DataFrame, tables: Sequence[Table] = SHOP_TABLES
) -> DataFrame:
    """Return the parseable entries for the given tables. Other tables are filtered out before parsing."""
    table_entries = log.filter(
        in_list_sql("table_name", [table.name for table in tables])
    )
    return with_row_ids(table_entries, tables).filter("row_id IS NOT NULL")


def get_latest_row_images(log: DataFrame, table: Table) -> DataFrame:
    """Return the latest row image for each row ID in ``table``, with its ``change_id`` and a ``deleted`` flag."""
    images = filter_parseable(log, [table]).selectExpr(
        *typed_columns_sql(table.fields),
        *CHANGE_ORDER,
        f"operation = 'DELETE' AS {DELETED}",
    )
    return first_per_key(
        images, [table.id], [desc(column) for column in CHANGE_ORDER]
    ).drop("log_id")


def get_first_inserts(log: DataFrame, table: Table) -> DataFrame:
    """Return the row image of the earliest insert for each row ID in ``table``, with its ``change_id``."""
    inserts = filter_parseable(log.filter("operation = 'INSERT'"), [table])
    images = inserts.selectExpr(*typed_columns_sql(table.fields), *CHANGE_ORDER)
    return first_per_key(images, [table.id], CHANGE_ORDER).drop("log_id")


def build_pending_queue(log: DataFrame) -> DataFrame:
    """Return the pending entries in change order, with a 1-based ``queue_position``."""
    payload_columns = [
        "table_name",
        "operation",
        "user_id",
        "operation_time",
        "old_data",
        "new_data",
    ]
    numbered = add_global_row_number(
        filter_pending(log).select(*CHANGE_ORDER, *payload_columns),
        CHANGE_ORDER,
        "queue_position",
    )
    return numbered.select("change_id", "queue_position", *payload_columns).orderBy(
        "queue_position"
    )


def get_high_water_mark(batch: DataFrame) -> DataFrame:
    """Return a single row with the batch's maximum ``change_id``."""
    return batch.agg(F.max("change_id").alias("high_water_mark"))


def summarize_batch(batch: DataFrame) -> DataFrame:
    """Return the change count, ID range and oldest timestamp per table and operation, flagging those replication skips."""
    return (
        batch.groupBy("table_name", "operation")
        .agg(
            count("*").alias("change_count"),
            F.min("change_id").alias("first_change_id"),
            F.max("change_id").alias("last_change_id"),
            F.min("operation_time").alias("oldest_time"),
        )
        .withColumns(
            {
                "skipped": expr("operation != 'INSERT'"),
                "high_water_mark": get_high_water_mark(batch).scalar(),
            }
        )
    )


def read_pending(store: Store) -> DataFrame:
    """Read the pending, unacknowledged entries. A missing log raises an error instead of being treated as empty."""
    if isinstance(store, JdbcStore):
        # Pending entries are concentrated at the end of the log, so filter before partitioning the scan to avoid skew.
        return store.read(AUDIT_LOG, where=f"{store.quote('is_processed')} = FALSE")
    entries = filter_pending(store.read(AUDIT_LOG))
    if not store.exists(ACKNOWLEDGEMENTS):
        return entries
    acks = store.read(ACKNOWLEDGEMENTS)
    # Checksums locate the first unacknowledged range, which avoids shuffling earlier entries or reading their row images.
    unacked_ranges = unmatched_ranges(
        range_checksums(entries.select("log_id"), "log_id"),
        range_checksums(acks, "log_id"),
    )
    start_id = unacked_ranges.agg(F.min("range_start")).first()[0]
    id_filter = "false" if start_id is None else f"log_id >= {start_id}L"
    return entries.filter(id_filter).join(acks.filter(id_filter), "log_id", "left_anti")


def acknowledge(store: Store, batch: DataFrame) -> None:
    """Durably mark exactly the entries in ``batch`` as processed. This operation is idempotent.

    Marking everything up to the batch's maximum ID instead would lose any entry with a lower ID
    that committed after the batch was read.
    """
    ids = batch.select("log_id")
    if isinstance(store, JdbcStore):
        store.overwrite(ACKNOWLEDGEMENTS, ids)
        log_id = store.quote("log_id")
        processed_flag = store.quote("is_processed")
        staged_ids_sql = f"SELECT {log_id} FROM {store.name_of(ACKNOWLEDGEMENTS)}"
        store.execute(
            f"UPDATE {store.name_of(AUDIT_LOG)} SET {processed_flag} = TRUE WHERE {log_id} IN ({staged_ids_sql})"
        )
    else:
        recent_acks = store.read_or_empty(ACKNOWLEDGEMENTS).filter(
            col("log_id") >= ids.agg(F.min("log_id")).scalar()
        )
        store.append(ACKNOWLEDGEMENTS, ids.join(recent_acks, "log_id", "left_anti"))


def read_log(store: Store) -> DataFrame:
    """Read the full log, with ``is_processed`` set to true for every acknowledged entry."""
    log = flag_matches(
        store.read(AUDIT_LOG), "log_id", store.read_or_empty(ACKNOWLEDGEMENTS), "done"
    )
    return log.withColumn("is_processed", expr("IF(done, true, is_processed)")).select(
        AUDIT_LOG.columns
    )
