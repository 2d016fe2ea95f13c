"""Merge, roll back, compact and validate logged inserts, updates and deletes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from tillhouse.functions.json_rows import (
    JSON_FIELDS,
    encode_json_sql,
    parse_json_objects,
    parse_json_rows,
    typed_columns_sql,
)
from tillhouse.functions.rules import differing_columns_sql
from tillhouse.functions.times import timestamp_sql
from tillhouse.model import SHOP_TABLES, Table, get_distinct_fields, case_by_table
from tillhouse.operators.keys import first_per_key, union_all
from tillhouse.operators.ordered import add_running_aggregates
from tillhouse.plans.changes.log import (
    CHANGE_ORDER,
    get_latest_row_images,
    filter_parseable,
)
from tillhouse.plans.changes.replication import ROW_KEY, normalize_replica_case
from tillhouse.sources.stores import Store, filter_by_table
from tillhouse.sources.upserts import DELETED, UpsertTable
from tillhouse.workspace import pin


def merge_into_replica(replica: UpsertTable, log: DataFrame) -> None:
    """Merge a log's inserts, updates and deletes into an existing replica table as its next version.

    Only the latest change to each row is applied, so merging the same log again is idempotent.
    """
    latest_images = normalize_replica_case(
        get_latest_row_images(log, replica.table), replica.table
    )
    replica.merge(latest_images, replica.next_version())


def apply_changes(snapshot: DataFrame, log: DataFrame, table: Table) -> DataFrame:
    """Apply the latest logged change for each row to a table snapshot."""
    return _apply_row_states(snapshot, get_latest_row_images(log, table), table)


def restore_as_of(
    snapshot: DataFrame, log: DataFrame, table: Table, as_of: datetime
) -> DataFrame:
    """Reconstruct a table at ``as_of`` from a snapshot taken at any time and a log spanning both times.

    Each row uses the after image of its last change up to ``as_of``, falling back to the before image
    of its first later change, then to the snapshot. Entries without a timestamp are ignored.
    """
    entries = filter_parseable(log.filter("operation_time IS NOT NULL"), [table])
    entries = entries.selectExpr(
        "*", f"operation_time <= {timestamp_sql(as_of)} AS past"
    ).selectExpr(
        f"row_id AS {table.id}",
        "past",
        *CHANGE_ORDER,
        "IF(past, new_data, old_data) AS image",
        f"operation = IF(past, 'DELETE', 'INSERT') AS {DELETED}",
    )
    past_changes_desc = [
        expr(f"IF(past, {column}, NULL)").desc_nulls_last() for column in CHANGE_ORDER
    ]
    nearest_changes = first_per_key(
        entries, [table.id], [*past_changes_desc, *CHANGE_ORDER]
    )
    return _apply_row_states(
        snapshot, parse_json_rows(nearest_changes, "image", table.value_fields), table
    )


def _apply_row_states(
    snapshot: DataFrame, states: DataFrame, table: Table
) -> DataFrame:
    states = pin(states.select(*table.columns, DELETED))
    unchanged = snapshot.join(states.select(table.id), table.id, "left_anti")
    return unchanged.unionByName(states.filter(f"NOT {DELETED}").drop(DELETED))


def compute_net_changes(log: DataFrame) -> DataFrame:
    """Compact each row's parseable entries into a single net change.

    A row that was inserted and later deleted has the ``net_operation`` NONE.
    """
    sort_key = f"struct({', '.join(CHANGE_ORDER)})"
    changes_per_row = filter_parseable(log).groupBy(*ROW_KEY)
    changes_per_row = changes_per_row.agg(
        count("*").alias("change_count"),
        F.max("change_id").alias("last_change_id"),
        expr(f"min_by(struct(operation, old_data), {sort_key}) AS opening"),
        expr(f"max_by(struct(operation, new_data), {sort_key}) AS closing"),
    )
    net_operation_sql = """
        CASE WHEN opening.operation = 'INSERT' AND closing.operation = 'DELETE' THEN 'NONE'
             WHEN opening.operation = 'INSERT' THEN 'INSERT'
             WHEN closing.operation = 'DELETE' THEN 'DELETE'
             ELSE 'UPDATE' END"""
    return changes_per_row.withColumn(
        "net_operation", expr(net_operation_sql)
    ).selectExpr(
        *ROW_KEY,
        "net_operation",
        "change_count",
        "last_change_id",
        "IF(net_operation IN ('UPDATE', 'DELETE'), opening.old_data, NULL) AS old_data",
        "IF(net_operation IN ('INSERT', 'UPDATE'), closing.new_data, NULL) AS new_data",
    )


def reconcile_with_log(log: DataFrame, target: Store) -> DataFrame:
    """Find rows whose latest change is marked as processed but that are missing, different or not deleted in ``target``."""
    entries = filter_parseable(log).select(
        *ROW_KEY, *CHANGE_ORDER, "operation", "is_processed", JSON_FIELDS
    )
    processed = first_per_key(
        entries, ROW_KEY, [desc(column) for column in CHANGE_ORDER]
    ).filter("is_processed")
    processed = pin(
        processed.selectExpr(
            *ROW_KEY,
            "change_id",
            "operation",
            *typed_columns_sql(get_distinct_fields()),
        )
    )
    finding_sql = """
        CASE WHEN operation = 'DELETE' THEN IF(stored IS NULL, NULL, 'not_deleted')
             WHEN stored IS NULL THEN 'missing'
             WHEN stored IS DISTINCT FROM logged THEN 'differs' END"""

    def find_mismatches(table: Table) -> DataFrame:
        row_struct = f"struct({', '.join(table.columns)})"
        logged = filter_by_table(processed, table)
        stored = target.read(table).selectExpr(
            f"{table.id} AS row_id", f"{row_struct} AS stored"
        )
        stored = stored.join(logged.select("row_id"), "row_id", "left_semi")
        diff_sql = differing_columns_sql(table.fields, "stored", "logged")
        return (
            logged.selectExpr(
                *ROW_KEY, "change_id", "operation", f"{row_struct} AS logged"
            )
            .join(stored, "row_id", "left")
            .withColumn("finding", expr(finding_sql))
            .filter("finding IS NOT NULL")
            .selectExpr(
                *ROW_KEY,
                "change_id",
                "finding",
                f"IF(finding = 'differs', {diff_sql}, '') AS differing_columns",
            )
        )

    return union_all(map(find_mismatches, SHOP_TABLES))


def find_log_discontinuities(log: DataFrame) -> DataFrame:
    """Find entries that are inconsistent with their row's previous entry, a sign of lost or duplicate changes.

    ``finding`` is ``after_delete`` for a change to a deleted row, ``repeated_insert`` or
    ``conflicting_insert`` for an insert of an existing row with the same or different values, and
    ``missed_change`` if ``old_data`` does not match the previous row image. Rows are compared as typed
    values, and only their digests go through the sort.
    """
    entries = parse_json_objects(
        filter_parseable(log),
        "IF(operation = 'UPDATE', old_data, NULL)",
        into="old_fields",
    )

    def with_digest(df: DataFrame, source_column: str, output_column: str) -> DataFrame:
        row_json = case_by_table(lambda table: encode_json_sql(table.fields))
        typed = df.selectExpr(
            "*", *typed_columns_sql(get_distinct_fields(), source=source_column)
        )
        return typed.selectExpr(
            *df.columns, f"unhex(sha2({row_json}, 256)) AS {output_column}"
        )

    hashed_entries = with_digest(
        with_digest(entries, JSON_FIELDS, "image"), "old_fields", "old_image"
    )
    change_digests = pin(
        hashed_entries.select(
            *ROW_KEY, *CHANGE_ORDER, "operation", "image", "old_image"
        )
    )
    finding_sql = """
        CASE WHEN prior.operation = 'DELETE' THEN IF(operation = 'INSERT', NULL, 'after_delete')
             WHEN operation = 'INSERT' THEN IF(image = prior.image, 'repeated_insert', 'conflicting_insert')
             WHEN IF(operation = 'UPDATE', old_image, image) != prior.image THEN 'missed_change' END"""
    return (
        add_running_aggregates(
            change_digests,
            ROW_KEY,
            CHANGE_ORDER,
            previous={"prior": "struct(change_id, operation, image)"},
        )
        .selectExpr(
            *ROW_KEY,
            "change_id",
            "prior.change_id AS previous_change_id",
            f"{finding_sql} AS finding",
        )
        .filter("previous_change_id IS NOT NULL AND finding IS NOT NULL")
    )
