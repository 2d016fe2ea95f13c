"""Replication of the shop tables: an initial full load, then incremental inserts from the change log."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lower

from tillhouse.functions.json_rows import JSON_FIELDS, typed_columns_sql
from tillhouse.model import (
    AUDIT_LOG,
    MONEY,
    SHOP_TABLES,
    TEXT,
    TIME,
    Table,
    get_distinct_fields,
)
from tillhouse.operators.keys import first_per_key, union_all
from tillhouse.plans.changes.log import (
    CHANGE_ORDER,
    acknowledge,
    read_pending,
    with_row_ids,
)
from tillhouse.sources.stores import (
    AppendBatch,
    LayeredStore,
    ParquetStore,
    Store,
    project_columns,
    filter_by_table,
)
from tillhouse.workspace import generate_output_path, pin

logger = logging.getLogger(__name__)

ROW_KEY = ["table_name", "row_id"]
_APPLICABLE = "operation = 'INSERT' AND row_id IS NOT NULL"


@dataclass(frozen=True)
class ReplicationReport:
    """Result of one run: the acknowledged ``batch``, and the key and ``change_id`` of each ``added`` row."""

    batch: DataFrame
    added: DataFrame

    @property
    def skipped(self) -> DataFrame:
        """Counts of skipped entries (updates, deletes and unparseable entries) per table and operation."""
        skipped_groups = self.batch.filter(f"NOT ({_APPLICABLE})").groupBy(
            "table_name", "operation"
        )
        return skipped_groups.agg(
            count("*").alias("skipped_entries"),
            expr("count_if(row_id IS NULL) AS unreadable"),
        )


def normalize_replica_case(rows: DataFrame, table: Table) -> DataFrame:
    """Lowercase the table's status or tier column, if any, to match the replica's convention."""
    return rows.withColumn(table.status, lower(table.status)) if table.status else rows


def conform_to_replica(rows: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns, cast them to the replica's types and normalize case."""
    return normalize_replica_case(project_columns(rows, table), table)


def bootstrap(source: Store, replica: Store) -> None:
    """Overwrite the replica's seven tables with a full load from the source."""
    source.require_apart_from(replica)
    replica.overwrite_all(
        SHOP_TABLES, lambda table: conform_to_replica(source.read(table), table)
    )


def create_layered_replica(snapshot: Store, write_layer: Store) -> LayeredStore:
    """Create a zero-copy replica on top of a source snapshot, with writes going to ``write_layer``."""
    return LayeredStore(snapshot, write_layer, conform=conform_to_replica)


def create_source_and_replica(
    base_store: Store, out: str | None = None
) -> tuple[LayeredStore, LayeredStore]:
    """Create a source backed by a read-only store's log and a replica backed by its tables.

    Both write under ``out``, which defaults to a new directory.
    """
    out = out or generate_output_path(base_store.spark, "replication")
    source = LayeredStore(
        base_store, ParquetStore(base_store.spark, f"{out}/source"), [AUDIT_LOG]
    )
    return source, create_layered_replica(
        base_store, ParquetStore(base_store.spark, f"{out}/replica")
    )


def replicate(source: Store, replica: Store) -> ReplicationReport:
    """Apply the source's pending inserts to the replica, then acknowledge them.

    The log is read once into a materialized batch, so an entry committed during the run is neither
    applied nor acknowledged until the next run. Inserts are deduplicated by table and id, keeping the
    earliest, and ignored if the replica already has the id. Other entries are skipped and reported.
    The batch is acknowledged last, so a run that fails at any point is safe to retry.
    """
    pending_entries = read_pending(source)
    row_images = with_row_ids(pending_entries).withColumn(
        JSON_FIELDS, expr(f"IF({_APPLICABLE}, {JSON_FIELDS}, NULL)")
    )
    batch = row_images.selectExpr(
        *CHANGE_ORDER, *ROW_KEY, "operation", *typed_columns_sql(get_distinct_fields())
    )
    if pending_entries.isEmpty():
        logger.info("No changes are pending")
        return ReplicationReport(
            batch.limit(0), batch.limit(0).select(*ROW_KEY, "change_id")
        )

    batch = pin(batch)
    # Unparseable entries can have arbitrary names, so group them together to collect one row per table and operation.
    grouped = batch.groupBy(
        *(
            expr(f"IF(row_id IS NULL, NULL, {name}) AS {name}")
            for name in ("table_name", "operation")
        )
    )
    group_stats = grouped.agg(
        count("*").alias("entries"),
        array(F.min("row_id"), F.max("row_id")).alias("ids"),
    ).collect()
    id_ranges = {
        group.table_name: group.ids
        for group in group_stats
        if group.operation == "INSERT"
    }
    report = ReplicationReport(
        batch, _append_new_rows(batch.filter(_APPLICABLE), id_ranges, replica)
    )
    acknowledge(source, batch)
    for group in group_stats:
        if group.operation is None:
            logger.warning("Skipped %d unreadable entries", group.entries)
        elif group.operation != "INSERT":
            logger.warning(
                "Skipped %d %s entries of %s",
                group.entries,
                group.operation,
                group.table_name,
            )
    return report


def _append_new_rows(
    inserts: DataFrame, id_ranges: Mapping[str, list[int]], replica: Store
) -> DataFrame:
    """Append the parsed inserts missing from the replica and return each new row's key and ``change_id``."""
    tables = [table for table in SHOP_TABLES if table.name in id_ranges]

    def read_existing_keys(table: Table) -> DataFrame:
        # New ids are usually higher than existing ones, so this filter lets the scan skip nearly the whole table.
        rows = replica.read_or_empty(table).filter(
            col(table.id).between(*id_ranges[table.name])
        )
        return rows.selectExpr(f"'{table.name}' AS table_name", f"{table.id} AS row_id")

    new_rows = inserts
    if tables:
        earliest_inserts = first_per_key(inserts, ROW_KEY, CHANGE_ORDER)
        new_rows = pin(
            earliest_inserts.join(
                union_all(map(read_existing_keys, tables)), ROW_KEY, "left_anti"
            ),
            split_by="table_name",
        )
    replica.append_all(
        AppendBatch(table, conform_to_replica(filter_by_table(new_rows, table), table))
        for table in tables
    )
    return new_rows.select(*ROW_KEY, "change_id")


def select_control_columns(store: Store) -> DataFrame:
    """Select ``status``, ``amount`` and ``row_time`` from every shop table, using null where a table lacks one."""
    return union_all(
        store.read_or_empty(table).selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.id} AS row_id",
            f"CAST({table.status or 'NULL'} AS {TEXT}) AS status",
            f"CAST({table.amount or 'NULL'} AS {MONEY}) AS amount",
            f"CAST({table.time or 'NULL'} AS {TIME}) AS row_time",
        )
        for table in SHOP_TABLES
    )


def compute_control_totals(store: Store) -> DataFrame:
    """Compute row counts, id ranges, amount totals and latest timestamps per table and status for reconciliation."""
    return (
        select_control_columns(store)
        .groupBy("table_name", "status")
        .agg(
            count("*").alias("row_count"),
            F.min("row_id").alias("min_id"),
            F.max("row_id").alias("max_id"),
            F.sum("amount").alias("amount_total"),
            F.max("row_time").alias("latest_time"),
        )
    )
