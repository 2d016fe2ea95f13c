"""Change log jobs over a directory of Parquet tables. Output goes to ``out``; the input is never modified."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tillhouse.functions.times import timestamp_sql
from tillhouse.model import (
    AUDIT_LOG,
    ID,
    INT,
    ORDERS,
    PRODUCTS,
    SHOP_TABLES,
    TEXT,
    TIME,
    USERS,
    YEAR_END,
    Table,
)
from tillhouse.operators.keys import flag_matches
from tillhouse.plans.changes import (
    archiving,
    comparison,
    history,
    log,
    merging,
    replication,
)
from tillhouse.sources.stores import LayeredStore, ParquetStore, open_output_store
from tillhouse.sources.upserts import UpsertTable
from tillhouse.workspace import generate_output_path, pin

TIER_HISTORY = Table.of(
    "user_tier_history",
    user_id=ID,
    version_no=INT,
    loyalty_status=TEXT,
    valid_from=TIME,
    valid_to=TIME,
    is_current="boolean",
)


def pending_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unprocessed changes in log order."""
    return log.build_pending_queue(log.read_pending(ParquetStore(spark, data_dir)))


def change_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the replication backlog per table and operation, with its age and high-water mark."""
    return log.summarize_batch(log.read_pending(ParquetStore(spark, data_dir)))


def compact_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the pending entries into one net change per row."""
    return merging.compute_net_changes(log.read_pending(ParquetStore(spark, data_dir)))


def mark_processed(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    before: datetime = datetime(2024, 12, 25),
) -> DataFrame:
    """Acknowledge pending entries older than ``before`` and return every entry's resulting processed flag.

    ``left_behind`` marks the entries that acknowledging by high-water mark would have lost.
    """
    source = LayeredStore(
        ParquetStore(spark, data_dir),
        open_output_store(spark, out, "acknowledged"),
        [AUDIT_LOG],
    )
    batch = pin(
        log.read_pending(source)
        .filter(f"operation_time < {timestamp_sql(before)}")
        .select(log.CHANGE_ORDER)
    )
    log.acknowledge(source, batch)
    is_pending_below_mark = ~col("is_processed") & (
        col("change_id") < log.get_high_water_mark(batch).scalar()
    )
    return flag_matches(
        log.read_log(source), "log_id", batch.select("log_id"), "acknowledged"
    ).select(
        "change_id",
        "is_processed",
        "acknowledged",
        coalesce(is_pending_below_mark, lit(False)).alias("left_behind"),
    )


def archive_change_log(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    cutoff: datetime = datetime(2024, 12, 15),
) -> DataFrame:
    """Move old, processed entries from a copy of the log to an archive and return control totals for both."""
    input_store = ParquetStore(spark, data_dir)
    output_store = open_output_store(spark, out, "archived")
    input_store.require_apart_from(output_store)
    if not output_store.exists(AUDIT_LOG):
        output_store.overwrite(AUDIT_LOG, log.read_log(input_store))
    archiving.archive_entries(output_store, output_store, cutoff)
    return archiving.compute_log_control_totals(output_store, output_store)


def bootstrap_replica(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Copy the seven shop tables to a replica and return the replica's control totals."""
    replica = open_output_store(spark, out, "replica")
    replication.bootstrap(ParquetStore(spark, data_dir), replica)
    return replication.compute_control_totals(replica)


def replicate_changes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Replicate the pending inserts and return the added rows as stored in the replica."""
    source, replica = replication.create_source_and_replica(
        ParquetStore(spark, data_dir), out
    )
    added_rows = replication.replicate(source, replica).added
    return added_rows.join(
        replication.select_control_columns(replica.top), replication.ROW_KEY
    )


def skipped_changes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Replicate the pending inserts and return counts of the entries acknowledged but not applied."""
    return replication.replicate(
        *replication.create_source_and_replica(ParquetStore(spark, data_dir), out)
    ).skipped


def merge_order_changes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge all logged order changes into a replica of the orders table and return the result."""
    store = ParquetStore(spark, data_dir)
    orders_replica = UpsertTable(
        spark, out or generate_output_path(spark, "merged"), ORDERS
    )
    orders_replica.seed(replication.conform_to_replica(store.read(ORDERS), ORDERS))
    merging.merge_into_replica(orders_replica, store.read(AUDIT_LOG))
    return orders_replica.read()


def restore_products_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2024, 12, 12)
) -> DataFrame:
    """Return a point-in-time snapshot of the products table as of ``moment``."""
    store = ParquetStore(spark, data_dir)
    return merging.restore_as_of(
        store.read(PRODUCTS), store.read(AUDIT_LOG), PRODUCTS, moment
    )


def reconcile_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find acknowledged changes that were never applied to the stored tables or whose stored values differ."""
    store = ParquetStore(spark, data_dir)
    return merging.reconcile_with_log(log.read_log(store), store)


def compare_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users, products and orders that differ between the source and ``replica_*`` tables."""
    replica_names = {
        table: f"replica_{table.name}" for table in (USERS, PRODUCTS, ORDERS)
    }
    return comparison.compute_replica_diff(
        ParquetStore(spark, data_dir),
        ParquetStore(spark, data_dir, replica_names),
        [*replica_names],
    ).selectExpr(
        "table_name",
        "row_id",
        "CASE operation WHEN 'INSERT' THEN 'missing' WHEN 'DELETE' THEN 'extra' ELSE 'differs' END AS finding",
        "changed_columns AS differing_columns",
    )


def change_log_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find log entries that are inconsistent with the previous entry for the same row."""
    return merging.find_log_discontinuities(
        ParquetStore(spark, data_dir).read(AUDIT_LOG)
    )


def user_tier_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of every user's loyalty tier."""
    input_store = ParquetStore(spark, data_dir)
    output_store = open_output_store(spark, out, "history")
    output_store.overwrite(
        TIER_HISTORY,
        history.build_tier_history(
            input_store.read(USERS), input_store.read(AUDIT_LOG)
        ),
    )
    return output_store.read(TIER_HISTORY)


def tier_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its user's loyalty tier at order time."""
    store = ParquetStore(spark, data_dir)
    return history.add_tier_at_order_time(
        store.read(ORDERS), store.read(USERS), store.read(AUDIT_LOG)
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order status transitions and the time spent in the previous status."""
    return history.summarize_status_transitions(
        ParquetStore(spark, data_dir).read(AUDIT_LOG)
    )
