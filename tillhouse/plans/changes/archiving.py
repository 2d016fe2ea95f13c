"""Archive old, processed change log entries to prevent unbounded log growth."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tillhouse.functions.times import timestamp_sql
from tillhouse.model import AUDIT_LOG
from tillhouse.plans.changes.capture import ARCHIVED_UP_TO
from tillhouse.plans.changes.log import read_log
from tillhouse.sources.stores import Store

LOG_ARCHIVE = replace(AUDIT_LOG, name="audit_log_archive")


def archive_entries(log_store: Store, archive_store: Store, cutoff: datetime) -> None:
    """Move processed or acknowledged entries older than ``cutoff`` to the archive, leaving all others in the log.

    Entries are removed only after they are archived and are never archived twice, so a failed run
    is safe to retry. The log is overwritten, so there must be no concurrent writers.
    """
    entries = read_log(log_store)
    is_archivable = expr(
        f"(is_processed AND operation_time < {timestamp_sql(cutoff)}) IS TRUE"
    )
    to_archive = entries.filter(is_archivable)
    min_id, max_id = to_archive.selectExpr(
        "min(log_id)", "greatest(max(log_id), max(change_id))"
    ).first()
    if max_id is None:
        return
    # Earlier runs mostly archived lower IDs, so this filter lets the scan skip nearly the whole archive.
    archived = archive_store.read_or_empty(LOG_ARCHIVE).filter(col("log_id") >= min_id)
    archive_store.append(
        LOG_ARCHIVE, to_archive.join(archived.select("log_id"), "log_id", "left_anti")
    )
    log_store.append(
        ARCHIVED_UP_TO, log_store.spark.sql(f"SELECT {max_id}L AS last_id")
    )
    log_store.overwrite(AUDIT_LOG, entries.filter(~is_archivable))


def compute_log_control_totals(log_store: Store, archive_store: Store) -> DataFrame:
    """Compute control totals for the live log and the archive, per table and day.

    Archiving must not change the combined totals.
    """
    live = log_store.read(AUDIT_LOG).withColumn("kept_in", lit("live"))
    all_entries = live.unionByName(
        archive_store.read_or_empty(LOG_ARCHIVE).withColumn("kept_in", lit("archive"))
    )
    return all_entries.groupBy(
        "kept_in", "table_name", expr("date(operation_time) AS log_day")
    ).agg(
        count("*").alias("entry_count"),
        expr("count_if(NOT is_processed) AS pending_count"),
        F.min("change_id").alias("first_change_id"),
        F.max("change_id").alias("last_change_id"),
        expr(
            "sum(coalesce(octet_length(old_data), 0L) + coalesce(octet_length(new_data), 0L)) AS image_bytes"
        ),
    )
