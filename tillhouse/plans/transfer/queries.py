"""Transfer jobs between a directory of Parquet tables and a database or topic.

The database jobs overwrite ``orders_copy`` and ``audit_log_copy`` in the database at ``url``; see
:func:`tillhouse.plans.transfer.databases.open_database` for the fallback when ``url`` is omitted.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.times import timestamp_sql
from tillhouse.model import AUDIT_LOG, ORDERS, TOPIC_MESSAGES
from tillhouse.plans.transfer.databases import open_database, query_pending_changes
from tillhouse.plans.transfer.publishing import publish_tables
from tillhouse.sources.stores import ParquetStore, open_output_store

# Use separate table names to avoid overwriting live tables in the same database.
ORDERS_COPY = replace(ORDERS, name="orders_copy")
AUDIT_LOG_COPY = replace(AUDIT_LOG, name="audit_log_copy")


def database_round_trip(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    driver: str | None = None,
    increment_from: datetime = datetime(2024, 12, 1),
) -> DataFrame:
    """Overwrite a database table with orders before ``increment_from``, append the rest, and read it back."""
    orders = ParquetStore(spark, data_dir).read(ORDERS)
    database = open_database(spark, url, driver)
    before_cutoff = f"order_date < {timestamp_sql(increment_from)}"
    database.overwrite(ORDERS_COPY, orders.filter(before_cutoff))
    database.append(ORDERS_COPY, orders.filter(f"({before_cutoff}) IS NOT TRUE"))
    return database.read(ORDERS_COPY)


def read_database_query(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    driver: str | None = None,
) -> DataFrame:
    """Load the audit log into the database and read its pending entries with a pushdown query."""
    database = open_database(spark, url, driver)
    database.overwrite(AUDIT_LOG_COPY, ParquetStore(spark, data_dir).read(AUDIT_LOG))
    return query_pending_changes(database, AUDIT_LOG_COPY)


def publish_topics(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the stored users and reviews to the ``topic_messages`` table in ``out``, and return its messages."""
    output_path = open_output_store(spark, out, "topics").path(TOPIC_MESSAGES)
    publish_tables(ParquetStore(spark, data_dir), output_path)
    messages = spark.read.schema(f"{TOPIC_MESSAGES.schema}, source_id bigint").parquet(
        output_path
    )
    return messages.selectExpr(
        "topic", "source_id", "CAST(msg_value AS string) AS payload"
    )
