"""Resolve the JDBC database connection and query pending changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import AUDIT_LOG, Table
from tillhouse.sources.database import JdbcStore
from tillhouse.sources.files import TemporaryFolder
from tillhouse.workspace import is_local_mode, get_checkpoint_folder

URL_SETTING = "spark.tillhouse.jdbc.url"
DRIVER_SETTING = "spark.tillhouse.jdbc.driver"


def open_database(
    spark: SparkSession, url: str | None = None, driver: str | None = None, **options
) -> JdbcStore:
    """Open the database at ``url``, falling back to ``spark.tillhouse.jdbc.url``, then to a new embedded database.

    ``options``, such as ``schema`` and ``properties``, are passed through to :class:`JdbcStore`.
    """
    url = url or spark.conf.get(URL_SETTING, None)
    if not url:
        return create_embedded_database(spark, **options)
    return JdbcStore(
        spark, url, driver or spark.conf.get(DRIVER_SETTING, None), **options
    )


def create_embedded_database(spark: SparkSession, **options) -> JdbcStore:
    """Create an empty database for trying out jobs, using the Derby engine that ships with Spark.

    The database runs in-process and opens no port, so tasks can reach it only in local mode.
    """
    if not is_local_mode(spark):
        raise ValueError(
            f"Executors cannot reach an embedded database: pass an address or set {URL_SETTING}"
        )
    temp_dir = TemporaryFolder(spark, get_checkpoint_folder(spark)).local_path()
    # Derby would otherwise write its log to the working directory.
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", f"{temp_dir}/derby.log"
    )
    return JdbcStore(spark, f"jdbc:derby:{temp_dir}/shop;create=true", **options)


def query_pending_changes(
    database: JdbcStore, log_table: Table = AUDIT_LOG
) -> DataFrame:
    """Read unprocessed audit log entries, pushing down the filter and projection to limit data transfer."""
    columns = ", ".join(
        map(
            database.quote,
            ["change_id", "table_name", "operation", "old_data", "new_data"],
        )
    )
    query = f"SELECT {columns} FROM {database.name_of(log_table)} WHERE {database.quote('is_processed')} = FALSE"
    return database.read_query(query, split_by="change_id")
