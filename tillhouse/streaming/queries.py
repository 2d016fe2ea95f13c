"""Entry points that run streaming jobs over all available messages or change log records in a Parquet directory.

Each job stores its checkpoints and tables in ``out``. Rerunning it with the same ``out`` processes only
the files added since the previous run.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model import (
    AUDIT_LOG,
    REJECTED_MESSAGES,
    REVIEWS,
    TOPIC_MESSAGES,
    USERS,
    YEAR_END,
    Table,
)
from tillhouse.plans.changes.replication import create_layered_replica, replicate
from tillhouse.plans.marts.refresh import PRODUCTS_RATING
from tillhouse.sources.stores import (
    LayeredStore,
    ParquetStore,
    open_output_store,
    filter_by_table,
)
from tillhouse.streaming import monitors, replicas
from tillhouse.streaming.replay import replay_reviews
from tillhouse.workspace import generate_output_path


def stream_topic_health(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return volume, redelivery and invalid message metrics per topic and 10-minute window."""
    job = monitors.TopicHealth(
        spark, out or generate_output_path(spark, "topic-health")
    )
    job.catch_up(ParquetStore(spark, data_dir).read_stream(TOPIC_MESSAGES))
    return job.table.read()


def stream_rating_windows(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the review count and mean rating per category over a 7-day sliding window."""
    store = ParquetStore(spark, data_dir)
    job = monitors.RatingWindows(
        store, out or generate_output_path(spark, "rating-windows")
    )
    job.catch_up(store.read_stream(TOPIC_MESSAGES))
    return job.table.read().drop("rating_sum")


def stream_daily_registrations(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return new user counts per registration day and loyalty tier."""
    store = ParquetStore(spark, data_dir)
    job = monitors.DailyRegistrations(
        store, out or generate_output_path(spark, "registrations")
    )
    job.catch_up(store.read_stream(TOPIC_MESSAGES))
    return job.table.read()


def stream_review_bursts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the sessions in which a user posted many reviews in quick succession."""
    job = monitors.ReviewBursts(
        spark, out or generate_output_path(spark, "review-bursts")
    )
    job.catch_up(ParquetStore(spark, data_dir).read_stream(TOPIC_MESSAGES))
    return job.table.read()


def stream_merge_products(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the products replica after applying the full change log."""
    store = ParquetStore(spark, data_dir)
    job = replicas.LiveTable(store, out or generate_output_path(spark, "live-products"))
    job.catch_up(store.read_stream(AUDIT_LOG))
    return job.table.read().withColumnRenamed("change_id", "last_change_id")


def stream_average_check(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the average check (average order value) mart after applying the full change log."""
    store = ParquetStore(spark, data_dir)
    job = replicas.LiveAverageCheck(
        store, out or generate_output_path(spark, "live-average-check")
    )
    job.catch_up(store.read_stream(AUDIT_LOG))
    return job.table.read().drop("amount_sum", "amount_count")


def stream_order_assembly(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return new orders from the change log joined with their line items."""
    job = replicas.OrderAssembly(
        spark, out or generate_output_path(spark, "order-assembly")
    )
    job.catch_up(ParquetStore(spark, data_dir).read_stream(AUDIT_LOG))
    return job.table.read()


def incremental_products_rating(
    spark: SparkSession, data_dir: str, out: str | None = None, batches: int = 2
) -> DataFrame:
    """Build the product rating mart, then apply pending reviews in change order, in similarly sized ``batches``."""
    store = ParquetStore(spark, data_dir)
    job = replicas.LiveProductsRating(
        store, out or generate_output_path(spark, "live-ratings")
    )
    job.work_off(store.read(AUDIT_LOG), batches)
    return job.table.read().select(PRODUCTS_RATING.table.columns)
