"""Mart refresh jobs for a directory of Parquet tables. Each returns the mart as written to ``out``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.changes.replication import create_source_and_replica
from tillhouse.plans.marts import refresh
from tillhouse.plans.marts.definitions import sort_by_rating_desc
from tillhouse.sources.stores import ParquetStore, open_output_store


def _run_mart_refresh(
    mart: refresh.Mart, spark: SparkSession, data_dir: str, out: str | None
) -> DataFrame:
    return mart.refresh(
        ParquetStore(spark, data_dir), open_output_store(spark, out, "marts")
    )


def mart_average_check(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Refresh the mart of average order value per order status and loyalty tier."""
    return _run_mart_refresh(refresh.AVERAGE_CHECK, spark, data_dir, out)


def mart_products_rating(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Refresh the mart of average rating and review count per product, and return it highest rated first."""
    return sort_by_rating_desc(
        _run_mart_refresh(refresh.PRODUCTS_RATING, spark, data_dir, out)
    )


def mart_user_activity(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Refresh the mart of order count, spend, review count and average rating per user."""
    return _run_mart_refresh(refresh.USER_ACTIVITY, spark, data_dir, out)


def mart_loyalty_points(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Refresh the mart of points earned, points spent and balance per user."""
    return _run_mart_refresh(refresh.LOYALTY_BALANCES, spark, data_dir, out)


def mart_product_sales(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Refresh the mart of sales, returns and average rating per product."""
    return _run_mart_refresh(refresh.PRODUCT_SALES, spark, data_dir, out)


def replicate_and_refresh_marts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run one refresh cycle, and return the replica's user activity mart."""
    source, replica = create_source_and_replica(ParquetStore(spark, data_dir), out)
    refresh.run_cycle(source, replica)
    return replica.read(refresh.USER_ACTIVITY.table)
