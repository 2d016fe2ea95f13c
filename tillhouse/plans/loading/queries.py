"""Loading and validation jobs over a directory of Parquet tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import (
    CATEGORIES,
    INTAKE_ROWS,
    LOYALTY_POINTS,
    ORDER_DETAILS,
    ORDERS,
    PRODUCTS,
    REVIEWS,
    USERS,
    YEAR_END,
    Table,
)
from tillhouse.plans.loading import cleaning, loader, validation
from tillhouse.sources.stores import LayeredStore, ParquetStore, open_output_store


def _intake(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetStore(spark, data_dir).read(INTAKE_ROWS)


def _validate_storage_rules(
    spark: SparkSession, data_dir: str, table: Table
) -> DataFrame:
    """Validate intake rows for a table that has no loader rules beyond its database constraints."""
    validation_results = validation.validate_intake(
        _intake(spark, data_dir), table, YEAR_END
    )
    return validation_results.selectExpr("intake_id", "storage_errors AS errors")


def load_shop_tables(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    as_of: datetime = YEAR_END,
) -> DataFrame:
    """Load intake rows into an overlay of the seven shop tables at ``out`` and return each row's outcome."""
    source_store = ParquetStore(spark, data_dir)
    output_store = open_output_store(spark, out, "loaded")
    return loader.load_rows(
        source_store.read(INTAKE_ROWS),
        LayeredStore(source_store, output_store),
        as_of,
        f"{output_store.location}/load-journal",
    )


def validate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns of each incoming user that violate database constraints and loader rules."""
    return validation.validate_intake(_intake(spark, data_dir), USERS, YEAR_END)


def validate_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns of each incoming category that violate database constraints."""
    return _validate_storage_rules(spark, data_dir, CATEGORIES)


def validate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns of each incoming product that violate database constraints."""
    return _validate_storage_rules(spark, data_dir, PRODUCTS)


def validate_orders(
    spark: SparkSession, data_dir: str, as_of: datetime = YEAR_END
) -> DataFrame:
    """Return the columns of each incoming order that violate database constraints and loader rules."""
    return validation.validate_intake(_intake(spark, data_dir), ORDERS, as_of)


def validate_order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns of each incoming order line that violate database constraints and loader rules."""
    return validation.validate_intake(_intake(spark, data_dir), ORDER_DETAILS, YEAR_END)


def validate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns of each incoming review that violate database constraints."""
    return _validate_storage_rules(spark, data_dir, REVIEWS)


def validate_loyalty_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns of each incoming loyalty entry that violate database constraints."""
    return _validate_storage_rules(spark, data_dir, LOYALTY_POINTS)


def audit_stored_rows(
    spark: SparkSession, data_dir: str, as_of: datetime = YEAR_END
) -> DataFrame:
    """Return stored rows that violate a database constraint or loader rule."""
    return validation.find_rule_violations(ParquetStore(spark, data_dir), as_of)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the primary keys and emails that a load would duplicate."""
    return validation.find_duplicate_keys(
        _intake(spark, data_dir), ParquetStore(spark, data_dir)
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored rows whose foreign key references a missing parent row."""
    return validation.find_orphans(ParquetStore(spark, data_dir))


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys to intake rows, continuing each table's id sequence."""
    return cleaning.assign_sequential_ids(
        _intake(spark, data_dir), ParquetStore(spark, data_dir)
    )


def clean_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and normalized phone number of each incoming user."""
    return cleaning.preview_cleaned_phones(_intake(spark, data_dir))


def fill_defaults(
    spark: SparkSession, data_dir: str, as_of: datetime = YEAR_END
) -> DataFrame:
    """Return each intake row's timestamp and stock quantity, with defaults applied for missing JSON keys."""
    return cleaning.preview_defaults(_intake(spark, data_dir), as_of)


def profile_json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types in the intake rows to detect schema drift."""
    return cleaning.profile_fields(_intake(spark, data_dir))
