"""Row relationship jobs for a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import (
    CATEGORIES,
    CATEGORY_GROUPS,
    DELETE_REQUESTS,
    LOYALTY_POINTS,
    ORDER_DETAILS,
    ORDERS,
    PRODUCTS,
    REVIEWS,
    USERS,
)
from tillhouse.plans.relations import catalogue, deletion, documents, duplicates
from tillhouse.sources.stores import ParquetStore, open_output_store, read_tables


def cascade_delete(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the tables to ``out`` without the requested rows and their dependants, and return the deleted ids."""
    store = ParquetStore(spark, data_dir)
    return deletion.delete_cascading(
        store, store.read(DELETE_REQUESTS), open_output_store(spark, out, "remaining")
    )


def detach_subcategories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories left after the delete requests, promoting children of deleted categories to roots."""
    categories, requests = read_tables(spark, data_dir, CATEGORIES, DELETE_REQUESTS)
    return deletion.detach_children(categories, requests.select("category_id"))


def nest_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one document per order with its nested order lines."""
    return documents.build_order_documents(
        *read_tables(spark, data_dir, ORDERS, ORDER_DETAILS)
    )


def nest_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user with arrays of their order, review and loyalty entry ids."""
    return documents.build_user_documents(
        *read_tables(spark, data_dir, USERS, ORDERS, REVIEWS, LOYALTY_POINTS)
    )


def user_history_pages(
    spark: SparkSession, data_dir: str, page_size: int = 100
) -> DataFrame:
    """Return each user's order, review and loyalty entry ids in pages of at most ``page_size``."""
    return documents.paginate_user_history(
        *read_tables(spark, data_dir, USERS, ORDERS, REVIEWS, LOYALTY_POINTS), page_size
    )


def nest_category_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category with its direct subcategories and product ids."""
    return documents.build_category_documents(
        *read_tables(spark, data_dir, CATEGORIES, PRODUCTS)
    )


def flatten_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the category groups into a parent-child table with sequential ids."""
    return catalogue.flatten_groups(*read_tables(spark, data_dir, CATEGORY_GROUPS))


def category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's root, depth and full path, flagging missing ancestors and cycles."""
    return catalogue.resolve_paths(*read_tables(spark, data_dir, CATEGORIES))


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up product counts, revenue and ratings over the category tree."""
    return catalogue.roll_up_categories(
        *read_tables(spark, data_dir, CATEGORIES, PRODUCTS, ORDER_DETAILS, REVIEWS)
    )


def repeated_reviews(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the deduplicated reviews to ``out`` and return the removed duplicates."""
    return duplicates.deduplicate_reviews(
        ParquetStore(spark, data_dir), open_output_store(spark, out, "deduplicated")
    )


def replica_email_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose email matches that of a lower-id user, ignoring case."""
    return duplicates.find_email_conflicts(*read_tables(spark, data_dir, USERS))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are linked by shared emails or phone numbers."""
    return duplicates.group_linked_accounts(*read_tables(spark, data_dir, USERS))
