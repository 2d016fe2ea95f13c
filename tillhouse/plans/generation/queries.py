"""Synthetic test data modelled on the shop dataset in a directory of Parquet tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.draws import UniformSampler
from tillhouse.model import (
    CATEGORY_GROUPS,
    LOYALTY_POINTS,
    ORDERS,
    PRODUCTS,
    REVIEWS,
    USERS,
    YEAR_END,
)
from tillhouse.operators.sampling import sample_parent_keys
from tillhouse.plans.changes.replication import compute_control_totals
from tillhouse.plans.generation.tables import ShopGenerator, ShopSize
from tillhouse.sources.stores import ParquetStore, Store, open_output_store, read_tables
from tillhouse.workspace import run_concurrently

DEFAULT_SEED = 42


def _measure_shop_size(store: Store) -> ShopSize:
    tables = (USERS, PRODUCTS, ORDERS, REVIEWS, LOYALTY_POINTS)
    return ShopSize(
        *run_concurrently(
            store.spark,
            lambda table: max(1, store.read_or_empty(table).count()),
            tables,
        )
    )


def generate_shop_tables(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    seed: int = DEFAULT_SEED,
    as_of: datetime = YEAR_END,
    size: ShopSize | None = None,
) -> DataFrame:
    """Write synthetic shop tables using the input's category groups and return their control totals.

    ``size`` defaults to the row counts of the tables in ``data_dir``.
    """
    input_store = ParquetStore(spark, data_dir)
    output_store = open_output_store(spark, out, "generated")
    input_store.require_apart_from(output_store)
    ShopGenerator(spark, size or _measure_shop_size(input_store), seed, as_of).write(
        output_store, input_store.read(CATEGORY_GROUPS)
    )
    return compute_control_totals(output_store)


def sample_foreign_keys(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample an existing user id and product id for every review, independently and uniformly."""
    reviews, users, products = read_tables(spark, data_dir, REVIEWS, USERS, PRODUCTS)
    sampler = UniformSampler(seed, "review_id")
    reviews_with_users = sample_parent_keys(
        reviews.select("review_id"), users.select("user_id"), "drawn_user_id", sampler
    )
    return sample_parent_keys(
        reviews_with_users, products.select("product_id"), "drawn_product_id", sampler
    )
