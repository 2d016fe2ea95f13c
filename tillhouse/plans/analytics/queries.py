"""Analytics queries over a directory of Parquet tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import (
    CATEGORIES,
    LOYALTY_POINTS,
    ORDER_DETAILS,
    ORDERS,
    PRODUCTS,
    REVIEWS,
    USERS,
    YEAR_END,
)
from tillhouse.plans.analytics import customers, sales, sketches
from tillhouse.sources.stores import read_tables


def line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order line's total and check it against the stored total."""
    return sales.compute_line_totals(*read_tables(spark, data_dir, ORDER_DETAILS))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the sum of each order's lines with its stored amount."""
    return sales.reconcile_order_totals(
        *read_tables(spark, data_dir, ORDERS, ORDER_DETAILS)
    )


def average_check_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average order value by month, status and tier, with all subtotals."""
    return sales.build_order_value_cube(*read_tables(spark, data_dir, ORDERS, USERS))


def top_products_per_category(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top products by revenue in each category."""
    return sales.rank_products_by_revenue(
        *read_tables(spark, data_dir, ORDER_DETAILS, PRODUCTS, CATEGORIES), count
    )


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per category with a trailing 7-day window and a running total."""
    return sales.compute_revenue_trend(
        *read_tables(spark, data_dir, ORDER_DETAILS, ORDERS, PRODUCTS)
    )


def delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and 95th-percentile delivery times per month and tier."""
    return sales.compute_delivery_quantiles(
        *read_tables(spark, data_dir, ORDERS, USERS)
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, partners: int = 5
) -> DataFrame:
    """Return the most frequently co-purchased products for each product."""
    return sales.find_copurchased_products(
        *read_tables(spark, data_dir, ORDER_DETAILS), partners
    )


def frequent_baskets(
    spark: SparkSession, data_dir: str, min_orders: int = 5, one_order_in: int = 50_000
) -> DataFrame:
    """Find all frequent itemsets of products ordered together."""
    return sales.find_frequent_itemsets(
        *read_tables(spark, data_dir, ORDER_DETAILS), min_orders, one_order_in
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ordering users and revenue by registration month and months since registration."""
    return customers.compute_cohort_retention(
        *read_tables(spark, data_dir, USERS, ORDERS)
    )


def rfm_scores(
    spark: SparkSession, data_dir: str, as_of: datetime = YEAR_END
) -> DataFrame:
    """Score each buyer's recency, frequency and spend from 1 to 5."""
    return customers.score_rfm(*read_tables(spark, data_dir, USERS, ORDERS), as_of)


def verified_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each review to its preceding purchase, if any."""
    return customers.match_reviews_to_purchases(
        *read_tables(spark, data_dir, REVIEWS, ORDERS, ORDER_DETAILS)
    )


def loyalty_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's loyalty entries with a running balance and an overdraft flag."""
    return customers.compute_points_balances(
        *read_tables(spark, data_dir, LOYALTY_POINTS)
    )


def promotion_effect(spark: SparkSession, data_dir: str, hours: int = 168) -> DataFrame:
    """Compare each user's orders in the ``hours`` (one week by default) before and after receiving promotion points."""
    return customers.compute_promotion_effect(
        *read_tables(spark, data_dir, LOYALTY_POINTS, ORDERS), hours
    )


def approx_category_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per category, by month and across all months."""
    return sketches.estimate_category_buyers(
        *read_tables(spark, data_dir, ORDER_DETAILS, ORDERS, PRODUCTS)
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users."""
    return sketches.estimate_active_users(
        *read_tables(spark, data_dir, ORDERS, REVIEWS)
    )


def approx_check_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value quantiles per status and tier."""
    return sketches.estimate_order_value_quantiles(
        *read_tables(spark, data_dir, ORDERS, USERS)
    )


def approx_best_sellers(
    spark: SparkSession, data_dir: str, one_line_in: int = 1000
) -> DataFrame:
    """Estimate which products account for a large share of all order lines."""
    return sketches.best_sellers(
        *read_tables(spark, data_dir, ORDER_DETAILS), one_line_in
    )
