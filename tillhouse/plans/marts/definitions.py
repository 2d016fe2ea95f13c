"""Transformations that define each mart.

Every fact table is aggregated before it is joined. This prevents join fan-out and lets map-side
aggregation reduce skewed user or product keys before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, desc, expr, lower

from tillhouse.functions.numbers import mean_money, mean_rating, money_total, or_zero


def compute_order_stats(orders: DataFrame, *keys) -> DataFrame:
    """Compute ``order_count`` and ``total_spent`` per key, across all order statuses."""
    return orders.groupBy(*keys).agg(
        count("*").alias("order_count"), F.sum("total_amount").alias("total_spent")
    )


def compute_review_sums(reviews: DataFrame, key: str) -> DataFrame:
    """Compute ``total_reviews`` per key, plus the ``rating_sum`` and ``rating_count`` needed for the average."""
    return reviews.groupBy(key).agg(
        count("*").alias("total_reviews"),
        F.sum("rating").alias("rating_sum"),
        count("rating").alias("rating_count"),
    )


def compute_review_stats(reviews: DataFrame, key: str) -> DataFrame:
    """Compute ``total_reviews`` and ``average_rating`` per user or product. Reviews are not deduplicated."""
    average = mean_rating("rating_sum", "rating_count").alias("average_rating")
    return compute_review_sums(reviews, key).select(key, "total_reviews", average)


def with_tiers(df: DataFrame, users: DataFrame) -> DataFrame:
    """Add the user's ``loyalty_status``, lowercased to match the replica. Drop rows with a null or unknown user."""
    return df.join(
        users.selectExpr("user_id", "lower(loyalty_status) AS loyalty_status"),
        "user_id",
    )


def with_product_names(
    df: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Add ``product_name`` and the direct ``category_name``. Drop rows with unknown or uncategorised products."""
    joined_df = df.join(
        products.selectExpr("product_id", "name AS product_name", "category_id"),
        "product_id",
    )
    return joined_df.join(
        categories.selectExpr("category_id", "name AS category_name"), "category_id"
    ).drop("category_id")


def sort_by_rating_desc(ratings: DataFrame) -> DataFrame:
    """Sort products by rounded rating descending, then by id."""
    return ratings.orderBy(desc("average_rating"), "product_id")


def average_check(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Compute the average order value per order status and loyalty tier. Null tiers form their own group."""
    per_user = orders.groupBy("user_id", lower("status").alias("order_status")).agg(
        F.sum("total_amount").alias("amount"), count("total_amount").alias("amounts")
    )
    return (
        with_tiers(per_user, users)
        .groupBy("order_status", "loyalty_status")
        .agg(mean_money("sum(amount)", "sum(amounts)").alias("average_check"))
    )


def products_rating(
    products: DataFrame, reviews: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compute the average rating and review count of each reviewed product with a category, highest rated first."""
    ratings = with_product_names(
        compute_review_stats(reviews, "product_id"), products, categories
    )
    return sort_by_rating_desc(
        ratings.select(
            "product_id",
            "product_name",
            "category_name",
            "average_rating",
            "total_reviews",
        )
    )


def user_activity(users: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute order count, spend, review count and average rating for each user with both orders and reviews."""
    return (
        users.select("user_id", "first_name", "last_name")
        .join(compute_order_stats(orders, "user_id"), "user_id")
        .join(compute_review_stats(reviews, "user_id"), "user_id")
    )


def loyalty_points(users: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute each user's points earned, points spent and balance."""
    point_totals = entries.groupBy("user_id").agg(
        count("*").alias("entry_count"),
        expr("sum(greatest(points, 0)) AS points_earned"),
        expr("-sum(least(points, 0)) AS points_spent"),
        F.sum("points").alias("balance"),
        F.max("created_at").alias("last_entry_at"),
    )
    return users.join(point_totals, "user_id", "left").select(
        "user_id",
        lower("loyalty_status").alias("loyalty_status"),
        *map(or_zero, ["entry_count", "points_earned", "points_spent", "balance"]),
        "last_entry_at",
    )


def product_sales(
    products: DataFrame, lines: DataFrame, orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute units sold, revenue, orders, returns, buyers and average rating per product.

    Aggregating by (product, order), then (product, buyer), then product gives both distinct
    counts without expanding the order lines once per count.
    """
    units = F.sum("units").alias("units")
    revenue = money_total("sum(revenue)").alias("revenue")
    sales = lines.filter("product_id IS NOT NULL").withColumnsRenamed(
        {"quantity": "units", "total_price": "revenue"}
    )
    per_order = sales.groupBy("product_id", "order_id").agg(units, revenue)
    per_buyer = (
        per_order.join(
            orders.selectExpr(
                "order_id", "user_id", "lower(status) = 'returned' AS returned"
            ),
            "order_id",
        )
        .groupBy("product_id", "user_id")
        .agg(
            units,
            revenue,
            count("*").alias("order_count"),
            count_if("returned").alias("returned_orders"),
        )
    )
    per_product = per_buyer.groupBy("product_id").agg(
        units,
        revenue,
        F.sum("order_count").alias("order_count"),
        F.sum("returned_orders").alias("returned_orders"),
        count("user_id").alias("buyer_count"),
    )
    return (
        products.select("product_id")
        .join(per_product, "product_id", "left")
        .join(compute_review_stats(reviews, "product_id"), "product_id", "left")
        .select(
            "product_id",
            or_zero("units"),
            money_total("revenue").alias("revenue"),
            *map(or_zero, ["order_count", "returned_orders", "buyer_count"]),
            "average_rating",
        )
    )
