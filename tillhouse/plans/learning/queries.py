"""ML jobs over a directory of Parquet tables. Predictions include the ground truth so they can be evaluated."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.times import timestamp_sql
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
from tillhouse.operators.keys import flag_matches
from tillhouse.plans.analytics.sales import aggregate_daily_category_sales
from tillhouse.plans.learning import behaviour, demand, recommendations, texts
from tillhouse.plans.learning.ratings import RatingModel
from tillhouse.sources.stores import read_tables

HOLDOUT_FROM = datetime(2024, 11, 1)


def _holdout_predicate(column: str, cutoff: datetime) -> str:
    """Return a SQL predicate that is true at or after the cutoff. Null timestamps evaluate to false."""
    return f"(({column} >= {timestamp_sql(cutoff)}) IS TRUE)"


def adjusted_product_ratings(
    spark: SparkSession, data_dir: str, passes: int = 10
) -> DataFrame:
    """Return product ratings corrected for user bias and regularized for low review counts."""
    return RatingModel.fit(
        *read_tables(spark, data_dir, REVIEWS), passes
    ).adjusted_ratings()


def predict_ratings(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_FROM, passes: int = 3
) -> DataFrame:
    """Predict the rating of each review created at or after the cutoff."""
    (reviews,) = read_tables(spark, data_dir, REVIEWS)
    is_holdout = _holdout_predicate("created_at", cutoff)
    model = RatingModel.fit(reviews.filter(f"NOT {is_holdout}"), passes)
    return model.predict(
        reviews.filter(is_holdout).select(
            "review_id", "user_id", "product_id", "rating"
        )
    )


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_FROM, count: int = 10
) -> DataFrame:
    """Recommend unpurchased products to every user with a purchase before the cutoff."""
    orders, order_lines, users, products = read_tables(
        spark, data_dir, ORDERS, ORDER_DETAILS, USERS, PRODUCTS
    )
    purchases = recommendations.get_distinct_purchases(
        orders.filter(f"order_date < {timestamp_sql(cutoff)}"),
        order_lines,
        users,
        products,
    )
    return recommendations.recommend(purchases, products, count)


def review_sentiment(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_FROM
) -> DataFrame:
    """Score review texts at or after the cutoff for negative sentiment. Ratings of 2 or less are labelled negative."""
    (reviews,) = read_tables(spark, data_dir, REVIEWS)
    labelled_reviews = reviews.filter("review_text != ''").selectExpr(
        "*", "rating <= 2 AS negative"
    )
    is_holdout = _holdout_predicate("created_at", cutoff)
    scored = texts.score_negativity(
        labelled_reviews.filter(f"NOT {is_holdout}"),
        labelled_reviews.filter(is_holdout),
    )
    return scored.select("review_id", "negative", "negative_score")


def suggest_product_category(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_FROM
) -> DataFrame:
    """Suggest a category for each product that has no matching category or was created at or after the cutoff."""
    products, categories = read_tables(spark, data_dir, PRODUCTS, CATEGORIES)
    products = flag_matches(
        products, "category_id", categories.select("category_id"), "labelled"
    )
    is_training = f"labelled AND NOT {_holdout_predicate('creation_date', cutoff)}"
    return texts.suggest_categories(
        products.filter(is_training), products.filter(f"NOT ({is_training})")
    ).selectExpr(
        "product_id",
        "IF(labelled, category_id, NULL) AS known_category_id",
        "suggested_category_id",
    )


def segment_users(
    spark: SparkSession, data_dir: str, as_of: datetime = YEAR_END, segments: int = 5
) -> DataFrame:
    """Cluster buyers by order count, spend and recency."""
    return behaviour.segment_buyers(
        *read_tables(spark, data_dir, USERS, ORDERS), as_of, segments
    )


def predict_repeat_purchase(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = HOLDOUT_FROM,
    training_periods: int = 3,
) -> DataFrame:
    """Predict each buyer's probability of reordering within 30 days of the cutoff.

    The model is trained on ``training_periods`` earlier periods.
    """
    return behaviour.score_repeat_purchases(
        *read_tables(spark, data_dir, USERS, ORDERS, REVIEWS, LOYALTY_POINTS),
        cutoff,
        training_periods,
    )


def predict_order_loss(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_FROM
) -> DataFrame:
    """Predict the probability of cancellation, return or failure for each order placed at or after the cutoff."""
    return behaviour.score_order_losses(
        *read_tables(spark, data_dir, ORDERS, USERS), cutoff
    )


def forecast_category_demand(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 12, 1),
    days: int = 14,
) -> DataFrame:
    """Forecast the number of order lines per category and day."""
    order_lines, orders, products, categories = read_tables(
        spark, data_dir, ORDER_DETAILS, ORDERS, PRODUCTS, CATEGORIES
    )
    return demand.forecast_demand(
        aggregate_daily_category_sales(order_lines, orders, products),
        categories,
        first_day,
        days,
    )
