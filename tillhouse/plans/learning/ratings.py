"""Baseline rating model: global mean plus a product bias and a user bias."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least, lit

from tillhouse.functions.numbers import round_estimate
from tillhouse.operators.skew import HotKeys
from tillhouse.workspace import pin

# Shrinks each bias towards 0, equivalent to adding this many reviews with a zero residual.
BIAS_REGULARIZATION = 5

# Fallback prediction when the training set is empty.
NEUTRAL_RATING = 3.0


@dataclass(frozen=True)
class RatingModel:
    """The global ``mean`` rating, plus the bias (``offset``) and ``total_reviews`` per product and per user."""

    mean: float
    products: DataFrame
    users: DataFrame

    @classmethod
    def fit(cls, reviews: DataFrame, passes: int) -> RatingModel:
        """Fit by alternating least squares: each pass updates the product biases, then the user biases.

        Reviews are first aggregated to one row per user and product. Hot user and product keys are salted in
        the joins, and since the passes form one query plan, Spark reuses the two shuffles of those rows.
        """
        pairs = reviews.groupBy("user_id", "product_id").agg(
            count("*").alias("reviews"), F.sum("rating").alias("stars")
        )
        pairs = pin(pairs)
        mean = pairs.selectExpr(
            f"coalesce(sum(stars) / sum(reviews), {NEUTRAL_RATING}D)"
        ).first()[0]
        hot_users = HotKeys.of(pairs, ["user_id"])
        hot_products = HotKeys.of(pairs, ["product_id"])

        def compute_biases(df: DataFrame, key: str) -> DataFrame:
            residual_sum_sql = f"sum(stars - reviews * ({mean!r}D + offset))"
            bias = expr(
                f"{residual_sum_sql} / (sum(reviews) + {BIAS_REGULARIZATION})"
            ).alias("offset")
            return df.groupBy(key).agg(bias, F.sum("reviews").alias("total_reviews"))

        def compute_user_biases(product_biases: DataFrame) -> DataFrame:
            return compute_biases(
                hot_products.join(pairs, product_biases, spread_by="user_id"), "user_id"
            )

        product_biases = compute_biases(
            pairs.withColumn("offset", lit(0.0)), "product_id"
        )
        for _ in range(passes - 1):
            product_biases = compute_biases(
                hot_users.join(
                    pairs, compute_user_biases(product_biases), spread_by="product_id"
                ),
                "product_id",
            )
        product_biases = pin(product_biases)
        return cls(mean, product_biases, compute_user_biases(product_biases))

    def adjusted_ratings(self) -> DataFrame:
        """Return each product's expected rating from an average user, shrunk towards the mean if it has few reviews."""
        return self.products.select(
            "product_id",
            "total_reviews",
            (col("offset") + self.mean).alias("adjusted_rating"),
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_rating``, clamped to [1, 5]. Unseen users and products get a bias of 0."""
        rating = round_estimate(
            expr("coalesce(user_offset, 0) + coalesce(product_offset, 0)") + self.mean
        )
        return (
            pairs.join(
                pin(self.users.selectExpr("user_id", "offset AS user_offset")),
                "user_id",
                "left",
            )
            .join(
                self.products.selectExpr("product_id", "offset AS product_offset"),
                "product_id",
                "left",
            )
            .select(
                *pairs.columns,
                least(greatest(rating, lit(1.0)), lit(5.0)).alias("predicted_rating"),
            )
        )
