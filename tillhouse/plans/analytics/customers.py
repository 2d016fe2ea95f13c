"""Reports on customer behaviour over time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, expr, lit, months_between

from tillhouse.functions.numbers import money_total
from tillhouse.functions.times import truncate_to_month, seconds_between, timestamp_sql
from tillhouse.operators.ordered import (
    asof_join,
    exact_quantiles,
    add_running_aggregates,
)
from tillhouse.plans.marts.definitions import compute_order_stats
from tillhouse.workspace import pin


def summarize_buyers(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Return ``last_order_at``, ``order_count`` and ``total_spent`` for each user in ``users`` who has an order."""
    user_stats = orders.groupBy("user_id").agg(
        F.max("order_date").alias("last_order_at"),
        count("*").alias("order_count"),
        F.sum("total_amount").alias("total_spent"),
    )
    return user_stats.join(users.select("user_id"), "user_id")


def compute_cohort_retention(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute ordering users, revenue and retention by registration month and months since registration."""
    cohorts = users.select(
        "user_id", truncate_to_month("registration_date").alias("cohort_month")
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(count("*").alias("cohort_size"))
    activity = (
        compute_order_stats(
            orders, "user_id", truncate_to_month("order_date").alias("order_month")
        )
        .join(cohorts, "user_id")
        .withColumn(
            "month_offset", months_between("order_month", "cohort_month").cast("int")
        )
        .filter("order_month >= cohort_month")
        .groupBy("cohort_month", "month_offset")
        .agg(
            count("*").alias("active_users"),
            money_total("sum(total_spent)").alias("revenue"),
        )
    )
    return (
        activity.join(cohort_sizes, "cohort_month")
        .select(
            "cohort_month", "month_offset", "cohort_size", "active_users", "revenue"
        )
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )


def score_rfm(users: DataFrame, orders: DataFrame, as_of: datetime) -> DataFrame:
    """Score each buyer's recency, frequency and spend from 1 to 5 by exact quintiles. Ties get the same score.

    A value has at least k fifths of all buyers strictly below it if and only if it exceeds the k-th
    quintile. Twelve cut points therefore determine all scores, with no need to rank individual buyers.
    """
    as_of_sql = timestamp_sql(as_of)
    buyer_stats = pin(
        summarize_buyers(users, orders.filter(f"order_date <= {as_of_sql}"))
    )
    metrics = {
        "recency_score": seconds_between(as_of_sql, "last_order_at"),
        "frequency_score": col("order_count"),
        "spend_score": col("total_spent"),
    }
    buyer_metrics = buyer_stats.withColumns(
        {name: value.cast("decimal(26,6)") for name, value in metrics.items()}
    )
    percentiles = {f"cut_{percentile}": percentile for percentile in (20, 40, 60, 80)}
    unpivoted = buyer_metrics.unpivot([], list(metrics), "measure", "value")
    # Safe to collect: one row per metric.
    cut_points = {
        row.measure: [row[cut] for cut in percentiles]
        for row in exact_quantiles(
            unpivoted, ["measure"], "value", percentiles
        ).collect()
    }
    return buyer_metrics.withColumns(
        {
            name: sum(
                ((col(name) > cut).cast("int") for cut in cut_points.get(name, [])),
                lit(1),
            )
            for name in metrics
        }
    )


def match_reviews_to_purchases(
    reviews: DataFrame, orders: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Match each review to its author's latest order of the product at or before the review time, if any."""
    keys = ["user_id", "product_id"]
    review_keys = pin(reviews.filter("created_at IS NOT NULL").select(keys).distinct())
    purchases = (
        order_lines.select("order_id", "product_id")
        .distinct()
        .join(orders.select("order_id", "user_id", "order_date"), "order_id")
        .join(review_keys, keys)
    )
    matched = asof_join(
        reviews.select("review_id", *keys, "created_at"),
        pin(purchases),
        keys,
        ("created_at", "review_id"),
        ("order_date", "order_id"),
    )
    return matched.selectExpr(
        "review_id", "matched IS NOT NULL AS verified", "matched.order_id"
    )


def compute_points_balances(entries: DataFrame) -> DataFrame:
    """Compute the user's running ``balance`` after each loyalty entry and flag overdrafts."""
    order_by = [asc_nulls_last("created_at"), "loyalty_id"]
    balances = add_running_aggregates(
        entries.drop("reason"), ["user_id"], order_by, totals={"balance": "points"}
    )
    return balances.selectExpr(
        "loyalty_id", "user_id", "balance", "points < 0 AND balance < 0 AS overdraft"
    )


def compute_promotion_effect(
    entries: DataFrame, orders: DataFrame, hours: int
) -> DataFrame:
    """Compute the user's order count and spend in the ``hours`` before and after each promotion entry.

    The user's running totals are read at three window boundaries per promotion, and the metrics are
    their differences. Promotions are never joined to orders, so the cost is linear even for a user
    with many of both.
    """
    promotions = entries.filter(
        "created_at IS NOT NULL AND trim(lower(reason)) = 'promotion'"
    )
    boundaries = promotions.selectExpr(
        "*", "explode(array(-1, 0, 1)) AS side"
    ).selectExpr(
        "user_id",
        f"created_at + side * INTERVAL '{hours}' HOUR AS moment",
        "0 AS is_order",
        "loyalty_id AS id",
        "side",
    )
    order_events = orders.filter("user_id IS NOT NULL").selectExpr(
        "user_id",
        "order_date AS moment",
        "1 AS is_order",
        "order_id AS id",
        "total_amount",
    )
    # Boundaries sort before orders with the same timestamp, so each window includes its start but not its end.
    timeline = add_running_aggregates(
        boundaries.unionByName(order_events, allowMissingColumns=True),
        ["user_id"],
        ["moment", "is_order", "id"],
        totals={"orders": "is_order", "spent": "total_amount"},
    )

    def build_delta_sql(total_col: str, start: int) -> str:
        return f"sum(CASE side WHEN {start + 1} THEN {total_col} WHEN {start} THEN -{total_col} END)"

    return (
        timeline.filter("is_order = 0")
        .groupBy(col("id").alias("loyalty_id"), "user_id")
        .agg(
            expr(build_delta_sql("orders", -1)).alias("orders_before"),
            money_total(build_delta_sql("spent", -1)).alias("spent_before"),
            expr(build_delta_sql("orders", 0)).alias("orders_after"),
            money_total(build_delta_sql("spent", 0)).alias("spent_after"),
        )
    )
