"""Approximate aggregations with mergeable sketches: one pass over the facts, with shuffle size independent of row count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    lower,
    percentile_approx,
    spark_partition_id,
)

from tillhouse.functions.times import truncate_to_month
from tillhouse.model import MONEY
from tillhouse.plans.marts.definitions import with_tiers

# 2^13 HyperLogLog registers give a standard error of about 1.2 percent.
HLL_BITS = 13

# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of the group's row count.
QUANTILE_ACCURACY = 5000

# Number of intermediate groups for merging the scan tasks' sketches, so that no single task receives them all.
MERGE_GROUPS = 256


def _estimate_distinct_count(sketch: Column | str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch))


def estimate_category_buyers(
    lines: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Return exact line counts and estimated distinct buyers per category, by month and over ``all`` months."""
    month = expr("regexp_replace(CAST(first_day AS string), '-01$', '')")
    user_orders = orders.filter("user_id IS NOT NULL").select(
        "order_id", "user_id", truncate_to_month("order_date").alias("first_day")
    )
    monthly = (
        lines.join(user_orders, "order_id")
        .join(products.select("product_id", "category_id"), "product_id")
        .groupBy("category_id", "first_day")
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("user_id", HLL_BITS).alias("sketch"),
        )
    )
    return (
        monthly.withColumn("sales_period", explode(array(month, lit("all"))))
        .groupBy("category_id", "sales_period")
        .agg(
            F.sum("line_count").alias("line_count"),
            _estimate_distinct_count("sketch").alias("buyers"),
        )
    )


def estimate_active_users(
    orders: DataFrame, reviews: DataFrame, window_days: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """For each day with activity, estimate the distinct users who ordered or wrote a review in each trailing window.

    One sketch is built per day. Only those sketches, not the events, are exploded across the windows that include them.
    """
    events = orders.selectExpr(
        "user_id", "CAST(order_date AS date) AS day"
    ).unionByName(reviews.selectExpr("user_id", "CAST(created_at AS date) AS day"))
    daily = (
        events.dropna()
        .groupBy("day")
        .agg(hll_sketch_agg("user_id", HLL_BITS).alias("sketch"))
    )
    estimates = (
        _estimate_distinct_count(expr(f"IF(age < {days}, sketch, NULL)")).alias(
            f"users_{days}d"
        )
        for days in window_days
    )
    return (
        daily.selectExpr("*", f"explode(sequence(0, {max(window_days) - 1})) AS age")
        .groupBy(expr("day + age AS activity_day"))
        .agg(F.min("age").alias("newest"), *estimates)
        .filter("newest = 0")
        .drop("newest")
    )


def estimate_order_value_quantiles(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per status and tier, without interpolation."""
    cents = (col("total_amount") * 100).cast("bigint")
    return (
        with_tiers(orders, users)
        .groupBy(lower("status").alias("order_status"), "loyalty_status")
        .agg(
            count("*").alias("order_count"),
            percentile_approx(cents, [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
                "cents"
            ),
        )
        .selectExpr(
            "* EXCEPT (cents)",
            *(
                f"CAST(cents[{index}] * 0.01 AS {MONEY}) AS {name}"
                for index, name in enumerate(["p50", "p90", "p99"])
            ),
        )
    )


def best_sellers(lines: DataFrame, support_denominator: int) -> DataFrame:
    """Find products that account for at least ``1 / support_denominator`` of order lines, with estimated counts.

    The frequent-items sketch's error is less than a quarter of that threshold. A cutoff at three
    quarters of the threshold therefore gives no false negatives and excludes products below half of it.
    """
    max_items_tracked = 16 * support_denominator
    return (
        lines.filter("product_id IS NOT NULL")
        .withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            count("*").alias("lines"),
            expr(f"approx_top_k_accumulate(product_id, {max_items_tracked}) AS sketch"),
        )
        # Group by a constant: Spark cannot combine zero sketches, which a global aggregate would try in an empty task.
        .groupBy(lit(True).alias("everything"))
        .agg(
            F.sum("lines").alias("lines"),
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
        .selectExpr(
            "lines",
            f"inline(approx_top_k_estimate(sketch, {2 * support_denominator})) AS (product_id, line_estimate)",
        )
        .filter(f"line_estimate * {4 * support_denominator} >= lines * 3")
        .drop("lines")
    )
