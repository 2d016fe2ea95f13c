"""Sales reports built from orders and order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc,
    floor,
    grouping_id,
    lead,
    lower,
)

from tillhouse.functions.numbers import line_total, mean_money, money_total, or_zero
from tillhouse.functions.times import truncate_to_month, seconds_between
from tillhouse.operators.baskets import Baskets
from tillhouse.operators.keys import top_n_per_key
from tillhouse.operators.ordered import exact_quantiles
from tillhouse.plans.marts.definitions import compute_order_stats, with_tiers
from tillhouse.workspace import pin


def compute_line_totals(lines: DataFrame) -> DataFrame:
    """Compute quantity times unit price for each line, and flag in ``agrees`` whether the stored total matches."""
    with_totals = lines.withColumn(
        "line_total", line_total("quantity", "price_per_unit")
    )
    return with_totals.selectExpr(
        "order_detail_id", "line_total", "(line_total = total_price) IS TRUE AS agrees"
    )


def reconcile_order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each order's line count, the sum of its lines, and its stored amount minus that sum."""
    line_stats = lines.groupBy("order_id").agg(
        count("*").alias("line_count"), F.sum("total_price").alias("lines_total")
    )
    lines_total = money_total("lines_total")
    return orders.join(line_stats, "order_id", "left").select(
        "order_id",
        or_zero("line_count"),
        lines_total.alias("lines_total"),
        (col("total_amount") - lines_total).alias("difference"),
    )


def build_order_value_cube(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Build a cube of order count, revenue and average order value by month, status and tier.

    ``total_level`` is the grouping ID: it adds 4 if month is rolled up, 2 for status and 1 for tier.
    Orders are pre-aggregated, so only the finest-grain rows are expanded into the eight grouping sets.
    """
    dimensions = ["order_month", "order_status", "loyalty_status"]
    per_user = compute_order_stats(
        orders,
        "user_id",
        truncate_to_month("order_date").alias("order_month"),
        lower("status").alias("order_status"),
    )
    base_cells = with_tiers(per_user, users).groupBy(dimensions)
    base_cells = base_cells.agg(
        F.sum("order_count").alias("orders"), F.sum("total_spent").alias("amount")
    )
    totals = base_cells.cube(dimensions).agg(
        grouping_id().cast("int").alias("total_level"),
        F.sum("orders").alias("order_count"),
        money_total("sum(amount)").alias("revenue"),
    )
    avg_order_value = mean_money("revenue", "order_count").alias("average_check")
    return totals.select(
        "total_level", *dimensions, "order_count", "revenue", avg_order_value
    )


def rank_products_by_revenue(
    lines: DataFrame, products: DataFrame, categories: DataFrame, top_n: int
) -> DataFrame:
    """Return the ``top_n`` products by revenue in each category, with their share of the category's total revenue."""
    per_product = lines.groupBy("product_id").agg(F.sum("total_price").alias("revenue"))
    product_revenue = pin(
        per_product.join(products.select("product_id", "category_id"), "product_id")
    )
    category_totals = product_revenue.groupBy("category_id").agg(
        F.sum("revenue").alias("category_revenue")
    )
    share_sql = "try_divide(CAST(revenue AS double), CAST(category_revenue AS double)) AS revenue_share"
    return (
        top_n_per_key(
            product_revenue, ["category_id"], [desc("revenue"), "product_id"], top_n
        )
        .join(
            category_totals.join(
                categories.select("category_id"), "category_id", "left_semi"
            ),
            "category_id",
        )
        .selectExpr("category_id", "place", "product_id", "revenue", share_sql)
    )


def aggregate_daily_category_sales(
    lines: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate ``line_count`` and ``revenue`` by ``category_id`` and ``sales_day``.

    Lines without a matching order and product are excluded. Pre-aggregating by product and day
    before the product join avoids skew from best sellers.
    """
    per_product = (
        lines.join(
            orders.selectExpr("order_id", "CAST(order_date AS date) AS sales_day"),
            "order_id",
        )
        .groupBy("product_id", "sales_day")
        .agg(count("*").alias("line_count"), F.sum("total_price").alias("revenue"))
    )
    return (
        per_product.join(products.select("product_id", "category_id"), "product_id")
        .groupBy("category_id", "sales_day")
        .agg(
            F.sum("line_count").alias("line_count"),
            money_total("sum(revenue)").alias("revenue"),
        )
    )


def compute_revenue_trend(
    lines: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute daily, rolling 7-day and cumulative revenue per category.

    Missing days between a category's first and last sale are filled with zero revenue.
    """
    # These windows process one row per calendar day, regardless of a category's sales volume.
    daily_window = Window.partitionBy("category_id").orderBy("sales_day")
    gap_filled = (
        aggregate_daily_category_sales(lines, orders, products)
        .withColumn("gap", datediff(lead("sales_day").over(daily_window), "sales_day"))
        .selectExpr("*", "explode(sequence(0, coalesce(gap, 1) - 1)) AS days_later")
        .selectExpr(
            "category_id",
            "sales_day + days_later AS sales_day",
            "IF(days_later = 0, revenue, 0) AS revenue",
        )
    )
    window_sums = {
        "revenue_7d": F.sum("revenue").over(daily_window.rowsBetween(-6, 0)),
        "revenue_to_date": F.sum("revenue").over(
            daily_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    }
    return gap_filled.withColumns(window_sums).withColumns(
        {name: money_total(name) for name in window_sums}
    )


def compute_delivery_quantiles(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Compute the exact median, 95th percentile and maximum delivery time in whole seconds, per month and tier."""
    delivered = with_tiers(orders.filter("delivery_date >= order_date"), users).select(
        truncate_to_month("order_date").alias("order_month"),
        "loyalty_status",
        floor(seconds_between("order_date", "delivery_date"))
        .cast("bigint")
        .alias("seconds"),
    )
    percentiles = {"median_seconds": 50, "p95_seconds": 95, "max_seconds": 100}
    quantiles = exact_quantiles(
        delivered, ["order_month", "loyalty_status"], "seconds", percentiles
    )
    return quantiles.withColumnRenamed("row_count", "order_count")


def find_copurchased_products(lines: DataFrame, top_n: int) -> DataFrame:
    """Return each product's ``top_n`` most frequently co-purchased products, with confidence and lift.

    A pair must occur in at least two orders.
    """
    baskets = Baskets.of(lines, "order_id", "product_id")
    return (
        baskets.top_partners(top_n)
        .join(baskets.supports, "item")
        .join(baskets.supports.toDF("other", "other_support"), "other")
        .selectExpr(
            "item AS product_id",
            "place",
            "other AS other_product_id",
            "together",
            "together / support AS confidence",
            f"together / support * {baskets.count} / other_support AS lift",
        )
    )


def find_frequent_itemsets(
    lines: DataFrame, min_orders: int, support_denominator: int
) -> DataFrame:
    """Find product sets that occur in at least ``min_orders`` orders and ``1 / support_denominator`` of all orders."""
    baskets = Baskets.of(lines, "order_id", "product_id")
    min_support = max(min_orders, -(-baskets.count // support_denominator))
    return baskets.frequent_sets(min_support).selectExpr(
        "array_join(CAST(members AS array<string>), ',') AS product_set",
        "size(members) AS set_size",
        "together AS basket_count",
    )
