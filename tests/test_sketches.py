"""Tests that compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tests.comparing import connect_duckdb, collect_rows
from tillhouse.plans.analytics import queries
from tillhouse.plans.analytics.sketches import best_sellers


@pytest.fixture(params=["large_dir", "odd_dir"])
def data_dir(request, as_if_large):
    return request.getfixturevalue(request.param)


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def assert_counts_close(pairs: list[tuple[int, int]]) -> None:
    """Assert that at least 99% of estimates are within max(5%, 2) of the exact count, and all within max(15%, 5)."""
    assert sum(
        abs(estimate - exact) <= max(0.05 * exact, 2) for estimate, exact in pairs
    ) >= 0.99 * len(pairs)
    assert all(
        abs(estimate - exact) <= max(0.15 * exact, 5) for estimate, exact in pairs
    )


def test_approx_category_buyers_within_tolerance(spark, data_dir):
    sql = """
        SELECT category_id, period, count(*), count(DISTINCT user_id)
        FROM (SELECT *, unnest([strftime(order_date, '%Y-%m'), 'all']) AS period
              FROM shop_orders WHERE user_id IS NOT NULL)
        JOIN shop_order_details USING (order_id) JOIN shop_products USING (product_id) GROUP BY 1, 2"""
    exact_counts = {row[:3]: row[3] for row in query_duckdb(data_dir, sql)}
    estimates = {
        row[:3]: row[3]
        for row in collect_rows(queries.approx_category_buyers(spark, data_dir))
    }
    assert estimates.keys() == exact_counts.keys()
    assert_counts_close([(estimates[key], exact_counts[key]) for key in exact_counts])


def test_approx_active_users_within_tolerance(spark, data_dir):
    sql = """
        WITH events AS (SELECT * FROM (SELECT user_id, order_date::DATE AS day FROM shop_orders
                                       UNION SELECT user_id, created_at::DATE FROM shop_reviews)
                        WHERE user_id IS NOT NULL AND day IS NOT NULL)
        SELECT today, count(DISTINCT user_id) FILTER (day = today), count(DISTINCT user_id) FILTER (day > today - 7),
               count(DISTINCT user_id)
        FROM (SELECT DISTINCT day AS today FROM events) JOIN events ON day <= today AND day > today - 30 GROUP BY 1"""
    exact_counts = {day: counts for day, *counts in query_duckdb(data_dir, sql)}
    estimates = {
        day: counts
        for day, *counts in collect_rows(queries.approx_active_users(spark, data_dir))
    }
    assert estimates.keys() == exact_counts.keys()
    assert_counts_close(
        [
            pair
            for day in exact_counts
            for pair in zip(estimates[day], exact_counts[day])
        ]
    )


def test_approx_check_quantiles_within_rank_error(spark, data_dir):
    sql = """SELECT lower(status), lower(loyalty_status), list(total_amount ORDER BY total_amount)
             FROM shop_orders JOIN shop_users USING (user_id) GROUP BY 1, 2"""
    amounts_by_group = {row[:2]: row[2] for row in query_duckdb(data_dir, sql)}
    for status, tier, count, *estimates in collect_rows(
        queries.approx_check_quantiles(spark, data_dir)
    ):
        amounts = amounts_by_group.pop((status, tier))
        assert count == len(amounts) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in amounts
            assert bisect_left(amounts, estimate) <= (quantile + 0.002) * count + 1
            assert bisect_right(amounts, estimate) >= (quantile - 0.002) * count - 1
    assert not amounts_by_group


def assert_heavy_hitters(
    estimates: dict[int, int], exact_counts: dict[int, int], threshold_divisor: int
) -> None:
    threshold = sum(exact_counts.values()) / threshold_divisor
    assert {
        product_id
        for product_id, line_count in exact_counts.items()
        if line_count >= threshold
    } <= estimates.keys()
    for product_id, estimate in estimates.items():
        assert (
            exact_counts[product_id] >= threshold / 2
            and abs(estimate - exact_counts[product_id]) <= threshold / 2
        )


def test_approx_best_sellers_finds_heavy_hitters(spark, data_dir):
    sql = "SELECT product_id, count(*) FROM shop_order_details WHERE product_id IS NOT NULL GROUP BY 1"
    assert_heavy_hitters(
        dict(collect_rows(queries.approx_best_sellers(spark, data_dir))),
        dict(query_duckdb(data_dir, sql)),
        1000,
    )


def test_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    order_lines_df = spark.range(200_000).selectExpr(
        "IF(id % 100 < 20, id % 100, id + 100) AS product_id"
    )
    exact_counts = dict(collect_rows(order_lines_df.groupBy("product_id").count()))
    assert_heavy_hitters(
        dict(collect_rows(best_sellers(order_lines_df, 100))), exact_counts, 100
    )
