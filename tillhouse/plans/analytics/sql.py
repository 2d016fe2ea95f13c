"""DuckDB reference queries that the tests use to validate the exact (non-approximate) reports."""

from tillhouse.functions.duckdb_sql import mean_of_amounts

LINE_TOTALS = """
SELECT order_detail_id, try_cast(quantity::DECIMAL(20,0) * price_per_unit AS DECIMAL(10,2)) AS line_total,
       coalesce(line_total = total_price, false) AS agrees
FROM shop_order_details"""

ORDER_TOTALS = """
SELECT order_id, count(order_detail_id) AS line_count, coalesce(sum(total_price), 0)::DECIMAL(20,2) AS lines_total,
       (total_amount - lines_total)::DECIMAL(21,2) AS difference
FROM shop_orders LEFT JOIN shop_order_details USING (order_id) GROUP BY order_id, total_amount"""

AVERAGE_CHECK_CUBE = f"""
SELECT grouping(order_month, order_status, loyalty_status)::INTEGER AS total_level, order_month, order_status,
       loyalty_status, count(*) AS order_count, sum(total_amount)::DECIMAL(20,2) AS revenue,
       {mean_of_amounts("total_amount")} AS average_check
FROM (SELECT date_trunc('month', order_date)::DATE AS order_month, lower(status) AS order_status,
             lower(loyalty_status) AS loyalty_status, total_amount
      FROM shop_orders JOIN shop_users USING (user_id))
GROUP BY CUBE (order_month, order_status, loyalty_status) HAVING count(*) > 0"""

TOP_PRODUCTS_PER_CATEGORY = """
SELECT category_id, row_number() OVER (PARTITION BY category_id ORDER BY revenue DESC, product_id)::INTEGER AS place,
       product_id, revenue,
       revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY category_id), 0)::DOUBLE AS revenue_share
FROM (SELECT category_id, product_id, sum(total_price)::DECIMAL(20,2) AS revenue
      FROM shop_order_details JOIN shop_products USING (product_id) JOIN shop_categories USING (category_id)
      GROUP BY 1, 2)
QUALIFY place <= 10"""

DAILY_REVENUE_TREND = """
WITH daily AS (
    SELECT category_id, order_date::DATE AS sales_day, sum(total_price) AS sold
    FROM shop_order_details JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id) GROUP BY 1, 2),
calendar AS (
    SELECT category_id, unnest(generate_series(min(sales_day), max(sales_day), INTERVAL 1 DAY))::DATE AS sales_day
    FROM daily GROUP BY 1),
filled AS (SELECT c.*, coalesce(sold, 0)::DECIMAL(20,2) AS revenue FROM calendar c
           LEFT JOIN daily d ON d.category_id IS NOT DISTINCT FROM c.category_id AND d.sales_day = c.sales_day)
SELECT *, sum(revenue) OVER (PARTITION BY category_id ORDER BY sales_day ROWS 6 PRECEDING)::DECIMAL(20,2) AS revenue_7d,
       sum(revenue) OVER (PARTITION BY category_id ORDER BY sales_day)::DECIMAL(20,2) AS revenue_to_date
FROM filled"""

DELIVERY_TIMES = """
SELECT order_month, loyalty_status, len(times) AS order_count, times[(len(times) * 50 + 99) // 100] AS median_seconds,
       times[(len(times) * 95 + 99) // 100] AS p95_seconds, times[-1] AS max_seconds
FROM (SELECT date_trunc('month', order_date)::DATE AS order_month, lower(loyalty_status) AS loyalty_status,
             list_sort(list((epoch_us(delivery_date) - epoch_us(order_date)) // 1000000)) AS times
      FROM shop_orders JOIN shop_users USING (user_id) WHERE delivery_date >= order_date GROUP BY 1, 2)"""

_BASKETS = """
items AS (SELECT DISTINCT order_id, product_id FROM shop_order_details
          WHERE order_id IS NOT NULL AND product_id IS NOT NULL)"""

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH {_BASKETS},
held AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM items)
SELECT a.product_id,
       row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id)::INTEGER AS place,
       b.product_id AS other_product_id, count(*) AS together, count(*) / a.baskets AS confidence,
       count(*) / a.baskets * (SELECT count(DISTINCT order_id) FROM items) / b.baskets AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets HAVING count(*) >= 2 QUALIFY place <= 5"""

FREQUENT_BASKETS = f"""
WITH RECURSIVE {_BASKETS},
threshold AS (SELECT greatest(5, count(DISTINCT order_id) / 50000) FROM items),
grown AS (
    SELECT order_id, [product_id] AS members, product_id AS last_member FROM items
    QUALIFY count(*) OVER (PARTITION BY product_id) >= (FROM threshold)
    UNION ALL
    SELECT g.order_id, list_append(g.members, product_id), product_id
    FROM grown g JOIN items i ON i.order_id = g.order_id AND product_id > g.last_member
    QUALIFY count(*) OVER (PARTITION BY g.members, product_id) >= (FROM threshold))
SELECT array_to_string(members, ',') AS product_set, len(members)::INTEGER AS set_size, count(*) AS basket_count
FROM grown WHERE len(members) > 1 GROUP BY members"""

COHORT_RETENTION = """
WITH cohorts AS (SELECT user_id, date_trunc('month', registration_date)::DATE AS cohort_month,
                        count(*) OVER (PARTITION BY cohort_month) AS cohort_size FROM shop_users)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS month_offset, cohort_size,
       count(DISTINCT user_id) AS active_users, sum(total_amount)::DECIMAL(20,2) AS revenue,
       active_users / cohort_size AS retention
FROM shop_orders JOIN cohorts USING (user_id) WHERE month_offset >= 0 GROUP BY 1, 2, 3"""


def _quintile_score_sql(column: str) -> str:
    return (
        f"(1 + 5 * (rank() OVER (ORDER BY {column}) - 1) // count(*) OVER ())::INTEGER"
    )


RFM_SCORES = f"""
SELECT *, {_quintile_score_sql("last_order_at")} AS recency_score, {_quintile_score_sql("order_count")} AS frequency_score,
       {_quintile_score_sql("total_spent")} AS spend_score
FROM (SELECT user_id, max(order_date) AS last_order_at, count(*) AS order_count,
             sum(total_amount)::DECIMAL(20,2) AS total_spent
      FROM shop_orders JOIN shop_users USING (user_id) WHERE order_date <= '2025-01-01' GROUP BY 1)"""

VERIFIED_REVIEWS = """
SELECT review_id, order_id IS NOT NULL AS verified, order_id
FROM shop_reviews r
LEFT JOIN (SELECT DISTINCT order_id, user_id, product_id, order_date
           FROM shop_orders JOIN shop_order_details USING (order_id)) p
       ON p.user_id = r.user_id AND p.product_id = r.product_id AND order_date <= created_at
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY order_date DESC, order_id DESC) = 1"""

LOYALTY_RUNNING_BALANCE = """
SELECT loyalty_id, user_id,
       sum(points) OVER (PARTITION BY user_id ORDER BY created_at NULLS LAST, loyalty_id)::BIGINT AS balance,
       points < 0 AND balance < 0 AS overdraft
FROM shop_loyalty_points"""

PROMOTION_EFFECT = """
SELECT loyalty_id, p.user_id,
       count(*) FILTER (order_date < created_at) AS orders_before,
       coalesce(sum(total_amount) FILTER (order_date < created_at), 0)::DECIMAL(20,2) AS spent_before,
       count(*) FILTER (order_date >= created_at) AS orders_after,
       coalesce(sum(total_amount) FILTER (order_date >= created_at), 0)::DECIMAL(20,2) AS spent_after
FROM shop_loyalty_points p
LEFT JOIN shop_orders o ON o.user_id = p.user_id
      AND order_date >= created_at - INTERVAL 168 HOUR AND order_date < created_at + INTERVAL 168 HOUR
WHERE created_at IS NOT NULL AND trim(lower(reason), ' ') = 'promotion' GROUP BY 1, 2"""
