"""DuckDB reference SQL that the tests use to verify the mart queries."""

from tillhouse.functions.duckdb_sql import (
    VALID_ENTRIES_CTE,
    mean_of_amounts,
    mean_of_ratings,
    select_replicated_rows,
)
from tillhouse.model import ORDERS, REVIEWS, USERS, Table


def products_rating_sql(reviews: str) -> str:
    return f"""
SELECT product_id, p.name AS product_name, c.name AS category_name,
       {mean_of_ratings("rating")} AS average_rating, count(*) AS total_reviews
FROM shop_products p JOIN shop_categories c USING (category_id) JOIN {reviews} r USING (product_id)
GROUP BY 1, 2, 3 ORDER BY average_rating DESC, product_id"""


def replica_of(table: Table) -> str:
    return f"(SELECT * FROM {table.file_name} UNION ALL SELECT * EXCLUDE (change_id) FROM {select_replicated_rows(table)})"


def _user_activity_sql(users: str, orders: str, reviews: str) -> str:
    return f"""
SELECT user_id, first_name, last_name, order_count, total_spent, total_reviews, average_rating
FROM {users} u
JOIN (SELECT user_id, count(*) AS order_count, sum(total_amount)::DECIMAL(20,2) AS total_spent
      FROM {orders} GROUP BY 1) o USING (user_id)
JOIN (SELECT user_id, count(*) AS total_reviews, {mean_of_ratings("rating")} AS average_rating
      FROM {reviews} GROUP BY 1) r USING (user_id)"""


MART_AVERAGE_CHECK = f"""
SELECT lower(status) AS order_status, lower(loyalty_status) AS loyalty_status,
       {mean_of_amounts("total_amount")} AS average_check
FROM shop_orders JOIN shop_users USING (user_id) GROUP BY 1, 2"""

MART_PRODUCTS_RATING = products_rating_sql("shop_reviews")

MART_USER_ACTIVITY = _user_activity_sql("shop_users", "shop_orders", "shop_reviews")

REPLICATE_AND_REFRESH_MARTS = f"WITH {VALID_ENTRIES_CTE} {_user_activity_sql(*map(replica_of, (USERS, ORDERS, REVIEWS)))}"

MART_LOYALTY_POINTS = """
SELECT user_id, lower(loyalty_status) AS loyalty_status, count(loyalty_id) AS entry_count,
       coalesce(sum(points) FILTER (points > 0), 0)::BIGINT AS points_earned,
       coalesce(-sum(points) FILTER (points < 0), 0)::BIGINT AS points_spent,
       coalesce(sum(points), 0)::BIGINT AS balance, max(created_at) AS last_entry_at
FROM shop_users LEFT JOIN shop_loyalty_points USING (user_id) GROUP BY 1, 2"""

MART_PRODUCT_SALES = f"""
WITH sold AS (SELECT * FROM shop_order_details JOIN shop_orders USING (order_id)),
rated AS (SELECT product_id, {mean_of_ratings("rating")} AS average_rating FROM shop_reviews GROUP BY 1)
SELECT product_id, coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(total_price), 0)::DECIMAL(20,2) AS revenue,
       count(DISTINCT order_id) AS order_count,
       count(DISTINCT order_id) FILTER (lower(status) = 'returned') AS returned_orders,
       count(DISTINCT user_id) AS buyer_count, any_value(average_rating) AS average_rating
FROM shop_products LEFT JOIN sold USING (product_id) LEFT JOIN rated USING (product_id) GROUP BY 1"""
