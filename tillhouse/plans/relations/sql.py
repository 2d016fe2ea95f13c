"""DuckDB reference SQL that the tests use to verify the row relationship queries."""

from tillhouse.functions.duckdb_sql import normalize_phone, mean_of_ratings

CASCADE_DELETE = """
WITH gone_users AS (SELECT user_id FROM shop_users WHERE user_id IN (SELECT user_id FROM delete_requests)),
gone_categories AS (
    SELECT category_id FROM shop_categories WHERE category_id IN (SELECT category_id FROM delete_requests)),
gone_products AS (
    SELECT product_id, coalesce(product_id IN (SELECT product_id FROM delete_requests), false) AS named
    FROM shop_products
    WHERE product_id IN (SELECT product_id FROM delete_requests) OR category_id IN (FROM gone_categories)),
gone_orders AS (
    SELECT order_id, coalesce(order_id IN (SELECT order_id FROM delete_requests), false) AS named
    FROM shop_orders
    WHERE order_id IN (SELECT order_id FROM delete_requests) OR user_id IN (FROM gone_users))
SELECT 'users' AS table_name, user_id AS row_id, true AS requested FROM gone_users
UNION ALL SELECT 'productcategories', category_id, true FROM gone_categories
UNION ALL SELECT 'products', * FROM gone_products
UNION ALL SELECT 'orders', * FROM gone_orders
UNION ALL SELECT 'orderdetails', order_detail_id, false FROM shop_order_details
WHERE order_id IN (SELECT order_id FROM gone_orders) OR product_id IN (SELECT product_id FROM gone_products)
UNION ALL SELECT 'reviews', review_id, false FROM shop_reviews
WHERE user_id IN (FROM gone_users) OR product_id IN (SELECT product_id FROM gone_products)
UNION ALL SELECT 'loyaltypoints', loyalty_id, false FROM shop_loyalty_points WHERE user_id IN (FROM gone_users)"""

DETACH_SUBCATEGORIES = """
WITH gone AS (
    SELECT category_id AS gone_id FROM shop_categories WHERE category_id IN (SELECT category_id FROM delete_requests))
SELECT category_id, name, CASE WHEN gone_id IS NULL THEN parent_category_id END AS parent_category_id,
       gone_id IS NOT NULL AS detached
FROM shop_categories LEFT JOIN gone ON gone_id = parent_category_id WHERE category_id NOT IN (FROM gone)"""

NEST_ORDER_LINES = """
SELECT order_id, user_id, status, total_amount,
       coalesce((SELECT list(struct_pack(order_detail_id, product_id, quantity, price_per_unit, total_price)
                             ORDER BY order_detail_id)
                 FROM shop_order_details d WHERE d.order_id = o.order_id), []) AS order_lines
FROM shop_orders o"""


def _ids(table: str, column: str, join_key: str) -> str:
    subquery = f"SELECT list({column} ORDER BY {column}) FROM {table} WHERE {join_key} = parent.{join_key}"
    return f"coalesce(({subquery}), []) AS {column}s"


NEST_USER_HISTORY = f"""
SELECT user_id, email, {_ids("shop_orders", "order_id", "user_id")}, {_ids("shop_reviews", "review_id", "user_id")},
       {_ids("shop_loyalty_points", "loyalty_id", "user_id")}
FROM shop_users parent"""

USER_HISTORY_PAGES = """
WITH ids AS (SELECT user_id, 'orders' AS table_name, order_id AS row_id FROM shop_orders
             UNION ALL SELECT user_id, 'reviews', review_id FROM shop_reviews
             UNION ALL SELECT user_id, 'loyaltypoints', loyalty_id FROM shop_loyalty_points)
SELECT user_id, table_name, page_no, list(row_id ORDER BY row_id) AS row_ids
FROM (SELECT *, (row_number() OVER (PARTITION BY user_id, table_name ORDER BY row_id) + 99) // 100 AS page_no
      FROM ids SEMI JOIN shop_users USING (user_id))
GROUP BY 1, 2, 3"""

NEST_CATEGORY_CHILDREN = f"""
SELECT category_id, name,
       coalesce((SELECT list(struct_pack(category_id, name) ORDER BY category_id)
                 FROM shop_categories WHERE parent_category_id = parent.category_id), []) AS subcategories,
       {_ids("shop_products", "product_id", "category_id")}
FROM shop_categories parent"""

FLATTEN_TAXONOMY = """
WITH nodes AS (SELECT group_no, 0 AS place, group_name AS name FROM category_groups
               UNION ALL SELECT group_no, generate_subscripts(subcategories, 1), unnest(subcategories)
               FROM category_groups)
SELECT category_id, name,
       CASE WHEN place > 0 THEN min(category_id) OVER (PARTITION BY group_no) END AS parent_category_id
FROM (SELECT *, row_number() OVER (ORDER BY group_no, place) AS category_id FROM nodes)"""

CATEGORY_PATHS = """
WITH RECURSIVE rooted AS (
    SELECT category_id, category_id AS root_id, 0 AS depth, name AS full_path
    FROM shop_categories WHERE parent_category_id IS NULL
    UNION ALL SELECT c.category_id, root_id, depth + 1, full_path || ' > ' || name
    FROM shop_categories c JOIN rooted r ON c.parent_category_id = r.category_id),
cut_off AS (
    SELECT category_id FROM shop_categories WHERE parent_category_id NOT IN (SELECT category_id FROM shop_categories)
    UNION ALL SELECT c.category_id FROM shop_categories c JOIN cut_off p ON c.parent_category_id = p.category_id)
SELECT category_id,
       CASE WHEN root_id IS NOT NULL THEN 'rooted' WHEN category_id IN (FROM cut_off) THEN 'missing_parent'
            ELSE 'loop' END AS link_state,
       root_id, depth, full_path
FROM shop_categories LEFT JOIN rooted USING (category_id)"""

CATEGORY_ROLLUP = f"""
WITH RECURSIVE branch AS (
    SELECT category_id AS top, category_id FROM shop_categories
    UNION SELECT top, c.category_id FROM shop_categories c JOIN branch b ON c.parent_category_id = b.category_id),
stock AS (SELECT top, product_id FROM branch JOIN shop_products USING (category_id))
SELECT top AS category_id, coalesce(products, 0) AS product_count, coalesce(sales, 0)::DECIMAL(20,2) AS revenue,
       coalesce(reviews, 0) AS total_reviews, average_rating
FROM (SELECT category_id AS top FROM shop_categories)
LEFT JOIN (SELECT top, count(*) AS products FROM stock GROUP BY 1) USING (top)
LEFT JOIN (SELECT top, sum(total_price) AS sales
           FROM stock JOIN shop_order_details USING (product_id) GROUP BY 1) USING (top)
LEFT JOIN (SELECT top, count(*) AS reviews, {mean_of_ratings("rating")} AS average_rating
           FROM stock JOIN shop_reviews USING (product_id) GROUP BY 1) USING (top)"""

REPEATED_REVIEWS = """
SELECT review_id, user_id, product_id,
       min(review_id) OVER (PARTITION BY user_id, product_id, rating, review_text, created_at) AS kept_review_id
FROM shop_reviews QUALIFY review_id <> kept_review_id"""

REPLICA_EMAIL_CONFLICTS = """
SELECT user_id, email, min(user_id) OVER w AS kept_user_id, count(*) OVER w AS group_size
FROM shop_users WINDOW w AS (PARTITION BY lower(email)) QUALIFY user_id <> kept_user_id"""

LINKED_ACCOUNTS = f"""
WITH RECURSIVE contacts AS (
    SELECT user_id, 'email ' || lower(email) AS contact FROM shop_users
    UNION ALL SELECT user_id, 'phone ' || nullif({normalize_phone("phone")}, '') FROM shop_users),
bridges AS (SELECT DISTINCT a.contact, b.contact AS other FROM contacts a JOIN contacts b USING (user_id)),
reached AS (
    SELECT contact, min(user_id) AS origin FROM contacts WHERE contact IS NOT NULL GROUP BY 1
    UNION SELECT other, origin FROM reached JOIN bridges USING (contact))
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT user_id, min(origin) AS group_id FROM contacts JOIN reached USING (contact) GROUP BY 1)"""
