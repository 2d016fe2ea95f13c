"""DuckDB reference SQL for testing adjusted product ratings, the only model with an exact SQL equivalent."""


def _bias_iteration_sql(number: int) -> str:
    return f"""
products_{number} AS MATERIALIZED (
    SELECT product_id, sum(centred - shift) / (count(*) + 5) AS shift, count(*) AS total_reviews
    FROM ratings JOIN users_{number - 1} USING (user_id) GROUP BY 1),
users_{number} AS MATERIALIZED (
    SELECT user_id, sum(centred - shift) / (count(*) + 5) AS shift
    FROM ratings JOIN products_{number} USING (product_id) GROUP BY 1)"""


ADJUSTED_PRODUCT_RATINGS = f"""
WITH ratings AS MATERIALIZED (SELECT user_id, product_id, rating - avg(rating) OVER () AS centred FROM shop_reviews),
users_0 AS (SELECT DISTINCT user_id, 0.0::DOUBLE AS shift FROM ratings),
{", ".join(map(_bias_iteration_sql, range(1, 11)))}
SELECT product_id, total_reviews, shift + (SELECT avg(rating) FROM shop_reviews) AS adjusted_rating FROM products_10"""
