"""DuckDB reference queries that the tests use to verify the final results of the streaming jobs."""

from tillhouse.functions.duckdb_sql import (
    DECODED_MESSAGES_CTE,
    VALID_ENTRIES_CTE,
    select_first_inserts,
    mean_of_amounts,
    mean_of_ratings,
    select_merged_rows,
)
from tillhouse.model import ORDER_DETAILS, ORDERS, PRODUCTS, REVIEWS, USERS
from tillhouse.plans.marts.sql import products_rating_sql, replica_of

_ARRIVAL_ROW_NUMBER = (
    "row_number() OVER (ORDER BY received_at, msg_partition, msg_offset)"
)

INGEST_TOPICS = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT topic, msg_partition, msg_offset,
       CASE WHEN m.reason IN ('no_value', 'bad_utf8', 'bad_json') THEN 'malformed'
            WHEN m.reason IS NOT NULL THEN m.reason
            WHEN s.received_at IS NOT NULL THEN 'stored' WHEN topic = 'new_user_events' THEN 'duplicate'
            ELSE 'orphan' END AS outcome
FROM messages m LEFT JOIN (FROM new_users UNION ALL FROM new_reviews) s USING (topic, msg_partition, msg_offset)"""

INGEST_USERS = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT email, (SELECT coalesce(max(user_id), 0) FROM shop_users) + {_ARRIVAL_ROW_NUMBER} AS user_id,
       first_name, last_name, phone, registration_date, loyalty_status, msg_partition, msg_offset
FROM new_users"""

INGEST_REVIEWS = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT msg_partition, msg_offset, (SELECT coalesce(max(review_id), 0) FROM shop_reviews) + {_ARRIVAL_ROW_NUMBER} AS review_id,
       user_id, product_id, rating, review_text, created_at
FROM new_reviews"""

QUARANTINE_MESSAGES = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT topic, msg_partition, msg_offset, reason, bad_fields, msg_value FROM messages WHERE reason IS NOT NULL"""

_ALL_REVIEWS = "(SELECT product_id, rating FROM shop_reviews UNION ALL SELECT product_id, rating FROM new_reviews)"

MESSAGES_TO_MARTS = f"WITH {DECODED_MESSAGES_CTE} {products_rating_sql(_ALL_REVIEWS)}"

INCREMENTAL_PRODUCTS_RATING = (
    f"WITH {VALID_ENTRIES_CTE} {products_rating_sql(replica_of(REVIEWS))}"
)

STREAM_TOPIC_HEALTH = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT topic, time_bucket(INTERVAL 10 MINUTE, received_at) AS window_start, sum(copies)::BIGINT AS deliveries,
       count(*) AS message_count, count(reason) AS invalid_messages,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes
FROM messages
JOIN (SELECT topic, msg_partition, msg_offset, count(*) AS copies FROM topic_messages GROUP BY ALL)
     USING (topic, msg_partition, msg_offset)
GROUP BY 1, 2"""

TOPIC_OFFSET_GAPS = """
SELECT topic, msg_partition, lag(msg_offset) OVER w + 1 AS first_missing, msg_offset - 1 AS last_missing,
       lag(received_at) OVER w AS seen_until, received_at AS seen_again
FROM topic_messages WINDOW w AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
QUALIFY first_missing <= last_missing"""

STREAM_RATING_WINDOWS = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT (created_at::DATE - back::INTEGER)::TIMESTAMP AS window_start, category_id, count(*) AS review_count,
       {mean_of_ratings("rating")} AS average_rating
FROM (SELECT *, unnest(range(7)) AS back FROM valid_reviews WHERE created_at IS NOT NULL)
JOIN shop_products USING (product_id) GROUP BY 1, 2"""

STREAM_DAILY_REGISTRATIONS = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT registration_date::DATE AS registration_day, loyalty_status, count(*) AS new_users,
       count(*) FILTER (received_at > registration_date + INTERVAL 24 HOUR) AS late_users
FROM new_users GROUP BY 1, 2"""

STREAM_REVIEW_BURSTS = f"""
WITH {DECODED_MESSAGES_CTE},
gaps AS (SELECT *, received_at - lag(received_at) OVER (PARTITION BY user_id ORDER BY received_at) AS gap
         FROM valid_reviews)
SELECT user_id, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS review_count,
       count(DISTINCT product_id) AS product_count
FROM (SELECT *, count(*) FILTER (gap > INTERVAL 10 MINUTE)
                OVER (PARTITION BY user_id ORDER BY received_at) AS session_no
      FROM gaps)
GROUP BY user_id, session_no HAVING count(*) >= 5"""

STREAM_MERGE_PRODUCTS = (
    f"WITH {VALID_ENTRIES_CTE} SELECT * FROM {select_merged_rows(PRODUCTS)}"
)

STREAM_AVERAGE_CHECK = f"""
WITH {VALID_ENTRIES_CTE}
SELECT lower(status) AS order_status, lower(loyalty_status) AS loyalty_status, count(*) AS order_count,
       {mean_of_amounts("total_amount")} AS average_check
FROM {select_merged_rows(ORDERS)} o JOIN {select_merged_rows(USERS)} u USING (user_id) GROUP BY 1, 2"""

STREAM_ORDER_ASSEMBLY = f"""
WITH {VALID_ENTRIES_CTE}
SELECT order_id, total_amount, coalesce(lines, 0) AS line_count, coalesce(summed, 0)::DECIMAL(20,2) AS lines_total,
       CASE WHEN change_id IS NULL THEN 'no_order' WHEN lines IS NULL THEN 'no_lines'
            WHEN total_amount = lines_total THEN 'complete' ELSE 'mismatch' END AS assembly
FROM {select_first_inserts(ORDERS)} o
FULL JOIN (SELECT order_id, count(*) AS lines, sum(total_price) AS summed FROM {select_first_inserts(ORDER_DETAILS)}
           WHERE order_id IS NOT NULL GROUP BY 1) l USING (order_id)"""

REPLAY_REJECTED_MESSAGES = f"""
WITH topic_messages AS (
    SELECT *, rejected_at AS received_at FROM rejected_messages WHERE topic = 'new_review_events'
    QUALIFY row_number() OVER (PARTITION BY msg_partition, msg_offset ORDER BY reject_id) = 1),
{DECODED_MESSAGES_CTE},
numbered AS (
    SELECT *, (SELECT coalesce(max(review_id), 0) FROM shop_reviews) + row_number() OVER (ORDER BY reject_id) AS id
    FROM new_reviews)
SELECT m.msg_partition, m.msg_offset,
       CASE WHEN m.reason IS NOT NULL THEN 'invalid' WHEN n.id IS NOT NULL THEN 'stored'
            WHEN m.user_id IN (SELECT user_id FROM shop_users) THEN 'no_product' ELSE 'no_user' END AS outcome,
       n.id AS review_id, n.user_id, n.product_id, n.rating, n.review_text, n.created_at
FROM messages m LEFT JOIN numbered n USING (reject_id)"""
