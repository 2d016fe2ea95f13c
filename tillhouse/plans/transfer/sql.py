"""DuckDB reference SQL that the tests use to verify the database transfers."""

DATABASE_ROUND_TRIP = "SELECT order_id, user_id, order_date, total_amount, status, delivery_date FROM shop_orders"

READ_DATABASE_QUERY = """
SELECT change_id, table_name, operation, old_data, new_data FROM audit_log WHERE NOT is_processed"""
