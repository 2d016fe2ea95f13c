"""Tests that generated shop data is valid, consistent and deterministic."""

import pytest

from tests.building import make_dataframe
from tests.comparing import assert_rows_equal, connect_duckdb, collect_rows
from tillhouse.model import (
    CATEGORIES,
    CATEGORY_GROUPS,
    ORDERS,
    PRODUCTS,
    REVIEWS,
    SHOP_TABLES,
    USERS,
    YEAR_END,
)
from tillhouse.plans.generation import queries
from tillhouse.plans.generation.tables import ShopGenerator, ShopSize
from tillhouse.plans.loading.validation import find_orphans, find_rule_violations
from tillhouse.plans.transfer.databases import create_embedded_database
from tillhouse.sources.stores import ParquetStore

EXPECTATIONS = [
    "SELECT count(*) = 40 AND count(DISTINCT email) = 40 AND count(DISTINCT loyalty_status) = 3 FROM shop_users",
    "SELECT count(*) = count(DISTINCT order_detail_id) FROM shop_order_details",
    "SELECT bool_and(total_price = quantity * price_per_unit) FROM shop_order_details",
    """SELECT count(*) = 150 AND bool_and(total_amount = summed) AND min(lines) = 1 AND max(lines) = 10
       FROM (SELECT order_id, sum(total_price) AS summed, count(*) AS lines FROM shop_order_details GROUP BY 1)
       JOIN shop_orders USING (order_id)""",
    """SELECT bool_and(order_date >= registration_date AND delivery_date <= order_date + INTERVAL 30 DAY)
       FROM shop_orders JOIN shop_users USING (user_id)""",
    "SELECT count(parent_category_id) = 90 FROM shop_products JOIN shop_categories USING (category_id)",
    "SELECT max(length(description)) <= 200 AND min(price) >= 10 AND max(price) <= 1000 FROM shop_products",
    """SELECT bool_and(order_date > creation_date AND price_per_unit BETWEEN 0.8 * price - 0.005 AND price)
       FROM shop_order_details JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)""",
    """SELECT bool_and(created_at BETWEEN greatest(registration_date, creation_date) AND '2025-01-01')
       FROM shop_reviews JOIN shop_users USING (user_id) JOIN shop_products USING (product_id)""",
    "SELECT bool_and(created_at >= registration_date) FROM shop_loyalty_points JOIN shop_users USING (user_id)",
    *(
        f"SELECT count(DISTINCT month({table.time})) >= 8 FROM {table.file_name}"
        for table in SHOP_TABLES
        if table.time
    ),
]


def test_generated_data_passes_all_quality_checks(spark, odd_dir, new_store):
    store = new_store("generated")
    queries.generate_shop_tables(spark, odd_dir, store.location)
    assert (
        find_rule_violations(store, YEAR_END).isEmpty()
        and find_orphans(store).isEmpty()
    )
    for expectation in EXPECTATIONS:
        assert connect_duckdb(store.location).execute(expectation).fetchall() == [
            (True,)
        ], expectation


def test_generated_rows_depend_on_seed_not_partitioning(spark):
    def generate_orders(seed: int, count: int):
        return (
            ShopGenerator(spark, ShopSize(orders=count), seed, YEAR_END)
            .orders()
            .filter("order_id <= 50")
        )

    assert_rows_equal(generate_orders(1, 50), generate_orders(1, 3000))
    assert generate_orders(1, 50).intersect(generate_orders(2, 50)).isEmpty()


def test_orders_are_generated_without_a_shuffle(spark, capsys):
    ShopGenerator(spark, ShopSize().times(10**8), 1, YEAR_END).orders().explain()
    assert "Exchange" not in capsys.readouterr().out


def test_invalid_shop_size_raises_value_error():
    with pytest.raises(ValueError):
        ShopSize(min_lines=3, max_lines=2)


def test_sizes_are_configurable_and_overlong_name_is_logged(spark, new_store, caplog):
    source = new_store(
        "given", {CATEGORY_GROUPS: [(1, "Books", ["x" * 101, "y" * 100])]}
    )
    target = new_store("generated")
    totals_df = queries.generate_shop_tables(
        spark, source.location, target.location, size=ShopSize(2, 1, 4, 5, 6, 7, 7)
    )
    row_counts = dict(collect_rows(totals_df.groupBy("table_name").sum("row_count")))
    assert [row_counts[table.name] for table in SHOP_TABLES] == [2, 3, 1, 4, 28, 5, 6]
    assert_rows_equal(
        target.read(CATEGORIES).select("name"),
        [("Books",), ("Category 2",), ("y" * 100,)],
    )
    assert "no storable name" in caplog.text


def test_generator_overwrites_database_with_foreign_keys(spark):
    database = create_embedded_database(spark)
    groups_df = make_dataframe(spark, CATEGORY_GROUPS, [(1, "Books", ["Maps"])])
    ShopGenerator(spark, ShopSize(9, 2, 9, 1, 1), 1, YEAR_END).write(
        database, groups_df
    )
    database.execute(
        'ALTER TABLE users ADD UNIQUE ("user_id")',
        'ALTER TABLE orders ADD FOREIGN KEY ("user_id") REFERENCES users ("user_id")',
    )
    ShopGenerator(spark, ShopSize(20, 2, 30, 1, 1), 2, YEAR_END).write(
        database, groups_df
    )
    assert (database.read(USERS).count(), database.read(ORDERS).count()) == (20, 30)


def test_sampled_review_foreign_keys_are_valid_and_independent(spark, medium_dir):
    store = ParquetStore(spark, medium_dir)
    sampled_df = queries.sample_foreign_keys(spark, medium_dir)
    users_df = store.read(USERS).selectExpr("user_id AS drawn_user_id")
    products_df = store.read(PRODUCTS).selectExpr("product_id AS drawn_product_id")
    matched_df = sampled_df.join(users_df, "drawn_user_id").join(
        products_df, "drawn_product_id"
    )
    assert_rows_equal(
        matched_df.select("review_id"), store.read(REVIEWS).select("review_id")
    )
    assert abs(sampled_df.corr("drawn_user_id", "drawn_product_id")) < 0.06
