"""Tests for the data written by the loader, cascading deletes and deduplication."""

import pytest

from tests.building import (
    row_to_json,
    make_category,
    make_dataframe,
    make_order_detail,
    make_order,
    make_product,
    make_review,
    make_user,
)
from tests.comparing import assert_rows_equal, collect_rows
from tests.failing import FailingStore, InjectedFailure
from tillhouse.model import (
    AUDIT_LOG,
    CATEGORIES,
    DELETE_REQUESTS,
    INTAKE_ROWS,
    ORDER_DETAILS,
    ORDERS,
    PRODUCTS,
    REVIEWS,
    SHOP_TABLES,
    USERS,
    YEAR_END,
)
from tillhouse.plans.changes.log import read_pending, with_row_ids
from tillhouse.plans.loading import loader
from tillhouse.plans.loading.loader import REJECTED_ROWS, load_rows
from tillhouse.plans.relations.deletion import delete_cascading
from tillhouse.plans.relations.duplicates import (
    find_duplicate_reviews,
    deduplicate_reviews,
)
from tillhouse.plans.transfer.databases import create_embedded_database
from tillhouse.sources.stores import ParquetStore

# Synthetic intake rows, each with its expected outcome and offending columns. User 1 and category 1 already exist.
INTAKE_CASES = [
    (ORDER_DETAILS, make_order_detail(1, order_id=1, product_id=1), "loaded", ""),
    (ORDERS, make_order(1, user_id=2), "loaded", ""),
    (USERS, make_user(2, loyalty_status=None), "invalid", "loyalty_status"),
    (USERS, make_user(2, phone=" +9 (2) "), "loaded", ""),
    (USERS, make_user(2, email="spare@shop.example"), "duplicate_id", "user_id"),
    (USERS, make_user(3, email="spare@shop.example"), "loaded", ""),
    (USERS, make_user(4, email="user1@shop.example"), "duplicate_email", "email"),
    (ORDERS, make_order(2, user_id=4), "orphan", "user_id"),
    (
        ORDER_DETAILS,
        make_order_detail(2, order_id=2, product_id=1),
        "orphan",
        "order_id",
    ),
    (PRODUCTS, {"product_id": "1", "name": "atlas", "price": 1.095}, "loaded", ""),
    (CATEGORIES, make_category(2, parent=1), "loaded", ""),
    (CATEGORIES, make_category(3, parent=2), "orphan", "parent_category_id"),
]


@pytest.fixture
def shop(new_store):
    return new_store("shop", {USERS: [make_user(1)], CATEGORIES: [make_category(1)]})


@pytest.fixture
def intake(spark):
    return make_dataframe(
        spark,
        INTAKE_ROWS,
        [
            (n, table.name, row_to_json(row))
            for n, (table, row, *_) in enumerate(INTAKE_CASES)
        ],
    )


@pytest.fixture
def tiny_parts(monkeypatch):
    """Force the large-load code path, with a target of 100 rows per partition."""
    monkeypatch.setitem(vars(loader), "SMALL_LOAD_ROWS", 0)
    monkeypatch.setitem(vars(loader), "ROWS_PER_PART", 100)


def assert_loaded_once(store) -> None:
    assert_rows_equal(
        store.read(USERS),
        [make_user(1), make_user(2), make_user(3, email="spare@shop.example")],
    )
    assert_rows_equal(
        store.read(PRODUCTS),
        [make_product(1, stock_quantity=0, creation_date=YEAR_END)],
    )
    assert_rows_equal(store.read(ORDERS), [make_order(1, 2)])
    audit_entries = collect_rows(
        with_row_ids(read_pending(store))
        .orderBy("change_id")
        .select("table_name", "row_id")
    )
    assert audit_entries == [
        ("users", 2),
        ("users", 3),
        ("productcategories", 2),
        ("products", 1),
        ("orders", 1),
        ("orderdetails", 1),
    ]


def test_load_writes_rows_audit_log_and_rejects_idempotently(shop, intake, tmp_path):
    expected = [
        (n, table.name, outcome, error_columns, row_to_json(row))
        for n, (table, row, outcome, error_columns) in enumerate(INTAKE_CASES)
    ]
    for _ in range(2):
        outcomes_df = load_rows(intake, shop, YEAR_END, str(tmp_path / "journal"))
        assert_rows_equal(outcomes_df.drop("row_id"), [row[:3] for row in expected])
        assert_rows_equal(
            shop.read(REJECTED_ROWS), [row for row in expected if row[2] != "loaded"]
        )
        assert_loaded_once(shop)


def test_partitioned_load_produces_same_outcomes(shop, intake, tiny_parts):
    expected = [
        (n, table.name, outcome, error_columns, row_to_json(row))
        for n, (table, row, outcome, error_columns) in enumerate(INTAKE_CASES)
    ]
    assert_rows_equal(
        load_rows(intake, shop, YEAR_END).drop("row_id"), [row[:3] for row in expected]
    )
    assert_rows_equal(
        shop.read(REJECTED_ROWS), [row for row in expected if row[2] != "loaded"]
    )
    assert_loaded_once(shop)


def test_large_load_limits_rows_per_task_regardless_of_compression(
    spark, shop, tmp_path, tiny_parts
):
    row_json_sql = "to_json(struct(id + 1 AS category_id, 'maps' AS name, 1 AS parent_category_id)) AS row_json"
    intake_df = spark.range(0, 1200, 1, 1).selectExpr(
        "id AS intake_id", f"'{CATEGORIES.name}' AS table_name", row_json_sql
    )
    outcomes_df = load_rows(intake_df, shop, YEAR_END, str(tmp_path / "journal"))
    assert_rows_equal(
        outcomes_df.groupBy("outcome").count(), [("duplicate_id", 1), ("loaded", 1199)]
    )
    rows_per_task_df = (
        spark.read.parquet(f"{tmp_path}/journal/run-*")
        .groupBy("_metadata.file_path")
        .count()
    )
    assert max(count for _, count in collect_rows(rows_per_task_df)) < 150


def test_resubmitted_rows_are_not_duplicated(shop, intake):
    users_df = intake.filter("table_name = 'users'")
    load_rows(users_df, shop, YEAR_END)
    assert load_rows(users_df, shop, YEAR_END).filter("outcome = 'loaded'").isEmpty()
    assert (shop.read(USERS).count(), shop.read(AUDIT_LOG).count()) == (3, 2)


def test_load_skips_audit_log_when_logging_is_disabled(shop, intake):
    load_rows(intake, FailingStore(shop, AUDIT_LOG), YEAR_END, log=False)
    assert (shop.read(USERS).count(), shop.read(AUDIT_LOG).count()) == (3, 0)


def test_load_writes_parent_tables_first_to_satisfy_foreign_keys(spark, shop, intake):
    database = create_embedded_database(spark)
    for table in SHOP_TABLES:
        database.overwrite(table, shop.read(table))
    for child, parent in ((ORDERS, USERS), (ORDER_DETAILS, ORDERS)):
        database.execute(
            f'ALTER TABLE {parent.name} ADD UNIQUE ("{parent.id}")',
            f'ALTER TABLE {child.name} ADD FOREIGN KEY ("{parent.id}") REFERENCES {parent.name} ("{parent.id}")',
        )
    load_rows(intake, database, YEAR_END)
    assert_loaded_once(database)


@pytest.mark.parametrize("broken", [ORDERS, AUDIT_LOG], ids=lambda table: table.name)
def test_failed_load_resumes_from_journal(shop, intake, tmp_path, broken):
    journal_dir = str(tmp_path / "journal")
    with pytest.raises(InjectedFailure):
        load_rows(intake, FailingStore(shop, broken), YEAR_END, journal_dir)
    load_rows(intake, shop, YEAR_END, journal_dir)
    assert_loaded_once(shop)
    assert shop.read(REJECTED_ROWS).count() == 6


def test_cascading_delete_writes_only_remaining_rows(new_store):
    tables = {
        USERS: [make_user(1), make_user(2)],
        CATEGORIES: [
            make_category(1),
            make_category(2, parent=1),
            make_category(3, parent=2),
        ],
        PRODUCTS: [make_product(10, 1), make_product(11, 2)],
        ORDERS: [make_order(100, 1), make_order(101, 2), make_order(102, 99)],
        ORDER_DETAILS: [
            make_order_detail(1, 100, 11),
            make_order_detail(2, 101, 10),
            make_order_detail(3, 101, 11),
            make_order_detail(4, None, None),
        ],
        REVIEWS: [make_review(1, 1, 11), make_review(2, 2, 10), make_review(3, 2, 11)],
        DELETE_REQUESTS: [
            {"request_id": 1, "user_id": 1, "category_id": 1},
            {"request_id": 2, "user_id": 99},
        ],
    }
    source = new_store("shop", tables)
    target = new_store("target")
    delete_cascading(source, source.read(DELETE_REQUESTS), target)
    assert_rows_equal(
        target.read(CATEGORIES), [make_category(2), make_category(3, parent=2)]
    )
    for table, num_deleted in {
        USERS: 1,
        PRODUCTS: 1,
        ORDERS: 1,
        ORDER_DETAILS: 2,
        REVIEWS: 2,
    }.items():
        assert_rows_equal(target.read(table), tables[table][num_deleted:])


def test_deduplicate_reviews_removes_all_duplicates(spark, odd_dir, new_store):
    source = ParquetStore(spark, odd_dir)
    target = new_store("target")
    duplicates_df = deduplicate_reviews(source, target)
    assert (
        target.read(REVIEWS).count() + duplicates_df.count()
        == source.read(REVIEWS).count()
    )
    assert_rows_equal(
        target.read(REVIEWS).drop("review_id"),
        source.read(REVIEWS).drop("review_id").distinct(),
    )
    assert find_duplicate_reviews(target.read(REVIEWS)).isEmpty()
