"""Edge-case tests for queries, using tiny datasets with hand-computed expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.building import (
    NOON,
    row_to_json,
    make_category,
    make_log_entry,
    make_order_detail,
    make_order,
    make_product,
    make_review,
    make_user,
    write_input_tables,
)
from tests.comparing import assert_rows_equal
from tillhouse.catalog import QUERIES
from tillhouse.model import (
    AUDIT_LOG,
    CATEGORIES,
    INTAKE_ROWS,
    LOYALTY_POINTS,
    ORDER_DETAILS,
    ORDERS,
    PRODUCTS,
    REVIEWS,
    TOPIC_MESSAGES,
    USERS,
    YEAR_END,
)

ONE_MICROSECOND = timedelta(microseconds=1)
CATEGORY_TREE = [
    make_category(1),
    make_category(2, 1, " a > b"),
    make_category(3, 2, "c"),
    make_category(4, 99),
    make_category(5, 4),
]
CATEGORY_TREE += [
    make_category(6, 7),
    make_category(7, 6),
    make_category(8, 7),
    make_category(9, 9),
]


def hours_after_noon(hours: float) -> datetime:
    return NOON + timedelta(hours=hours)


def update(change_id: int, table, old: dict, new: dict, **overrides) -> dict:
    return make_log_entry(
        change_id,
        table,
        new,
        "UPDATE",
        old_data=row_to_json(old),
        **{"operation_time": hours_after_noon(change_id)} | overrides,
    )


def make_tier_change(
    change_id: int, old: str | None, new: str | None, **overrides
) -> dict:
    return update(
        change_id,
        USERS,
        make_user(1, loyalty_status=old),
        make_user(1, loyalty_status=new),
        **overrides,
    )


@pytest.fixture
def run(spark, tmp_path):
    return lambda query_name, tables: QUERIES[query_name](
        spark, write_input_tables(tmp_path / query_name, tables)
    )


def test_tier_history_merges_unchanged_tiers_and_excludes_deleted_periods(run):
    log = [
        make_tier_change(1, "Gold", "gold"),
        make_tier_change(2, "gold", None),
        make_tier_change(3, None, None),
    ]
    log += [
        make_log_entry(
            4, USERS, make_user(1), "DELETE", operation_time=hours_after_noon(4)
        ),
        make_log_entry(5, USERS, make_user(1), operation_time=None),
    ]
    expected = [
        (1, 1, "Gold", None, hours_after_noon(1), False),
        (1, 2, "gold", hours_after_noon(1), hours_after_noon(2), False),
    ]
    expected += [
        (1, 3, None, hours_after_noon(2), hours_after_noon(4), False),
        (1, 4, "Gold", None, None, True),
        (2, 1, "Gold", None, None, True),
    ]
    assert_rows_equal(
        run("user_tier_history", {USERS: [make_user(1), make_user(2)], AUDIT_LOG: log}),
        expected,
    )


def test_tier_change_applies_to_order_with_same_timestamp(run):
    log = [
        make_tier_change(2, None, "Bronze"),
        make_tier_change(3, "Bronze", "Silver", operation_time=hours_after_noon(2)),
    ]
    log += [
        make_tier_change(4, "Silver", "Gold"),
        make_tier_change(9, "Bronze", "Gold", operation_time=None),
    ]
    orders = [
        make_order(n, 1, order_date=timestamp)
        for n, timestamp in enumerate(
            [
                hours_after_noon(2) - ONE_MICROSECOND,
                hours_after_noon(2),
                hours_after_noon(4),
            ]
        )
    ]
    result = run(
        "tier_at_order_time",
        {USERS: [make_user(1)], ORDERS: [*orders, make_order(7, 99)], AUDIT_LOG: log},
    )
    assert_rows_equal(
        result, [(0, 1, None, "gold"), (1, 1, "silver", "gold"), (2, 1, "gold", "gold")]
    )


def test_transition_duration_starts_at_last_insert_or_status_change(run):
    def make_status_change(
        change_id: int, order_id: int, old: str, new: str, **overrides
    ) -> dict:
        return update(
            change_id,
            ORDERS,
            make_order(order_id, 1, status=old),
            make_order(order_id, 1, status=new),
            **overrides,
        )

    log = [
        make_log_entry(0, ORDERS, make_order(1, 1)),
        make_status_change(1, 1, "Pending", "PENDING"),
        make_status_change(2, 1, "Pending", "Shipped"),
    ]
    log += [
        make_status_change(
            3, 1, "Shipped", "Failed", operation_time=hours_after_noon(1.5)
        ),
        make_status_change(4, 2, "Pending", "Shipped"),
    ]
    expected = [("pending", "shipped", 2, 2, 2.0), ("shipped", "failed", 1, 1, -0.5)]
    assert_rows_equal(run("order_status_transitions", {AUDIT_LOG: log}), expected)


def test_point_in_time_restore_uses_changes_before_and_after_cutoff(run):
    cutoff = datetime(2024, 12, 12)
    log = [
        update(
            1,
            PRODUCTS,
            make_product(1),
            make_product(1, name="at the moment"),
            operation_time=cutoff,
        ),
        update(
            2,
            PRODUCTS,
            make_product(2, name="just before"),
            make_product(2),
            operation_time=cutoff + ONE_MICROSECOND,
        ),
        make_log_entry(3, PRODUCTS, make_product(3)),
        make_log_entry(4, PRODUCTS, make_product(4), "DELETE", operation_time=cutoff),
        make_log_entry(5, PRODUCTS, make_product(5), "DELETE", operation_time=None),
        make_log_entry(6, PRODUCTS, make_product(6, name="deleted later"), "DELETE"),
    ]
    result = run(
        "restore_products_as_of",
        {PRODUCTS: [make_product(n) for n in range(1, 6)], AUDIT_LOG: log},
    )
    names = {1: "at the moment", 2: "just before", 5: "atlas", 6: "deleted later"}
    assert_rows_equal(
        result,
        [make_product(product_id, name=name) for product_id, name in names.items()],
    )


def test_compaction_reduces_pending_changes_to_net_operation(run):
    changes = [
        (1, "INSERT"),
        (1, "DELETE"),
        (2, "DELETE"),
        (2, "INSERT"),
        (3, "INSERT"),
        (3, "UPDATE"),
        (4, "DELETE"),
    ]
    log = [
        make_log_entry(n, USERS, {"user_id": row_id}, operation)
        for n, (row_id, operation) in enumerate(changes, 1)
    ]
    expected = [
        ("users", 1, "NONE", 2, 2, None, None),
        ("users", 2, "UPDATE", 2, 4, '{"user_id": 2}', '{"user_id": 2}'),
        ("users", 3, "INSERT", 2, 6, None, '{"user_id": 3}'),
        ("users", 4, "DELETE", 1, 7, '{"user_id": 4}', None),
    ]
    assert_rows_equal(
        run(
            "compact_change_log",
            {
                AUDIT_LOG: [
                    make_log_entry(0, USERS, make_user(4), is_processed=True),
                    *log,
                ]
            },
        ),
        expected,
    )


def test_reconciles_only_rows_whose_latest_change_is_processed(run):
    processed_changes = [
        (make_user(1), "INSERT"),
        (make_user(2), "DELETE"),
        (make_user(3, phone=None, last_name="lee"), "UPDATE"),
    ]
    processed_changes += [(make_user(4), "INSERT"), (make_user(5), "INSERT")]
    log = [
        make_log_entry(n, USERS, *change, is_processed=True)
        for n, change in enumerate(processed_changes, 1)
    ]
    tables = {
        USERS: [make_user(1), make_user(2), make_user(3)],
        AUDIT_LOG: [*log, make_log_entry(6, USERS, make_user(5), "UPDATE")],
    }
    expected = [
        (2, 2, "not_deleted", ""),
        (3, 3, "differs", "last_name,phone"),
        (4, 4, "missing", ""),
    ]
    assert_rows_equal(run("reconcile_replica", tables).drop("table_name"), expected)


def test_detects_each_type_of_change_log_inconsistency(run):
    silver_user = make_user(1, loyalty_status="Silver")
    log = [
        make_log_entry(1, USERS, make_user(1)),
        make_log_entry(2, USERS, make_user(1)),
        make_log_entry(3, USERS, silver_user),
        make_tier_change(4, "Silver", "Gold"),
    ]
    log += [
        make_log_entry(5, USERS, silver_user, "DELETE"),
        make_tier_change(6, "Silver", "Gold"),
    ]
    expected = [
        (2, "repeated_insert"),
        (3, "conflicting_insert"),
        (5, "missed_change"),
        (6, "after_delete"),
    ]
    assert_rows_equal(
        run("change_log_breaks", {AUDIT_LOG: log}).select("change_id", "finding"),
        expected,
    )


def test_backlog_includes_malformed_entries_and_excludes_null_processed_flags(run):
    log = [
        make_log_entry(1, USERS, {}),
        make_log_entry(2, USERS, make_user(1), operation_time=None),
        make_log_entry(9, USERS, {}, is_processed=None),
    ]
    log += [make_log_entry(3, USERS, {}, "insert", operation_time=None)]
    expected = [
        ("users", "INSERT", 2, 1, 2, NOON, False, 3),
        ("users", "insert", 1, 3, 3, None, True, 3),
    ]
    assert_rows_equal(run("change_batch_summary", {AUDIT_LOG: log}), expected)


def test_tied_users_get_equal_rfm_scores(run):
    orders = [
        make_order(1, 1),
        make_order(2, 2),
        make_order(3, 3, "1.00"),
        make_order(4, 3, "1.00", order_date=YEAR_END),
    ]
    orders += [
        make_order(5, 4, order_date=YEAR_END + ONE_MICROSECOND),
        make_order(6, 99),
    ]
    expected = [
        (1, NOON, 1, 10, 1, 1, 2),
        (2, NOON, 1, 10, 1, 1, 2),
        (3, YEAR_END, 2, 2, 4, 4, 1),
    ]
    assert_rows_equal(
        run("rfm_scores", {USERS: [make_user(n) for n in range(1, 5)], ORDERS: orders}),
        expected,
    )


def test_cohort_retention_uses_calendar_months_and_counts_inactive_users(run):
    month_start = datetime(2024, 12, 1)
    orders = [
        make_order(n, 1, order_date=timestamp)
        for n, timestamp in enumerate(
            [month_start - ONE_MICROSECOND, month_start, NOON, YEAR_END]
        )
    ]
    expected = [
        (month_start.date(), 0, 2, 1, 20, 0.5),
        (month_start.date(), 1, 2, 1, 10, 0.5),
    ]
    assert_rows_equal(
        run(
            "cohort_retention",
            {
                USERS: [make_user(1), make_user(2)],
                ORDERS: [*orders, make_order(9, None)],
            },
        ),
        expected,
    )


def test_promotion_windows_include_start_and_exclude_end(run):
    timestamps = [
        hours_after_noon(-168) - ONE_MICROSECOND,
        hours_after_noon(-168),
        NOON - ONE_MICROSECOND,
        NOON,
        hours_after_noon(168) - ONE_MICROSECOND,
        hours_after_noon(168),
    ]
    orders = [
        make_order(n, 1, f"{2**n}.00", order_date=timestamp)
        for n, timestamp in enumerate(timestamps)
    ]
    points = [
        (1, 1, 5, " PROMOTION ", NOON),
        (2, 2, 5, "promotion", NOON),
        (3, 1, 5, "promotion", None),
    ]
    result = run(
        "promotion_effect",
        {ORDERS: orders, LOYALTY_POINTS: [*points, (4, 1, 5, "\tpromotion", NOON)]},
    )
    assert_rows_equal(result, [(1, 1, 2, 6, 2, 24), (2, 2, 0, 0, 0, 0)])


def test_cube_distinguishes_null_tier_from_subtotal(run):
    tables = {
        USERS: [make_user(1, loyalty_status=None)],
        ORDERS: [make_order(1, 1, "0.01"), make_order(2, 1, "0.00"), make_order(3, 9)],
    }
    months = [date(2024, 12, 1), None]
    statuses = ["completed", None]
    cent = Decimal("0.01")
    expected = [
        (level, months[level // 4], statuses[level // 2 % 2], None, 2, cent, cent)
        for level in range(8)
    ]
    assert_rows_equal(run("average_check_cube", tables), expected)


def test_revenue_trend_fills_days_without_sales(run):
    orders = [make_order(1, 1), make_order(2, 1, order_date=hours_after_noon(168))]
    order_lines = [
        make_order_detail(1, 1, 1),
        make_order_detail(2, 1, 1),
        make_order_detail(3, 2, 1),
        make_order_detail(4, 2, 99),
        make_order_detail(5, 99, 1),
    ]
    expected_sums = [(5, 5, 5), *[(0, 5, 5)] * 6, (2.5, 2.5, 7.5)]
    result = run(
        "daily_revenue_trend",
        {PRODUCTS: [make_product(1)], ORDERS: orders, ORDER_DETAILS: order_lines},
    )
    assert_rows_equal(
        result,
        [
            (None, date(2024, 12, day), *sums)
            for day, sums in enumerate(expected_sums, 20)
        ],
    )


def test_sales_and_reviews_join_does_not_fan_out(run):
    tables = {
        PRODUCTS: [make_product(1), make_product(2)],
        ORDERS: [
            make_order(1, 99, status="RETURNED"),
            make_order(2, None),
            make_order(3, 1),
        ],
        ORDER_DETAILS: [
            make_order_detail(1, 1, 1, quantity=2 * 10**9),
            make_order_detail(2, 1, 1, quantity=2 * 10**9),
            make_order_detail(3, 2, 1),
            make_order_detail(4, 9, 1),
            make_order_detail(5, 2, None),
        ],
        REVIEWS: [
            make_review(n, 1, 1, rating)
            for n, rating in enumerate([1, 1, 1, 1, 1, 1, 1, 2])
        ],
    }
    assert_rows_equal(
        run("mart_product_sales", tables),
        [(1, 4 * 10**9 + 1, 7.5, 2, 1, 1, 1.13), (2, 0, 0, 0, 0, 0, None)],
    )
    assert_rows_equal(
        run("order_totals", tables), [(1, 2, 5, 5), (2, 2, 5, 5), (3, 0, 0, 10)]
    )


def test_every_json_object_is_profiled(run):
    payloads = [
        '{"name":"a","x":{"k":1,"k":2}}',
        '{"name":"7","x":' + "9" * 1200 + "}",
        '{"Name":null,"x":[1e999],"":false}',
    ]
    payloads += [
        '{"name":"true","x":"{\\"s\\"}"}',
        "[]",
        '{"name":1} x',
        '{"name":"a}',
        None,
    ]
    intake = [(n, CATEGORIES.name, payload) for n, payload in enumerate(payloads)] + [
        (9, "Users", payloads[0])
    ]
    expected = [
        ("name", "string", 3, 0, True),
        ("Name", "null", 1, 2, False),
        ("", "boolean", 1, 2, False),
    ]
    expected += [
        ("x", json_type, 1, first_intake_id, False)
        for first_intake_id, json_type in enumerate(
            ["object", "number", "array", "string"]
        )
    ]
    assert_rows_equal(
        run("profile_json_fields", {INTAKE_ROWS: intake}).drop("table_name"), expected
    )


def test_intake_duplicate_key_detection_and_id_assignment(run):
    payloads = [
        '{"user_id":"007","email":"a"}',
        '{"user_id":7.0,"email":"a"}',
        '{"email":"USER7@shop.example"}',
        "broken",
    ]
    intake = [(-n, "users", payload) for n, payload in enumerate(payloads)] + [
        (5, "orders", '{"order_id":7}'),
        (6, "Users", payloads[0]),
    ]
    tables = {USERS: [make_user(7)], INTAKE_ROWS: intake}
    assert_rows_equal(
        run("check_unique", tables),
        [("users", "user_id", "7", 1, 1), ("users", "email", "a", 0, 2)],
    )
    assert_rows_equal(
        run("assign_ids", tables),
        [*((-n, "users", 11 - n) for n in range(4)), (5, "orders", 1)],
    )


def test_category_paths_handle_roots_missing_parents_and_cycles(run):
    expected = [
        (1, "rooted", 1, 0, "Books"),
        (2, "rooted", 1, 1, "Books >  a > b"),
        (3, "rooted", 1, 2, "Books >  a > b > c"),
    ]
    expected += [
        (n, "missing_parent" if n < 6 else "loop", None, None, None)
        for n in range(4, 10)
    ]
    assert_rows_equal(run("category_paths", {CATEGORIES: CATEGORY_TREE}), expected)


def test_rollup_counts_each_category_once_per_subtree(run):
    tables = {
        CATEGORIES: CATEGORY_TREE,
        PRODUCTS: [make_product(n, n) for n in (2, 3, 6, 8, 9, 99)],
        ORDER_DETAILS: [make_order_detail(1, None, 3), make_order_detail(2, None, 8)],
        REVIEWS: [
            make_review(1, 1, 2, 5),
            make_review(2, 1, 3, 1),
            make_review(3, 1, 3, 1),
        ],
    }
    expected = [
        (1, 2, 2.5, 3, 2.33),
        (2, 2, 2.5, 3, 2.33),
        (3, 1, 2.5, 2, 1.0),
        (4, 0, 0, 0, None),
        (5, 0, 0, 0, None),
    ]
    expected += [
        (6, 2, 2.5, 0, None),
        (7, 2, 2.5, 0, None),
        (8, 1, 2.5, 0, None),
        (9, 1, 0, 0, None),
    ]
    assert_rows_equal(run("category_rollup", tables), expected)


def test_nested_arrays_are_sorted_and_never_null(run):
    tables = {
        USERS: [make_user(1), make_user(2)],
        CATEGORIES: [make_category(1, 1), make_category(3, 2), make_category(2, 1)],
        PRODUCTS: [make_product(10, 2), make_product(9, 2), make_product(8, 99)],
        ORDERS: [make_order(10, 1), make_order(9, 1)],
        ORDER_DETAILS: [
            make_order_detail(2, 9, None),
            make_order_detail(1, 9, 77),
            make_order_detail(3, None, 9),
            make_order_detail(4, 99, 9),
        ],
        REVIEWS: [make_review(2, 1, 9), make_review(1, 1, 9), make_review(3, 99, 9)],
    }
    expected_lines = [(1, 77, 1, 2.5, 2.5), (2, None, 1, 2.5, 2.5)]
    assert_rows_equal(
        run("nest_order_lines", tables),
        [(9, 1, "Completed", 10, expected_lines), (10, 1, "Completed", 10, [])],
    )
    assert_rows_equal(
        run("nest_user_history", tables).drop("email"),
        [(1, [9, 10], [1, 2], []), (2, [], [], [])],
    )
    expected_children = [
        (1, [(1, "Books"), (2, "Books")], []),
        (2, [(3, "Books")], [9, 10]),
        (3, [], []),
    ]
    assert_rows_equal(
        run("nest_category_children", tables).drop("name"), expected_children
    )
