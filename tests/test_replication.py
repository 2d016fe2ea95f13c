"""Tests for change data capture, replication and the downstream marts."""

import json
import re
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.building import (
    append_parquet_file,
    make_category,
    make_log_entry,
    make_dataframe,
    make_order_detail,
    make_order,
    make_product,
    make_review,
    make_user,
)
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_rows
from tests.failing import FailingStore, InjectedFailure
from tillhouse.model import (
    AUDIT_LOG,
    CATEGORIES,
    ORDER_DETAILS,
    ORDERS,
    PRODUCTS,
    REVIEWS,
    SHOP_TABLES,
    USERS,
)
from tillhouse.plans.changes import log, queries, sql
from tillhouse.plans.changes.archiving import archive_entries
from tillhouse.plans.changes.comparison import compute_replica_diff
from tillhouse.plans.changes.merging import apply_changes
from tillhouse.plans.changes.replication import bootstrap, conform_to_replica, replicate
from tillhouse.plans.marts import refresh
from tillhouse.plans.marts.queries import mart_products_rating
from tillhouse.plans.transfer.databases import create_embedded_database
from tillhouse.sources.stores import ParquetStore

SHOP_ROWS = {
    USERS: [
        make_user(1),
        make_user(2, loyalty_status="Silver"),
        make_user(3, first_name="Cy", loyalty_status=None),
        make_user(4),
    ],
    CATEGORIES: [make_category(1), make_category(2, parent=1, name="Fiction")],
    PRODUCTS: [
        make_product(10, 2),
        make_product(11, 2),
        make_product(12),
        make_product(13, 1),
    ],
    ORDERS: [
        make_order(100, 1, "10.00"),
        make_order(101, 1, "10.01"),
        make_order(102, 2, "5.00", status="Canceled"),
        make_order(103, 3, "7.50", status="Canceled"),
        make_order(104, None, "99.00"),
    ],
    REVIEWS: [
        make_review(1, 1, 10, 5),
        make_review(2, 1, 10, 4),
        make_review(3, 1, 11, 4),
        make_review(4, 3, 12, 1),
        make_review(5, 4, 10, 2),
    ],
}
EXPECTED_MARTS = {
    refresh.AVERAGE_CHECK: [
        ("completed", "gold", Decimal("10.01")),
        ("canceled", "silver", Decimal("5.00")),
        ("canceled", None, Decimal("7.50")),
    ],
    refresh.PRODUCTS_RATING: [
        (11, "atlas", "Fiction", 4.0, 1),
        (10, "atlas", "Fiction", 3.67, 3),
    ],
    refresh.USER_ACTIVITY: [
        (1, "Ann", "Lee", 2, Decimal("20.01"), 3, 4.33),
        (3, "Cy", "Lee", 1, Decimal("7.50"), 1, 1.0),
    ],
}


def get_pending_change_ids(store) -> list[int]:
    return sorted(
        change_id
        for (change_id,) in collect_rows(log.read_pending(store).select("change_id"))
    )


def test_refresh_marts_overwrites_with_expected_rows(spark, new_store):
    store = new_store("shop", SHOP_ROWS)
    for _ in range(2):
        refresh.refresh_marts(store)
    for mart, expected in EXPECTED_MARTS.items():
        assert_rows_equal(store.read(mart.table), expected)


def test_ratings_and_pending_changes_are_sorted(spark, odd_dir, as_if_large):
    ratings = collect_rows(mart_products_rating(spark, odd_dir))
    assert ratings == sorted(ratings, key=lambda row: (-row[3], row[0]))
    positions = [
        position
        for _, position, *_ in collect_rows(queries.pending_changes(spark, odd_dir))
    ]
    assert positions == list(range(1, len(positions) + 1))


def test_run_cycle_replicates_between_databases(spark):
    source = create_embedded_database(spark)
    replica = create_embedded_database(spark)
    inserts = [(table, row) for table, rows in SHOP_ROWS.items() for row in rows]
    entries = [
        make_log_entry(change_id, table, row)
        for change_id, (table, row) in enumerate(inserts)
    ]
    for batch in (
        entries[::2],
        [*entries[1::2], make_log_entry(99, USERS, make_user(9), is_processed=None)],
    ):
        source.append(AUDIT_LOG, make_dataframe(spark, AUDIT_LOG, batch))
        refresh.run_cycle(source, replica)
    for mart, expected in EXPECTED_MARTS.items():
        assert_rows_equal(replica.read(mart.table), expected)
    assert_rows_equal(
        source.read(AUDIT_LOG).groupBy("is_processed").count(),
        [(True, len(entries)), (None, 1)],
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir, capsys):
    def get_scans(df) -> list[tuple[str, str]]:
        df.explain("formatted")
        return re.findall(
            r"(?:PushedFilters: \[(.*)\]\n)?ReadSchema: struct<(.*)>",
            capsys.readouterr().out,
        )

    store = ParquetStore(spark, small_dir)
    [(filters, columns)] = get_scans(log.read_pending(store).select("change_id"))
    assert (
        "Not(EqualTo(is_processed,true))" in filters
        and columns == "change_id:bigint,is_processed:boolean"
    )
    for mart in refresh.CYCLE_MARTS:
        scans = get_scans(mart.compute(*map(store.read, mart.inputs)))
        assert len(scans) == len(mart.inputs)
        for filters, columns in scans:
            assert "IsNotNull" in filters and not re.search(
                "email|phone|description|review_text|timestamp", columns
            )


def test_replicate_writes_nothing_without_pending_changes(new_store):
    source = new_store(
        "source",
        {
            AUDIT_LOG: [
                make_log_entry(n, USERS, make_user(n), is_processed=flag)
                for n, flag in enumerate([True, None])
            ]
        },
    )
    replica = new_store("replica")
    report = replicate(source, replica)
    assert report.added.isEmpty() and report.skipped.isEmpty()
    assert not Path(replica.location).exists() and not source.exists(
        log.ACKNOWLEDGEMENTS
    )


def test_replicate_raises_when_audit_log_is_missing(new_store):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        replicate(new_store("mistyped"), new_store("replica"))


def test_replicate_applies_first_insert_per_new_key_and_acknowledges_all(
    new_store, caplog
):
    entries = [
        make_log_entry(1, USERS, make_user(1, first_name="Held")),
        make_log_entry(3, USERS, make_user(2, first_name="Second")),
        make_log_entry(2, USERS, make_user(2, first_name="First")),
        make_log_entry(4, USERS, make_user(1, first_name="Updated"), "UPDATE"),
        make_log_entry(5, USERS, make_user(1), "DELETE"),
        make_log_entry(6, USERS, {"user_id": "n/a"}),
    ]
    source = new_store("source", {AUDIT_LOG: entries})
    replica = new_store("replica", {USERS: [make_user(1)]})
    report = replicate(source, replica)
    assert_rows_equal(
        replica.read(USERS),
        [make_user(1), make_user(2, first_name="First", loyalty_status="gold")],
    )
    assert_rows_equal(
        report.skipped,
        [
            ("users", "UPDATE", 1, 0),
            ("users", "DELETE", 1, 0),
            ("users", "INSERT", 1, 1),
        ],
    )
    assert "Skipped 1 UPDATE entries of users" in caplog.messages
    assert get_pending_change_ids(source) == []


@pytest.mark.parametrize(
    "broken", [ORDERS, log.ACKNOWLEDGEMENTS], ids=lambda table: table.name
)
def test_failed_replication_acknowledges_nothing_and_can_be_retried(new_store, broken):
    source = new_store(
        "source",
        {
            AUDIT_LOG: [
                make_log_entry(1, USERS, make_user(1)),
                make_log_entry(2, ORDERS, make_order(5, 1)),
            ]
        },
    )
    replica = new_store("replica")
    with pytest.raises(InjectedFailure):
        replicate(FailingStore(source, broken), FailingStore(replica, broken))
    assert get_pending_change_ids(source) == [1, 2]

    replicate(source, replica)
    assert (
        replica.read(USERS).count(),
        replica.read(ORDERS).count(),
        get_pending_change_ids(source),
    ) == (1, 1, [])


def test_change_committed_during_replication_is_deferred_to_next_run(spark, new_store):
    source = new_store(
        "source",
        {
            AUDIT_LOG: [
                make_log_entry(5, USERS, make_user(5)),
                make_log_entry(7, USERS, make_user(7)),
            ]
        },
    )
    replica = new_store("replica")

    class ConcurrentCommitStore(ParquetStore):
        def append(self, table, df):
            append_parquet_file(
                Path(source.location),
                AUDIT_LOG,
                [make_log_entry(6, USERS, make_user(6))],
            )
            super().append(table, df)

    replicate(source, ConcurrentCommitStore(spark, replica.location))
    assert get_pending_change_ids(source) == [6]
    assert_rows_equal(replicate(source, replica).added, [("users", 6, 6)])


def test_late_entry_below_acknowledged_ids_is_pending(new_store):
    source = new_store(
        "source",
        {
            AUDIT_LOG: [
                make_log_entry(n, USERS, make_user(n))
                for n in (-70_000, 5, 2**40, 2**62)
            ]
        },
    )
    log.acknowledge(source, source.read(AUDIT_LOG).filter(f"log_id != {2**62}"))
    assert get_pending_change_ids(source) == [2**62]
    append_parquet_file(
        Path(source.location), AUDIT_LOG, [make_log_entry(-70_001, USERS, make_user(1))]
    )
    assert get_pending_change_ids(source) == [-70_001, 2**62]


def test_first_cycle_handles_unpopulated_tables(new_store):
    source = new_store(
        "source",
        {
            AUDIT_LOG: [
                make_log_entry(1, USERS, make_user(1)),
                make_log_entry(2, ORDERS, make_order(5, 1)),
            ]
        },
    )
    replica = new_store("replica")
    refresh.run_cycle(source, replica)
    assert [replica.read(mart.table).count() for mart in refresh.CYCLE_MARTS] == [
        1,
        0,
        0,
    ]


def test_acknowledge_is_idempotent(new_store):
    source = new_store(
        "source",
        {
            AUDIT_LOG: [
                make_log_entry(1, USERS, make_user(1)),
                make_log_entry(2, USERS, make_user(2)),
            ]
        },
    )
    for _ in range(2):
        log.acknowledge(source, source.read(AUDIT_LOG).filter("change_id = 2"))
    assert_rows_equal(
        log.read_log(source).select("change_id", "is_processed"),
        [(1, False), (2, True)],
    )


def test_bootstrap_overwrites_replica_and_rejects_source_as_target(new_store):
    source = new_store("source", SHOP_ROWS)
    replica = new_store("replica", {USERS: [make_user(77)]})
    bootstrap(source, replica)
    assert_rows_equal(
        replica.read(USERS).select("user_id", "loyalty_status"),
        [(1, "gold"), (2, "silver"), (3, None), (4, "gold")],
    )
    with pytest.raises(ValueError, match="another store"):
        bootstrap(source, source)


def test_merge_order_changes_is_idempotent(spark, odd_dir, tmp_path):
    queries.merge_order_changes(spark, odd_dir, str(tmp_path))
    assert_matches_sql(
        queries.merge_order_changes(spark, odd_dir, str(tmp_path)),
        sql.MERGE_ORDER_CHANGES,
        odd_dir,
    )


def test_apply_changes_to_snapshot_matches_merged_table(spark, odd_dir):
    store = ParquetStore(spark, odd_dir)
    merged_df = apply_changes(store.read(ORDERS), store.read(AUDIT_LOG), ORDERS)
    assert_matches_sql(
        conform_to_replica(merged_df, ORDERS), sql.MERGE_ORDER_CHANGES, odd_dir
    )


def test_replica_diff_detects_drift_and_ignores_case_normalization(new_store):
    common_rows = [make_order_detail(n, 1, 1) for n in range(-10_000, 10_000, 7)]
    source = {
        USERS: [make_user(1)],
        ORDER_DETAILS: [
            *common_rows,
            make_order_detail(20_000, 5, None),
            make_order_detail(2**62, 1, 1),
        ],
    }
    replica = {
        USERS: [make_user(1, loyalty_status="gold"), make_user(-9)],
        ORDER_DETAILS: [*common_rows, make_order_detail(20_000, None, 5)],
    }
    expected = [
        ("users", -9, "DELETE", ""),
        ("orderdetails", 20_000, "UPDATE", "order_id,product_id"),
        ("orderdetails", 2**62, "INSERT", ""),
    ]
    diff_df = compute_replica_diff(
        new_store("source", source), new_store("replica", replica)
    )
    assert_rows_equal(diff_df.drop("old_data", "new_data"), expected)
