"""Tests that streaming results are independent of micro-batch boundaries, restarts and replays."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import (
    NOON,
    append_parquet_file,
    make_log_entry,
    make_dataframe,
    make_order_detail,
    make_message,
    make_order,
    make_product,
    make_review,
    make_user,
)
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.failing import FailingStore, InjectedFailure
from tillhouse.model import (
    AUDIT_LOG,
    ORDER_DETAILS,
    ORDERS,
    PRODUCTS,
    REJECTED_MESSAGES,
    REVIEWS,
    TOPIC_MESSAGES,
    USERS,
)
from tillhouse.plans.changes.log import read_pending, filter_parseable
from tillhouse.sources.stores import ParquetStore
from tillhouse.streaming import monitors, replicas, sql
from tillhouse.streaming.offsets import SeenOffsets
from tillhouse.streaming.replay import (
    REMAINING_REJECTS,
    REPLAYED_MESSAGES,
    replay_reviews,
)

# Per job: factory, input table, SQL for the expected result, and internal state columns to drop before comparing.
JOBS = {
    "topic_health": (
        lambda store, folder: monitors.TopicHealth(store.spark, folder),
        TOPIC_MESSAGES,
        sql.STREAM_TOPIC_HEALTH,
        [],
    ),
    "rating_windows": (
        monitors.RatingWindows,
        TOPIC_MESSAGES,
        sql.STREAM_RATING_WINDOWS,
        ["rating_sum"],
    ),
    "registrations": (
        monitors.DailyRegistrations,
        TOPIC_MESSAGES,
        sql.STREAM_DAILY_REGISTRATIONS,
        [],
    ),
    "bursts": (
        lambda store, folder: monitors.ReviewBursts(store.spark, folder),
        TOPIC_MESSAGES,
        sql.STREAM_REVIEW_BURSTS,
        [],
    ),
    "products": (replicas.LiveTable, AUDIT_LOG, sql.STREAM_MERGE_PRODUCTS, []),
    "average_check": (
        replicas.LiveAverageCheck,
        AUDIT_LOG,
        sql.STREAM_AVERAGE_CHECK,
        ["amount_sum", "amount_count"],
    ),
    "ratings": (
        replicas.LiveProductsRating,
        AUDIT_LOG,
        sql.INCREMENTAL_PRODUCTS_RATING,
        ["rating_sum", "rating_count"],
    ),
    "assembly": (
        lambda store, folder: replicas.OrderAssembly(store.spark, folder),
        AUDIT_LOG,
        sql.STREAM_ORDER_ASSEMBLY,
        [],
    ),
}


def run_with_crash_recovery(make_job, stream_df) -> None:
    """Fail a job after it writes its second batch, then run a new instance to replay that batch and finish."""
    job = make_job()
    original_process = job.process

    def process_then_fail(batch_df, version):
        original_process(batch_df, version)
        if version == 2:
            raise InjectedFailure("outage after the second batch")

    job.process = process_then_fail
    with pytest.raises(StreamingQueryException, match="outage after the second batch"):
        job.catch_up(stream_df)
    make_job().catch_up(stream_df)


def process_batches(job, store, table, *batches) -> None:
    """Append each batch to the input table and run the job until it has caught up."""
    for rows in batches:
        append_parquet_file(Path(store.location), table, rows)
        job.catch_up(store.read_stream(table))


@pytest.mark.parametrize("name", JOBS)
def test_live_table_is_unaffected_by_batching_and_replay(
    spark, odd_dir, tmp_path, name
):
    make_job, source_table, expected_sql, state_columns = JOBS[name]
    store = ParquetStore(spark, odd_dir)
    run_with_crash_recovery(
        lambda: make_job(store, tmp_path),
        store.read_stream(source_table, files_per_batch=1),
    )
    table = make_job(store, tmp_path).table
    assert table.next_version() == 4
    result_df = (
        table.read()
        .drop(*state_columns)
        .withColumnRenamed("change_id", "last_change_id")
    )
    assert_matches_sql(result_df, expected_sql, odd_dir)


@pytest.mark.parametrize(
    "broken", [AUDIT_LOG, REPLAYED_MESSAGES], ids=lambda table: table.name
)
def test_failed_or_repeated_replay_stores_each_message_once(
    spark, new_store, tmp_path, broken
):
    messages = [
        make_message(1, make_review(0, 1, 1)),
        make_message(1, make_review(0, 1, 1, 2)),
        make_message(2, make_review(0, 2, 1)),
        make_message(3, make_user(9)),
    ]
    rejects_df = make_dataframe(
        spark,
        REJECTED_MESSAGES,
        [{"reject_id": n, **row} for n, row in enumerate(messages)],
    )
    shop = new_store("shop", {USERS: [make_user(1)], PRODUCTS: [make_product(1)]})
    journal = str(tmp_path / "journal")
    with pytest.raises(InjectedFailure):
        replay_reviews(rejects_df, FailingStore(shop, broken), journal, NOON)
    assert_rows_equal(
        replay_reviews(rejects_df, shop, journal, NOON).select("msg_offset", "outcome"),
        [(1, "stored"), (2, "no_user")],
    )
    assert_rows_equal(
        shop.read(REMAINING_REJECTS).select("reject_id", "reason"),
        [(2, "no_user"), (3, None)],
    )

    shop.append(USERS, make_dataframe(spark, USERS, [make_user(2)]))
    replay_reviews(
        shop.read(REMAINING_REJECTS).select(REJECTED_MESSAGES.columns),
        shop,
        journal,
        NOON,
    )
    assert_rows_equal(shop.read(REVIEWS), [make_review(1, 1, 1), make_review(2, 2, 1)])
    assert_rows_equal(
        filter_parseable(read_pending(shop)).select("change_id", "row_id"),
        [(1, 1), (2, 2)],
    )
    assert_rows_equal(shop.read(REMAINING_REJECTS).select("reject_id"), [(3,)])


def test_seen_offsets_state_scales_with_gaps_not_message_count(spark, tmp_path):
    def make_deliveries(start: int, end: int):
        return spark.range(start, end).selectExpr(
            "'t' AS topic", "0 AS msg_partition", "id AS msg_offset", "0 AS received_at"
        )

    seen = SeenOffsets(spark, str(tmp_path))
    assert (
        seen.new_messages(
            make_deliveries(0, 100_000).filter("msg_offset != 70"), 1
        ).count()
        == 99_999
    )
    ranges_df = seen.table.read().select("firsts", "lasts")
    assert_rows_equal(ranges_df, [([0, 71], [69, 65_535]), ([65_536], [99_999])])
    late_df = seen.new_messages(
        make_deliveries(60, 80)
        .union(make_deliveries(70, 71))
        .union(make_deliveries(99_999, 100_001)),
        2,
    )
    assert_rows_equal(late_df.select("msg_offset"), [(70,), (100_000,)])
    assert_rows_equal(
        seen.table.read().select("firsts", "lasts"),
        [([0], [65_535]), ([65_536], [100_000])],
    )


def test_late_messages_merge_and_extend_bursts(spark, new_store, tmp_path):
    def timestamp_at(minutes: int):
        return NOON + timedelta(minutes=minutes)

    def make_review_messages(*minutes: int) -> list[dict]:
        return [
            make_message(
                minute, make_review(0, 1, minute % 2), received_at=timestamp_at(minute)
            )
            for minute in minutes
        ]

    job = monitors.ReviewBursts(spark, tmp_path, at_least=2)
    broker = new_store("broker")
    process_batches(
        job, broker, TOPIC_MESSAGES, make_review_messages(10, 11, 31, 32, 43, 90, 91)
    )
    assert_rows_equal(
        job.table.read().select("first_at"),
        [(timestamp_at(10),), (timestamp_at(31),), (timestamp_at(90),)],
    )
    process_batches(job, broker, TOPIC_MESSAGES, make_review_messages(0, 21, 11))
    assert_rows_equal(
        job.table.read(),
        [
            (1, timestamp_at(0), timestamp_at(32), 6, 2),
            (1, timestamp_at(90), timestamp_at(91), 2, 2),
        ],
    )


def test_long_and_below_threshold_sessions_continue_across_batches(
    spark, new_store, tmp_path
):
    def make_review_messages(user_id: int, minutes) -> list[dict]:
        timestamps_by_offset = {
            user_id * 1000 + minute: NOON + timedelta(minutes=minute)
            for minute in minutes
        }
        return [
            make_message(offset, make_review(0, user_id, 1), received_at=timestamp)
            for offset, timestamp in timestamps_by_offset.items()
        ]

    job = monitors.ReviewBursts(spark, tmp_path)
    broker = new_store("broker")
    process_batches(
        job,
        broker,
        TOPIC_MESSAGES,
        make_review_messages(1, range(0, 300, 10))
        + make_review_messages(2, range(500, 540, 10)),
    )
    process_batches(
        job,
        broker,
        TOPIC_MESSAGES,
        make_review_messages(1, [300]),
        make_review_messages(2, [540]),
    )
    assert_rows_equal(
        job.table.read().select("user_id", "review_count"), [(1, 31), (2, 5)]
    )


def test_review_backlog_is_processed_exactly_once_after_failure(
    spark, odd_dir, tmp_path
):
    def fail(*_) -> None:
        raise InjectedFailure

    store = ParquetStore(spark, odd_dir)
    failing_job = replicas.LiveProductsRating(store, tmp_path)
    job = replicas.LiveProductsRating(store, tmp_path)
    failing_job.table.merge = fail
    with pytest.raises(InjectedFailure):
        failing_job.work_off(store.read(AUDIT_LOG), batches=3)
    job.work_off(store.read(AUDIT_LOG), batches=1)
    assert_matches_sql(
        job.table.read().drop("rating_sum", "rating_count"),
        sql.INCREMENTAL_PRODUCTS_RATING,
        odd_dir,
    )


def test_earlier_registration_replaces_later_one(new_store, tmp_path):
    shop = new_store("shop", {})
    year_ago = NOON - timedelta(days=365)
    job = monitors.DailyRegistrations(shop, tmp_path)
    process_batches(
        job,
        shop,
        TOPIC_MESSAGES,
        [make_message(2, make_user(1))],
        [
            make_message(
                1, make_user(1, registration_date=year_ago, loyalty_status=None)
            )
        ],
    )
    assert_rows_equal(job.table.read(), [(year_ago.date(), None, 1, 1)])


def test_average_check_drops_empty_groups_and_ignores_stale_changes(
    new_store, tmp_path
):
    shop = new_store(
        "shop",
        {
            USERS: [make_user(1)],
            ORDERS: [make_order(1, 1), make_order(2, 1, status="Failed")],
        },
    )
    job = replicas.LiveAverageCheck(shop, tmp_path)
    newer_changes = [
        make_log_entry(5, USERS, make_user(1, loyalty_status=None), "UPDATE"),
        make_log_entry(6, ORDERS, make_order(2, 1), "DELETE"),
    ]
    stale_changes = [
        make_log_entry(3, USERS, make_user(1, loyalty_status="Bronze"), "UPDATE"),
        make_log_entry(4, ORDERS, make_order(2, 1), "UPDATE"),
    ]
    process_batches(job, shop, AUDIT_LOG, newer_changes, stale_changes)
    assert_rows_equal(
        job.table.read().select("order_status", "loyalty_status", "order_count"),
        [("completed", None, 1)],
    )


def test_order_assembly_uses_earliest_insert_per_line(spark, new_store, tmp_path):
    job = replicas.OrderAssembly(spark, tmp_path)
    later_changes = [
        make_log_entry(
            9, ORDER_DETAILS, make_order_detail(1, order_id=200, product_id=1)
        )
    ]
    earlier_changes = [
        make_log_entry(
            2, ORDER_DETAILS, make_order_detail(1, order_id=100, product_id=1)
        ),
        make_log_entry(1, ORDERS, make_order(100, 1, "2.50")),
    ]
    process_batches(job, new_store("log"), AUDIT_LOG, later_changes, earlier_changes)
    assert_rows_equal(
        job.table.read().select("order_id", "line_count", "assembly"),
        [(100, 1, "complete")],
    )
