"""Tests for stores, the upsert table, topics and the shared checkpoint directory."""

import json
from contextlib import ExitStack
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, lit

from tests.building import make_log_entry, make_dataframe, make_order, make_user
from tests.comparing import assert_rows_equal
from tests.failing import InjectedFailure
from tillhouse import workspace
from tillhouse.model import AUDIT_LOG, ID, ORDERS, TOPIC_MESSAGES, USERS, Table
from tillhouse.plans.changes.log import read_pending
from tillhouse.plans.transfer.databases import (
    create_embedded_database,
    query_pending_changes,
)
from tillhouse.plans.transfer.queries import publish_topics
from tillhouse.session import defaulting_to
from tillhouse.sources import key_ranges
from tillhouse.sources.stores import LayeredStore
from tillhouse.sources.upserts import UpsertTable

SCORES = Table.of("scores", key=ID, score=ID)
SCORE_CHANGES = Table.of("score_changes", key=ID, score=ID, deleted="boolean")


@pytest.mark.parametrize("kind", ["files", "database"])
def test_store_appends_by_column_name_and_overwrites_all_rows(spark, new_store, kind):
    store = new_store("shop") if kind == "files" else create_embedded_database(spark)
    first_order = make_order(2**62, None, order_date=datetime(2024, 3, 10, 2, 30, 0, 1))
    second_order = make_order(-1, 5, "0.01", status=" Ü ")
    assert (
        store.exists(ORDERS),
        store.read_or_empty(ORDERS).count(),
        store.greatest(ORDERS),
    ) == (False, 0, 0)

    store.append(ORDERS, make_dataframe(spark, ORDERS, [first_order]))
    store.append(
        ORDERS,
        make_dataframe(spark, ORDERS, [second_order]).select(
            lit(0).alias("extra"), *reversed(ORDERS.columns)
        ),
    )
    assert_rows_equal(store.read(ORDERS), [first_order, second_order])
    assert (store.greatest(ORDERS), store.greatest(ORDERS, "user_id")) == (2**62, 5)
    assert (
        store.greatest(ORDERS, known=3),
        store.greatest(ORDERS, "user_id", known=9),
    ) == (2**62, 9)

    store.overwrite(ORDERS, make_dataframe(spark, ORDERS, [second_order]))
    assert_rows_equal(store.read(ORDERS), [second_order])

    with pytest.raises(PySparkException, match="outage"):
        store.overwrite(
            ORDERS,
            store.read(ORDERS).withColumn(
                "status", expr("raise_error('outage' || order_id)")
            ),
        )
    assert_rows_equal(store.read(ORDERS), [second_order])


def test_lookup_filters_by_key_list_or_key_range(spark, new_store):
    store = new_store("shop", {USERS: [make_user(n) for n in (1, 2, 3, 5000, 2**62)]})
    assert_rows_equal(
        store.look_up(
            USERS,
            make_dataframe(
                spark,
                ORDERS,
                [make_order(1, 2**62), make_order(2, 1), make_order(3, None)],
            ),
        ),
        [make_user(1), make_user(2**62)],
    )
    assert_rows_equal(
        store.look_up(USERS, spark.range(3, 4000).toDF("user_id")), [make_user(3)]
    )
    assert store.look_up(USERS, make_dataframe(spark, ORDERS, [])).isEmpty()


def test_timestamps_round_trip_as_text(spark):
    database = create_embedded_database(spark, times_as_text=True)
    rows = [make_user(1, registration_date=datetime(2024, 11, 3, 1, 30, 0, 7))]
    database.overwrite(USERS, make_dataframe(spark, USERS, rows))
    assert ("registration_date", "string") in database.read_query(
        "SELECT * FROM users"
    ).dtypes
    assert_rows_equal(database.read(USERS), rows)


def test_database_filters_pending_changes_and_preserves_long_text(spark):
    database = create_embedded_database(spark)
    text = "箱📦" * 40_000
    flags = [False, True, None]
    entries = [
        make_log_entry(n, USERS, {}, new_data=text, is_processed=flag)
        for n, flag in enumerate(flags)
    ]
    database.overwrite(AUDIT_LOG, make_dataframe(spark, AUDIT_LOG, entries))
    assert_rows_equal(
        query_pending_changes(database), [(0, "users", "INSERT", None, text)]
    )


def test_layered_store_does_not_modify_base(spark, new_store):
    base = new_store("base", {USERS: [make_user(1)]})
    layered = LayeredStore(base, new_store("top"))
    layered.append(USERS, make_dataframe(spark, USERS, [make_user(2)]))
    assert_rows_equal(layered.read(USERS), [make_user(1), make_user(2)])
    assert_rows_equal(base.read(USERS), [make_user(1)])
    assert not layered.exists(AUDIT_LOG)
    with pytest.raises(ValueError, match="inherited"):
        layered.overwrite(USERS, base.read(USERS))


@pytest.mark.parametrize("compact_every", [2, 50])
def test_upserts_deletes_and_replays(spark, tmp_path, compact_every):
    table = UpsertTable(spark, str(tmp_path), SCORES, compact_every=compact_every)
    table.seed(make_dataframe(spark, SCORES, [(1, 10), (2, 20), (None, 30)]))
    table.merge(
        make_dataframe(spark, SCORE_CHANGES, [(1, 15, True), (None, 31, False)]), 1
    )
    table.merge(make_dataframe(spark, SCORES, [(3, 40), (None, 32)]), 2)
    table.merge(make_dataframe(spark, SCORES, [(3, 99)]), 2)
    table.merge_best(
        make_dataframe(spark, SCORES, [(1, 12), (2, 21), (3, 39), (4, 1)]),
        3,
        "score",
        highest=True,
    )

    assert_rows_equal(table.read(), [(2, 21), (3, 40), (4, 1), (None, 32)])
    assert_rows_equal(table.read(before=2), [(2, 20), (None, 31)])
    assert_rows_equal(table.difference(3), [(2, 21, 1), (4, 1, 1), (2, 20, -1)])
    assert_rows_equal(
        table.plus(make_dataframe(spark, SCORES, [(1, 5), (None, 1), (None, 2)]), 4),
        [(1, 5), (None, 35)],
    )


def test_upsert_table_prunes_files_when_reading_by_key(spark, tmp_path, monkeypatch):
    table = UpsertTable(spark, str(tmp_path), SCORES, rows_per_file=1000)
    table.seed(
        spark.range(50_000).selectExpr(
            "nullif(id * 7919 % 50000, 25000) AS key", "1 AS score"
        )
    )
    point_lookup_df = table.read(
        only=make_dataframe(spark, SCORES, [(3, 0), (41_234, 0), (None, 0), (10**9, 0)])
    )
    assert_rows_equal(point_lookup_df, [(3, 1), (41_234, 1), (None, 1)])
    assert (
        len(point_lookup_df.inputFiles()) == 2 and len(table.read().inputFiles()) >= 50
    )

    monkeypatch.setattr(key_ranges, "MAX_LISTED_KEYS", 10)
    range_scan_df = table.read(only=spark.range(30_000, 32_000).toDF("key"))
    assert range_scan_df.count() == 2000 and len(range_scan_df.inputFiles()) <= 4


def test_failed_merge_leaves_previous_version_readable(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCORES)
    table.seed(make_dataframe(spark, SCORES, [(1, 10)]))
    with pytest.raises(PySparkException, match="outage"):
        table.merge(
            spark.range(0, 9, 1, 1).selectExpr(
                "id AS key", "IF(id = 8, raise_error('outage'), id) AS score"
            ),
            1,
        )
    assert_rows_equal(table.read(), [(1, 10)])
    table.merge(make_dataframe(spark, SCORES, [(2, 20)]), table.next_version())
    assert_rows_equal(table.read(), [(1, 10), (2, 20)])


def test_cluster_requires_checkpoint_dir_and_rejects_embedded_database():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_folder(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert workspace.get_checkpoint_folder(cluster_session) == "hdfs:///shared"
    with pytest.raises(ValueError, match="embedded database"):
        create_embedded_database(cluster_session)


def test_temporary_defaults_respect_and_restore_session_config(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    original_value = spark.conf.get(configured_key)
    with defaulting_to(spark, {configured_key: "999", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            original_value,
            "5",
        )
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        original_value,
        None,
    )


def test_temporary_default_persists_until_last_overlapping_context_exits(spark):
    key = "spark.sql.files.maxRecordsPerFile"
    with ExitStack() as stack:
        with defaulting_to(spark, {key: "5"}):
            stack.enter_context(defaulting_to(spark, {key: "5"}))
        assert spark.conf.get(key) == "5"
    assert spark.conf.get(key, None) is None


def test_checkpoint_result_releases_intermediate_checkpoints(spark):
    checkpoint_dir = Path(workspace.get_checkpoint_folder(spark))
    initial_paths = set(checkpoint_dir.iterdir())
    result_df = workspace.checkpoint_result(
        lambda: workspace.pin(workspace.pin(spark.range(3)))
    )
    assert (
        len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
        and result_df.count() == 3
    )
    workspace.release_checkpoints(result_df)
    assert set(checkpoint_dir.iterdir()) == initial_paths


def test_only_checkpoints_created_in_context_are_released(spark):
    checkpoint_dir = Path(workspace.get_checkpoint_folder(spark))
    retained_df = workspace.pin(spark.range(3))
    initial_paths = set(checkpoint_dir.iterdir())
    with workspace.releasing_pins():
        workspace.run_concurrently(
            spark, lambda count: workspace.pin(spark.range(count)), [1, 2]
        )
        assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 2
    assert set(checkpoint_dir.iterdir()) == initial_paths
    assert retained_df.count() == 3


def test_run_concurrently_waits_for_all_tasks_before_raising(spark):
    completed = []

    def run_task(count: int) -> None:
        if count == 0:
            raise InjectedFailure
        completed.append(spark.range(count).count())

    with pytest.raises(InjectedFailure):
        workspace.run_concurrently(spark, run_task, [0, 1, 2])
    assert sorted(completed) == [1, 2]
