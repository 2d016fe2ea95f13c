"""Replay rejected review messages whose user or product may have been stored since the rejection."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tillhouse.functions.times import timestamp
from tillhouse.model import (
    AUDIT_LOG,
    ID,
    INT,
    PRODUCTS,
    REJECTED_MESSAGES,
    REVIEWS,
    TEXT,
    USERS,
    Field,
    Table,
)
from tillhouse.operators.keys import first_per_key, flag_matches, find_existing_keys
from tillhouse.operators.ordered import add_global_row_number
from tillhouse.plans.changes.capture import insert_entries, last_change_id
from tillhouse.sources.files import list_committed_paths, write_once
from tillhouse.sources.stores import AppendBatch, Store
from tillhouse.sources.topics import Topics
from tillhouse.streaming.messages import decode_messages
from tillhouse.workspace import pin

MESSAGE_POSITION_COLUMNS = ["msg_partition", "msg_offset"]

# Maps each replayed message to the review created from it.
REPLAYED_MESSAGES = Table.of(
    "replayed_messages", review_id=ID, msg_partition=INT, msg_offset=ID
)

# Input for the next replay. Review messages are deduplicated and carry their current rejection reason.
REMAINING_REJECTS = Table(
    "remaining_rejects", (*REJECTED_MESSAGES.fields, Field("reason", TEXT))
)


def replay_reviews(
    rejects: DataFrame,
    store: Store,
    journal_dir: str,
    as_of: datetime,
    topics: Topics = Topics(),
) -> DataFrame:
    """Store and audit-log each rejected review message that is valid and whose user and product now exist.

    Returns each message's ``outcome`` (the first of ``invalid``, ``no_user``, ``no_product`` and ``stored``
    that applies) and the resulting review, if any. Messages rejected more than once are deduplicated to
    their first rejection. ``remaining_rejects`` is overwritten with the messages that are still rejected
    and the rejects from other topics.

    ``journal_dir`` is a write-ahead log: decisions are recorded there before anything is stored, and each
    run first completes the previous run's writes. No message is stored twice, even after a failure.
    """
    spark = store.spark
    run_paths = list_committed_paths(spark, f"{journal_dir}/run-*")
    if run_paths:
        _write_replayed_reviews(
            spark.read.parquet(run_paths[-1]), store, only_missing=True
        )

    is_review = col("topic").eqNullSafe(topics.reviews)
    messages = pin(
        decode_messages(
            first_per_key(
                rejects.filter(is_review), MESSAGE_POSITION_COLUMNS, ["reject_id"]
            ),
            topics,
        )
    )
    pending = messages.join(
        store.read_or_empty(REPLAYED_MESSAGES).select(MESSAGE_POSITION_COLUMNS),
        MESSAGE_POSITION_COLUMNS,
        "left_anti",
    )
    decisions, _ = write_once(
        spark,
        f"{journal_dir}/run-{len(run_paths) + 1:06d}",
        partial(_classify_messages, pending, store, as_of),
    )
    _write_replayed_reviews(decisions, store, only_missing=False)

    still_rejected = decisions.filter("outcome != 'stored'")
    other_rejects = rejects.filter(~is_review).select(
        *REJECTED_MESSAGES.columns, lit(None).alias("reason")
    )
    store.overwrite(
        REMAINING_REJECTS,
        other_rejects.union(
            still_rejected.select(*REJECTED_MESSAGES.columns, "outcome")
        ),
    )
    stored = (
        messages.select(MESSAGE_POSITION_COLUMNS)
        .join(store.read(REPLAYED_MESSAGES), MESSAGE_POSITION_COLUMNS)
        .join(store.read(REVIEWS), "review_id")
    )
    outcomes = stored.select(
        *MESSAGE_POSITION_COLUMNS, lit("stored").alias("outcome"), *REVIEWS.columns
    )
    return outcomes.unionByName(
        still_rejected.select(*MESSAGE_POSITION_COLUMNS, "outcome"),
        allowMissingColumns=True,
    )


def _classify_messages(messages: DataFrame, store: Store, as_of: datetime) -> DataFrame:
    """Add an outcome to each decoded message, and assign review and change ids to the accepted ones."""
    flagged = messages
    for parent in (USERS, PRODUCTS):
        existing_keys = pin(
            find_existing_keys(
                store.read_or_empty(parent),
                messages.select(parent.id).distinct(),
                [parent.id],
            )
        )
        flagged = flag_matches(flagged, parent.id, existing_keys, f"in_{parent.name}")
    outcome_sql = """
        CASE WHEN reason IS NOT NULL THEN 'invalid' WHEN NOT in_users THEN 'no_user'
             WHEN NOT in_products THEN 'no_product' ELSE 'stored' END"""
    classified = pin(flagged.withColumn("outcome", expr(outcome_sql)))
    row_numbers = add_global_row_number(
        classified.filter("outcome = 'stored'").select(
            "reject_id", *MESSAGE_POSITION_COLUMNS
        ),
        ["reject_id", *MESSAGE_POSITION_COLUMNS],
        "turn",
    )
    generated_columns = {
        "review_id": col("turn") + store.greatest(REVIEWS),
        "change_id": col("turn") + last_change_id(store),
        "operation_time": timestamp(as_of),
    }
    return classified.join(
        row_numbers.drop("reject_id"), MESSAGE_POSITION_COLUMNS, "left"
    ).withColumns(generated_columns)


def _write_replayed_reviews(
    decisions: DataFrame, store: Store, only_missing: bool
) -> None:
    accepted = decisions.filter("outcome = 'stored'")
    audit_entries = insert_entries(accepted, [REVIEWS])
    store.append_all(
        [
            AppendBatch(REVIEWS, accepted),
            AppendBatch(AUDIT_LOG, audit_entries),
            AppendBatch(REPLAYED_MESSAGES, accepted),
        ],
        only_missing,
    )
