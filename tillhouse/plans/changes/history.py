"""Reconstruct loyalty tier and order status history from the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, try_divide

from tillhouse.functions.json_rows import JSON_FIELDS, parse_json_objects
from tillhouse.functions.times import seconds_between
from tillhouse.model import ORDERS, USERS, Table
from tillhouse.operators.keys import first_per_key, flag_matches, union_all
from tillhouse.operators.ordered import asof_join, add_running_aggregates
from tillhouse.plans.changes.log import CHANGE_ORDER, filter_parseable
from tillhouse.workspace import pin

_NULL_TIMESTAMP = "CAST(NULL AS timestamp_ntz)"


def _extract_status_changes(log: DataFrame, table: Table) -> DataFrame:
    """Return a table's parseable entries with the prior status as ``old_value`` and the row image's as ``new_value``."""
    return parse_json_objects(
        filter_parseable(log, [table]), "old_data", into="old_fields"
    ).selectExpr(
        f"row_id AS {table.id}",
        *CHANGE_ORDER,
        "operation",
        "operation_time",
        f"old_fields['{table.status}'] AS old_value",
        f"{JSON_FIELDS}['{table.status}'] AS new_value",
    )


def _build_tier_states(entries: DataFrame) -> DataFrame:
    """Build each logged user's states, tagged by ``phase``: the pre-log state, one per entry, and an end sentinel.

    Each period is emitted from the following row, where its end is known. The sentinel ensures that row exists.
    """
    first_entries = first_per_key(entries, ["user_id"], CHANGE_ORDER)

    def select_states(
        df: DataFrame, phase: int, kind: str, tier_sql: str, valid_from_sql: str
    ) -> DataFrame:
        state_sql = (
            f"struct('{kind}' AS kind, CAST({tier_sql} AS string) AS tier) AS state"
        )
        return df.selectExpr(
            "user_id",
            f"{phase} AS phase",
            *CHANGE_ORDER,
            state_sql,
            f"{valid_from_sql} AS since",
        )

    return union_all(
        [
            select_states(
                first_entries.filter("operation != 'INSERT'"),
                0,
                "present",
                "old_value",
                _NULL_TIMESTAMP,
            ),
            select_states(
                entries.filter("operation != 'DELETE'"),
                1,
                "present",
                "new_value",
                "operation_time",
            ),
            select_states(
                entries.filter("operation = 'DELETE'"),
                1,
                "gone",
                "NULL",
                "operation_time",
            ),
            select_states(first_entries, 2, "end", "NULL", _NULL_TIMESTAMP),
        ]
    )


def build_tier_history(users: DataFrame, log: DataFrame) -> DataFrame:
    """Build a type 2 slowly changing dimension (SCD2) of each user's loyalty tiers and their validity periods.

    A period that began before the log has a null ``valid_from``. A deleted user's last period is
    closed, and changes that do not affect the tier do not start a new one.
    """
    entries = pin(_extract_status_changes(log, USERS))
    states = _build_tier_states(entries)
    order_by = ["phase", *CHANGE_ORDER]
    transitions = add_running_aggregates(
        states, ["user_id"], order_by, previous={"prior": "state"}
    ).filter("state IS DISTINCT FROM prior")
    transitions = add_running_aggregates(
        transitions.drop("prior").withColumn(
            "opens", expr("IF(state.kind = 'present', 1, 0)")
        ),
        ["user_id"],
        order_by,
        totals={"opened": "opens"},
        previous={"ended": "struct(state, since)"},
    )
    logged_periods = transitions.filter("ended.state.kind = 'present'").selectExpr(
        "user_id",
        "CAST(opened - opens AS int) AS version_no",
        "ended.state.tier AS loyalty_status",
        "ended.since AS valid_from",
        "since AS valid_to",
        "state.kind = 'end' AS is_current",
    )
    unchanged = users.join(
        entries.select("user_id").distinct(), "user_id", "left_anti"
    ).selectExpr(
        "user_id",
        "1 AS version_no",
        "loyalty_status",
        f"{_NULL_TIMESTAMP} AS valid_from",
        f"{_NULL_TIMESTAMP} AS valid_to",
        "true AS is_current",
    )
    return logged_periods.unionByName(unchanged)


def add_tier_at_order_time(
    orders: DataFrame, users: DataFrame, log: DataFrame
) -> DataFrame:
    """Return each order of a known user with the tier at order time and the stored tier, both lowercased.

    The point-in-time tier comes from the before image of the user's next update, falling back to
    the stored tier. Only orders from users with updates need to be sorted for the as-of join.
    """
    timestamped_updates = log.filter(
        "operation = 'UPDATE' AND operation_time IS NOT NULL"
    )
    updates = pin(
        _extract_status_changes(timestamped_updates, USERS).select(
            "user_id", "operation_time", "change_id", "old_value"
        )
    )
    tiers = users.selectExpr("user_id", "lower(loyalty_status) AS stored_tier")
    tiers = pin(
        flag_matches(tiers, "user_id", updates.select("user_id").distinct(), "updated")
    )
    orders_with_tiers = orders.select("order_id", "user_id", "order_date").join(
        tiers, "user_id"
    )

    with_updates = asof_join(
        orders_with_tiers.filter("updated"),
        updates,
        ["user_id"],
        ("order_date", "order_id"),
        ("operation_time", "change_id"),
        forward=True,
    ).withColumn(
        "tier_at_order",
        expr("IF(matched IS NULL, stored_tier, lower(matched.old_value))"),
    )
    without_updates = orders_with_tiers.filter("NOT updated").withColumn(
        "tier_at_order", col("stored_tier")
    )
    return union_all(
        df.select("order_id", "user_id", "tier_at_order", "stored_tier")
        for df in (with_updates, without_updates)
    )


def summarize_status_transitions(log: DataFrame) -> DataFrame:
    """Count order status transitions, with the mean hours since the order's insert or previous transition."""
    status_events = _extract_status_changes(
        log.filter("operation != 'DELETE'"), ORDERS
    ).selectExpr(
        "order_id",
        *CHANGE_ORDER,
        "operation",
        "operation_time",
        "lower(old_value) AS from_status",
        "lower(new_value) AS to_status",
    )
    status_events = pin(
        status_events.filter("operation = 'INSERT' OR from_status != to_status")
    )
    # Wrap the timestamp in a struct so that a null is not skipped in favour of an earlier event's timestamp.
    with_previous = add_running_aggregates(
        status_events,
        ["order_id"],
        CHANGE_ORDER,
        previous={"prior": "struct(operation_time)"},
    )
    wait_seconds = seconds_between("prior.operation_time", "operation_time")
    return (
        with_previous.filter("operation = 'UPDATE'")
        .groupBy("from_status", "to_status")
        .agg(
            count("*").alias("move_count"),
            count_distinct("order_id").alias("order_count"),
            try_divide(
                F.sum(wait_seconds).cast("double"), count(wait_seconds) * 3600
            ).alias("mean_wait_hours"),
        )
    )
