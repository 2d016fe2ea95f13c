"""Load intake rows into the shop tables, enforcing unique keys and referential integrity."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from tillhouse.functions.json_rows import JSON_FIELDS, parse_json_rows
from tillhouse.functions.text import clean_phone
from tillhouse.functions.times import timestamp
from tillhouse.model import (
    AUDIT_LOG,
    DEPENDENCY_LEVELS,
    ID,
    SHOP_TABLES,
    TEXT,
    USERS,
    Table,
    get_distinct_fields,
    case_by_table,
)
from tillhouse.operators.keys import (
    first_per_key,
    shuffle_hash_join,
    filter_new_rows,
    union_all,
)
from tillhouse.operators.ordered import add_global_row_number
from tillhouse.plans.changes.capture import insert_entries, last_change_id
from tillhouse.plans.loading.validation import intake_errors_sql
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.files import list_committed_paths, write_once
from tillhouse.sources.stores import AppendBatch, Store, filter_by_table
from tillhouse.workspace import generate_output_path, pin

REJECTED_ROWS = Table.of(
    "rejected_rows",
    intake_id=ID,
    table_name=TEXT,
    outcome=TEXT,
    bad_fields=TEXT,
    row_json=TEXT,
)

LOADED = "loaded"

# Maximum number of intake rows for which Spark may broadcast their keys.
SMALL_LOAD_ROWS = 500_000
# Approximate maximum rows per join partition for larger loads, so task count grows rather than task size.
ROWS_PER_PART = 100_000

_ROW_KEY = ["table_name", "row_id"]
_MAX_FOREIGN_KEYS = max(len(table.foreign_keys) for table in SHOP_TABLES)


def load_rows(
    intake: DataFrame,
    store: Store,
    as_of: datetime,
    journal: str | None = None,
    log: bool = True,
) -> DataFrame:
    """Load intake rows into their target tables and return each row's ``outcome`` and, if loaded, its ``row_id``.

    Missing fields get their defaults and phone numbers are normalized. The outcome is then the first of
    ``unknown_table``, ``invalid``, ``orphan``, ``duplicate_id``, ``duplicate_email`` and ``loaded`` that
    applies. Deduplication keeps the earliest intake row, and child rows may arrive before their parents.
    Loaded rows are appended to their tables and logged as pending inserts; the rest are written to
    ``rejected_rows`` with the failing columns. Disable ``log`` if database triggers already log inserts.

    Decisions are written to the ``journal`` directory before any table is modified. Rerunning with the
    same directory resumes a failed run, then processes only intake ids that are not yet in the journal.
    With a different directory, all rows are reprocessed and previously loaded rows count as duplicates.
    """
    spark = store.spark
    journal = journal or generate_output_path(spark, "load-journal")
    run_paths = list_committed_paths(spark, f"{journal}/run-*")
    unprocessed_df, previous_decisions = intake, []
    if run_paths:
        _apply_load_decisions(
            spark.read.parquet(run_paths[-1]), store, log, only_missing=True
        )
        journal_df = spark.read.parquet(*run_paths)
        unprocessed_df = filter_new_rows(intake, journal_df, ["intake_id"])
        previous_decisions = [
            journal_df.join(intake.select("intake_id"), "intake_id", "left_semi")
        ]

    decisions, _ = write_once(
        spark,
        f"{journal}/run-{len(run_paths) + 1:06d}",
        partial(_build_load_decisions, unprocessed_df, store, as_of),
    )
    _apply_load_decisions(decisions, store, log, only_missing=False)
    row_id_sql = f"IF(outcome = '{LOADED}', {case_by_table(lambda table: table.id)}, NULL) AS row_id"
    return union_all([decisions, *previous_decisions]).selectExpr(
        "intake_id", "table_name", "outcome", row_id_sql
    )


def _apply_load_decisions(
    decisions: DataFrame, store: Store, log: bool, only_missing: bool
) -> None:
    accepted_df = decisions.filter(f"outcome = '{LOADED}'")
    batches = [
        *(
            AppendBatch(table, filter_by_table(accepted_df, table))
            for table in SHOP_TABLES
        ),
        *(
            [AppendBatch(AUDIT_LOG, insert_entries(accepted_df, SHOP_TABLES))]
            if log
            else []
        ),
        AppendBatch(REJECTED_ROWS, decisions.filter(f"outcome != '{LOADED}'")),
    ]
    store.append_all(batches, only_missing)


def _build_load_decisions(
    intake: DataFrame, store: Store, as_of: datetime
) -> DataFrame:
    """Parse the intake into a multi-table DataFrame with each row's outcome and audit metadata for accepted rows."""
    parsed_df = parse_json_rows(
        intake, "row_json", get_distinct_fields(), as_of
    ).withColumn("phone", clean_phone("phone"))
    # Null for an unknown table, empty for a valid row.
    errors_sql = case_by_table(lambda table: intake_errors_sql(table, as_of))
    load_order_sql = case_by_table(lambda table: str(SHOP_TABLES.index(table)))
    incoming_df = pin(
        parsed_df.selectExpr(
            "*", f"{errors_sql} AS errors", f"{load_order_sql} AS turn"
        ).drop(JSON_FIELDS),
        split_by="turn",
    )

    valid_df = incoming_df.filter("errors = ''").selectExpr(
        "intake_id",
        "turn",
        "table_name",
        f"{case_by_table(lambda table: table.id)} AS row_id",
        "email",
        *_foreign_key_columns(),
    )
    num_partitions = _choose_join_partitions(incoming_df)
    stored_keys = pin(_find_stored_keys(valid_df, store, num_partitions))
    level_results = []
    for level in DEPENDENCY_LEVELS:
        parents = union_all(
            [
                stored_keys.select(_ROW_KEY),
                *(
                    df.filter("refusal IS NULL").select(_ROW_KEY)
                    for df in level_results
                ),
            ]
        )
        level_results.append(
            pin(
                _check_key_constraints(
                    valid_df, level, stored_keys, parents, num_partitions
                )
            )
        )

    # Assign change ids in load order so parent rows are logged before their children.
    checked_df = union_all(level_results)
    accepted_df = checked_df.filter("refusal IS NULL").select("intake_id", "turn")
    accepted_df = add_global_row_number(
        accepted_df, ["turn", "intake_id"], "change_id", last_change_id(store) + 1
    ).drop("turn")
    rejected_df = checked_df.filter("refusal IS NOT NULL").select(
        "intake_id", "refusal"
    )
    outcome_sql = f"""
        CASE WHEN errors IS NULL THEN 'unknown_table' WHEN errors != '' THEN 'invalid'
             ELSE coalesce(refusal.outcome, '{LOADED}') END"""
    return (
        shuffle_hash_join(
            incoming_df,
            accepted_df.unionByName(rejected_df, allowMissingColumns=True),
            ["intake_id"],
            num_partitions,
            "left",
        )
        .withColumns(
            {
                "outcome": expr(outcome_sql),
                "bad_fields": expr("coalesce(refusal.field, errors, '')"),
                "row_json": expr("IF(change_id IS NULL, row_json, NULL)"),
                "operation_time": timestamp(as_of),
            }
        )
        # Cluster rows by table so a scan for one table can skip the other tables' Parquet pages.
        .sortWithinPartitions("turn")
        .drop("errors", "refusal", "turn")
    )


def _choose_join_partitions(incoming_df: DataFrame) -> int:
    """Choose the partition count for joins on intake rows. The session default is sized for a much larger store."""
    row_count = incoming_df.count()
    return (
        1
        if row_count <= SMALL_LOAD_ROWS
        else max(
            row_count // ROWS_PER_PART + 1,
            get_shuffle_partitions(incoming_df.sparkSession),
        )
    )


def _foreign_key_columns() -> list[str]:
    """Return SQL for the foreign key columns (``parent_0``, ``parent_1``, ...) of a multi-table DataFrame.

    Each is a struct of the foreign key's ``field`` and the ``table_name`` and ``row_id`` it references.
    """

    def foreign_key_sql(index: int, table: Table) -> str:
        if index >= len(table.foreign_keys):
            return "NULL"
        key = table.foreign_keys[index]
        return f"struct('{key.name}' AS field, '{key.parent}' AS table_name, {key.name} AS row_id)"

    return [
        f"{case_by_table(partial(foreign_key_sql, index))} AS parent_{index}"
        for index in range(_MAX_FOREIGN_KEYS)
    ]


def _find_stored_keys(
    valid_df: DataFrame, store: Store, num_partitions: int
) -> DataFrame:
    """Return the stored ids and emails that the intake rows contain or reference.

    Each table's key column is scanned once, and is not shuffled for small loads.
    """
    parent_key_exprs = (
        f"struct(parent_{index}.table_name, parent_{index}.row_id)"
        for index in range(_MAX_FOREIGN_KEYS)
    )
    lookup_keys = valid_df.selectExpr(
        f"inline(array(struct(table_name, row_id), {', '.join(parent_key_exprs)}))"
    ).distinct()
    stored_ids = union_all(
        store.read_or_empty(table).selectExpr(
            f"'{table.name}' AS table_name", f"{table.id} AS row_id"
        )
        for table in SHOP_TABLES
    )
    stored_emails = store.read_or_empty(USERS).select("email")
    incoming_emails = filter_by_table(valid_df, USERS).select("email").distinct()
    matched_emails = shuffle_hash_join(
        stored_emails, incoming_emails, ["email"], num_partitions
    )
    # Avoid a semi join: it would be pushed into the union, recomputing the lookup keys for every table.
    return shuffle_hash_join(
        stored_ids, lookup_keys, _ROW_KEY, num_partitions
    ).unionByName(matched_emails, allowMissingColumns=True)


def _check_key_constraints(
    valid_df: DataFrame,
    tables: Sequence[Table],
    stored_keys: DataFrame,
    parents: DataFrame,
    num_partitions: int,
) -> DataFrame:
    """Check foreign key and unique constraints for the valid rows of one dependency level.

    Only key columns are used. ``refusal`` holds the rejection reason, or null if the row passes.
    """
    df = valid_df.filter(
        col("turn").isin([SHOP_TABLES.index(table) for table in tables])
    )
    if num_partitions > 1:
        # Many rows may reference one parent, so leave the partition count unset and let AQE split skewed partitions.
        parents = parents.hint("merge")
    orphan_checks = []
    for index in range(max(len(table.foreign_keys) for table in tables)):
        parent_column = f"parent_{index}"
        match_column = f"found_{index}"
        # To avoid skew, null foreign keys get a join key that never matches: an empty table name plus the intake id.
        parent_key_sql = f"struct({parent_column}.table_name, {parent_column}.row_id)"
        join_key_sql = f"IF({parent_column}.row_id IS NULL, struct('' AS table_name, intake_id AS row_id), {parent_key_sql})"
        df = df.join(
            parents.select(struct(*_ROW_KEY).alias(match_column)),
            expr(f"{join_key_sql} = {match_column}"),
            "left",
        )
        orphan_checks.append(
            f"IF({parent_column}.row_id IS NULL OR {match_column} IS NOT NULL, NULL, struct('orphan' AS outcome, {parent_column}.field))"
        )
    df = df.selectExpr(
        "intake_id",
        "turn",
        *_ROW_KEY,
        "email",
        f"coalesce({', '.join(orphan_checks)}) AS refusal",
    )

    def reject_duplicates(
        df: DataFrame, keys: list[str], predicate: str, outcome: str, field_sql: str
    ) -> DataFrame:
        candidates = df.filter(f"refusal IS NULL AND {predicate}").select(
            "intake_id", *keys
        )
        # Stored keys have a null intake id, which sorts first, so they take precedence over intake rows.
        deduplicated_df = first_per_key(
            candidates.unionByName(stored_keys.select(keys).dropna(), True),
            keys,
            ["intake_id"],
        )
        reason_sql = f"struct('{outcome}' AS outcome, {field_sql} AS field)"
        rejection_sql = (
            f"coalesce(refusal, IF({predicate} AND won IS NULL, {reason_sql}, NULL))"
        )
        flagged_df = shuffle_hash_join(
            df,
            deduplicated_df.selectExpr("intake_id", "true AS won"),
            ["intake_id"],
            num_partitions,
            "left",
        )
        return flagged_df.withColumn("refusal", expr(rejection_sql)).drop("won")

    df = reject_duplicates(
        df,
        _ROW_KEY,
        "true",
        "duplicate_id",
        case_by_table(lambda table: f"'{table.id}'", tables),
    )
    if USERS in tables:
        df = reject_duplicates(
            df, ["email"], f"table_name = '{USERS.name}'", "duplicate_email", "'email'"
        )
    return df.drop("email")
