"""Compare a replica with its source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.model import SHOP_TABLES, Table
from tillhouse.operators.checksums import range_checksums, range_start, unmatched_ranges
from tillhouse.operators.keys import union_all
from tillhouse.plans.changes.capture import diff_snapshots
from tillhouse.plans.changes.replication import conform_to_replica
from tillhouse.sources.stores import Store
from tillhouse.workspace import pin, run_concurrently


def compute_replica_diff(
    source: Store, replica: Store, tables: Sequence[Table] = SHOP_TABLES
) -> DataFrame:
    """Return the changes needed to sync the replica with the source, such as updates that replication skips.

    Row-level comparison is limited to ID ranges with mismatched checksums.
    """

    def diff_table(table: Table) -> DataFrame:
        actual = replica.read_or_empty(table)
        expected = conform_to_replica(source.read(table), table)
        actual_checksums, expected_checksums = (
            pin(range_checksums(df, table.id)) for df in (actual, expected)
        )
        mismatched = unmatched_ranges(actual_checksums, expected_checksums).union(
            unmatched_ranges(expected_checksums, actual_checksums)
        )
        before, after = (
            df.select("*", range_start(table.id)).join(
                mismatched, "range_start", "left_semi"
            )
            for df in (actual, expected)
        )
        differences = diff_snapshots(before, after, table).withColumnRenamed(
            table.id, "row_id"
        )
        return differences.selectExpr(f"'{table.name}' AS table_name", "*")

    return union_all(run_concurrently(source.spark, diff_table, tables))
