"""A keyed table that adds upsert and delete support on top of plain Parquet."""

from __future__ import annotations

from collections.abc import Sequence
from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from tillhouse.model import Field, Table
from tillhouse.operators.keys import first_per_key, join_null_safe
from tillhouse.sources.files import list_committed_paths, write_once
from tillhouse.sources.key_ranges import find_files_for_keys
from tillhouse.sources.stores import create_empty_df, project_columns
from tillhouse.workspace import pin

DELETED = "deleted"

_SNAPSHOT = "snapshot"
_CHANGES = "changes"


class UpsertTable:
    """A merge-on-read table stored as a snapshot plus one directory of changed rows per version.

    A merge writes only changed rows and never modifies existing files. Write volume therefore scales
    with the batch, a failed merge leaves the previous version readable, and re-merging a version is a
    no-op. Every ``compact_every`` versions, compaction writes a snapshot to a new ``since-<version>``
    directory to limit read amplification. Only the latest two of these directories need to be retained.

    Snapshots are sorted by key into files of at most ``rows_per_file`` rows. Key lookups prune files
    by key range, so their cost depends on the files a batch touches rather than on the table size.

    Versions start at 1 and must be merged in ascending order. Null is a valid key value.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        table: Table,
        keys: Sequence[str] | None = None,
        compact_every: int = 50,
        rows_per_file: int = 1_000_000,
    ) -> None:
        self.spark = spark
        self.path = f"{root}/{table.name}"
        self.table = table
        self.keys = list(keys or [table.id])
        self.compact_every = compact_every
        self.rows_per_file = rows_per_file
        self._layout = Table(
            table.name,
            (
                *table.fields,
                Field(DELETED, "boolean"),
                Field("table_version", "bigint"),
            ),
        )

    def seed(self, df: DataFrame) -> None:
        """Write the initial snapshot if it does not already exist."""
        self._write(df, _SNAPSHOT, version=0, since=0)

    def next_version(self) -> int:
        snapshot_paths, change_paths = self._parts(inf)
        return max(map(_parse_version, snapshot_paths + change_paths), default=0) + 1

    def merge(self, df: DataFrame, version: int) -> None:
        """Upsert ``df`` (at most one row per key). Rows whose optional ``deleted`` column is true delete their key."""
        self._write(df, _CHANGES, version, since=self._last_snapshot(before=version))
        if version % self.compact_every == 0:
            self._write(
                self._resolve(before=version + 1), _SNAPSHOT, version, since=version
            )

    def merge_best(
        self, updates_df: DataFrame, version: int, rank_expr: str, highest: bool
    ) -> None:
        """Upsert rows whose SQL ``rank_expr`` is higher than the existing row's, or lower if ``highest`` is false.

        Tombstones retain their rank, so a stale row cannot restore a deleted key. An existing row with a
        null rank is always replaced. The final state is therefore independent of arrival order.
        """
        if any(self._parts(before=version)):
            updates_df = pin(self._in_layout(updates_df, version))
            existing_df = self._resolve(version, updates_df).selectExpr(
                *self.keys, f"{rank_expr} AS held_rank"
            )
            upsert_condition = (
                f"held_rank IS NULL OR {rank_expr} {'>' if highest else '<'} held_rank"
            )
            updates_df = join_null_safe(
                updates_df, existing_df, self.keys, "left"
            ).filter(upsert_condition)
        self.merge(updates_df, version)

    def plus(self, increments_df: DataFrame, version: int) -> DataFrame:
        """Sum the non-key columns of ``increments_df`` by key and add each key's stored totals before ``version``."""
        sum_exprs = [
            F.sum(column).alias(column)
            for column in increments_df.columns
            if column not in self.keys
        ]
        totals_df = increments_df.groupBy(*self.keys).agg(*sum_exprs)
        if not any(self._parts(before=version)):
            return totals_df
        totals_df = pin(totals_df)
        existing_df = self.read(before=version, only=totals_df).select(
            totals_df.columns
        )
        return totals_df.unionByName(existing_df).groupBy(*self.keys).agg(*sum_exprs)

    def read(self, before: float = inf, only: DataFrame | None = None) -> DataFrame:
        """Read the latest state, or the state ``before`` a version, optionally filtered to the keys in ``only``."""
        return (
            self._resolve(before, only)
            .filter(f"NOT {DELETED}")
            .select(self.table.columns)
        )

    def difference(self, version: int) -> DataFrame:
        """Return a version's changelog: upserted rows with ``sign`` 1, replaced or deleted rows with ``sign`` -1."""
        path = self._part_path(
            _CHANGES, version, since=self._last_snapshot(before=version)
        )
        changes_df = self._scan(list_committed_paths(self.spark, f"{path}-*"))
        upserted_df = changes_df.filter(f"NOT {DELETED}").selectExpr(
            *self.table.columns, "1 AS sign"
        )
        return upserted_df.unionByName(
            self.read(before=version, only=changes_df).selectExpr("*", "-1 AS sign")
        )

    def _resolve(self, before: float, only: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, including tombstones. Only changes are deduplicated, never the snapshot."""
        snapshot_paths, change_paths = self._parts(before)
        if snapshot_paths and only is not None and self.keys[0] in only.columns:
            snapshot_paths = find_files_for_keys(
                self.spark, snapshot_paths[0], only.select(self.keys[0])
            )
        if not change_paths:
            return self._scan(snapshot_paths, only)
        changes_df = self._scan(change_paths, only)
        latest_df = (
            first_per_key(changes_df, self.keys, [desc("table_version")])
            if len(change_paths) > 1
            else changes_df
        )
        if not snapshot_paths:
            return latest_df
        unchanged_df = join_null_safe(
            self._scan(snapshot_paths, only),
            changes_df.select(self.keys),
            self.keys,
            "left_anti",
        )
        return unchanged_df.unionByName(latest_df)

    def _last_snapshot(self, before: float) -> int:
        versions = map(
            _parse_version,
            list_committed_paths(self.spark, f"{self.path}/since-*/{_SNAPSHOT}-*"),
        )
        return max((version for version in versions if version < before), default=0)

    def _parts(self, before: float) -> tuple[list[str], list[str]]:
        """Return the paths of the latest snapshot, if any, and of subsequent changes, for versions below ``before``."""
        base_dir = f"{self.path}/since-{self._last_snapshot(before):010d}"

        def list_paths(kind: str) -> list[str]:
            return [
                path
                for path in list_committed_paths(self.spark, f"{base_dir}/{kind}-*")
                if _parse_version(path) < before
            ]

        return list_paths(_SNAPSHOT), list_paths(_CHANGES)

    def _part_path(self, kind: str, version: int, since: int) -> str:
        return f"{self.path}/since-{since:010d}/{kind}-{version:010d}"

    def _scan(self, paths: list[str], only: DataFrame | None = None) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self._layout)
        df = self.spark.read.schema(self._layout.schema).parquet(*paths)
        if only is None:
            return df
        join_keys = [key for key in self.keys if key in only.columns]
        return join_null_safe(df, only.select(join_keys), join_keys, "left_semi")

    def _in_layout(self, df: DataFrame, version: int) -> DataFrame:
        if DELETED not in df.columns:
            df = df.withColumn(DELETED, lit(False))
        return project_columns(
            df.withColumn("table_version", lit(version)), self._layout
        )

    def _write(self, df: DataFrame, kind: str, version: int, since: int) -> None:
        df, options = self._in_layout(df, version), {}
        if kind == _SNAPSHOT:
            df, options = df.orderBy(self.keys), {
                "maxRecordsPerFile": str(self.rows_per_file)
            }
        write_once(
            self.spark, self._part_path(kind, version, since), lambda: df, **options
        )


def _parse_version(path: str) -> int:
    """Parse the version from a path ending in ``<kind>-<version>-<attempt>``."""
    return int(path.rsplit("-", 2)[1])
