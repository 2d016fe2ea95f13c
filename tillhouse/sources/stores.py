"""Table stores: a backend-independent interface for reading, appending to and overwriting tables.

A store assumes a single writer per table at a time.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.model import SHOP_TABLES, Table
from tillhouse.operators.keys import filter_new_rows
from tillhouse.sources import files
from tillhouse.workspace import generate_output_path, run_concurrently

MAX_LISTED_IDS = 1000


def project_columns(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns from ``df`` by name, in schema order and cast to their declared types."""
    return df.selectExpr(
        *(
            f"CAST({field.name} AS {field.type}) AS {field.name}"
            for field in table.fields
        )
    )


def filter_by_table(df: DataFrame, table: Table) -> DataFrame:
    """Filter a multi-table DataFrame to the rows whose ``table_name`` matches ``table``."""
    return df.filter(f"table_name = '{table.name}'")


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Create a DataFrame with the table's schema that the optimizer knows is empty, so it can eliminate joins."""
    null_exprs = (
        f"CAST(NULL AS {field.type}) AS {field.name}" for field in table.fields
    )
    return spark.range(0).selectExpr(*null_exprs).filter("false")


def stream_files(
    spark: SparkSession, path: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet table as a stream, oldest file first."""
    reader = spark.readStream.schema(table.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or a glob. A {name} glob also matches a single-file table.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def collect_distinct_keys(df: DataFrame, *columns: str) -> dict[str, list | None]:
    """Map each column to its distinct non-null values, or to None if ``df`` exceeds ``MAX_LISTED_IDS`` rows."""
    rows = df.select(*columns).limit(MAX_LISTED_IDS + 1).collect()
    if len(rows) > MAX_LISTED_IDS:
        return dict.fromkeys(columns)
    return {
        column: sorted({row[column] for row in rows} - {None}) for column in columns
    }


class AppendBatch(NamedTuple):
    """Rows to append to a table, with optional key columns to use instead of the table's id."""

    table: Table
    rows: DataFrame
    keys: Sequence[str] = ()


class Store(ABC):
    """Base class for a set of tables at ``location``, each read and written with its declared schema."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = str(location).rstrip("/")

    @abstractmethod
    def exists(self, table: Table) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read the full table. The result supports predicate pushdown and column pruning."""

    @abstractmethod
    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows, matching columns by name and creating the table if it does not exist."""

    @abstractmethod
    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Overwrite the entire table. Existing data is preserved if the write fails."""

    def overwrite_all(
        self, tables: Sequence[Table], build_df: Callable[[Table], DataFrame]
    ) -> None:
        """Overwrite several tables concurrently. ``tables`` must list parent tables first."""
        run_concurrently(
            self.spark, lambda table: self.overwrite(table, build_df(table)), tables
        )

    def require_apart_from(self, target: Store) -> None:
        """Raise if ``target`` has the same location, to prevent a job from overwriting its own input."""
        if self.location == target.location:
            raise ValueError(
                "This job must write to another store than the one it reads"
            )

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        return (
            self.read(table)
            if self.exists(table)
            else create_empty_df(self.spark, table)
        )

    def read_matching(
        self, table: Table, column: str, keys: Collection | None
    ) -> DataFrame:
        """Read rows whose ``column`` is in ``keys`` (see :func:`collect_distinct_keys`), or all rows if it is None.

        The filter lets a database use its index and a file scan skip files that cannot match.
        """
        if keys is None:
            return self.read_or_empty(table)
        if not keys or not self.exists(table):
            return create_empty_df(self.spark, table)
        return self._read_listed(table, column, keys)

    def _read_listed(self, table: Table, column: str, keys: Collection) -> DataFrame:
        return self.read(table).filter(col(column).isin(*keys))

    def look_up(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Read rows whose id is in ``keys_df``. Large id sets use a range filter, which may return extra rows."""
        ids_df = keys_df.select(table.id).dropna().distinct()
        if (ids := collect_distinct_keys(ids_df, table.id)[table.id]) is not None:
            return self._read_listed(table, table.id, ids)
        min_id, max_id = ids_df.selectExpr(
            f"min({table.id})", f"max({table.id})"
        ).first()
        return self.read(table).filter(f"{table.id} BETWEEN {min_id}L AND {max_id}L")

    def append_all(
        self, batches: Iterable[AppendBatch], skip_existing: bool = False
    ) -> None:
        """Append to several tables concurrently. Use ``skip_existing`` to resume after a partial failure."""

        def append_batch(batch: AppendBatch) -> None:
            table, df, keys = batch
            if skip_existing:
                df = filter_new_rows(df, self.read_or_empty(table), keys or [table.id])
            self.append(table, df)

        run_concurrently(self.spark, append_batch, batches)

    def greatest(self, table: Table, *columns: str, known: int | None = None) -> int:
        """Return the maximum across the given integer columns (default: the id), or 0 if there are no rows.

        ``known`` is a previous high-water mark. It is a lower bound on the result and lets the scan
        skip files whose statistics show no larger value.
        """
        columns = columns or (table.id,)
        values = [
            known,
            *(self._maxima(table, columns, known) if self.exists(table) else []),
        ]
        return max((value for value in values if value is not None), default=0)

    def _maxima(
        self, table: Table, columns: Sequence[str], lower_bound: int | None
    ) -> Sequence[int | None]:
        df = self.read(table)
        if lower_bound is not None:
            df = df.filter(
                " OR ".join(f"{column} > {lower_bound}L" for column in columns)
            )
        return df.selectExpr(*(f"max({column})" for column in columns)).first()


class ParquetStore(Store):
    """A directory that stores each table as ``<name>.parquet``, either a single file or a directory of files.

    ``file_names`` overrides the default file name for individual tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        file_names: Mapping[Table, str] | None = None,
    ) -> None:
        super().__init__(spark, location)
        self.file_names = dict(file_names or {})

    def path(self, table: Table) -> str:
        return f"{self.location}/{self.file_names.get(table) or table.file_name or table.name}.parquet"

    def exists(self, table: Table) -> bool:
        return files.exists(self.spark, self.path(table))

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(self.path(table))

    def read_stream(
        self, table: Table, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a stream, picking up new files as they are added."""
        return stream_files(self.spark, self.path(table), table, files_per_batch)

    def append(self, table: Table, df: DataFrame) -> None:
        if files.is_file(self.spark, self.path(table)):
            raise ValueError(
                f"{self.path(table)} is a single file; to be appended to it must be a folder of files"
            )
        project_columns(df, table).write.mode("append").parquet(self.path(table))

    def overwrite(self, table: Table, df: DataFrame) -> None:
        files.replace_table(self.spark, self.path(table), project_columns(df, table))


class LayeredStore(Store):
    """A writable, zero-copy overlay on selected tables of ``base``.

    Reading an inherited table returns the base rows, transformed by ``conform``, unioned with the rows
    appended to this store. All writes go to ``top``; the base is never modified.
    """

    def __init__(
        self,
        base: Store,
        top: Store,
        inherited: Iterable[Table] = SHOP_TABLES,
        conform: Callable[[DataFrame, Table], DataFrame] | None = None,
    ) -> None:
        super().__init__(top.spark, top.location)
        self.base = base
        self.top = top
        self.inherited = tuple(inherited)
        self.conform = conform

    def _in_base(self, table: Table) -> bool:
        return table in self.inherited and self.base.exists(table)

    def exists(self, table: Table) -> bool:
        return self._in_base(table) or self.top.exists(table)

    def read(self, table: Table) -> DataFrame:
        if not self._in_base(table):
            return self.top.read(table)
        base_df = self.base.read(table)
        if self.conform:
            base_df = self.conform(base_df, table)
        return (
            base_df.unionByName(self.top.read(table))
            if self.top.exists(table)
            else base_df
        )

    def append(self, table: Table, df: DataFrame) -> None:
        self.top.append(table, df)

    def overwrite(self, table: Table, df: DataFrame) -> None:
        if table in self.inherited:
            raise ValueError(
                f"{table.name} is inherited from another store and can only be appended to"
            )
        self.top.overwrite(table, df)


def open_output_store(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> ParquetStore:
    """Open the store at ``output_dir``, or a new store in the shared directory if no path is given."""
    return ParquetStore(spark, output_dir or generate_output_path(spark, job_name))


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read several tables from a Parquet directory, in the order given."""
    return [ParquetStore(spark, data_dir).read(table) for table in tables]
