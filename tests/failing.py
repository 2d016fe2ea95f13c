"""Fault injection helpers for tests."""

from pyspark.sql import DataFrame

from tillhouse.model import Table
from tillhouse.sources.stores import ParquetStore


class InjectedFailure(Exception):
    """Raised to simulate a failure in a test."""


class FailingStore(ParquetStore):
    """A Parquet store at the same location as ``store`` that fails on appends to ``failing_table``."""

    def __init__(self, store: ParquetStore, failing_table: Table) -> None:
        super().__init__(store.spark, store.location)
        self.broken = failing_table

    def append(self, table: Table, df: DataFrame) -> None:
        if table == self.broken:
            raise InjectedFailure(f"outage of {table.name}")
        super().append(table, df)
