"""Corpus table readers and DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit

from tillhouse.session import defaulting_to
from tillhouse.sources.files import is_file, get_size_bytes

MAX_BROADCAST_IDS = 2_000_000

# Default Parquet row group size. A row group cannot be split across tasks.
_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table. A single file that is too small to split is repartitioned to use all cores."""
    path = f"{data_dir}/documents.parquet"
    docs_df = spark.read.parquet(path)
    if is_file(spark, path) and get_size_bytes(spark, path) <= _ROW_GROUP_BYTES:
        return docs_df.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs_df


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text``, replacing null text with an empty string."""
    return docs_df.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def alias_passthrough_columns(docs_df: DataFrame) -> list[Column]:
    """Alias all columns by position to avoid name collisions with the columns that an operator adds."""
    return [
        col(f"`{name.replace('`', '``')}`").alias(f"carried_{index}")
        for index, name in enumerate(docs_df.columns)
    ]


def restore_passthrough_columns(
    docs_df: DataFrame, overrides: Mapping[str, Column] | None = None
) -> list[Column]:
    """Restore the names changed by :func:`alias_passthrough_columns`, replacing or adding columns from ``overrides``."""
    columns = {
        name.lower(): col(f"carried_{index}").alias(name)
        for index, name in enumerate(docs_df.columns)
    }
    return [
        *(
            columns
            | {
                name.lower(): value.alias(name)
                for name, value in (overrides or {}).items()
            }
        ).values()
    ]


def broadcast_if_small(ids_df: DataFrame) -> DataFrame:
    """Broadcast materialized IDs if their count is within ``MAX_BROADCAST_IDS``, to avoid shuffling document text."""
    return broadcast(ids_df) if ids_df.count() <= MAX_BROADCAST_IDS else ids_df


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which Spark deletes a query's shuffle files as soon as its result is written.

    Otherwise they remain until garbage collection, and a multi-step job needs disk space for all of them at once.
    """
    return defaulting_to(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
