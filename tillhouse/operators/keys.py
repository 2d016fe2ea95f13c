"""Ranking, joining and deduplicating rows by key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, row_number

from tillhouse.operators.skew import salted_join


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, ranked from 1 in ``place``.

    Spark applies a row number limit on both sides of the shuffle, so each map task emits at
    most ``n`` rows per key, regardless of skew.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("place", row_number().over(window)).filter(f"place <= {n}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key according to ``order_by``."""
    return top_n_per_key(df, keys, order_by, 1).drop("place")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join in which null keys match each other."""
    aliases = {key: f"right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def shuffle_hash_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    num_partitions: int,
    how: str = "inner",
) -> DataFrame:
    """Hash join on evenly distributed keys in ``num_partitions`` tasks, building on ``right`` and streaming ``left``.

    By default, Spark broadcasts tables and coalesces partitions by compressed size, which for keys is a small
    fraction of their in-memory size. With one partition, ``right`` is small and Spark is free to broadcast it.
    """
    if num_partitions > 1:
        left = left.repartition(num_partitions, *keys)
        right = right.repartition(num_partitions, *keys).hint("shuffle_hash")
    return left.join(right, list(keys), how)


def find_existing_keys(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys of a large table that also occur in an incoming batch.

    Only the table's key columns are read. Putting the batch on the right lets Spark broadcast it
    when it is small enough, in which case the table is not shuffled at all.
    """
    return existing.select(*keys).join(incoming.select(*keys), list(keys), "left_semi")


def filter_new_rows(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return incoming rows whose key is not in ``existing``. ``incoming`` is read twice, so pin it if expensive."""
    return incoming.join(
        find_existing_keys(existing, incoming, keys), list(keys), "left_anti"
    )


def flag_matches(
    df: DataFrame, key_col: str, lookup: DataFrame, flag_col: str
) -> DataFrame:
    """Add boolean ``flag_col``: whether ``key_col`` is in ``lookup``, which must be one column of unique values."""
    flagged = lookup.toDF(key_col).withColumn(flag_col, lit(True))
    return df.join(flagged, key_col, "left").withColumn(
        flag_col, expr(f"{flag_col} IS NOT NULL")
    )


def find_duplicates(df: DataFrame, key: Column, id_col: str) -> DataFrame:
    """Return rows that share ``key`` with a lower id, adding the lowest id as ``kept_id`` and the ``group_size``."""
    keyed = df.withColumn("copy_key", key)
    duplicate_groups = (
        keyed.groupBy("copy_key")
        .agg(F.min(id_col).alias("kept_id"), count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    return (
        salted_join(keyed, duplicate_groups, ["copy_key"], id_col)
        .filter(f"{id_col} != kept_id")
        .drop("copy_key")
    )
