"""File pruning for sorted Parquet tables using per-file min/max key statistics."""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull

from tillhouse.sources.files import write_once

# Maximum number of keys to look up individually. Larger batches read every file overlapping their min/max range.
MAX_LISTED_KEYS = 100_000


def find_files_for_keys(spark: SparkSession, path: str, keys: DataFrame) -> list[str]:
    """Return the files of the immutable table at ``path`` that may contain a value from the single-column ``keys``.

    Key ranges, one row per file, are computed on first use and stored next to the table.
    """
    table_df = spark.read.schema(keys.schema).parquet(path)
    if len(files := table_df.inputFiles()) <= 1:
        return files
    (key_col,), (parent, _, name) = keys.columns, path.rpartition("/")
    range_aggs = (
        F.min(key_col).alias("low"),
        F.max(key_col).alias("high"),
        bool_or(isnull(key_col)).alias("has_null"),
    )
    file_stats_df = table_df.groupBy(col("_metadata.file_name").alias("file")).agg(
        *range_aggs
    )
    ranges_df, _ = write_once(
        spark, f"{parent}/ranges-of-{name}", lambda: file_stats_df
    )

    key_values = [
        value for (value,) in keys.distinct().limit(MAX_LISTED_KEYS + 1).collect()
    ]
    lower_bounds = upper_bounds = sorted(
        value for value in key_values if value is not None
    )
    has_null_key = None in key_values
    if len(key_values) > MAX_LISTED_KEYS:
        min_key, max_key, has_null_key = keys.agg(*range_aggs).first()
        lower_bounds, upper_bounds = [min_key], [max_key]

    def overlaps(low, high) -> bool:
        return (
            low is not None
            and (idx := bisect_left(upper_bounds, low)) < len(lower_bounds)
            and lower_bounds[idx] <= high
        )

    return [
        f"{path}/{row.file}"
        for row in ranges_df.collect()
        if overlaps(row.low, row.high) or has_null_key and row.has_null
    ]
