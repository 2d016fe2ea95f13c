"""Order-dependent operators that avoid sending a whole table or group to one task.

A regular window sorts each group in a single task. Here the table is range-partitioned on the
group keys *and* the sort columns, which gives blocks of similar size however large a group is.
Each block is processed independently, and a summary of at most one row per block propagates results
across block boundaries. The sort key should be unique within a group: tied rows stay in one block.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_first,
    from_json,
    get,
    last,
    lit,
)

from tillhouse.operators.keys import join_null_safe
from tillhouse.workspace import pin

# monotonically_increasing_id stores a row's index within its partition in the low 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def row_index_in_partition(increasing_id: Column) -> Column:
    """Extract a row's zero-based index within its partition from its ``monotonically_increasing_id``."""
    return increasing_id.bitwiseAND(_ROW_INDEX_MASK)


def _sort_into_blocks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort into blocks, adding ``block_no`` and a monotonically increasing ``sort_no``.

    Range boundaries are sampled, so the result is pinned to give every consumer the same blocks.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return pin(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS block_no",
            "monotonically_increasing_id() AS sort_no",
        )
    )


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add ``output_col`` with consecutive row numbers from ``start``, ordered globally by ``order_by``."""
    blocks = _sort_into_blocks(df, order_by)
    # Safe to collect: at most one row per partition.
    sizes = dict(blocks.groupBy("block_no").count().collect())
    offsets = accumulate(
        (sizes.get(block, 0) for block in range(max(sizes, default=0))), initial=start
    )
    offset = get(from_json(lit(json.dumps([*offsets])), "array<bigint>"), "block_no")
    return blocks.withColumn(
        output_col, offset + row_index_in_partition(col("sort_no"))
    ).drop("block_no", "sort_no")


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    totals: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running aggregates per group. Both mappings map output column names to SQL expressions.

    ``totals`` gives cumulative sums up to and including the current row, treating nulls as 0.
    ``previous`` gives the last non-null value among strictly preceding rows.
    """
    totals, previous = totals or {}, previous or {}
    blocks = _sort_into_blocks(df, [*keys, *order_by])
    block_count = (blocks.agg(F.max("block_no")).first()[0] or 0) + 1
    block_window = Window.partitionBy("block_no", *keys).orderBy("sort_no")
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    # Use one partition per block. Hashing the window keys could put several blocks of a hot group in one task.
    result = blocks.repartitionById(block_count, "block_no").select(
        "*",
        *(
            _sum_or_zero(expr).over(running_window).alias(name)
            for name, expr in totals.items()
        ),
        *(
            _last_non_null(expr).over(preceding_window).alias(name)
            for name, expr in previous.items()
        ),
    )
    if block_count > 1:
        # Only a block's first group can start in an earlier block, so at most one row per block is broadcast.
        prefixes = broadcast(_compute_block_prefixes(blocks, keys, totals, previous))
        result = join_null_safe(
            result, prefixes, [*keys, "block_no"], "left"
        ).withColumns(
            {name: F.expr(f"{name} + coalesce(carried_{name}, 0)") for name in totals}
            | {name: coalesce(name, f"carried_{name}") for name in previous}
        )
    return result.select(*df.columns, *totals, *previous)


def _sum_or_zero(expr: str) -> Column:
    return F.expr(f"sum(coalesce({expr}, 0))")


def _last_non_null(expr: str) -> Column:
    return last(F.expr(expr), ignorenulls=True)


def _compute_block_prefixes(
    blocks: DataFrame,
    keys: Sequence[str],
    totals: Mapping[str, str],
    previous: Mapping[str, str],
) -> DataFrame:
    """For each block that continues a group, compute that group's aggregates over all preceding blocks."""
    group = f"struct({', '.join(keys)})"
    # Only a block's first and last groups can cross its boundaries, so all others are dropped before any shuffle.
    bounds = blocks.groupBy("block_no").agg(
        F.expr(f"array(min_by({group}, sort_no), max_by({group}, sort_no)) AS ends")
    )
    boundary_rows = blocks.join(broadcast(bounds), "block_no").filter(
        f"array_contains(ends, {group})"
    )
    block_aggs = boundary_rows.groupBy(*keys, "block_no").agg(
        *(_sum_or_zero(expr).alias(name) for name, expr in totals.items()),
        *(
            F.expr(f"max_by({expr}, nvl2({expr}, sort_no, NULL)) AS {name}")
            for name, expr in previous.items()
        ),
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("block_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return block_aggs.select(
        *keys,
        "block_no",
        count("*").over(preceding_window).alias("blocks_before"),
        *(
            _sum_or_zero(name).over(preceding_window).alias(f"carried_{name}")
            for name in totals
        ),
        *(
            _last_non_null(name).over(preceding_window).alias(f"carried_{name}")
            for name in previous
        ),
    ).filter("blocks_before > 0")


def asof_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    row_order: tuple[str, str],
    event_order: tuple[str, str],
    forward: bool = False,
) -> DataFrame:
    """Add the struct ``matched``: the latest event with the same key at or before each row's time, or null.

    With ``forward``, match the earliest event strictly after the row's time instead. ``row_order`` and
    ``event_order`` each name a time column and a tiebreaker column. Null keys and times never match.

    Rows and events are unioned into one timeline, so the cost is linear in their number. Joining
    them and filtering on time would be quadratic for a key that has many of both.
    """
    tagged_rows = df.selectExpr(
        *keys,
        f"{row_order[0]} AS moment",
        "1 AS side",
        f"{row_order[1]} AS tie",
        "struct(*) AS own",
    )
    tagged_events = events.dropna(subset=[*keys, event_order[0]]).selectExpr(
        *keys,
        f"{event_order[0]} AS moment",
        "0 AS side",
        f"{event_order[1]} AS tie",
        "struct(*) AS event",
    )
    direction = desc_nulls_first if forward else asc_nulls_first
    order_by = [direction(column) for column in ("moment", "side", "tie")]
    timeline = tagged_rows.unionByName(tagged_events, allowMissingColumns=True)
    return (
        add_running_aggregates(timeline, keys, order_by, previous={"matched": "event"})
        .filter("side = 1")
        .select("own.*", "matched")
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return each group's ``row_count`` and one exact nearest-rank percentile column per entry of ``percentiles``.

    Equal values are pre-aggregated before sorting, and no single task holds all of a group's values.
    Null values are excluded.
    """
    counts = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*keys, value_col)
        .agg(count("*").alias("copies"))
    )
    ranked = pin(
        add_running_aggregates(
            counts, keys, [value_col], totals={"rows_so_far": "copies"}
        )
    )
    sizes = pin(ranked.groupBy(*keys).agg(F.sum("copies").alias("row_count")))
    quantile_exprs = (
        F.expr(
            f"min({value_col}) FILTER (WHERE rows_so_far * 100 >= row_count * {percentile}) AS {name}"
        )
        for name, percentile in percentiles.items()
    )
    return (
        join_null_safe(ranked, sizes, keys)
        .groupBy(*keys, "row_count")
        .agg(*quantile_exprs)
    )
