"""Nesting child rows under their parents as arrays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, collect_list, expr, sort_array

from tillhouse.operators.ordered import add_running_aggregates


def nest_children(
    parents: DataFrame, children: DataFrame, key: str, element: Column, output_col: str
) -> DataFrame:
    """Add ``output_col`` to each parent: an ascending array of ``element`` from the children with the same ``key``.

    Parents without children get an empty array, and orphaned children are dropped before aggregation.
    Arrays are built before the join, so nesting several child tables causes no fan-out.

    Each parent's entire array is stored in one row and must fit in memory;
    use :func:`nest_in_pages` if it might not.
    """
    matched_children = children.join(parents.select(key), key, "left_semi")
    child_arrays = matched_children.groupBy(key).agg(
        sort_array(collect_list(element)).alias(output_col)
    )
    return parents.join(child_arrays, key, "left").withColumn(
        output_col, coalesce(output_col, array())
    )


def nest_in_pages(
    children: DataFrame,
    keys: list[str],
    element_col: str,
    output_col: str,
    page_size: int,
) -> DataFrame:
    """Collect ``element_col`` per key into ascending pages of at most ``page_size``, numbered from 1 in ``page_no``.

    Every element is kept, and no task holds more than one page of any array.
    """
    ranked = add_running_aggregates(
        children.select(*keys, element_col), keys, [element_col], totals={"place": "1"}
    )
    page_no = expr(f"(place - 1) DIV {page_size} + 1").alias("page_no")
    return ranked.groupBy(*keys, page_no).agg(
        sort_array(collect_list(element_col)).alias(output_col)
    )
