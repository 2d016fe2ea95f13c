"""Exact item co-occurrence counts for market basket analysis.

Enumerating a basket's pairs is quadratic in its size, so it is done only for *narrow* baskets, whose
size is within a threshold. *Wide* baskets are still counted exactly: each item gets a bitmap of the
wide baskets that contain it, and the co-occurrence count is the popcount of the bitmaps' intersection.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    collect_list,
    desc,
    expr,
    log2,
    sort_array,
)

from tillhouse.operators.bitmaps import ItemBitmaps
from tillhouse.operators.keys import top_n_per_key, union_all
from tillhouse.workspace import pin, release_checkpoints

NARROW_SIZE_THRESHOLDS = (64, 128, 256, 512, 1024)

# Approximate cost of enumerating and shuffling one pair, measured in bitmap word comparisons.
_PAIR_ENUMERATION_COST = 50


@dataclass(frozen=True)
class Baskets:
    """Distinct ``basket`` and ``item`` rows, the ``support`` of each item, and the number of baskets."""

    items: DataFrame
    supports: DataFrame
    count: int
    wide_ids: DataFrame | None

    @classmethod
    def of(
        cls,
        lines: DataFrame,
        basket_col: str,
        item_col: str,
        max_narrow_size: int | None = None,
    ) -> Baskets:
        """Build baskets from lines, dropping null ids and duplicates. ``max_narrow_size`` affects only performance."""
        items = pin(
            lines.select(basket_col, item_col)
            .toDF("basket", "item")
            .dropna()
            .distinct()
        )
        supports = pin(items.groupBy("item").agg(F.count("*").alias("support")))
        sizes = items.groupBy("basket").agg(F.count("*").alias("size"))
        agg_exprs = (
            "max(size) AS size",
            "count(*) AS baskets",
            "sum(size) AS lines",
            "sum(pow(size, 2)) AS pairs",
        )
        # Safe to collect: one row per power-of-two size bucket.
        buckets = sizes.groupBy(ceil(log2("size"))).agg(*map(expr, agg_exprs)).collect()
        if max_narrow_size is None:
            item_count = supports.count()
            max_narrow_size = min(
                NARROW_SIZE_THRESHOLDS,
                key=lambda size: _estimate_cost(buckets, size, item_count),
            )
        has_wide = any(row.size > max_narrow_size for row in buckets)
        wide_ids = (
            pin(sizes.filter(f"size > {max_narrow_size}").select("basket"))
            if has_wide
            else None
        )
        return cls(items, supports, sum(row.baskets for row in buckets), wide_ids)

    def top_partners(self, n: int, min_support: int = 2) -> DataFrame:
        """Return each ``item``'s top ``n`` ``other`` items by ``together``, ranked in ``place``; lower ids win ties."""
        narrow, wide = self._split(min_support)
        counts = _count_pairs(narrow).selectExpr(
            "stack(2, item, other, other, item) AS (item, other)", "together"
        )
        if wide:
            # A pair that occurs in no narrow basket can reach the top n only on its wide-basket count.
            counts = _merge_counts(
                _add_wide_basket_counts(counts, wide), wide.closest(n, min_support)
            )
        return top_n_per_key(
            counts.filter(f"together >= {min_support}"),
            ["item"],
            [desc("together"), "other"],
            n,
        )

    def frequent_sets(self, min_support: int) -> DataFrame:
        """Return all itemsets of two or more sorted ``members`` whose count, ``together``, meets ``min_support``.

        Each pass extends only the frequent itemsets, by one item. Identical baskets are processed
        once, since every subset of a frequently repeated basket is frequent.
        """
        narrow, wide = self._split(min_support)
        narrow = pin(narrow.groupBy("rest").agg(F.sum("copies").alias("copies")))
        pairs = _count_pairs(narrow)
        if wide:
            pairs = _merge_counts(
                _add_wide_basket_counts(pairs, wide), wide.pairs(min_support)
            )
        pairs = pin(pairs.filter(f"together >= {min_support}"))
        levels = [pairs.selectExpr("array(item, other) AS members", "together")]
        occurrences = _enumerate_narrow_pairs(narrow).selectExpr(
            "array(item, other) AS members", "rest", "copies"
        )
        while not levels[-1].isEmpty():
            previous = narrow
            narrow = pin(
                occurrences.filter("size(rest) > 0").join(
                    levels[-1], "members", "left_semi"
                )
            )
            release_checkpoints(previous)
            occurrences = _extend_narrow_itemsets(narrow)
            counts = occurrences.groupBy("members").agg(
                F.sum("copies").alias("together")
            )
            if wide:
                totals = wide.of_sets(counts, len(levels) + 2).selectExpr(
                    "members", "together + shared AS together"
                )
                counts = _merge_counts(
                    totals,
                    wide.extensions(levels[-1], len(levels) + 1, pairs, min_support),
                )
            levels.append(pin(counts.filter(f"together >= {min_support}")))
        return union_all(levels)

    def _split(self, min_support: int) -> tuple[DataFrame, ItemBitmaps | None]:
        """Return narrow baskets as sorted arrays and wide ones as bitmaps, pruning items below ``min_support``."""
        if min_support < 2:
            raise ValueError("Items must be together at least twice to be counted")
        items = self.items.join(
            self.supports.filter(f"support >= {min_support}").select("item"),
            "item",
            "left_semi",
        )
        wide = None
        if self.wide_ids is not None:
            wide = ItemBitmaps(items, self.wide_ids)
            items = pin(items.join(self.wide_ids, "basket", "left_anti"))
        item_arrays = items.groupBy("basket").agg(
            sort_array(collect_list("item")).alias("rest")
        )
        return (
            item_arrays.filter("size(rest) > 1").selectExpr("rest", "1 AS copies"),
            wide,
        )


def _estimate_cost(
    buckets: Sequence[Row], max_narrow_size: int, item_count: int
) -> float:
    """Estimate the cost of enumerating pairs for narrow baskets and comparing bitmaps for the rest."""
    wide_buckets = [row for row in buckets if row.size > max_narrow_size]
    num_bits = sum(row.baskets for row in wide_buckets)
    num_bitmaps = min(
        item_count, sum(row.lines for row in wide_buckets), 2 ** min(num_bits, 63)
    )
    return _PAIR_ENUMERATION_COST * sum(
        row.pairs for row in buckets if row.size <= max_narrow_size
    ) + num_bitmaps**2 * -(-num_bits // 64)


def _count_pairs(narrow: DataFrame) -> DataFrame:
    return (
        _enumerate_narrow_pairs(narrow)
        .groupBy("item", "other")
        .agg(F.sum("copies").alias("together"))
    )


def _add_wide_basket_counts(counts: DataFrame, wide: ItemBitmaps) -> DataFrame:
    pairs = counts.withColumn("members", array("item", "other"))
    return wide.of_sets(pairs, 2).selectExpr(
        "item", "other", "together + shared AS together"
    )


def _merge_counts(full_counts: DataFrame, wide_counts: DataFrame) -> DataFrame:
    """Add the itemsets that occur only in wide baskets. For all others, taking the maximum keeps the full count."""
    keys = full_counts.drop("together").columns
    return (
        full_counts.unionByName(wide_counts)
        .groupBy(keys)
        .agg(F.max("together").cast("long").alias("together"))
    )


def _explode_next_item(df: DataFrame, output_col: str) -> DataFrame:
    """Explode the sorted array ``rest`` into ``output_col``, leaving only the subsequent items in ``rest``."""
    exploded = df.selectExpr("*", f"posexplode(rest) AS (position, {output_col})")
    return exploded.withColumn(
        "rest", expr("slice(rest, position + 2, size(rest))")
    ).drop("position")


def _enumerate_narrow_pairs(narrow: DataFrame) -> DataFrame:
    return _explode_next_item(_explode_next_item(narrow, "item"), "other")


def _extend_narrow_itemsets(occurrences: DataFrame) -> DataFrame:
    """Extend each occurrence of an itemset with each subsequent item in its basket."""
    return _explode_next_item(occurrences, "other").selectExpr(
        "array_append(members, other) AS members", "rest", "copies"
    )
