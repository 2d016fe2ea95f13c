"""Item co-occurrence counts computed by intersecting basket membership bitmaps.

Identical bitmaps are deduplicated before comparison. Bitmaps are sorted by popcount and split into
fixed-size tiles, which are compared in parallel. A tile is pruned if its highest popcount is below the
required support, and comparisons are filtered in the task that computes them, so only qualifying results
are shuffled or stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    sequence,
    struct,
)

from tillhouse.operators.keys import top_n_per_key
from tillhouse.operators.ordered import add_global_row_number
from tillhouse.session import get_shuffle_partitions
from tillhouse.workspace import pin

TILE_SIZE = 256

# Maximum bitmap length, in words, for which the popcount is unrolled instead of computed in a loop.
_UNROLLED_WORDS = 16


class ItemBitmaps:
    """A bitmap index of ``basket`` and ``item`` rows: an item's ``bits`` mark which of ``baskets`` contain it."""

    def __init__(self, items: DataFrame, baskets: DataFrame) -> None:
        self._words = baskets.count() // 64 + 1
        words = (
            items.join(
                add_global_row_number(baskets, ["basket"], "number", start=0), "basket"
            )
            .groupBy("item", expr("int(number div 64) AS word"))
            .agg(expr("bit_or(shiftleft(1L, int(number % 64))) AS bits"))
        )
        sparse = words.groupBy("item").agg(
            expr("map_from_entries(collect_list(struct(word, bits))) AS words")
        )
        dense_expr = f"transform(sequence(0, {self._words - 1}), word -> coalesce(words[word], 0L))"
        self._bitmaps = pin(sparse.selectExpr("item", f"{dense_expr} AS bits"))

    def of_sets(self, itemsets: DataFrame, size: int) -> DataFrame:
        """Add ``bits``, the bitmap intersection of each itemset's ``size`` ``members``, and its popcount ``shared``."""
        for i in range(size):
            bitmaps = self._bitmaps.toDF("member", f"bits_{i}")
            itemsets = itemsets.join(
                bitmaps, expr(f"member = members[{i}]"), "left"
            ).drop("member")
        bitmap_cols = [f"bits_{i}" for i in range(size)]
        intersection_expr = " & ".join(f"{name}[word]" for name in bitmap_cols)
        bits_expr = f"transform(sequence(0, {self._words - 1}), word -> coalesce({intersection_expr}, 0L))"
        return (
            itemsets.selectExpr("*", f"{bits_expr} AS bits")
            .drop(*bitmap_cols)
            .selectExpr("*", f"{self._shared('bits', 'bits')} AS shared")
        )

    def pairs(self, min_support: int) -> DataFrame:
        """Return all pairs with ``item < other`` whose co-occurrence count, ``together``, meets ``min_support``."""
        distinct = self._distinct(min_support)
        matches = self._compare(
            distinct, self._in_tiles(distinct.selectExpr("bits AS other_bits"))
        )
        item_pairs = matches.join(self._bitmaps, "bits").join(
            self._bitmaps.toDF("other", "other_bits"), "other_bits"
        )
        return item_pairs.filter("item < other").select("item", "other", "together")

    def closest(self, n: int, min_support: int) -> DataFrame:
        """Return at least the top ``n`` co-occurring items per ``item``, by ``together``; lower ids win ties."""
        # Take one extra, since an item may be paired with itself.
        n = n + 1
        rank_order = [desc("together"), "other"]
        candidates = top_n_per_key(
            self._bitmaps.toDF("other", "other_bits"), ["other_bits"], ["other"], n
        )
        distinct = self._distinct(min_support)
        tiles = self._in_tiles(candidates.drop("place"))
        # The first tile has the highest popcounts and gives a lower bound on the count needed to reach the top n.
        initial_top_n = top_n_per_key(
            self._compare(distinct, tiles.filter("tile = 0")), ["bits"], rank_order, n
        )
        thresholds = distinct.union(
            initial_top_n.filter(f"place = {n}").select("bits", "together")
        )
        matches = self._compare(
            thresholds.groupBy("bits").agg(F.max("needed").alias("needed")), tiles
        )
        item_pairs = pin(top_n_per_key(matches, ["bits"], rank_order, n)).join(
            self._bitmaps, "bits"
        )
        return item_pairs.filter("item != other").select("item", "other", "together")

    def extensions(
        self, itemsets: DataFrame, size: int, pairs: DataFrame, min_support: int
    ) -> DataFrame:
        """Extend itemsets of length ``size`` via their last item's ``pairs``, keeping those meeting ``min_support``."""
        frequent = self.of_sets(itemsets.select("members"), size).filter(
            f"shared >= {min_support}"
        )
        pair_bitmaps = pairs.select("item", "other").join(
            self._bitmaps.toDF("other", "other_bits"), "other"
        )
        candidates = frequent.join(pair_bitmaps, expr(f"item = members[{size - 1}]"))
        support_expr = self._shared("bits", "other_bits")
        return candidates.filter(f"{support_expr} >= {min_support}").selectExpr(
            "array_append(members, other) AS members", f"{support_expr} AS together"
        )

    def _shared(self, left: str, right: str) -> str:
        if self._words <= _UNROLLED_WORDS:
            return " + ".join(
                f"bit_count({left}[{word}] & {right}[{word}])"
                for word in range(self._words)
            )
        return f"aggregate(zip_with({left}, {right}, (a, b) -> bit_count(a & b)), 0, (total, part) -> total + part)"

    def _distinct(self, min_support: int) -> DataFrame:
        """Return the distinct ``bits`` whose popcount meets ``min_support``, with that threshold as ``needed``."""
        frequent = self._bitmaps.filter(
            f"{self._shared('bits', 'bits')} >= {min_support}"
        )
        return pin(frequent.selectExpr("bits", f"{min_support} AS needed").distinct())

    def _in_tiles(self, bitmaps: DataFrame) -> DataFrame:
        """Return one row per ``tile``, with its rows in ``others`` and highest ``other_bits`` popcount in ``most``."""
        popcounts = bitmaps.selectExpr(
            "struct(*) AS other",
            f"{self._shared('other_bits', 'other_bits')} AS weight",
        )
        numbered = add_global_row_number(
            popcounts, [desc("weight"), "other"], "number", start=0
        )
        tiles = numbered.groupBy(expr(f"int(number div {TILE_SIZE}) AS tile"))
        return pin(
            tiles.agg(
                collect_list("other").alias("others"), F.max("weight").alias("most")
            )
        )

    def _compare(self, bitmaps: DataFrame, tiles: DataFrame) -> DataFrame:
        """Pair ``bitmaps`` with the entries of ``tiles``, keeping pairs whose ``together`` count meets ``needed``."""
        numbered = add_global_row_number(bitmaps, ["needed", "bits"], "number", start=0)
        left_tiles = numbered.groupBy(expr(f"number div {TILE_SIZE} AS own_tile")).agg(
            collect_list(struct("bits", "needed")).alias("bitmaps"),
            F.min("needed").alias("least"),
        )
        # One entry per maximum popcount: the last tile with that maximum.
        bounds = (
            tiles.groupBy("most")
            .agg(F.max("tile").alias("tile"))
            .selectExpr("collect_list(struct(most, tile))")
        )
        last_tile = array_max(
            F.filter("reach", lambda entry: entry["most"] >= col("least"))["tile"]
        )
        exploded = left_tiles.withColumn("reach", bounds.scalar()).withColumn(
            "tile", explode(sequence(lit(0), last_tile))
        )
        # Tiles are small but expensive to compare, so set the partition count to keep AQE from coalescing them.
        tile_pairs = (
            exploded.drop("reach")
            .join(tiles, "tile")
            .repartition(get_shuffle_partitions(tiles.sparkSession), "own_tile", "tile")
        )
        return (
            tile_pairs.selectExpr("others", "most", "inline(bitmaps)")
            .filter("most >= needed")
            .selectExpr("bits", "needed", "inline(others)")
            .withColumn("together", expr(self._shared("bits", "other_bits")))
            .filter("together >= needed")
        )
