"""Salted joins for skewed data, where a few keys account for most of the rows.

Adaptive query execution automatically splits a skewed join of two freshly shuffled tables. It cannot
when one side has just been aggregated on the join key, which is the case whenever a per-group
aggregate is joined back to the group's rows. Those joins are salted here.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.session import get_shuffle_partitions

# Minimum fraction of rows for a key to count as hot, which caps the number of hot keys at 100.
HOT_KEY_MIN_SHARE = 0.01


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the values of ``keys`` that account for a large share of a table's rows."""

    keys: tuple[str, ...]
    hashes: tuple[int, ...]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect hot keys in one pass with a fixed-size frequent-items sketch. False positives are harmless."""
        hashed = df.selectExpr(f"xxhash64({', '.join(keys)}) AS key_hash")
        return cls(
            tuple(keys),
            tuple(hashed.freqItems(["key_hash"], HOT_KEY_MIN_SHARE).first()[0]),
        )

    def join(
        self, left: DataFrame, right: DataFrame, spread_by: str, how: str = "inner"
    ) -> DataFrame:
        """Join the skewed ``left`` to ``right`` with an inner, left, semi or anti join.

        Hot-key rows of ``left`` are salted across all shuffle partitions by the hash of ``spread_by``, and
        only the hot-key rows of ``right`` are replicated for each salt. Key types must match on both sides.
        """
        if not self.hashes:
            return left.join(right, list(self.keys), how)
        num_salts = get_shuffle_partitions(left.sparkSession)
        is_hot = f"xxhash64({', '.join(self.keys)}) IN ({', '.join(f'{key_hash}L' for key_hash in self.hashes)})"
        salted = left.selectExpr(
            "*", f"IF({is_hot}, pmod(hash({spread_by}), {num_salts}), 0) AS salt"
        )
        replicated = right.selectExpr(
            "*", f"explode(sequence(0, IF({is_hot}, {num_salts - 1}, 0))) AS salt"
        )
        return salted.join(replicated, [*self.keys, "salt"], how).drop("salt")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Detect the hot keys of ``left`` and perform a single salted join; see :meth:`HotKeys.join`."""
    return HotKeys.of(left, keys).join(left, right, spread_by, how)
