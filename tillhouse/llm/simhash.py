"""SimHash fingerprints of sliding windows, and their multi-index blocks, in built-in functions only.

A bit of a window's fingerprint is set if it is set in most of its feature hashes (Charikar, 2002). The
sixty bit counters are packed ten to a long, so six additions count all bits of a hash.
"""

from __future__ import annotations

from collections.abc import Collection
from itertools import combinations, pairwise

from pyspark.sql import DataFrame

FINGERPRINT_BITS = 60
COUNTER_BITS = 6
SIZE_STEP = 4

# Pack p counts the bits p, p + 6, p + 12 and so on.
_PACK_INDICES = range(COUNTER_BITS)
_COUNTER_LSB_MASK = ((1 << FINGERPRINT_BITS) - 1) // ((1 << COUNTER_BITS) - 1)
_COUNTER_MSB = 1 << COUNTER_BITS - 1


def window_fingerprints(
    rows: DataFrame, sizes: Collection[int], stride: int
) -> DataFrame:
    """Replace the list ``hashes`` by ``start``, ``size`` and ``fingerprint`` of its windows, ``stride`` apart.

    The windows at one start grow out of each other, so all sizes together cost as much as the largest,
    which must be below 64.
    """
    kept = [column for column in rows.columns if column != "hashes"]
    grown = rows.selectExpr(
        "*", f"explode(sequence(0, size(hashes), {stride})) AS start"
    )
    counters, finished = ["0L"] * len(_PACK_INDICES), []
    for reached, size in pairwise(sorted({*range(0, max(sizes), SIZE_STEP), *sizes})):
        added = {
            f"hash_{place}": f"coalesce(get(hashes, start + {place}), 0L)"
            for place in range(reached, size)
        }
        sums = (
            " + ".join(
                [
                    counters[pack],
                    *(
                        f"(shiftright({name}, {pack}) & {_COUNTER_LSB_MASK}L)"
                        for name in added
                    ),
                ]
            )
            for pack in _PACK_INDICES
        )
        grown = grown.selectExpr(
            "*", *(f"{value} AS {name}" for name, value in added.items())
        ).selectExpr(
            *rows.columns,
            "start",
            *finished,
            *(f"{total} AS pack_{pack}" for pack, total in enumerate(sums)),
        )
        counters = [f"pack_{pack}" for pack in _PACK_INDICES]
        # Exploding one element gives each step a generated method of its own, small enough for the JVM to compile.
        grown = grown.selectExpr(
            "*", f"explode(array({_majority_bits_sql(counters, size)})) AS of_{size}"
        )
        finished += [f"of_{size}"] * (size in sizes)
    windows = grown.selectExpr(
        "*", f"posexplode(array({', '.join(finished)})) AS (number, fingerprint)"
    )
    sized = windows.selectExpr(
        "*", f"array({', '.join(map(str, sorted(set(sizes))))})[number] AS size"
    )
    return sized.filter("start + size <= size(hashes)").select(
        *kept, "start", "size", "fingerprint"
    )


def _majority_bits_sql(counters: list[str], size: int) -> str:
    """Every counter is raised by just enough that a majority reaches its top bit, which then moves into place."""
    tops = (
        f"({counter} + {(_COUNTER_MSB - 1 - size // 2) * _COUNTER_LSB_MASK}L) & {_COUNTER_MSB * _COUNTER_LSB_MASK}L"
        for counter in counters
    )
    return " | ".join(
        f"shiftright({top}, {COUNTER_BITS - 1 - pack})" for pack, top in enumerate(tops)
    )


def with_block_keys(windows: DataFrame, blocks: int) -> DataFrame:
    """Repeat each window for every block of its fingerprint, with a ``key`` of its size, the block and its bits."""
    width = FINGERPRINT_BITS // blocks
    bits = f"shiftright(fingerprint, block * {width}) & {(1 << width) - 1}"
    return windows.selectExpr(
        "*", f"explode(sequence(0, {blocks - 1})) AS block"
    ).selectExpr(
        *windows.columns,
        f"shiftleft(bigint(size * {blocks} + block), {width}) | ({bits}) AS key",
    )


def block_flip_masks(radius: int, blocks: int) -> list[int]:
    """The changes to a block that must be indexed so that no fingerprint within ``radius`` is missed.

    If two fingerprints differ in at most ``radius`` bits, one of their blocks differs in at most
    ``radius // blocks`` (Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012).
    """
    if blocks < 2 or FINGERPRINT_BITS % blocks:
        raise ValueError(
            f"The number of blocks must be at least 2 and divide {FINGERPRINT_BITS}"
        )
    bits = [1 << bit for bit in range(FINGERPRINT_BITS // blocks)]
    return [
        sum(flipped)
        for count in range(radius // blocks + 1)
        for flipped in combinations(bits, count)
    ]
