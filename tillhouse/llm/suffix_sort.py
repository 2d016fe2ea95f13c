"""Minimizer sampling and suffix sorting for byte arrays."""

from __future__ import annotations

import numpy as np

from tillhouse.llm.arrays import flag_run_starts

KEY_BYTES = 8

# Fibonacci hashing multiplier.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def sliding_uint64_view(data: np.ndarray, byte_order: str = ">") -> np.ndarray:
    """Return a view of the eight bytes at each offset as a uint64. Big-endian values preserve lexicographic order."""
    return np.ndarray(
        (max(0, len(data) - KEY_BYTES + 1),), f"{byte_order}u8", data, strides=(1,)
    )


def find_minimizers(data: np.ndarray, length: int, kmer_size: int) -> np.ndarray:
    """For each substring of ``length`` bytes, return the offset in ``data`` of its k-mer with the smallest hash.

    The minimizer depends only on the substring, so equal substrings have their anchors at the same relative offset.
    It changes only about once every ``(length - kmer_size) / 2`` positions (Roberts et al., "Reducing storage
    requirements for biological sequence comparison", 2004). ``kmer_size`` must be a multiple of eight bytes.
    """
    keys = sliding_uint64_view(data, "<")
    num_kmers = len(data) - kmer_size + 1
    # This runs over every byte of the corpus, so it works in place on two buffers.
    min_hashes = np.zeros(num_kmers, np.uint64)
    scratch = np.arange(num_kmers, dtype=np.uint64)
    for offset in range(0, kmer_size, KEY_BYTES):
        min_hashes += keys[offset : offset + num_kmers]
        min_hashes *= _GOLDEN_RATIO
    # Pack the position into the low bits so that hash ties resolve to the earliest position.
    min_hashes &= ~_POSITION_MASK
    min_hashes |= scratch
    window_size = 1
    target_window_size = length - kmer_size + 1
    while window_size < target_window_size:
        step = min(window_size, target_window_size - window_size)
        min_hashes, scratch = (
            np.minimum(
                min_hashes[:-step],
                min_hashes[step:],
                out=scratch[: len(min_hashes) - step],
            ),
            min_hashes,
        )
        window_size += step
    min_hashes &= _POSITION_MASK
    return min_hashes.view(np.int64)


def multikey_quicksort(
    data: np.ndarray,
    starts: np.ndarray,
    length: int,
    is_run_start: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort the suffixes at ``starts`` by their first ``length`` bytes.

    Returns the sort indices and a mask, in sorted order, marking the first occurrence of each distinct string.
    If ``is_run_start`` is given, it splits ``starts`` into runs that are sorted independently.

    Implements Bentley and Sedgewick (1997) with eight-byte keys: partition each run three ways around a
    pivot, and advance to the next key only in the equal partition. Partitioning is vectorized across all runs.
    """
    keys = sliding_uint64_view(data)
    rng = np.random.default_rng(0)
    order = np.arange(len(starts))
    is_run_start = order == 0 if is_run_start is None else is_run_start.copy()
    depths = np.zeros(len(starts), np.int64)
    active = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
    while len(active):
        suffix_idx, depth = order[active], depths[active]
        run_starts = np.flatnonzero(is_run_start[active])
        run_sizes = np.diff(run_starts, append=len(active))
        run_ids = np.repeat(np.arange(len(run_starts)), run_sizes)
        # Clamp the offset so that the last key does not read past the end of the string.
        key = keys[starts[suffix_idx] + np.minimum(depth, length - KEY_BYTES)].astype(
            np.uint64
        )
        pivot = key[run_starts + rng.integers(run_sizes)][run_ids]
        partition_ids = 3 * run_ids + (key >= pivot) + (key > pivot)

        permutation = np.argsort(partition_ids, kind="stable")
        depth = (depth + KEY_BYTES * (key == pivot))[permutation]
        is_partition_start = flag_run_starts(partition_ids[permutation])
        order[active], depths[active], is_run_start[active] = (
            suffix_idx[permutation],
            depth,
            is_partition_start,
        )
        active = active[
            (depth < length)
            & ~(is_partition_start & np.append(is_partition_start[1:], True))
        ]
    return order, is_run_start
