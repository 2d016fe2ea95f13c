"""Generate candidate pairs with an LSH forest (Bawa, Condie and Ganesan, 2005) stored as sorted tables.

Each tree sorts all documents by its own slice of MinHash labels, called the *path*. Documents whose paths
share a prefix form a *region* and are contiguous in that order. Depth is adaptive: a region is split on
the next label while it exceeds the leaf size. Sparse parts of a tree stay shallow, which favours recall,
and dense parts go deeper, which keeps the candidate count linear in the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import flatten_binary_column, mix64

_LABEL_BYTES = 2


@dataclass(frozen=True)
class LSHForest:
    """LSH forest parameters. Texts of similarity ``s`` share no region with probability ``(1 - s ** min_depth) ** trees``.

    With the defaults that is 5 in 100 million at a similarity of 0.8.
    """

    trees: int = 32
    min_depth: int = 4
    max_depth: int = 8
    leaf_size: int = 4

    @property
    def signature_length(self) -> int:
        return self.trees * self.max_depth

    def neighbours(self, signatures: DataFrame, threshold_pct: int) -> DataFrame:
        """Find candidate pairs among rows of ``doc_id``, ``n_shingles`` and ``signature``. Returns two kinds of rows.

        Candidate rows have a ``doc_id``, an ``other`` whose size allows a similarity of ``threshold_pct`` percent, and
        the ``depth`` of their common prefix. They pair documents in the same leaf and adjacent documents in a
        region; ``crowded`` flags regions too large to emit all their pairs.
        Each member of such an oversized region also gets a row with only its ``doc_id`` and the ``region``.

        The trees are range-partitioned, so a very large region is distributed across many tasks.
        """
        path_bytes = self.max_depth * _LABEL_BYTES
        tree_label = f"unhex(lpad(hex(tree), {2 * _LABEL_BYTES}, '0'))"
        paths = signatures.selectExpr(
            "*", f"explode(sequence(0, {self.trees - 1})) AS tree"
        ).selectExpr(
            f"concat({tree_label}, substring(signature, tree * {path_bytes} + 1, {path_bytes})) AS path",
            "doc_id",
            "n_shingles",
        )

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from self._scan_block(batch, threshold_pct)

        sorted_paths = paths.repartitionByRange("path", "doc_id").sortWithinPartitions(
            "path", "doc_id"
        )
        return sorted_paths.mapInArrow(
            scan_partition,
            "doc_id long, other long, depth long, crowded boolean, region long",
        )

    def _scan_block(
        self, batch: pa.RecordBatch, threshold_pct: int
    ) -> Iterator[pa.RecordBatch]:
        doc_ids = batch["doc_id"].to_numpy()
        sizes = batch["n_shingles"].to_numpy()
        # The first label of a path is its tree index.
        labels = (
            flatten_binary_column(batch["path"])[0]
            .view(np.uint16)
            .reshape(len(batch), -1)
        )
        regions_by_level = self._regions(_common_prefix_length(labels[:-1], labels[1:]))
        region_ids = regions_by_level[0]
        # The first and last regions may continue in another batch, so treat them as oversized.
        is_oversized = (
            (np.bincount(region_ids)[region_ids] > self.leaf_size)
            | (region_ids == 0)
            | (region_ids == region_ids[-1])
        )

        leaf_ids = np.full(len(batch), -1)
        for level, node_ids in enumerate(regions_by_level):
            is_new_leaf = (leaf_ids < 0) & (
                np.bincount(node_ids)[node_ids] <= self.leaf_size
            )
            leaf_ids[is_new_leaf] = (
                node_ids[is_new_leaf] * len(regions_by_level) + level
            )
        indices = np.arange(len(batch))
        pairs = [
            (
                indices[:-1][same_region := region_ids[:-1] == region_ids[1:]],
                indices[1:][same_region],
            )
        ]
        for offset in range(2, self.leaf_size):
            same_leaf = (leaf_ids[:-offset] == leaf_ids[offset:]) & (
                leaf_ids[offset:] >= 0
            )
            pairs.append((indices[:-offset][same_leaf], indices[offset:][same_leaf]))
        left, right = np.concatenate(pairs, axis=1)
        passes_size_filter = 100 * np.minimum(
            sizes[left], sizes[right]
        ) >= threshold_pct * np.maximum(sizes[left], sizes[right])
        left = left[passes_size_filter]
        right = right[passes_size_filter]
        yield _make_record_batch(
            doc_ids[left],
            other=doc_ids[right],
            depth=_common_prefix_length(labels[left], labels[right]),
            crowded=is_oversized[left],
        )

        region_hashes = np.zeros(is_oversized.sum(), np.uint64)
        for label in labels[is_oversized, : self.min_depth + 1].T:
            region_hashes = mix64(region_hashes ^ label)
        yield _make_record_batch(
            doc_ids[is_oversized], region=region_hashes.view(np.int64)
        )

    def _regions(self, prefix_lengths: np.ndarray) -> list[np.ndarray]:
        """Return every row's region id at each depth from ``min_depth`` to ``max_depth``."""
        return [
            np.cumsum(np.append(False, prefix_lengths < depth))
            for depth in range(self.min_depth, self.max_depth + 1)
        ]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length of each pair of paths, excluding the tree index, or -1 if their trees differ."""
    return np.logical_and.accumulate(left == right, axis=1).sum(axis=1) - 1


def _make_record_batch(doc_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    column_types = {
        "other": pa.int64(),
        "depth": pa.int64(),
        "crowded": pa.bool_(),
        "region": pa.int64(),
    }
    return pa.record_batch(
        {"doc_id": doc_ids}
        | {name: pa.nulls(len(doc_ids), dtype) for name, dtype in column_types.items()}
        | columns
    )
