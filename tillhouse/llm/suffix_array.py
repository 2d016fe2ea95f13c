"""Map-side and reduce-side task logic for the shuffle in :mod:`tillhouse.llm.suffix_dedup`."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.arrays import (
    CHUNK_BYTES,
    make_binary_column,
    expand_ranges,
    flatten_binary_column,
    iter_chunks,
    flag_run_starts,
    mix64,
)
from tillhouse.llm.suffix_sort import KEY_BYTES, find_minimizers, multikey_quicksort

STRINGS_PER_SORT = 500_000

# A context of ``size`` bytes at corpus position ``start``. Its suffix begins at offset ``anchor`` within it.
SUFFIX_SCHEMA = (
    "bucket int, doc_id long, start long, size int, anchor int, context binary"
)

# A confirmed duplicate span or, if ``unsettled`` holds its bytes, a candidate that needs a cross-bucket check.
MARK_SCHEMA = "doc_id long, start long, end long, unsettled binary"


@dataclass(frozen=True)
class _SampledSuffixes:
    """Suffixes sampled from ``data``. ``firsts`` and ``anchors`` index into it; ``starts`` are corpus positions."""

    data: np.ndarray
    doc_ids: np.ndarray
    starts: np.ndarray
    firsts: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray

    def take(self, rows: np.ndarray) -> _SampledSuffixes:
        columns = (self.doc_ids, self.starts, self.firsts, self.sizes, self.anchors)
        return _SampledSuffixes(self.data, *(column[rows] for column in columns))

    def in_corpus_order(self) -> _SampledSuffixes:
        """Sort and deduplicate by corpus position, so that a duplicated input row does not match itself."""
        order = np.lexsort((self.starts, self.doc_ids))
        return self.take(
            order[flag_run_starts(self.doc_ids[order], self.starts[order])]
        )

    def draws(self) -> np.ndarray:
        """Return a pseudorandom number for each suffix, determined only by its corpus position."""
        return mix64(mix64(self.doc_ids) ^ self.starts.view(np.uint64))

    def leads(self, size: int) -> np.ndarray:
        return (
            sliding_window_view(self.data, size)[self.anchors].view(f"S{size}").ravel()
        )

    def contexts(self) -> pa.Array:
        width = self.sizes.max(initial=1)
        windows = sliding_window_view(
            np.append(self.data, np.zeros(width, np.uint8)), width
        )[self.firsts]
        return make_binary_column(
            windows[np.arange(width) < self.sizes[:, None]], self.sizes
        )

    def spans(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return merge_spans(self.doc_ids, self.starts, self.starts + self.sizes)


@dataclass(frozen=True)
class SuffixArray:
    """A sparse suffix array that finds all duplicate substrings of ``length`` bytes."""

    length: int

    @property
    def lead(self) -> int:
        """Length in bytes of the prefix that determines a suffix's bucket."""
        return KEY_BYTES * max(1, min(self.length // 32, 4))

    def sample_leads(
        self, batches: Iterator[pa.RecordBatch], fraction: float
    ) -> Iterator[pa.RecordBatch]:
        for suffixes in self._sampled_suffixes(batches):
            sample = suffixes.take(suffixes.draws() / 2.0**64 < fraction)
            prefixes = make_binary_column(
                sample.leads(self.lead), np.full(len(sample.starts), self.lead)
            )
            yield pa.record_batch(
                {"lead": prefixes, "draw": sample.draws().view(np.int64)}
            )

    def list_suffixes(
        self, batches: Iterator[pa.RecordBatch], splitters: np.ndarray, wave: range
    ) -> Iterator[pa.RecordBatch]:
        """Yield the suffixes assigned to the buckets in ``wave``, each with its context.

        Local duplicates, as in periodic text, are resolved map-side and emitted as spans with a null context.
        """
        for suffixes in self._sampled_suffixes(batches):
            prefixes = suffixes.leads(self.lead)
            min_bucket, max_bucket = (
                np.searchsorted(splitters, prefixes, side) for side in ("left", "right")
            )
            buckets = (
                min_bucket
                + (suffixes.draws() >> np.uint64(1)).view(np.int64)
                % (max_bucket - min_bucket + 1)
                - wave.start
            )
            in_wave = (buckets >= 0) & (buckets < len(wave))
            suffixes = suffixes.take(in_wave)
            buckets = buckets[in_wave]
            contexts = suffixes.contexts()
            is_first = _flag_first_occurrences(contexts)
            yield _make_suffix_batch(
                buckets,
                suffixes.doc_ids,
                suffixes.starts,
                suffixes.sizes,
                suffixes.anchors - suffixes.firsts,
                contexts,
            ).filter(is_first)
            if not is_first.all():
                # Route each span to its suffix's bucket, so a task retry with a different row order loses no spans.
                duplicates = suffixes.take(~is_first)
                doc_ids, doc_idx = np.unique(duplicates.doc_ids, return_inverse=True)
                group_ids, starts, ends = merge_spans(
                    doc_idx * len(wave) + buckets[~is_first],
                    duplicates.starts,
                    duplicates.starts + duplicates.sizes,
                )
                doc_idx, buckets = np.divmod(group_ids, len(wave))
                null_contexts = pa.nulls(len(starts), pa.binary())
                yield _make_suffix_batch(
                    buckets,
                    doc_ids[doc_idx],
                    starts,
                    ends - starts,
                    np.zeros_like(starts),
                    null_contexts,
                )

    def _sampled_suffixes(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[_SampledSuffixes]:
        for chunk in iter_chunks(batches):
            buffer, offsets = flatten_binary_column(chunk["text"])
            doc_ids = chunk["doc_id"].to_numpy()
            origins = chunk["origin"].to_numpy() - offsets[:-1]
            # Process long texts in blocks, with enough overlap that contexts do not depend on block boundaries.
            for block_start in range(0, len(buffer) - self.length + 1, 2 * CHUNK_BYTES):
                slice_start = max(0, block_start - 1)
                data = buffer[
                    slice_start : block_start + 2 * CHUNK_BYTES + 2 * self.length
                ]
                anchors = find_minimizers(data, self.length, self.lead)
                is_run_start = flag_run_starts(anchors)
                doc_bounds = (
                    np.concatenate([offsets, offsets - self.length + 1]) - slice_start
                )
                is_run_start[
                    doc_bounds[(doc_bounds >= 0) & (doc_bounds < len(is_run_start))]
                ] = True
                run_starts = np.flatnonzero(is_run_start)
                sizes = np.diff(run_starts, append=len(anchors)) + self.length - 1
                positions = run_starts + slice_start
                rows = np.searchsorted(offsets, positions, "right") - 1
                in_bounds = (
                    (positions + self.length <= offsets[rows + 1])
                    & (positions >= block_start)
                    & (positions < block_start + 2 * CHUNK_BYTES)
                )
                suffixes = _SampledSuffixes(
                    data,
                    doc_ids[rows],
                    origins[rows] + positions,
                    run_starts,
                    sizes,
                    anchors[run_starts],
                )
                yield suffixes.take(in_bounds).in_corpus_order()

    def sort_bucket(
        self, batches: Iterator[pa.RecordBatch], splitters: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield one bucket's duplicate spans, plus the ``unsettled`` substrings that may also be in other buckets."""
        suffix_batches = []
        for batch in batches:
            resolved = batch.filter(batch["context"].is_null())
            starts = resolved["start"].to_numpy()
            yield _make_mark_batch(
                resolved["doc_id"].to_numpy(),
                starts,
                starts + resolved["size"].to_numpy(),
            )
            suffix_batches.append(batch.drop_null())
        if not any(map(len, suffix_batches)):
            return
        bucket = pa.concat_batches(suffix_batches)
        suffix_batches.clear()
        data, offsets = flatten_binary_column(bucket["context"])
        doc_ids, starts, sizes, anchors = (
            bucket[name].to_numpy() for name in ("doc_id", "start", "size", "anchor")
        )
        suffixes = _SampledSuffixes(
            data, doc_ids, starts, offsets[:-1], sizes, offsets[:-1] + anchors
        ).in_corpus_order()

        is_first = _flag_first_occurrences(
            bucket["context"].take(np.searchsorted(offsets, suffixes.firsts))
        )
        yield _make_mark_batch(*suffixes.take(~is_first).spans())

        suffixes = suffixes.take(is_first)
        order, is_run_start = multikey_quicksort(data, suffixes.anchors, self.lead)
        suffixes = suffixes.take(order)
        prefix_ids = np.cumsum(is_run_start)
        prefixes = suffixes.leads(self.lead)
        at_boundary = np.searchsorted(splitters, prefixes, "left") < np.searchsorted(
            splitters, prefixes, "right"
        )
        is_candidate = at_boundary | (np.bincount(prefix_ids)[prefix_ids] > 1)
        yield from self._compare_strings(
            suffixes.take(is_candidate),
            prefix_ids[is_candidate],
            at_boundary[is_candidate],
        )

    def _compare_strings(
        self,
        suffixes: _SampledSuffixes,
        prefix_ids: np.ndarray,
        at_boundary: np.ndarray,
    ) -> Iterator[pa.RecordBatch]:
        """Find duplicates by sorting the substrings of suffixes that share a prefix.

        Equal substrings start at the same distance before their anchors, so the sort is batched by distance.
        """
        max_distances = suffixes.anchors - suffixes.firsts
        min_distances = max_distances - (suffixes.sizes - self.length)
        num_distances = self.length - self.lead + 1
        step = max(
            1,
            num_distances
            * STRINGS_PER_SORT
            // (int((max_distances - min_distances).sum()) + len(prefix_ids) + 1),
        )
        for batch_start in range(0, num_distances, step):
            lower = np.maximum(min_distances, batch_start)
            upper = np.minimum(max_distances + 1, batch_start + step)
            suffix_idx, distances = expand_ranges(lower, np.maximum(upper - lower, 0))
            group_keys = prefix_ids[suffix_idx] * num_distances + distances
            group_order = np.argsort(group_keys, kind="stable")
            suffix_idx, offsets = (
                suffix_idx[group_order],
                (suffixes.anchors[suffix_idx] - distances)[group_order],
            )
            order, is_first = multikey_quicksort(
                suffixes.data,
                offsets,
                self.length,
                flag_run_starts(group_keys[group_order]),
            )

            suffix_idx = suffix_idx[order]
            offsets = offsets[order]
            doc_ids = suffixes.doc_ids[suffix_idx]
            starts = suffixes.starts[suffix_idx] + offsets - suffixes.firsts[suffix_idx]
            yield _make_mark_batch(
                *merge_spans(
                    doc_ids[~is_first],
                    starts[~is_first],
                    starts[~is_first] + self.length,
                )
            )
            is_unresolved = is_first & at_boundary[suffix_idx]
            substrings = sliding_window_view(suffixes.data, self.length)[
                offsets[is_unresolved]
            ]
            column = make_binary_column(
                substrings, np.full(len(substrings), self.length)
            )
            yield _make_mark_batch(
                doc_ids[is_unresolved],
                starts[is_unresolved],
                starts[is_unresolved] + self.length,
                column,
            )


def merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each group."""
    by_start = np.lexsort((starts, group_ids))
    by_end = np.lexsort((ends, group_ids))
    group_ids = group_ids[by_start]
    starts = starts[by_start]
    ends = ends[by_end]
    is_span_start = flag_run_starts(group_ids)
    is_span_start[1:] |= starts[1:] > ends[:-1]
    return (
        group_ids[is_span_start],
        starts[is_span_start],
        ends[np.roll(is_span_start, -1)],
    )


def _flag_first_occurrences(values: pa.Array) -> np.ndarray:
    """Flag the first occurrence of each value. Relies on dictionary indices being assigned in order of appearance."""
    return flag_run_starts(
        np.maximum.accumulate(values.dictionary_encode().indices.to_numpy())
    )


def _make_suffix_batch(
    buckets: np.ndarray,
    doc_ids: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    anchors: np.ndarray,
    contexts: pa.Array,
) -> pa.RecordBatch:
    columns = [
        buckets.astype(np.int32),
        doc_ids,
        starts,
        sizes.astype(np.int32),
        anchors.astype(np.int32),
        contexts,
    ]
    return pa.record_batch(
        columns, names=["bucket", "doc_id", "start", "size", "anchor", "context"]
    )


def _make_mark_batch(
    doc_ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    unresolved: pa.Array | None = None,
) -> pa.RecordBatch:
    substrings = (
        pa.nulls(len(starts), pa.binary()) if unresolved is None else unresolved
    )
    return pa.record_batch(
        {"doc_id": doc_ids, "start": starts, "end": ends, "unsettled": substrings}
    )
