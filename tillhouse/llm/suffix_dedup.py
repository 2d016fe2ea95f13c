"""Exact substring deduplication using a distributed sparse suffix array.

1. Each substring of ``length`` bytes selects one of its suffixes as its *anchor* (minimizer), based only on
   content. Adjacent substrings usually share an anchor, so only about one suffix in forty is emitted, along
   with its *context*: the bytes its substrings cover. Equal substrings select the same anchor, so none is missed.
2. The suffixes are range-partitioned into buckets by prefix, using splitters chosen from a sample.
3. Each bucket is sorted with multikey quicksort. Where prefixes are equal, the full substrings are
   sorted, and every occurrence after the first is marked as a duplicate.
4. Suffixes whose prefix equals a splitter are spread over the buckets on both sides of it, or over many buckets
   if a hot prefix spans several splitters. Their unmarked substrings are then compared across buckets.
5. The marked spans are merged and removed from the texts.

All comparisons use the raw bytes, never hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, octet_length

from tillhouse.llm.arrays import make_binary_column, flatten_binary_column, iter_chunks
from tillhouse.llm.corpus import eager_shuffle_cleanup, select_texts
from tillhouse.llm.suffix_array import (
    MARK_SCHEMA,
    SUFFIX_SCHEMA,
    SuffixArray,
    merge_spans,
)
from tillhouse.llm.suffix_sort import KEY_BYTES
from tillhouse.operators.keys import first_per_key, union_all
from tillhouse.operators.ordered import add_global_row_number
from tillhouse.workspace import pin, checkpoint_result

SAMPLES_PER_BUCKET = 64
MAX_BUCKETS = 1_000_000
BUCKET_TEXT_BYTES = 6 << 20

# A position's low 32 bits are the byte offset. Its high bits, the text's checksum, distinguish texts sharing an id.
_OFFSET_MASK = (1 << 32) - 1


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = 100,
    num_waves: int = 3,
    bucket_text_bytes: int = BUCKET_TEXT_BYTES,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``length`` bytes that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by start offset. Substrings may overlap, never span documents,
    and are matched against the original input. Returns, per row, ``doc_id``, ``n_bytes``, the maximal ``removed``
    spans (zero-based ``start``, exclusive ``end``) and the ``kept`` bytes, which may end mid-character.

    The contexts are nearly four times the size of the text, so the buckets are shuffled in ``num_waves`` waves.
    Each wave rereads the texts but needs proportionally less disk. ``bucket_text_bytes`` is the target amount
    of input text per bucket; a bucket's task needs about thirty times that in memory.

    Null texts are treated as empty, and long texts are never truncated. Rows with a null id are excluded from
    matching and left unchanged. Duplicate rows count as one document, and each receives that document's result.
    Different texts that share an id are ordered by checksum.
    """
    if length < KEY_BYTES:
        raise ValueError(f"Strings must be at least {KEY_BYTES} bytes long")
    texts_df = select_texts(docs).withColumn(
        "origin", expr("shiftleft(shiftright(crc32(text), 1), 32)")
    )
    eligible_df = texts_df.filter(
        f"doc_id IS NOT NULL AND octet_length(text) >= {length}"
    )

    def aggregate_spans_by_text() -> DataFrame:
        spans_df = _find_duplicate_spans(
            eligible_df, SuffixArray(length), num_waves, bucket_text_bytes
        )
        offsets = expr(
            f"struct(int(start & {_OFFSET_MASK}) AS start, int(end & {_OFFSET_MASK}) AS end)"
        )
        origin = expr(f"start & ~{_OFFSET_MASK} AS origin")
        return spans_df.groupBy("doc_id", origin).agg(
            collect_list(offsets).alias("marks")
        )

    with eager_shuffle_cleanup(docs.sparkSession):
        marked_df = texts_df.join(
            checkpoint_result(aggregate_spans_by_text), ["doc_id", "origin"], "left"
        )
    return marked_df.mapInArrow(
        _remove_marked_spans,
        "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
    )


def _find_duplicate_spans(
    texts_df: DataFrame,
    suffix_array: SuffixArray,
    num_waves: int,
    bucket_text_bytes: int,
) -> DataFrame:
    """Return spans (``doc_id``, ``start``, ``end``) that together cover all duplicate substrings."""
    spark = texts_df.sparkSession
    text_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 1
    num_buckets = min(
        max(
            math.ceil(text_bytes / bucket_text_bytes),
            spark.sparkContext.defaultParallelism,
        ),
        MAX_BUCKETS,
    )
    splitters = spark.sparkContext.broadcast(
        _sample_splitters(texts_df, suffix_array, num_buckets, text_bytes)
    )
    num_buckets = len(splitters.value) + 1
    # Give each wave enough buckets to keep all cores busy.
    buckets_per_wave = max(
        math.ceil(num_buckets / num_waves), spark.sparkContext.defaultParallelism
    )

    def sort_wave(first_bucket: int) -> DataFrame:
        wave = range(first_bucket, min(first_bucket + buckets_per_wave, num_buckets))
        suffixes_df = texts_df.mapInArrow(
            lambda batches: suffix_array.list_suffixes(batches, splitters.value, wave),
            SUFFIX_SCHEMA,
        )
        bucketed_df = suffixes_df.repartitionById(len(wave), "bucket")
        return pin(
            bucketed_df.mapInArrow(
                lambda batches: suffix_array.sort_bucket(batches, splitters.value),
                MARK_SCHEMA,
            )
        )

    spans_df = union_all(map(sort_wave, range(0, num_buckets, buckets_per_wave)))
    # Each bucket emits a boundary substring only once, so the rows per key are bounded by the number of buckets.
    unresolved_df = spans_df.filter("unsettled IS NOT NULL")
    first_occurrences_df = first_per_key(
        unresolved_df, ["unsettled"], ["doc_id", "start"]
    )
    duplicates_df = unresolved_df.join(
        first_occurrences_df, ["doc_id", "start"], "left_anti"
    )
    return spans_df.filter("unsettled IS NULL").unionByName(duplicates_df)


def _sample_splitters(
    texts_df: DataFrame, suffix_array: SuffixArray, num_buckets: int, text_bytes: int
) -> np.ndarray:
    """Return evenly spaced prefixes from a sorted suffix sample: about one per bucket, up to ``MAX_BUCKETS``."""
    fraction = (
        num_buckets
        * SAMPLES_PER_BUCKET
        * (suffix_array.length - suffix_array.lead + 2)
        / 2
        / text_bytes
    )
    sample_df = pin(
        texts_df.mapInArrow(
            lambda batches: suffix_array.sample_leads(batches, fraction),
            "lead binary, draw long",
        )
    )
    stride = max(SAMPLES_PER_BUCKET, math.ceil(sample_df.count() / MAX_BUCKETS))
    splitters_df = add_global_row_number(sample_df, ["lead", "draw"], "place").filter(
        f"place % {stride} = 0"
    )
    return np.sort(
        np.array(
            [bytes(row.lead) for row in splitters_df.select("lead").collect()],
            f"S{suffix_array.lead}",
        )
    )


def _remove_marked_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        data, offsets = flatten_binary_column(chunk["text"])
        marks = chunk["marks"].flatten()
        mark_rows = np.repeat(
            np.arange(len(chunk)),
            chunk["marks"].value_lengths().fill_null(0).to_numpy(),
        )
        rows, starts, ends = merge_spans(
            mark_rows,
            *(
                marks.field(name).to_numpy().astype(np.int64)
                for name in ("start", "end")
            ),
        )

        segment_bounds = np.concatenate(
            [
                [0],
                np.column_stack([offsets[rows] + starts, offsets[rows] + ends]).ravel(),
                [len(data)],
            ]
        )
        keep_mask = np.repeat(
            np.arange(len(segment_bounds) - 1) % 2 == 0, np.diff(segment_bounds)
        )
        kept_bytes = make_binary_column(
            data[keep_mask],
            np.diff(offsets) - np.bincount(rows, ends - starts, len(chunk)),
        )
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        removed_spans = pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(chunk) + 1)).astype(np.int32), spans
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": removed_spans,
                "kept": kept_bytes,
            }
        )
