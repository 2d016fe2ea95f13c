"""Tests that suffix-array deduplication removes the same bytes as a brute-force reference implementation."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.texts import (
    TextGenerator,
    make_documents,
    read_parquet_rows,
    with_conflicting_columns,
)
from tillhouse.llm.queries import repeated_spans
from tillhouse.llm.suffix_dedup import remove_duplicate_substrings
from tillhouse.llm.suffix_sort import multikey_quicksort


def reference_suffix_dedup(rows, length=100):
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed_mask[start : start + length] = b"\x01" * length
            seen.add(data[start : start + length])
        spans = [match.span() for match in re.finditer(b"\x01+", removed_mask)]
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removed_mask)
                    if not is_removed
                ),
            )
        )
    return results


def test_matches_reference_on_sample_corpus(spark, small_dir):
    reference_rows = reference_suffix_dedup(
        read_parquet_rows(small_dir, "documents", "doc_id", "text")
    )
    expected = [
        (doc_id, size, size - len(deduped), len(spans), sha256(deduped).hexdigest())
        for doc_id, size, spans, deduped in reference_rows
    ]
    assert_rows_equal(repeated_spans(spark, small_dir), expected)


def test_skewed_passages_spanning_many_buckets(spark, as_if_large):
    generator = TextGenerator(1)
    line = generator.words(9)
    passage = generator.words(40)
    endings = [generator.words(8) for _ in range(12)]
    texts = [
        f"{generator.words(3)} {line} {generator.random.choice(endings)} {generator.words(3)}"
        for _ in range(400)
    ]
    texts += [
        f"{generator.words(2)} {generator.edited(passage, 1)}" for _ in range(200)
    ] + [passage] * 200
    generator.random.shuffle(texts)
    rows = list(enumerate(texts))
    assert_rows_equal(
        remove_duplicate_substrings(
            make_documents(spark, rows), bucket_text_bytes=6000
        ),
        reference_suffix_dedup(rows),
    )


@pytest.mark.parametrize("length", [8, 21])
def test_short_substrings_over_small_alphabet(spark, length):
    rng = random.Random(length)
    rows = [
        (doc_id, "".join(rng.choices("a\x00é", [8, 2, 1], k=rng.randrange(150))))
        for doc_id in range(200)
    ]
    assert_rows_equal(
        remove_duplicate_substrings(make_documents(spark, rows), length),
        reference_suffix_dedup(rows, length),
    )


def test_handles_edge_case_texts(spark):
    generator = TextGenerator(2)
    long_text = generator.words(160_000)
    ascii_text = generator.words(60).encode("ascii", "ignore").decode()
    texts = [
        None,
        "",
        "a" * 99,
        "a" * 100,
        "a" * 101,
        "ab" * 400_000,
        long_text,
        long_text[500_000:] + long_text[:300],
    ]
    texts += [
        ascii_text[:60],
        ascii_text[60:120],
        ascii_text[:120],
        f"<{ascii_text[:99]}>",
        f"[{ascii_text[:100]}]",
        "é" * 60,
        "x" + "é" * 49 + "è",
    ]
    rows = [(-(2**62) + index, text) for index, text in enumerate(texts)]
    assert_rows_equal(
        remove_duplicate_substrings(
            with_conflicting_columns(make_documents(spark, rows))
        ),
        reference_suffix_dedup(rows),
    )


def test_handles_duplicate_rows_and_null_or_duplicate_ids(spark):
    text = "".join(map(str, range(100)))
    other_text = "".join(map(str, range(500, 560)))
    rows = [
        (1, text),
        (1, text),
        (2, text),
        (2, text),
        (None, text),
        (3, "a" + other_text),
        (3, "b" + other_text),
    ]
    deduped_lengths = sorted(
        (doc_id or 0, len(deduped))
        for doc_id, _, _, deduped in collect_rows(
            remove_duplicate_substrings(make_documents(spark, rows))
        )
    )
    assert deduped_lengths == [
        (0, 190),
        (1, 190),
        (1, 190),
        (2, 0),
        (2, 0),
        (3, 1),
        (3, 181),
    ]


def test_handles_empty_input(spark):
    assert remove_duplicate_substrings(make_documents(spark, [])).isEmpty()


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=20, max_size=200).map(bytes),
    st.integers(8, 20),
)
def test_multikey_quicksort_is_a_stable_sort(data, length):
    substrings = [
        data[start : start + length] for start in range(len(data) - length + 1)
    ]
    order, group_starts = multikey_quicksort(
        np.frombuffer(data, np.uint8), np.arange(len(substrings)), length
    )
    assert list(order) == sorted(range(len(substrings)), key=substrings.__getitem__)
    assert [substrings[start] for start in order[group_starts]] == sorted(
        set(substrings)
    )
