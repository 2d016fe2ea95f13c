"""Tests that token attribution matches a reference implementation using Hugging Face tokenizer offsets."""

import os
import random

import pytest
from tokenizers import Tokenizer

from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.texts import (
    TextGenerator,
    make_documents,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)
from tillhouse.llm.queries import section_token_counts
from tillhouse.llm.token_counts import (
    ALLOCATION_RULES,
    Vocabulary,
    count_by_fields,
    count_by_pattern,
    count_by_spans,
)

SPANS_SCHEMA = (
    "doc_id long, text string, spans array<struct<name: string, start: int, end: int>>"
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def offsets():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    return lambda text: tokenizer.encode(text, add_special_tokens=False).offsets


def reference_token_counts(token_offsets, sections, rule):
    counts = [0.0] * len(sections)
    crossing_counts = [0] * len(sections)
    unassigned_count = 0.0
    for token_start, token_end in token_offsets:
        overlaps = {
            index: overlap
            for index, (_, start, end) in enumerate(sections)
            if (overlap := min(end, token_end) - max(start, token_start)) > 0
        }
        unassigned_count += not overlaps
        for index, overlap in overlaps.items():
            assigned_index = {
                "first": min(overlaps),
                "last": max(overlaps),
                "largest": max(overlaps, key=overlaps.get),
            }.get(rule)
            counts[index] += (
                overlap / sum(overlaps.values())
                if assigned_index is None
                else index == assigned_index
            )
            crossing_counts[index] += overlap < token_end - token_start
    rows = [
        (index + 1, *section, counts[index], crossing_counts[index], len(token_offsets))
        for index, section in enumerate(sections)
    ]
    return rows + [(0, None, None, None, unassigned_count, 0, len(token_offsets))] * (
        unassigned_count > 0 or not sections
    )


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_random_sections_with_gaps_and_overlaps(spark, vocabulary, offsets, rule):
    generator = TextGenerator(1)
    rng = random.Random(1)
    rows = []
    for doc_id in range(60):
        text = f"{generator.words(6)} unbelievable 🍜日本語\n\n<|endoftext|>  {generator.words(4)}"
        boundaries = sorted(rng.choices(range(len(text) + 1), k=doc_id % 20))
        spans = sorted(
            (start, min(end + rng.choice([0, 0, 5]), len(text)))
            for start, end in zip(boundaries, boundaries[1:])
        )
        rows.append(
            (doc_id, text, [(f"s{index}", *span) for index, span in enumerate(spans)])
        )
    expected = [
        (doc_id, *row)
        for doc_id, text, sections in rows
        for row in reference_token_counts(offsets(text), sections, rule)
    ]
    assert_rows_equal(
        count_by_spans(table(spark, rows, SPANS_SCHEMA), vocabulary, rule=rule),
        expected,
    )


def test_section_counts_sum_to_document_totals(spark, small_dir, offsets):
    totals_df = (
        section_token_counts(spark, small_dir)
        .groupBy("doc_id", "doc_tokens")
        .sum("n_tokens")
    )
    counts = [
        (doc_id, len(offsets(text)))
        for doc_id, text in read_parquet_rows(small_dir, "documents", "doc_id", "text")
    ]
    assert_rows_equal(
        totals_df, [(doc_id, count, float(count)) for doc_id, count in counts]
    )


def test_fields_are_concatenated_before_tokenization(spark, vocabulary):
    docs = table(
        spark,
        [(1, "Hel", None, "lo world")],
        "doc_id long, title string, note string, body string",
    )
    counts_df = count_by_fields(
        docs, vocabulary, ["title", "note", "body"], separator=""
    )
    assert_rows_equal(
        counts_df,
        [
            (1, 1, "title", 0, 3, 1.0, 1, 2),
            (1, 2, "note", 3, 3, 0.0, 0, 2),
            (1, 3, "body", 3, 11, 1.0, 1, 2),
        ],
    )


def test_handles_invalid_and_null_spans(spark, vocabulary):
    spans = [
        ("wide", -5, 99),
        ("backwards", 4, 2),
        ("open", None, 3),
        None,
        (None, 50, 60),
    ]
    counts_df = count_by_spans(
        table(spark, [(1, "Hello", spans), (2, "Hello", None)], SPANS_SCHEMA),
        vocabulary,
    )
    expected = [
        (1, "wide", 0, 5, 1.0),
        (1, "backwards", 4, 4, 0.0),
        (1, None, 5, 5, 0.0),
        (2, None, None, None, 1.0),
    ]
    assert_rows_equal(
        counts_df.select("doc_id", "section", "start", "end", "n_tokens"), expected
    )


def test_handles_edge_case_rows(spark, vocabulary):
    rows = [
        (1, None),
        (2, ""),
        (None, "Hi. There"),
        (3, "twice"),
        (3, "twice"),
        (4, " word" * 400_000),
    ]
    rows += [(5, "a" * 1_200_000), (6, " " * 1_200_000 + "x")]
    counts_df = count_by_pattern(
        with_conflicting_columns(make_documents(spark, rows)), vocabulary
    )
    expected = [
        (1, None, 0.0),
        (2, None, 0.0),
        (None, "lead", 2.0),
        (None, "body", 1.0),
        (3, "lead", 2.0),
        (3, "lead", 2.0),
    ]
    expected += [
        (4, "lead", 400_000.0),
        (5, "lead", 300_000.0),
        (6, "lead", 1_200_000.0),
    ]
    assert_rows_equal(counts_df.select("doc_id", "section", "n_tokens"), expected)
    assert collect_rows(count_by_pattern(make_documents(spark, []), vocabulary)) == []
