"""Test that exact deduplication matches a plain GROUP BY and its Bloom filter keeps unique rows out of the shuffle."""

from hashlib import sha256

import pytest
from pyspark.sql.functions import col, expr

from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    assert_native_plan,
    make_documents,
    get_physical_plan,
    with_conflicting_columns,
)
from tillhouse.llm.exact_dedup import (
    DuplicateBloomFilter,
    drop_exact_duplicates,
    find_exact_duplicates,
    text_digest,
)
from tillhouse.llm.queries import exact_copy_groups
from tillhouse.llm.sql import EXACT_COPY_GROUPS

LONG_TEXT = "x" * 2_000_000
EDGE_CASE_ROWS = [
    (1, "Abc"),
    (2, "aBC"),
    (3, "É"),
    (4, "é"),
    (5, None),
    (6, ""),
    (7, "Ée"),
    (7, "ÉE"),
    (None, "abc"),
    (None, "z"),
]
EDGE_CASE_ROWS += [(8, LONG_TEXT + "a"), (9, LONG_TEXT + "b")]


def test_sample_corpus_matches_sql(spark, medium_dir):
    groups_df = exact_copy_groups(spark, medium_dir)
    assert_native_plan(groups_df)
    assert_matches_sql(groups_df, EXACT_COPY_GROUPS, medium_dir)


@pytest.mark.parametrize("max_words", [1, 1000])
def test_handles_edge_case_rows_regardless_of_bloom_filter_size(spark, max_words):
    expected = [
        (1, 2, 3, False, "abc"),
        (2, 2, 3, True, "abc"),
        (None, 2, 3, False, "abc"),
        (3, 3, 1, True, "É"),
        (4, 4, 1, True, "é"),
        (5, 6, 2, False, ""),
        (6, 6, 2, True, ""),
        (7, 7, 2, True, "Ée"),
        (None, None, 1, True, "z"),
        (8, 8, 1, True, LONG_TEXT + "a"),
        (9, 9, 1, True, LONG_TEXT + "b"),
    ]
    groups_df = find_exact_duplicates(
        with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS)), max_words
    )
    assert_rows_equal(
        groups_df, [(*row[:4], sha256(row[4].encode()).hexdigest()) for row in expected]
    )


def test_dedup_keeps_one_full_row_per_text(spark):
    rows = [(1, "A"), (2, "a"), (3, "b"), (3, "b"), (4, None), (None, "c")]
    deduped_df = drop_exact_duplicates(
        with_conflicting_columns(make_documents(spark, rows))
    )
    assert_rows_equal(
        deduped_df,
        [
            (*row, *CONFLICTING_COLUMNS)
            for row in [(2, "a"), (3, "b"), (4, None), (None, "c")]
        ],
    )


def test_most_unique_rows_skip_shuffle(spark):
    texts_df = spark.range(30_000).select(
        expr("string(IF(id < 10000, 0, IF(id < 12000, id div 2, id)))").alias("text")
    )
    digests_df = texts_df.select(text_digest(col("text")).alias("text_sha256"))
    unique_df, candidates_df = DuplicateBloomFilter(digests_df).split(digests_df)
    assert (
        12_000 <= candidates_df.count() < 12_300
        and unique_df.count() == unique_df.distinct().count() > 17_700
    )
    assert "hashpartitioning" not in get_physical_plan(unique_df)


def test_handles_empty_input(spark):
    assert (
        find_exact_duplicates(make_documents(spark, [])).isEmpty()
        and drop_exact_duplicates(make_documents(spark, [])).isEmpty()
    )
