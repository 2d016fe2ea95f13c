"""Test that near-duplicate groups match a brute-force pairwise comparison."""

import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.comparing import assert_rows_equal
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    TextGenerator,
    make_documents,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)
from tillhouse.llm import near_dedup
from tillhouse.llm.lsh_forest import LSHForest
from tillhouse.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tillhouse.llm.queries import near_duplicate_groups
from tillhouse.llm.shingles import minhash_labels, shingle_hashes
from tillhouse.operators.graph import connected_components


def reference_near_dedup(rows, shingle_size):
    shingle_sets = {}
    inverted_index = defaultdict(list)
    for doc_id, text in sorted(rows):
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        shingle_sets[doc_id] = {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size, 0) + 1)
            if words
        }
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left, right), overlap in Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    ).items():
        if (
            100 * overlap
            >= 80 * (len(shingle_sets[left]) + len(shingle_sets[right]) - overlap)
            and groups[left] is not groups[right]
        ):
            groups |= dict.fromkeys(merged := groups[left] | groups[right], merged)
    return [
        (doc_id, len(shingle_sets[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def test_sample_corpus_matches_reference(spark, medium_dir):
    rows = read_parquet_rows(medium_dir, "documents", "doc_id", "text")
    assert_rows_equal(
        near_duplicate_groups(spark, medium_dir), reference_near_dedup(rows, 4)
    )


def test_dense_clusters_near_threshold_match_reference(spark, as_if_large):
    generator = TextGenerator(1)
    original = generator.words(150)
    omitted_original = generator.words(150)
    boilerplate = generator.words(80)
    texts = [
        generator.edited(original, n_edits)
        for n_edits in (1, 3, 4, 5, 6)
        for _ in range(30)
    ] + [original]
    # The original is not in the corpus, so these variants are linked only when their edits happen to overlap.
    texts += [generator.edited(omitted_original, 3) for _ in range(150)]
    texts += [
        f"{boilerplate} {generator.words(suffix_len)}"
        for suffix_len in (8, 10, 12, 30)
        for _ in range(15)
    ]
    chain = [generator.words(100)]
    for _ in range(25):
        chain.append(generator.edited(chain[-1], 2))
    texts += chain
    generator.random.shuffle(texts)
    rows = list(enumerate(texts))
    assert_rows_equal(
        find_near_duplicates(make_documents(spark, rows), 4),
        reference_near_dedup(rows, 4),
    )


def test_connected_components_input_spans_multiple_partitions(
    spark, as_if_large, monkeypatch
):
    partition_counts = []

    def spy_connected_components(edges_df):
        partition_counts.append(
            edges_df.selectExpr("spark_partition_id()").distinct().count()
        )
        return connected_components(edges_df)

    monkeypatch.setattr(near_dedup, "connected_components", spy_connected_components)
    words = TextGenerator(6).words(300).split()
    rows = [(i, " ".join(words[8 * i : 8 * i + 100])) for i in range(12)]
    assert_rows_equal(
        find_near_duplicates(make_documents(spark, rows), 4),
        reference_near_dedup(rows, 4),
    )
    assert partition_counts[0] > 1


def test_handles_edge_case_texts(spark):
    generator = TextGenerator(2)
    long_text = generator.words(120_000)
    texts = [
        None,
        "",
        " \t\n",
        "a b",
        "A\tB",
        "a b c",
        "É x",
        "é x",
        "a b",
        "x x x x x x x",
        "x x x x x",
        long_text,
    ]
    # The last two texts have four and five shingles, with a Jaccard similarity of exactly 0.8.
    texts += [
        generator.edited(long_text, 100),
        long_text[:400_000] + generator.words(60_000),
        "1 2 3 4 5 6 7 8",
        "1 2 3 4 5 6 7 8 9",
    ]
    rows = [(-(2**62) + i, text) for i, text in enumerate(texts)]
    assert_rows_equal(
        find_near_duplicates(with_conflicting_columns(make_documents(spark, rows))),
        reference_near_dedup(rows, 5),
    )


def test_dedup_handles_duplicate_rows_and_null_ids(spark):
    text_a = TextGenerator(3).words(60)
    text_b = TextGenerator(4).words(60)
    rows = [
        (1, text_a),
        (1, text_a),
        (2, text_a + " more"),
        (3, text_b),
        (None, text_b),
        (4, None),
        (5, None),
    ]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(make_documents(spark, rows))
    )
    assert_rows_equal(
        deduped_df,
        [
            (*row, *CONFLICTING_COLUMNS)
            for row in [(1, text_a), (3, text_b), (None, text_b), (4, None), (5, None)]
        ],
    )


def test_merges_groups_that_share_a_doc_id(spark):
    text_a, text_b, text_c, unrelated = (
        TextGenerator(seed).words(14) for seed in range(4)
    )
    rows = [
        (1, text_a),
        (5, text_a),
        (5, text_b),
        (7, text_b),
        (7, text_c),
        (2, text_c),
        (3, unrelated),
        (3, None),
        (4, None),
    ]
    expected = [(doc_id, 10, 1, doc_id == 1) for doc_id in (1, 2, 5, 7)] + [
        (3, 10, 3, True),
        (4, 0, 4, True),
    ]
    assert_rows_equal(find_near_duplicates(make_documents(spark, rows)), expected)


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_documents(spark, [])).isEmpty()


def test_minhash_estimates_jaccard_similarity():
    words = TextGenerator(5).words(1104).split()
    texts = [" ".join(words[:1004]).encode(), " ".join(words[100:]).encode()]
    signature_a, signature_b = minhash_labels(*shingle_hashes(texts, 5), 4096)
    assert (signature_a == signature_b).mean() == pytest.approx(900 / 1100, abs=0.025)


def test_lsh_forest_increases_depth_to_limit_pairs_in_dense_region(spark):
    paths = [[1, i // 3, i] for i in range(300)] + [[0, 1, 1], [0, 2, 2], [0, 3, 3]]
    rows = [
        (doc_id, 10, np.array(path, ">u2").tobytes())
        for doc_id, path in enumerate(paths)
    ]
    signatures_df = table(spark, rows, "doc_id long, n_shingles long, signature binary")
    candidates = (
        LSHForest(trees=1, min_depth=1, max_depth=3)
        .neighbours(signatures_df, 80)
        .collect()
    )
    depths = {
        (row.doc_id, row.other): row.depth
        for row in candidates
        if row.other is not None
    }
    assert (
        depths[300, 302] == 1
        and depths[0, 2] == 2
        and (0, 4) not in depths
        and len(depths) < 410
    )
    assert (
        len(
            {
                row.region
                for row in candidates
                if row.region is not None and row.doc_id < 300
            }
        )
        == 1
    )
