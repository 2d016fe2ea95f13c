"""Test benchmark leak detection at any offset, full recall of the SimHash index, and exact similarity scores."""

import math
import random
import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import xxhash64

from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    TextGenerator,
    assert_native_plan,
    make_documents,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)
from tillhouse.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_candidates,
    find_leaks,
)
from tillhouse.llm.queries import benchmark_leaks
from tillhouse.llm.simhash import window_fingerprints


def make_benchmark(spark, rows):
    return table(spark, rows, "item_id long, text string")


def reference_simhash(hashes):
    return sum(
        1 << bit
        for bit in range(60)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_leaks(texts, items):
    """Find the best-matching window per text and item by brute force, for single-line items of at most 64 words."""

    def get_shingles(words):
        return {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        }

    item_frequency = Counter(
        shingle for item in items for shingle in get_shingles(item.split())
    )

    def sum_idf(shingles):
        return sum(
            math.log1p(len(items) / item_frequency.get(shingle, 1))
            for shingle in shingles
        )

    def score_windows(words, item_words):
        item_shingles = get_shingles(item_words)
        for start in (
            range(1 - len(item_words), len(words))
            if item_shingles & get_shingles(words)
            else ()
        ):
            window_shingles = get_shingles(
                words[max(start, 0) : start + len(item_words)]
            )
            yield round(
                sum_idf(item_shingles & window_shingles)
                / sum_idf(item_shingles | window_shingles),
                9,
            ), -max(start, 0)

    best_matches = {
        (doc_id, item_id): max(
            score_windows(text.split(), item.split()), default=(0, 0)
        )
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    }
    return [
        (*pair, similarity, -neg_start)
        for pair, (similarity, neg_start) in best_matches.items()
        if similarity >= 0.8
    ]


def test_sample_corpus_matches_substring_search(spark, medium_dir):
    def read_normalized(table_name, id_column):
        return [
            (row_id, " ".join(re.findall(r"\w+", text.lower())))
            for row_id, text in read_parquet_rows(
                medium_dir, table_name, id_column, "text"
            )
        ]

    items = read_normalized("benchmark", "item_id")
    expected = [
        (doc_id, item_id)
        for doc_id, text in read_normalized("documents", "doc_id")
        for item_id, item in items
        if item in text
    ]
    assert expected
    assert_rows_equal(
        benchmark_leaks(spark, medium_dir).select("doc_id", "item_id"), expected
    )


def test_packed_counters_compute_bitwise_majority(spark):
    rng, sizes = random.Random(1), [3, 12, 63]
    hashes = [rng.randrange(-(2**63), 2**63) for _ in range(300)] + [-1] * 70
    fingerprints_df = window_fingerprints(
        table(spark, [[hashes]], "hashes array<long>"), sizes, 4
    )
    windows = [
        (start, size) for size in sizes for start in range(0, len(hashes) - size + 1, 4)
    ]
    assert_rows_equal(
        fingerprints_df,
        [
            (start, size, reference_simhash(hashes[start : start + size]))
            for start, size in windows
        ],
    )


def test_block_index_finds_all_windows_within_hamming_radius(spark):
    generator = TextGenerator(2)
    item = generator.words(42)
    texts = [
        f"{generator.words(8 + i % 4)} {generator.edited(item, i % 6)} {generator.words(9)}"
        for i in range(90)
    ]
    bigrams_df = table(
        spark,
        {bigram for text in (item, *texts) for bigram in pairwise(text.split())},
        "one string, other string",
    )
    hashes = {
        row[:2]: row[2]
        for row in collect_rows(bigrams_df.withColumn("hash", xxhash64("one", "other")))
    }

    def compute_fingerprints(text, stride):
        features = [hashes[bigram] for bigram in pairwise(text.split())]
        return [
            (start, reference_simhash(features[start : start + 36]))
            for start in range(0, len(features) - 35, stride)
        ]

    item_fingerprints = compute_fingerprints(item, 1)
    expected = {
        (doc_id, max(start - offset, 0))
        for doc_id, text in enumerate(texts)
        for start, fingerprint in compute_fingerprints(text, 4)
        for offset, item_fingerprint in item_fingerprints
        if (fingerprint ^ item_fingerprint).bit_count() <= 7
    }
    passages_df = table(spark, [(1, item.split())], "passage long, words array<string>")
    [candidates_df] = find_candidates(
        make_documents(spark, enumerate(texts)),
        passages_df,
        LeakSearchConfig(radius=7),
        10**6,
    )
    assert_native_plan(candidates_df)
    assert set(collect_rows(candidates_df.select("doc_id", "word_start"))) == expected


def test_sharded_index_finds_items_of_any_offset_and_length(spark, as_if_large):
    generator = TextGenerator(3)
    items = [generator.words(length) for length in (7, 13, 14, 15, 16, 63, 64, 65, 200)]
    cases = [
        (item_id, start)
        for item_id in range(len(items))
        for start in (0, 1, 2, 3, 705, 766, 767, 768, 769)
    ]
    rows = [
        (doc_id, f"{generator.words(start)} {items[item_id]}")
        for doc_id, (item_id, start) in enumerate(cases)
    ]
    leaks_df = find_leaks(
        make_documents(spark, rows),
        make_benchmark(spark, enumerate(items)),
        max_keys=3000,
    ).drop("row_key")
    assert_rows_equal(
        leaks_df,
        [
            (doc_id, item_id, 1.0, start)
            for doc_id, (item_id, start) in enumerate(cases)
        ],
    )


def test_edited_copies_match_brute_force_search(spark):
    generator = TextGenerator(6)
    prompt = generator.words(12)
    repeated_phrase = generator.words(7)
    items = [generator.words(length) for length in (20, 49, 50, 50, 54, 59, 64)]
    items += [
        f"{prompt} {generator.words(45)}",
        f"{prompt} {generator.words(50)}",
        " ".join([repeated_phrase] * 6),
    ]
    texts = []
    # Apply synthetic edits: replace, insert or delete a word, or truncate either end.
    for words in map(str.split, items):
        for i in range(60):
            position = generator.random.randrange(len(words))
            head = words[:position]
            tail = words[position:]
            new = [generator.word()]
            edited = (
                head + new + tail[1:],
                head + new + tail,
                head + tail[1:],
                words[3:],
                words[:-3],
            )[i % 5]
            prefix_len = generator.random.choice((0, 1, 2, 7, 8, 9, 740, 768))
            suffix_len = generator.random.choice((0, 9, 70))
            texts.append(
                " ".join(
                    [generator.words(prefix_len), *edited, generator.words(suffix_len)]
                )
            )
    expected = reference_leaks(texts, items)
    assert 400 < len(expected) < len(texts)
    leaks_df = find_leaks(
        make_documents(spark, enumerate(texts)), make_benchmark(spark, enumerate(items))
    )
    assert leaks_df.count() == len(expected)
    assert_rows_equal(leaks_df.drop("row_key"), expected)


def test_finds_excerpt_of_long_item_at_any_offset(spark):
    generator = TextGenerator(7)
    words = generator.words(200).split()
    spans = [(10, 111)] + [
        (start, length) for length in (57, 58, 64) for start in range(201 - length)
    ]
    texts = [
        " ".join([*"abcdefghi", *words[start : start + length], *"jklmnopqr"])
        for start, length in spans
    ]
    leaks_df = find_leaks(
        make_documents(spark, enumerate(texts)),
        make_benchmark(spark, [(1, " ".join(words))]),
    )
    # A 58-word excerpt covers 54 of a passage's 60 shingles; 57 words score just below the threshold.
    expected = {
        doc_id: 54 / 66 if length == 58 else 1.0
        for doc_id, (_, length) in enumerate(spans)
        if length > 57
    }
    assert leaks_df.count() == len(expected)
    assert dict(collect_rows(leaks_df.select("doc_id", "similarity"))) == pytest.approx(
        expected
    )


def test_downweights_shared_prompts_and_rejects_false_positives(spark):
    generator = TextGenerator(4)
    prompt = generator.words(10)
    items = [f"{prompt} {generator.words(50)}" for _ in range(3)]
    words = items[0].split()
    texts = [
        " ".join(["other", *words[1:]]),
        " ".join([*words[:-1], "other"]),
        " ".join(words[::-1]),
        f"{prompt} {generator.words(50)}",
    ]
    texts = [f"{generator.words(9)} {text} {generator.words(9)}" for text in texts]
    common_idf, rare_idf = math.log(2), math.log(4)
    total = 6 * common_idf + 50 * rare_idf
    leaks_df = find_leaks(
        make_documents(spark, enumerate(texts)), make_benchmark(spark, enumerate(items))
    )
    expected = {
        0: (total - common_idf) / (total + rare_idf),
        1: (total - rare_idf) / (total + rare_idf),
    }
    assert dict(collect_rows(leaks_df.select("doc_id", "similarity"))) == pytest.approx(
        expected
    )


def test_handles_edge_case_rows(spark):
    generator = TextGenerator(5)
    item = generator.words(20)
    question = generator.words(14)
    long_text = generator.words(60_000)
    items = [
        (1, item),
        (1, item),
        (None, "brief one"),
        (2, None),
        (3, "?!"),
        (4, f"{question}\n{generator.words(12)}"),
    ]
    contaminated = [
        (1, item.upper().replace(" ", ",\n")),
        (2, f"{long_text} {item}"),
        (None, item),
        (3, "A brief one."),
        (4, question),
    ]
    clean = [
        (5, None),
        (6, ""),
        (7, long_text),
        (None, "brief"),
        (1, "shares an id"),
        (8, "twice"),
        (8, "twice"),
    ]
    docs_df = with_conflicting_columns(make_documents(spark, contaminated * 2 + clean))
    assert_rows_equal(
        drop_contaminated(
            docs_df, with_conflicting_columns(make_benchmark(spark, items))
        ),
        [(*row, *CONFLICTING_COLUMNS) for row in clean],
    )


def test_handles_empty_input(spark):
    assert find_leaks(
        make_documents(spark, []), make_benchmark(spark, [(1, "an item")])
    ).isEmpty()
    assert find_leaks(
        make_documents(spark, [(1, "a text")]), make_benchmark(spark, [])
    ).isEmpty()
