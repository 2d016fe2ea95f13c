"""Test that line deduplication removes recurring line templates and preserves other text."""

import math
import re
from collections import Counter, defaultdict

from tests.comparing import assert_rows_equal
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    TextGenerator,
    make_documents,
    read_parquet_rows,
    with_conflicting_columns,
)
from tillhouse.llm.line_dedup import (
    SKEW_LINE_THRESHOLD,
    TemplateTree,
    drop_boilerplate,
    find_boilerplate,
)
from tillhouse.llm.queries import documents_without_boilerplate
from tillhouse.sources.files import TemporaryFolder, get_size_bytes

LOW_THRESHOLD_TREE = TemplateTree(min_documents=3)


def reference_line_dedup(rows, min_documents=10, long_line_tokens=10):
    def get_token_keys(line):
        tokens = [
            "<*>" if re.search("[0-9]", token) else token
            for token in re.findall(r"[^ \t-\r]+", line)
        ]
        return [
            ((len(tokens), *tokens[:2]), position, token)
            for position, token in enumerate(tokens)
        ]

    texts = {text for _, text in rows}
    support = Counter(
        key
        for text in texts
        for line in text.split("\n")
        for key in get_token_keys(line)
    )

    def extract_template(line):
        counts = sorted((support[key] for key in get_token_keys(line)), reverse=True)
        line_support = counts[math.ceil(7 * len(counts) / 10) - 1] if counts else 0
        min_support = (
            2
            if len(counts) >= long_line_tokens and line_support < min_documents
            else min_documents
        )
        return tuple(
            (
                key[2]
                if line_support >= min_support <= support[key] > line_support / 2
                else "<*>"
            )
            for key in get_token_keys(line)
        )

    texts_by_template = defaultdict(set)
    for text in texts:
        for line in text.split("\n"):
            texts_by_template[extract_template(line)].add(text)
    boilerplate = {
        template
        for template, matches in texts_by_template.items()
        if len(matches) >= min_documents and set(template) - {"<*>"}
    }
    min_id_by_text = {text: doc_id for doc_id, text in sorted(rows, reverse=True)}

    def should_keep(template, text):
        is_long = len(template) - template.count("<*>") >= long_line_tokens
        return template not in boilerplate and (
            not is_long
            or text == min(texts_by_template[template], key=min_id_by_text.get)
        )

    retained_lines = {
        text: [
            line
            for line in text.split("\n")
            if should_keep(extract_template(line), text)
        ]
        for text in texts
    }
    return [
        (
            doc_id,
            "\n".join(retained_lines[text]),
            text.count("\n") + 1 - len(retained_lines[text]),
        )
        for doc_id, text in rows
    ]


def test_sample_corpus_matches_reference(spark, medium_dir):
    expected = reference_line_dedup(
        read_parquet_rows(medium_dir, "documents", "doc_id", "text")
    )
    assert 100 < sum(dropped for _, _, dropped in expected)
    assert_rows_equal(documents_without_boilerplate(spark, medium_dir), expected)


def test_replaces_variable_fields_with_wildcards(spark, as_if_large):
    generator = TextGenerator(1)
    bodies = [generator.words(10) for _ in range(40)]
    footer = "Posted by {} in  the {} forum on\t{} May"
    rows = [
        (day, f"{body}\n" + footer.format(generator.word(), "abcd"[day % 4], day))
        for day, body in enumerate(bodies)
    ]
    templates_df = (
        find_boilerplate(make_documents(spark, rows))
        .groupBy("template", "n_documents", "line_no")
        .count()
    )
    assert_rows_equal(
        templates_df, [("Posted by <*> in the <*> forum on <*> May", 40, 1, 40)]
    )


def test_keeps_infrequent_long_line_only_in_first_document(spark):
    generator = TextGenerator(4)
    paragraph, sentence, notice, short_line = (
        generator.words(count) for count in (55, 10, 12, 9)
    )
    duplicate_groups = [
        [paragraph] * 9,
        [sentence] * 2,
        [f"{notice} {name}" for name in ("ann", "bo", "cy")],
    ]
    preserved_groups = [
        [short_line] * 9,
        [f"Total {' '.join(digit * 12)}" for digit in "12"],
    ]
    rows, expected = [], []
    for lines in duplicate_groups + preserved_groups:
        for i, line in enumerate(lines):
            doc_id = len(rows)
            unique_line = generator.words(20)
            rows.append((doc_id, f"{unique_line}\n{line}"))
            expected.append(
                (doc_id, unique_line) if i and lines in duplicate_groups else rows[-1]
            )
    assert_rows_equal(drop_boilerplate(make_documents(spark, rows)), expected)


def test_does_not_materialize_unique_text_on_leaf_collisions(spark, monkeypatch):
    generator = TextGenerator(5)
    folder_sizes = []
    original_remove = TemporaryFolder.remove

    def measure_and_remove(folder):
        folder_sizes.append(get_size_bytes(spark, folder.path))
        original_remove(folder)

    monkeypatch.setattr(TemporaryFolder, "remove", measure_and_remove)
    prefixes = [generator.words(2) for _ in range(300)]
    rows = [
        (doc_id, f"{prefix} {generator.words(60)}")
        for doc_id, prefix in enumerate(prefixes * 4)
    ]
    assert find_boilerplate(make_documents(spark, rows)).isEmpty()
    assert 0 < sum(folder_sizes) < sum(len(text) for _, text in rows) / 20


def test_skewed_and_regular_leaves_match_reference(spark, as_if_large):
    generator = TextGenerator(6)
    choice = generator.random.choice
    names = generator.words(150).split()
    bodies = [
        body
        for copies in (600, 200, 30, 8, 3, 2, 1)
        for body in [generator.words(10)] * copies
    ]
    rows = []
    for i in range(SKEW_LINE_THRESHOLD + 200):
        body = generator.edited(choice(bodies), choice([0, 0, 1, 6]))
        skewed_line = f"Posted by {body} {choice(names)} {i}".replace(
            " ", choice([" ", " ", "  ", "\t", " \v\f"])
        )
        regular_line = (
            f" Seen {choice(names[:40])} {body} {choice(names[:3])}"
            + choice(["", " ", "\r"])
        )
        rows.append((i, f"{generator.words(5)}\n{skewed_line}\n\n{regular_line}"))
    rows += [(len(rows) + i, text) for i, text in rows[:50]]
    rows += [(-i, rows[99][1]) for i in range(1, SKEW_LINE_THRESHOLD + 2)]
    assert_rows_equal(
        drop_boilerplate(make_documents(spark, rows), count_as="dropped"),
        reference_line_dedup(rows),
    )


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(TextGenerator(2).words(60_000).split(" ", 20_000)[::7])
    rows = [
        (1, "one\nShare this\n\n1 2"),
        (2, "Share this\ntwo\n\n3 4\nShare this"),
        (None, "Share this"),
        (3, None),
        (4, ""),
    ]
    rows += [
        (5, "\n5 6"),
        (6, "copied"),
        (6, "copied"),
        (7, "copied"),
        (8, "echo\necho\necho"),
        (9, f"{long_text}\nShare this"),
    ]
    cleaned = {
        1: ("one\n\n1 2", 1),
        2: ("two\n\n3 4", 2),
        None: ("", 1),
        9: (long_text, 1),
    }
    expected = [
        (
            doc_id,
            cleaned.get(doc_id, [text])[0],
            *CONFLICTING_COLUMNS,
            cleaned.get(doc_id, [0])[-1],
        )
        for doc_id, text in rows
    ]
    assert_rows_equal(
        drop_boilerplate(
            with_conflicting_columns(make_documents(spark, rows)),
            LOW_THRESHOLD_TREE,
            count_as="dropped",
        ),
        expected,
    )


def test_drops_very_long_boilerplate_line(spark):
    words = TextGenerator(3).words(100_000)
    rows = [
        (doc_id, f"own {name}\n{words} {name}") for doc_id, name in enumerate("abc")
    ]
    assert_rows_equal(
        drop_boilerplate(make_documents(spark, rows), LOW_THRESHOLD_TREE),
        [(0, "own a"), (1, "own b"), (2, "own c")],
    )


def test_keep_first_preserves_template_in_first_document(spark):
    rows = [(None, "w\nPage 0"), (5, "x\nPage 1"), (2, "y\nPage 2"), (9, "z\nPage 3")]
    assert_rows_equal(
        drop_boilerplate(
            make_documents(spark, rows), LOW_THRESHOLD_TREE, keep_first=True
        ),
        [(None, "w"), (5, "x"), rows[2], (9, "z")],
    )


def test_handles_empty_input(spark):
    assert drop_boilerplate(make_documents(spark, [])).isEmpty()
